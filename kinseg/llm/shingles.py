"""Represent documents as sets of hashed word shingles and find the shingles shared between documents."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from kinseg.llm import hashing
from kinseg.llm.hashing import (
    to_list_array,
    hash_rows,
    is_run_start,
    list_parent_indices,
    splitmix64,
    slice_by_bytes,
    sort_hashes,
)
from kinseg.llm.packed import BLOCKS_SCHEMA, PackedShuffle, Records, ShardingConfig
from kinseg.operators.kernels import register_pickle_by_value

# Posting states: its shingle is unique so far (_ALONE), it is the representative of a shared shingle (_MESSENGER),
# or another posting represents its shingle, so it need not be co-located with the rest (_SETTLED).
_ALONE, _MESSENGER, _SETTLED = range(3)


def _shingle_sets(texts: pa.Array, shingle_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated in input order, and the text index of each hash."""
    words = hashing.split_words(texts)
    padded = np.zeros(
        len(words.indices) + (len(texts) + 1) * shingle_size, dtype=np.uint64
    )
    positions = np.arange(len(words.indices)) + shingle_size * list_parent_indices(
        words.counts
    )
    padded[positions] = hashing.hash_strings(words.distinct)[words.indices]
    counts = np.where(
        words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
    )
    ends = np.cumsum(counts)
    doc_indices = list_parent_indices(counts)
    skipped = words.counts + shingle_size - counts
    starts = np.arange(len(doc_indices)) + (np.cumsum(skipped) - skipped)[doc_indices]
    hashes = hash_rows(
        padded[offset : offset - shingle_size] for offset in range(shingle_size)
    )[starts]
    for start, end in zip((ends - counts).tolist(), ends.tolist(), strict=True):
        hashes[start:end].sort()
    is_first = is_run_start(hashes) | is_run_start(doc_indices)
    return hashes[is_first], doc_indices[is_first]


def shingle_set_fingerprint(text: Column, shingle_size: int) -> Column:
    """Return the ``size`` and two checksums of a non-null text's shingle set. Sets count as equal if all match."""

    def compute_fingerprints(texts: pa.Array) -> pa.StructArray:
        hashes, doc_indices = _shingle_sets(texts, shingle_size)
        sizes = np.bincount(doc_indices, minlength=len(texts))
        bounds = np.append(0, np.cumsum(sizes))
        checksums = [
            np.diff(np.append(0, np.cumsum(h.view(np.int64)))[bounds])
            for h in (hashes, splitmix64(hashes))
        ]
        return pa.StructArray.from_arrays(
            [sizes, *checksums], ["size", "sum", "scrambled_sum"]
        )

    @arrow_udf("size long, sum long, scrambled_sum long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [compute_fingerprints(texts[chunk]) for chunk in slice_by_bytes(texts)]
        )

    return fingerprint_udf(text)


def _partition_by_shingle(postings: Records) -> tuple[Records, np.ndarray]:
    """Route one representative posting per shingle to its shard, and spread the rest evenly across all shards."""
    shingles, order = sort_hashes(postings[0])
    keys, states = (column[order] for column in postings[1:])
    active_indices = np.flatnonzero(states != _SETTLED)
    is_first = is_run_start(shingles[active_indices])
    states[active_indices[:-1][~is_first[1:]]] = _MESSENGER
    states[active_indices[~is_first]] = _SETTLED
    return [shingles, keys, states], np.where(
        states == _SETTLED, splitmix64(shingles + keys), shingles
    )


def find_shared_shingles(
    docs: DataFrame, shingle_size: int, n_shingles: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the ``key`` and shared ``shingles`` of each document that shares a shingle with another document.

    ``docs`` must have a unique ``key`` and a non-null ``text``. ``n_shingles`` is its total shingle count.
    """
    shingle_shuffle = PackedShuffle(_partition_by_shingle, n_shingles, sharding)
    doc_shuffle = PackedShuffle(
        lambda records: (records, splitmix64(records[0])), n_shingles, sharding
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], hashing.WIDE_SLICE_BYTES):
                hashes, doc_indices = _shingle_sets(batch["text"][chunk], shingle_size)
                keys = batch["key"][chunk].to_numpy().view(np.uint64)[doc_indices]
                yield shingle_shuffle.send(
                    [hashes, keys, np.full(len(keys), _ALONE, np.uint8)]
                )

    def emit_shared_postings(_: int, postings: Records) -> pa.RecordBatch:
        (shingles, keys, states), _ = _partition_by_shingle(postings)
        return doc_shuffle.send([keys[states != _ALONE], shingles[states != _ALONE]])

    def group_by_document(_: int, records: Records) -> pa.RecordBatch:
        keys, shingles = (column.astype(np.int64) for column in records)
        unique_keys, counts = np.unique(keys, return_counts=True)
        return pa.record_batch(
            {
                "key": unique_keys,
                "shingles": to_list_array(shingles[np.argsort(keys)], counts),
            }
        )

    # Sort so that a retried task picks the same representative postings.
    postings = (
        docs.select("key", "text")
        .sortWithinPartitions("key")
        .mapInArrow(emit_postings, BLOCKS_SCHEMA)
    )
    shared_postings = shingle_shuffle.receive(
        postings, emit_shared_postings, BLOCKS_SCHEMA
    )
    return doc_shuffle.receive(
        shared_postings, group_by_document, "key long, shingles array<long>"
    )


register_pickle_by_value(__name__)
