"""An interpolated, modified Kneser-Ney language model (Chen and Goodman, 1999), trained in Spark without pruning.

Words are counted first, and frequent words are assigned smaller ids. Then one shuffle per order, from highest to
lowest, sums each n-gram's counts, writes them, and emits the n-gram's suffix and context contributions to the next
lower order. Records are partitioned by the full n-gram and aggregated map-side, so neither a frequent n-gram nor a
frequent context becomes a hot key. Scoring needs no shuffle because workers memory-map the tables.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, inline, octet_length

from kinseg.llm import hashing
from kinseg.llm.frames import (
    limit_arrow_batch_size,
    save_step,
    text_or_empty,
    unpack_row,
    pack_row,
)
from kinseg.llm.hash_arrays import (
    ShardedHashTable,
    new_shared_folder,
    open_table,
    write_shard,
)
from kinseg.llm.hashing import (
    to_list_array,
    hash_rows,
    downcast_unsigned,
    is_run_start,
    splitmix64,
    slice_by_bytes,
    sort_hashes,
)
from kinseg.llm.packed import BLOCKS_SCHEMA, PackedShuffle, Records, ShardingConfig
from kinseg.operators.kernels import register_pickle_by_value

ORDER = 3
# Discounts for counts of 1, 2 and 3+, used when a corpus is too small or too regular to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_START_ID, _UNKNOWN_ID, _FIRST_WORD_ID = range(3)
# Start and end tokens. They are whitespace, so they cannot collide with a word.
_START, _END = "\t", "\n"
# Each n-gram stores its adjusted count and four context counts: the numbers of words that follow it 1, 2 and 3+
# times, and the total count of the 3+ group.
_N_COUNTS = 5
# Pre-aggregating within a slice leaves about one word record per this many bytes of text.
_BYTES_PER_WORD_RECORD = 24
_TOKENS_IN_CACHE = 8192
_SCORES_SCHEMA = (
    "n_tokens long, n_known long, unigram_log10 double, log10_probability double"
)


class NgramTable(NamedTuple):
    """The n-gram counts of one order, with the discounts for counts of 1, 2 and 3+."""

    table: ShardedHashTable
    discounts: tuple[float, float, float]


@dataclass(frozen=True)
class LanguageModel:
    """Handles to a trained model's stored tables. ``root`` holds the counts of the empty context."""

    vocabulary: ShardedHashTable
    n_tokens: int
    n_distinct: int
    orders: tuple[NgramTable, ...]
    root: tuple[int, ...]


def _tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tokenise with start and end tokens. Return distinct hashes, each token's index into them, and text offsets."""
    words = hashing.split_words(texts)
    hashes = np.append(
        hashing.hash_strings(pa.array([_START, _END])),
        hashing.hash_strings(words.distinct),
    )
    ends = np.cumsum(words.counts)
    boundaries = np.column_stack([ends - words.counts, ends]).ravel()
    indices = np.insert(words.indices + 2, boundaries, np.tile([0, 1], len(texts)))
    return hashes, indices, ends - words.counts + 2 * np.arange(len(texts))


def _lookup_ids_and_counts(
    vocabulary: ShardedHashTable, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    ids, counts = vocabulary.lookup(hashes).T
    ids = downcast_unsigned(np.where(counts > 0, ids, _UNKNOWN_ID))
    ids[0] = _START_ID
    return ids, counts


def _sum_by_hash(
    records: Records, hashes: np.ndarray, n_keys: int
) -> tuple[Records, np.ndarray]:
    """Group records by hash and sum the columns after the first ``n_keys``."""
    hashes, order = sort_hashes(hashes)
    run_starts = np.flatnonzero(is_run_start(hashes))
    running_totals = (
        np.cumsum(column.take(order), dtype=np.int64) for column in records[n_keys:]
    )
    run_ends = np.roll(run_starts, -1) - 1
    first_indices = order[run_starts]
    sums = [
        downcast_unsigned(np.diff(totals[run_ends], prepend=0))
        for totals in running_totals
    ]
    return [column.take(first_indices) for column in records[:n_keys]] + sums, hashes[
        run_starts
    ]


def _count_words(
    texts: DataFrame, sharding: ShardingConfig
) -> tuple[ShardedHashTable, int, int]:
    """Return the vocabulary table (word hash to id and count), and the total and distinct token counts."""
    n_records = (
        texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD_RECORD
    shuffle = PackedShuffle(
        lambda records: _sum_by_hash(records, records[0], 1), n_records, sharding
    )
    folder = new_shared_folder(texts.sparkSession, "vocabulary")

    def emit_word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], hashing.WIDE_SLICE_BYTES):
                hashes, indices, _ = _tokenise(batch["text"][chunk])
                counts = downcast_unsigned(
                    np.bincount(indices[indices > 0], minlength=len(hashes))
                )
                yield shuffle.send([hashes[counts > 0], counts[counts > 0]])

    def write_vocabulary_shard(shard: int, records: Records) -> pa.RecordBatch:
        (hashes, counts), _ = shuffle.route(records)
        # Each shard is a random sample of the vocabulary, so ranks within shards approximate the global ranks.
        ranks = np.argsort(np.argsort(~counts, kind="stable")).astype(np.uint64)
        write_shard(
            folder,
            shard,
            hashes,
            [_FIRST_WORD_ID + ranks * shuffle.n_shards + shard, counts],
            np.uint64,
        )
        return pa.record_batch(
            {
                "shard": [shard],
                "n_tokens": [int(counts.sum())],
                "n_distinct": [len(counts)],
            }
        )

    schema = "shard long, n_tokens long, n_distinct long"
    shard_stats = save_step(
        shuffle.receive(
            texts.mapInArrow(emit_word_counts, BLOCKS_SCHEMA),
            write_vocabulary_shard,
            schema,
        )
    )
    n_tokens, n_distinct = shard_stats.agg(
        F.sum("n_tokens"), F.sum("n_distinct")
    ).first()
    return (
        open_table(folder, shuffle.n_shards, shard_stats, 2),
        n_tokens or 0,
        n_distinct or 0,
    )


def _ngram_shuffle(
    length: int, n_tokens: int, sharding: ShardingConfig
) -> PackedShuffle:
    return PackedShuffle(
        lambda records: _sum_by_hash(records, hash_rows(records[:length]), length),
        n_tokens,
        sharding,
    )


def _count_highest_order_ngrams(
    texts: DataFrame, vocabulary: ShardedHashTable, length: int, shuffle: PackedShuffle
) -> DataFrame:
    """Return shuffle blocks of the n-grams ending at each token. Texts are left-padded with the start token."""

    def emit_ngram_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], hashing.WIDE_SLICE_BYTES):
                hashes, indices, _ = _tokenise(batch["text"][chunk])
                words = [_lookup_ids_and_counts(vocabulary, hashes)[0][indices]]
                while len(words) < length:
                    words.insert(
                        0,
                        np.where(words[0] == _START_ID, words[0], np.roll(words[0], 1)),
                    )
                is_target = indices > 0
                yield shuffle.send(
                    [
                        column[is_target]
                        for column in (*words, np.ones(len(indices), np.uint8))
                    ]
                )

    return texts.mapInArrow(emit_ngram_counts, BLOCKS_SCHEMA)


def _to_context_counts(counts: np.ndarray) -> Records:
    """Convert n-gram counts into their contributions to the context counts."""
    once, twice, three_plus = (
        mask.view(np.uint8) for mask in (counts == 1, counts == 2, counts > 2)
    )
    return [np.zeros_like(counts), once, twice, three_plus, counts * three_plus]


def _to_lower_order(
    words: Records, counts: np.ndarray, is_unpadded: np.ndarray
) -> Records:
    """Build the suffix and context records for the next lower order.

    An unpadded n-gram adds one to its suffix's count and contributes to its context. A padded n-gram passes its
    count to its suffix unchanged.
    """
    suffix_counts = np.where(is_unpadded, 1, counts)
    suffixes = [
        *words[1:],
        suffix_counts,
        *[np.zeros_like(suffix_counts)] * (_N_COUNTS - 1),
    ]
    contexts = [
        *[column[is_unpadded] for column in words[:-1]],
        *_to_context_counts(counts[is_unpadded]),
    ]
    return [np.concatenate(pair) for pair in zip(suffixes, contexts, strict=True)]


def _write_ngram_table(
    blocks: DataFrame, length: int, shuffle: PackedShuffle, folder: str
) -> DataFrame:
    """Write one order's table. Return a row per shard with its counts of counts and ``blocks`` for the next order."""
    lower_order_shuffle = _ngram_shuffle(
        length - 1, shuffle.n_records, shuffle.sharding
    )

    def write_ngram_shard(shard: int, records: Records) -> pa.RecordBatch:
        records[:], hashes = shuffle.route(records)
        words, counts = records[:length], records[length:]
        is_unpadded = (
            words[1] != _START_ID if length > 1 else np.ones(len(hashes), dtype=bool)
        )
        ngram_counts = counts[0][is_unpadded].astype(np.int64)
        if len(ngram_counts):
            write_shard(
                folder,
                shard,
                hashes[is_unpadded],
                [column[is_unpadded] for column in counts],
                np.uint32,
            )
        row = {
            "shard": [shard],
            "n_stored": [len(ngram_counts)],
            "total": [ngram_counts.sum()],
        }
        row["with_count"] = [np.bincount(np.minimum(ngram_counts, 5), minlength=6)]
        if length > 1:
            lower_order_blocks = lower_order_shuffle.send(
                _to_lower_order(words, counts[0], is_unpadded)
            )
            row["blocks"] = to_list_array(
                lower_order_blocks.to_struct_array(), [len(lower_order_blocks)]
            )
        return pa.record_batch(row)

    schema = "shard long, n_stored long, total long, with_count array<long>"
    return save_step(
        shuffle.receive(
            blocks,
            write_ngram_shard,
            schema + f", blocks array<struct<{BLOCKS_SCHEMA}>>" * (length > 1),
        )
    )


def estimate_discounts(
    n_1: int, n_2: int, n_3: int, n_4: int
) -> tuple[float, float, float]:
    """Estimate one order's three discounts from the numbers of n-grams with counts 1 to 4."""
    if min(n_1, n_2, n_3, n_4) == 0:
        return FALLBACK_DISCOUNTS
    base_discount = n_1 / (n_1 + 2 * n_2)
    discounts = (
        1 - 2 * base_discount * n_2 / n_1,
        2 - 3 * base_discount * n_3 / n_2,
        3 - 4 * base_discount * n_4 / n_3,
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def train_language_model(
    docs: DataFrame, order: int = ORDER, sharding: ShardingConfig = ShardingConfig()
) -> LanguageModel:
    """Count all n-grams of up to ``order`` words in ``text`` and write the tables to the shared folder.

    Tokens are ASCII-lowercased words, plus one end token per text. Null text is treated as empty, and duplicate rows
    are all counted. A model trained on empty input has only the unknown token and assigns every text probability 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    texts = limit_arrow_batch_size(docs).select(text_or_empty().alias("text"))
    vocabulary, n_tokens, n_distinct = _count_words(texts, sharding)
    blocks = _count_highest_order_ngrams(
        texts, vocabulary, order, _ngram_shuffle(order, n_tokens, sharding)
    )
    ngram_tables = []
    for length in range(order, 0, -1):
        shuffle = _ngram_shuffle(length, n_tokens, sharding)
        folder = new_shared_folder(docs.sparkSession, f"{length}-grams")
        shards = _write_ngram_table(blocks, length, shuffle, folder)
        sums = shards.agg(
            F.sum("total"), *[F.sum(col("with_count")[count]) for count in range(1, 6)]
        ).first()
        total, n_1, n_2, n_3, n_4, n_5_plus = (value or 0 for value in sums)
        table = open_table(
            folder,
            shuffle.n_shards,
            shards.filter("n_stored > 0"),
            1 if length == order else _N_COUNTS,
        )
        ngram_tables.insert(
            0, NgramTable(table, estimate_discounts(n_1, n_2, n_3, n_4))
        )
        if length > 1:
            blocks = shards.select(inline("blocks"))
    root_counts = 0, n_1, n_2, n_3 + n_4 + n_5_plus, total - n_1 - 2 * n_2
    return LanguageModel(
        vocabulary, n_tokens, n_distinct, tuple(ngram_tables), root_counts
    )


def _interpolate(
    probabilities: np.ndarray,
    counts: np.ndarray,
    context_counts: np.ndarray,
    discounts: tuple,
) -> None:
    """Update ``probabilities`` in place to the next order: discounted estimate plus backoff-weighted lower order."""
    coefficients = np.array([[0, 1, 2, 0, 1], [0, *discounts, 0]])
    for start in range(0, len(counts), _TOKENS_IN_CACHE):
        chunk = slice(start, start + _TOKENS_IN_CACHE)
        total, backoff_mass = coefficients @ context_counts[chunk].T
        discounted = counts[chunk] - np.array([0, *discounts]).take(
            np.minimum(counts[chunk], 3).astype(np.uint8)
        )
        np.divide(
            discounted + backoff_mass * probabilities[chunk],
            total,
            out=probabilities[chunk],
            where=total > 0,
        )


def _score_batch(model: LanguageModel, texts: pa.Array) -> pa.StructArray:
    hashes, indices, starts = _tokenise(texts)
    distinct_ids, frequencies = _lookup_ids_and_counts(model.vocabulary, hashes)
    ngrams = hash_rows([distinct_ids])
    probabilities = np.full(len(hashes), 1 / (model.n_distinct + 1))
    counts = model.orders[0].table.lookup(ngrams)
    root_counts = np.broadcast_to(model.root, (len(hashes), _N_COUNTS))
    _interpolate(probabilities, counts[:, 0], root_counts, model.orders[0].discounts)
    per_word_arrays = distinct_ids, ngrams, counts, probabilities
    ids, ngrams, counts, probabilities = (
        values.take(indices, axis=0) for values in per_word_arrays
    )
    for table, discounts in model.orders[1:]:
        ngrams = splitmix64(np.roll(ngrams, 1) + ids)
        context_counts = counts[:-1]
        counts = table.lookup(ngrams)
        _interpolate(probabilities[1:], counts[1:, 0], context_counts, discounts)
    unigram_log10 = np.log10(
        (frequencies + 0.5) / (model.n_tokens + 0.5 * (model.n_distinct + 1))
    )
    # The start token is only context, so exclude it from the scores.
    unigram_log10[0], probabilities[starts] = 0, 1
    sums = {
        "n_tokens": np.diff(starts, append=len(indices)) - 1,
        "n_known": np.add.reduceat(
            (frequencies > 0).take(indices), starts, dtype=np.int64
        ),
        "unigram_log10": np.add.reduceat(unigram_log10.take(indices), starts),
        "log10_probability": np.add.reduceat(np.log10(probabilities), starts),
    }
    return pa.StructArray.from_arrays(list(sums.values()), list(sums))


def score_texts(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``n_tokens``, ``n_known``, ``log10_probability``, ``perplexity`` and the baseline ``unigram_log10``.

    The baseline uses add-0.5 smoothing. All out-of-vocabulary words map to one token. A null or empty text contains
    only the end token, and long texts are not truncated. Duplicate rows are all scored; empty input returns no rows.
    """

    @arrow_udf(_SCORES_SCHEMA)
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _score_batch(model, texts[chunk])
                for chunk in slice_by_bytes(texts, hashing.WIDE_SLICE_BYTES)
            ]
        )

    scored = limit_arrow_batch_size(docs).select(
        pack_row(), score_udf(text_or_empty()).alias("scores")
    )
    score_cols = {
        name: col("scores")[name] for name in scored.schema["scores"].dataType.names
    }
    return unpack_row(
        scored,
        {
            **score_cols,
            "perplexity": F.pow(
                10, -score_cols["log10_probability"] / score_cols["n_tokens"]
            ),
        },
    )


register_pickle_by_value(__name__)
