"""Lookup tables from 64-bit hashes to a few counts, stored as sorted arrays in files that workers memory-map.

The hash modulo the shard count selects a file, its leading bits select a small bucket of the sorted array, and a
binary search finds the key in that bucket. As these bits are implied by position, a table may store only the low
32 bits of each hash. Lookups then have a false positive rate of about one in a billion, regardless of table size.
Rows of counts are dictionary-encoded within each file.
"""

import uuid
from dataclasses import dataclass, field
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from kinseg.llm.hashing import (
    to_list_array,
    hash_rows,
    downcast_unsigned,
    is_run_start,
    sort_hashes,
)
from kinseg.operators.kernels import register_pickle_by_value
from kinseg.session import resolve_output_folder

_KEYS_PER_BUCKET = 4
_MOUNTED_SCHEMES = ("file:",)
# Operating systems limit the number of memory mappings per process.
_MAX_MAPPED_FILES = 4096


def _bucket_indices(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)


def _bucket_sort_keys(
    buckets: np.ndarray, keys: np.ndarray, n_buckets: int
) -> np.ndarray:
    """Build sort keys with the bucket index in the leading bits, followed by the 32-bit key."""
    return (buckets << 32 | keys).view(np.uint64) << 32 - n_buckets.bit_length()


def new_shared_folder(spark: SparkSession, purpose: str) -> str:
    """Return the fully qualified URI of a new shared subfolder, which Python workers can resolve on their own."""
    path = spark._jvm.org.apache.hadoop.fs.Path(
        resolve_output_folder(spark, None, purpose)
    )
    return (
        path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(path)
        .toUri()
        .toString()
    )


def write_shard(
    folder: str,
    shard: int,
    hashes: np.ndarray,
    counts: list[np.ndarray],
    key_type: type,
) -> None:
    """Write distinct hashes and their counts from within a task. The write is atomic, and a retry overwrites it."""
    n_buckets = len(hashes) // _KEYS_PER_BUCKET + 1
    buckets = _bucket_indices(hashes, n_buckets)
    keys = hashes.astype(key_type)
    _, order = sort_hashes(
        hashes if key_type == np.uint64 else _bucket_sort_keys(buckets, keys, n_buckets)
    )
    encoded = pa.array(hash_rows(counts)).dictionary_encode()
    codes = encoded.indices.to_numpy()
    row_by_code = np.empty(len(encoded.dictionary), dtype=np.int64)
    row_by_code[codes] = np.arange(len(codes))
    arrays = {
        "starts": downcast_unsigned(
            np.append(0, np.cumsum(np.bincount(buckets, minlength=n_buckets)))
        ),
        "keys": keys[order],
        "codes": downcast_unsigned(codes)[order],
        "rows": downcast_unsigned(
            np.column_stack([column[row_by_code] for column in counts]).ravel()
        ),
    }
    batch = pa.record_batch(
        {name: to_list_array(array, [len(array)]) for name, array in arrays.items()}
    )
    fs, path = FileSystem.from_uri(folder)
    fs.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    fs.move(temp_path, f"{path}/{shard}.arrow")


def _search_shard(
    starts: np.ndarray, keys: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return whether each hash is in the shard, and its position if found."""
    buckets = _bucket_indices(hashes, len(starts) - 1)
    query_keys = hashes.astype(keys.dtype)
    first = starts.take(buckets).astype(np.int64)
    last = starts[1:].take(buckets).astype(np.int64) - 1
    pos = first
    for bit in reversed(range(int((last - first).max()).bit_length())):
        pos = pos + (keys.take(np.minimum(pos + (1 << bit), last)) <= query_keys) * (
            1 << bit
        )
    pos = np.minimum(pos, last)
    return (pos >= first) & (keys.take(pos) == query_keys), pos


@dataclass(frozen=True)
class ShardedHashTable:
    """A handle to a stored table. It stays small regardless of table size and is serialised with each task."""

    folder: str
    n_shards: int
    empty_shards: frozenset[int]
    n_counts: int
    _mapped: dict = field(default_factory=dict, repr=False, compare=False)

    def lookup(self, hashes: np.ndarray) -> np.ndarray:
        """Return a row of unsigned counts for each hash, or zeros if it is missing. Runs within a task."""
        shards = downcast_unsigned(hashes % self.n_shards)
        order = np.argsort(shards, kind="stable")
        found_rows = [np.zeros((1, self.n_counts), np.uint8)]
        n_found = 1
        row_indices = np.zeros(len(hashes), dtype=np.int32)
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(shards[order])).tolist(), len(order)]
        ):
            query_indices = order[start:end]
            if (shard := int(shards[query_indices[0]])) not in self.empty_shards:
                starts, keys, codes, rows = self._arrays(shard)
                found, positions = _search_shard(
                    starts, keys, hashes.take(query_indices)
                )
                found_rows.append(
                    rows.reshape(-1, self.n_counts).take(
                        codes.take(positions[found]), axis=0
                    )
                )
                row_indices[query_indices[found]] = n_found + np.arange(
                    len(found_rows[-1])
                )
                n_found += len(found_rows[-1])
        return np.concatenate(found_rows).take(row_indices, axis=0)

    def _arrays(self, shard: int) -> list[np.ndarray]:
        if shard not in self._mapped:
            if len(self._mapped) >= _MAX_MAPPED_FILES:
                self._mapped.popitem()
            mounted = self.folder.startswith(_MOUNTED_SCHEMES)
            path = (
                FileSystem.from_uri(self.folder)[1]
                if mounted
                else SparkFiles.get(self.folder.rpartition("/")[2])
            )
            with pa.memory_map(f"{path}/{shard}.arrow") as file:
                batch = pa.ipc.open_file(file).get_batch(0)
            self._mapped[shard] = [column.values.to_numpy() for column in batch.columns]
        return self._mapped[shard]


def open_table(
    folder: str, n_shards: int, written_shards: DataFrame, n_counts: int
) -> ShardedHashTable:
    """Open the table whose files are listed in the ``shard`` column of ``written_shards``.

    On a mounted file system, workers load only the pages they access. For any other storage, Spark first copies
    the files to each executor's local disk.
    """
    spark = written_shards.sparkSession
    empty_shards = frozenset(
        row.id
        for row in spark.range(n_shards)
        .subtract(written_shards.select("shard"))
        .collect()
    )
    if not folder.startswith(_MOUNTED_SCHEMES) and len(empty_shards) < n_shards:
        spark.sparkContext.addFile(folder, recursive=True)
    return ShardedHashTable(folder, n_shards, empty_shards, n_counts)


register_pickle_by_value(__name__)
