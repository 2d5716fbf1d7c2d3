"""Exact item co-occurrence counts (shared owners), without materialising each owner's item pairs.

A self-join on owner produces n * n rows for an owner of n items. The same counts are the Gram matrix of the
owner-by-item matrix, computed here by block multiplication: items are partitioned into tiles and owners into
shards, each task counts one pair of tiles for one shard into a fixed-size matrix, and the per-shard matrices
are summed by tree aggregation. Only counts that meet the threshold are emitted as rows.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    row_number,
    sequence,
    stack,
    xxhash64,
)

from kinseg.operators.kernels import register_pickle_by_value
from kinseg.operators.relational import cogroup_in_arrow, skew_join
from kinseg.session import save_scratch

# Matrices are shuffled and summed in strips of this many rows.
_STRIP_ROWS = 128
_STRIP_KEYS = ("shard", "tile", "other_tile", "strip")
_STRIP_SCHEMA = "shard long, tile long, other_tile long, strip long, counts binary"
_STRIP_ARROW_SCHEMA = pa.schema(
    [*[(name, pa.int64()) for name in _STRIP_KEYS], ("counts", pa.binary())]
)


@dataclass(frozen=True)
class BlockingConfig:
    """Per-task work limits: items per tile, entries per shard and tile, and shards merged at a time."""

    tile_items: int = 1024
    shard_entries: int = 2_000_000
    fan_in: int = 512


def _encode_strip(key: list[int], counts: np.ndarray) -> dict:
    """Encode a strip as a record, packing its counts into the smallest integer type that fits."""
    packed = counts.astype(np.min_scalar_type(counts.max())).tobytes()
    return {**dict(zip(_STRIP_KEYS, key, strict=True)), "counts": packed}


def _sum_strips(batches: Iterator[pa.RecordBatch], width: int) -> np.ndarray:
    total = np.zeros(_STRIP_ROWS * width, dtype=np.uint64)
    for batch in batches:
        for counts in batch["counts"]:
            total += np.frombuffer(
                counts.as_buffer(), dtype=f"u{counts.as_buffer().size // total.size}"
            )
    return total.reshape(_STRIP_ROWS, width).astype(np.int64)


def _count_block(left: pa.Table, right: pa.Table, width: int) -> np.ndarray:
    """Count the shared owners of each ``left`` item (row) and ``right`` item (column), as matrix strips."""
    owners = pa.concat_arrays(
        [table["owner"].combine_chunks() for table in (left, right)]
    ).dictionary_encode()
    left_owners, right_owners = np.split(owners.indices.to_numpy(), [len(left)])
    items_per_owner = np.bincount(right_owners, minlength=len(owners.dictionary))
    owner_offsets = np.cumsum(items_per_owner) - items_per_owner
    right_slots = right["slot"].to_numpy()[np.argsort(right_owners, kind="stable")]

    slot_order = np.argsort(left["slot"].to_numpy(), kind="stable")
    slots, slot_offsets = np.unique(
        left["slot"].to_numpy()[slot_order], return_index=True
    )
    counts = np.zeros(
        (math.ceil(width / _STRIP_ROWS), _STRIP_ROWS, width), dtype=np.int32
    )
    for slot, slot_owners in zip(
        slots, np.split(left_owners[slot_order], slot_offsets)[1:], strict=True
    ):
        sizes = items_per_owner[slot_owners]
        indices = np.arange(sizes.sum()) + np.repeat(
            owner_offsets[slot_owners] - (np.cumsum(sizes) - sizes), sizes
        )
        counts[divmod(slot, _STRIP_ROWS)] = np.bincount(
            right_slots[indices], minlength=width
        )
    return counts


def _compute_shard_strips(entries: DataFrame, n_tiles: int, width: int) -> DataFrame:
    """Compute per-shard counts. The product is symmetric, so only blocks on or above the diagonal are computed."""
    block_keys = _STRIP_KEYS[:-1]

    def compute_block_strips(left: pa.Table, right: pa.Table) -> pa.Table:
        strips = [
            _encode_strip(
                [*[left[name][0].as_py() for name in block_keys], strip_index], strip
            )
            for strip_index, strip in enumerate(_count_block(left, right, width))
            if strip.any()
        ]
        return pa.Table.from_pylist(strips, _STRIP_ARROW_SCHEMA)

    left_df = entries.withColumn(
        "other_tile", explode(sequence("tile", lit(n_tiles - 1)))
    )
    right_df = entries.withColumnRenamed("tile", "other_tile")
    right_df = right_df.withColumn("tile", explode(sequence(lit(0), "other_tile")))
    return cogroup_in_arrow(
        left_df, right_df, block_keys, compute_block_strips, _STRIP_SCHEMA
    )


def _merge_shards(strips: DataFrame, width: int, fan_in: int) -> DataFrame:
    """Merge each group of ``fan_in`` shards into one by summing their counts."""

    def merge_strips(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        merged = _encode_strip(
            [part.as_py() for part in key], _sum_strips(batches, width)
        )
        yield pa.RecordBatch.from_pylist([merged], _STRIP_ARROW_SCHEMA)

    regrouped = strips.withColumn("shard", expr(f"shard div {fan_in}")).groupBy(
        *_STRIP_KEYS
    )
    return regrouped.applyInArrow(merge_strips, _STRIP_SCHEMA)


def _sum_and_filter_counts(strips: DataFrame, width: int, min_shared: int) -> DataFrame:
    """Sum counts across shards and keep the entries above the diagonal that are at least ``min_shared``."""

    def reduce_strips(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        tile, other_tile, strip_index = (part.as_py() for part in key)
        total = _sum_strips(batches, width)
        rows, cols = np.nonzero(total >= min_shared)
        cells = {
            "slot": rows + strip_index * _STRIP_ROWS,
            "other_slot": cols,
            "shared": total[rows, cols],
        }
        yield pa.record_batch(
            {
                "tile": np.full(len(rows), tile),
                "other_tile": np.full(len(rows), other_tile),
                **cells,
            }
        )

    return (
        strips.groupBy(*_STRIP_KEYS[1:])
        .applyInArrow(
            reduce_strips,
            "tile long, other_tile long, slot long, other_slot long, shared long",
        )
        .filter((col("tile") < col("other_tile")) | (col("slot") < col("other_slot")))
    )


def count_shared_owners(
    owner_items: DataFrame, min_shared: int, config: BlockingConfig = BlockingConfig()
) -> DataFrame:
    """Return both orderings of every pair of distinct items that share at least ``max(min_shared, 1)`` owners.

    ``owner_items`` must contain distinct, non-null pairs of ``owner`` and ``item``, and is read three times. The
    result has columns ``item``, ``owners`` (the item's owner count), ``other_item`` and ``shared``.
    """
    owner_counts = owner_items.groupBy("item").agg(count("*").alias("owners"))
    frequent_items = save_scratch(owner_counts.filter(col("owners") >= min_shared))
    n_items, n_entries = frequent_items.agg(count("*"), F.sum("owners")).first()
    n_tiles = max(1, math.ceil(n_items / config.tile_items))
    n_shards = max(1, math.ceil((n_entries or 0) / n_tiles / config.shard_entries))
    slot = (
        row_number().over(Window.partitionBy("tile").orderBy("item")).cast("long") - 1
    )
    items = frequent_items.withColumn(
        "tile", pmod(xxhash64("item"), lit(n_tiles))
    ).withColumn("slot", slot)
    width = items.agg(F.max("slot") + 1).first()[0] or 1

    shard = pmod(xxhash64("owner"), lit(n_shards)).alias("shard")
    strips = _compute_shard_strips(
        skew_join(owner_items, items, ["item"]).select(shard, "owner", "tile", "slot"),
        n_tiles,
        width,
    )
    while n_shards > config.fan_in:
        strips = _merge_shards(strips, width, config.fan_in)
        n_shards = math.ceil(n_shards / config.fan_in)
    pair_counts = _sum_and_filter_counts(strips, width, max(min_shared, 1))

    other_items = items.toDF(*[f"other_{name}" for name in items.columns])
    pairs = pair_counts.join(items, ["tile", "slot"]).join(
        other_items, ["other_tile", "other_slot"]
    )
    symmetric_pairs = stack(
        lit(2), "item", "owners", "other_item", "other_item", "other_owners", "item"
    )
    return pairs.select(symmetric_pairs.alias("item", "owners", "other_item"), "shared")


register_pickle_by_value(__name__)
