"""Shuffle many small integer records, such as one per word of a corpus, in compressed blocks.

As Spark rows, these records would be several times the size of the corpus. Instead, each task sorts its records and
packs them into one binary value per shard for Spark to shuffle. With a very large shard count, blocks would be too
small to compress, so the shuffle then runs in multiple hops, each routing to a narrower range of shards (a *lane*).
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from kinseg.llm.hashing import downcast_unsigned, is_run_start, approx_argsort
from kinseg.operators.kernels import register_pickle_by_value

# Equal-length columns of unsigned integers.
Records = list[np.ndarray]

BLOCKS_SCHEMA = "lane long, n_records long, block binary"
RECORDS_PER_SHARD = 600_000
FAN_OUT = 512
# Flushing the Zstandard block after each byte plane gives every plane its own entropy coding.
_ZSTD_FLUSH_BLOCK = zstandard.COMPRESSOBJ_FLUSH_BLOCK


def _pack(records: Records, bounds: np.ndarray) -> Iterator[bytes]:
    """Compress one block per pair of bounds, delta-encoding the first column and storing byte planes separately."""
    deltas = np.diff(records[0].astype(np.uint64, copy=False), prepend=np.uint64(0))
    deltas[bounds[:-1]] = records[0][bounds[:-1]]
    columns = [deltas, *records[1:]]
    widths = bytes(
        (int(column.max(initial=0)).bit_length() + 7) // 8 for column in columns
    )
    planes = [
        (columns[i] >> 8 * byte).astype(np.uint8)
        for i, width in enumerate(widths)
        for byte in range(width)
    ]
    compressor = zstandard.ZstdCompressor(level=1)
    for start, end in pairwise(bounds.tolist()):
        stream = compressor.compressobj((end - start) * len(planes))
        chunks = [
            stream.compress(plane[start:end]) + stream.flush(_ZSTD_FLUSH_BLOCK)
            for plane in planes
        ]
        yield b"".join([bytes([len(widths)]), widths, *chunks, stream.flush()])


def _unpack(blocks: pa.Table | pa.RecordBatch) -> Records:
    bounds = np.append(0, np.cumsum(blocks["n_records"].to_numpy())).tolist()
    payloads = blocks["block"].to_pylist()
    n_columns = payloads[0][0]
    max_widths = [
        8,
        *[max(block[1 + i] for block in payloads) for i in range(1, n_columns)],
    ]
    records = [
        np.zeros(bounds[-1], dtype=np.min_scalar_type(256**width - 1))
        for width in max_widths
    ]
    byte_views = [column.view(np.uint8).reshape(len(column), -1) for column in records]
    decompressor = zstandard.ZstdDecompressor()
    for (start, end), block in zip(pairwise(bounds), payloads, strict=True):
        planes = iter(
            np.frombuffer(
                decompressor.decompress(block[n_columns + 1 :]), np.uint8
            ).reshape(-1, end - start)
        )
        for column, width in zip(byte_views, block[1 : n_columns + 1], strict=True):
            for byte in range(width):
                column[start:end, byte] = next(planes)
        np.cumsum(records[0][start:end], out=records[0][start:end])
    return records


@dataclass(frozen=True)
class ShardingConfig:
    """The number of records a task processes at once, and the maximum number of tasks it sends blocks to."""

    records_per_shard: int = RECORDS_PER_SHARD
    fan_out: int = FAN_OUT


@dataclass(frozen=True)
class PackedShuffle:
    """A block-compressed shuffle of approximately ``n_records`` records.

    ``route`` pre-aggregates a batch of records and returns them with the hashes that determine their shards. It
    runs before every hop, so a hot key arrives at most once per sender.
    """

    route: Callable[[Records], tuple[Records, np.ndarray]]
    n_records: int
    sharding: ShardingConfig

    @property
    def n_shards(self) -> int:
        """The number of shards. A record's shard is its hash modulo this number."""
        return max(1, math.ceil(self.n_records / self.sharding.records_per_shard))

    def send(self, records: Records) -> pa.RecordBatch:
        """Pack ``records`` into rows matching ``BLOCKS_SCHEMA``. Call this inside a task."""
        return self._blocks(records, self._lane_widths()[0])

    def receive(
        self,
        blocks: DataFrame,
        shard_fn: Callable[[int, Records], pa.RecordBatch],
        schema: str,
    ) -> DataFrame:
        """Shuffle the blocks from ``send`` and apply ``shard_fn`` to the ID and records of each non-empty shard."""
        for width, next_width in pairwise(self._lane_widths()):
            blocks = self._hop(blocks, width, next_width)

        def process_shard(table: pa.Table) -> pa.Table:
            return pa.Table.from_batches(
                [shard_fn(table["lane"][0].as_py(), _unpack(table))]
            )

        return blocks.groupBy("lane").applyInArrow(process_shard, schema)

    def _lane_widths(self) -> list[int]:
        """Return the number of shards that share a block at each hop."""
        widths = [1]
        while widths[0] * self.sharding.fan_out < self.n_shards:
            widths.insert(0, widths[0] * self.sharding.fan_out)
        return widths

    def _blocks(self, records: Records, lane_width: int) -> pa.RecordBatch:
        records, hashes = self.route(records)
        lanes = hashes % self.n_shards // lane_width
        keys = records[0].astype(np.uint64, copy=False)
        offsets = lanes - lanes.min(initial=self.n_shards)
        lane_bits, key_bits = (
            int(column.max(initial=1)).bit_length() for column in (offsets, keys)
        )
        order = approx_argsort(
            offsets << 64 - lane_bits | keys << 64 - key_bits >> lane_bits
        )
        lanes = downcast_unsigned(lanes)
        bounds = np.append(np.flatnonzero(is_run_start(lanes[order])), len(order))
        blocks = pa.array(
            _pack([column[order] for column in records], bounds), pa.binary()
        )
        columns = {
            "lane": lanes[order[bounds[:-1]]].astype(np.int64),
            "n_records": np.diff(bounds),
            "block": blocks,
        }
        return pa.record_batch(columns)

    def _hop(self, blocks: DataFrame, width: int, next_width: int) -> DataFrame:
        def repack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                chunk_ids = (
                    np.cumsum(batch["n_records"].to_numpy())
                    // self.sharding.records_per_shard
                )
                for start, end in pairwise(
                    [*np.flatnonzero(is_run_start(chunk_ids)).tolist(), len(batch)]
                ):
                    yield self._blocks(_unpack(batch[start:end]), next_width)

        salted = (
            blocks.withColumn("salt", spark_partition_id() % width)
            .repartition("lane", "salt")
            .drop("salt")
        )
        # Sort so that a retried task produces the same chunks.
        return salted.sortWithinPartitions("lane", "block").mapInArrow(
            repack_blocks, BLOCKS_SCHEMA
        )


register_pickle_by_value(__name__)
