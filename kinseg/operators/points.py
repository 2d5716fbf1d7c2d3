"""Cached, weighted feature rows for iterative algorithms.

Rows are deduplicated into weighted points, which are cached. Each pass sums a small array over all Arrow
batches. The query plan is the same for every pass, whereas inlining new centres in SQL expressions would make
Spark generate and compile new code each time.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, log, pmod, xxhash64

from kinseg.operators.local import build_double_schema
from kinseg.operators.scaling import Scaler
from kinseg.session import cached

# Maps a batch of points and their weights to a fixed-shape array.
SummaryFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class WeightedPoints:
    """The distinct feature rows of a table, weighted by frequency."""

    def __init__(self, weighted_df: DataFrame, features: Sequence[str]):
        self._weighted = weighted_df
        self.features = tuple(features)
        self.n_distinct = weighted_df.count()

    def total(self, summary_fn: SummaryFn, shape: tuple[int, ...]) -> np.ndarray:
        """Sum ``summary_fn`` over all points. Per-partition sums are aggregated on the executors."""
        size = math.prod(shape)

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(size)
            for batch in batches:
                columns = np.array([column.to_numpy() for column in batch.columns])
                sums += summary_fn(columns[:-1].T, columns[-1]).ravel()
            yield pa.record_batch({"cell": np.arange(size), "value": sums})

        partials = self._weighted.select(*self.features, "_weight").mapInArrow(
            sum_partition, "cell long, value double"
        )
        result = np.zeros(size)
        for index, value in partials.groupBy("cell").sum("value").collect():
            result[index] = value
        return result.reshape(shape)

    def draw(
        self, n_samples: int, score_fn: Callable[[np.ndarray], np.ndarray], seed: int
    ) -> np.ndarray:
        """Sample up to ``n_samples`` points without replacement, in proportion to weight times ``score_fn``.

        Each point gets an exponentially distributed sort key, and the smallest keys are selected. The random numbers
        are derived from hashes, so the sample does not depend on row order or partitioning.
        """
        names = [*self.features, "_wait"]

        def sample_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                columns = np.array([column.to_numpy() for column in batch.columns])
                scores = score_fn(columns[:-1].T)
                columns = columns[:, scores > 0]
                columns[-1] /= scores[scores > 0]
                yield pa.record_batch(
                    list(columns[:, np.argsort(columns[-1])[:n_samples]]), names
                )

        uniform = (pmod(xxhash64("_hash", lit(seed)), lit(1 << 52)) + 1) / float(
            1 << 52
        )
        keyed_df = self._weighted.select(
            *self.features, (-log(uniform) / col("_weight")).alias("_wait")
        )
        sampled_df = (
            keyed_df.mapInArrow(sample_batches, build_double_schema(names))
            .orderBy("_wait")
            .limit(n_samples)
        )
        return np.array(sampled_df.collect()).reshape(-1, len(names))[:, :-1]


@contextmanager
def cached_points(
    df: DataFrame, features: Sequence[str], scaler: Scaler | None = None
) -> Iterator[WeightedPoints]:
    """Yield points cached for the context, centred by ``scaler`` if given. Without one, no feature may be missing."""
    columns = [col(name).cast("double").alias(name) for name in features]
    # Hash the raw values: the scaler's rounding errors vary between runs and would make the hash non-deterministic.
    weighted_df = df.groupBy(*columns).agg(count("*").cast("double").alias("_weight"))
    weighted_df = weighted_df.withColumn("_hash", xxhash64(*features))
    with cached(scaler.centre(weighted_df) if scaler else weighted_df) as points:
        yield WeightedPoints(points, features)
