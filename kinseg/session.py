"""Spark session setup for the CLI, and helpers for shared storage, caching and concurrent jobs."""

import os
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_PARALLEL_JOBS = 8
MIN_ROWS_PER_TASK = 10_000

# Performance tuning only: these settings do not affect job results.
STARTUP_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
}
SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Streaming state grows with the number of customers, so keep it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    app_name: str = "kinseg", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The Spark config supplies the master and credentials, and overrides the SQL defaults."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    spark_conf = spark.sparkContext.getConf()
    for key, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(key) and key not in (settings or {}):
            spark.conf.set(key, value)
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, if the environment variable ``KINSEG_LOCAL_FOLDER`` names a folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder and sc.master.startswith("local"):
        folder = os.environ.get("KINSEG_LOCAL_FOLDER")
    if not folder:
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, output: str | None, prefix: str) -> str:
    """Return ``output`` if given, otherwise a unique path under the shared folder."""
    if output:
        return str(output).rstrip("/")
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialise(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared folder, truncating its lineage. The checkpoint survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def save_scratch(df: DataFrame) -> DataFrame:
    """Write ``df`` to a Parquet table in the shared folder and read it back.

    Prefer this to ``materialise`` for join inputs, especially in loops: a checkpoint retains the planner's size
    estimate, which multiplies with every join, whereas a written table has accurate size statistics.
    """
    path = resolve_output_folder(df.sparkSession, None, "scratch")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for the duration of a ``with`` block. Lost partitions are recomputed.

    The cache is populated eagerly so that Spark plans joins using the actual size of ``df``. Adaptive query
    execution does not coalesce small cached partitions, so they are coalesced here.
    """
    df.persist()
    try:
        yield df.coalesce(df.count() // MIN_ROWS_PER_TASK + 1)
    finally:
        df.unpersist()


def map_in_parallel(
    spark: SparkSession, func: Callable[[Item], Result], items: Sequence[Item]
) -> list[Result]:
    """Apply ``func`` to a few independent items concurrently, so that their Spark jobs share the cluster.

    The jobs inherit the caller's job group and scheduler pool. Errors propagate only after all items have finished.
    """
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
    return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run zero-argument callables concurrently using ``map_in_parallel``."""
    return map_in_parallel(spark, lambda step: step(), steps)
