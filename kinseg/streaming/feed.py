"""Helpers for running streaming jobs from a landing folder or by replaying a stored table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    lit,
    lpad,
    percentile_approx,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.streaming import DataStreamWriter

from kinseg.functions.dates import timestamp_ntz_lit
from kinseg.sources import Tables
from kinseg.sources.files import Folder
from kinseg.sources.schemas import SCHEMAS
from kinseg.sources.stored import KeyedTable

REPLAY_DELIVERIES = 3
# A backlog is processed in micro-batches of at most this size.
MAX_BYTES_PER_BATCH = 256 << 30

# Builds the writer for an input stream. The caller sets the trigger and the checkpoint.
StreamJob = Callable[[DataFrame], DataStreamWriter]


def foreach_batch(
    stream_df: DataFrame, process_batch: Callable[[DataFrame, str], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` with each micro-batch and its name.

    After a failure Spark retries a batch under the same name, so a stored table commits it exactly once.
    """
    return stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch-{batch_id}")
    )


def upsert_stream(aggregated_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts the updated rows of a streaming aggregation into a stored table."""

    def upsert_batch(updates_df: DataFrame, batch: str) -> None:
        if batch in table.batches():
            # This batch is already committed, but Spark's state store advances only if the rows are computed.
            updates_df.write.format("noop").mode("append").save()
        else:
            table.upsert(updates_df, batch)

    return foreach_batch(aggregated_df, upsert_batch).outputMode("update")


def read_landing_stream(spark: SparkSession, table: str, landing: str) -> DataFrame:
    """Read a source table as a stream of Parquet files, searching the landing folder recursively."""
    # By default Spark ignores files over a week older than the newest, which could skip files moved into the folder.
    options = {
        "recursiveFileLookup": True,
        "maxBytesPerTrigger": MAX_BYTES_PER_BATCH,
        "maxFileAge": "36500d",
    }
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(landing)


def catch_up(writer: DataStreamWriter, checkpoint: str) -> None:
    """Resume a stream from its checkpoint, process all available data, and stop."""
    query = (
        writer.option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _assign_delivery_number(history: DataFrame, num_deliveries: int) -> Column:
    """Bucket rows into roughly equal deliveries by ``load_dt`` quantile, or by row hash if that column is absent."""
    if "load_dt" not in history.columns:
        return pmod(xxhash64(*history.columns), lit(num_deliveries))
    load_ts = col("load_dt")
    quantiles = [i / num_deliveries for i in range(num_deliveries)]
    start_dates = (
        history.agg(percentile_approx(load_ts.cast("date"), quantiles, 100)).first()[0]
        or []
    )
    return sum(
        (
            when(load_ts < timestamp_ntz_lit(day), 0).otherwise(1)
            for day in set(start_dates[1:])
        ),
        lit(0),
    )


def _stage_history(history: DataFrame, folder: Folder, num_deliveries: int) -> None:
    deliveries_df = history.withColumn(
        "delivery",
        lpad(_assign_delivery_number(history, num_deliveries).cast("string"), 4, "0"),
    )
    with folder.staged("replay") as path:
        deliveries_df.write.partitionBy("delivery").parquet(path)


def run_stream_job(
    tables: Tables,
    table: str,
    job: StreamJob,
    root: str,
    landing: str | None,
    deliveries: int = REPLAY_DELIVERIES,
) -> None:
    """Run ``job``, which writes its result to ``root/table``, over the new files in ``landing``.

    Without ``landing``, the stored source table is replayed once into ``root/landing``. It is split into several
    deliveries, and the job is stopped and resumed between them. The replay is idempotent: no row is delivered
    twice, even if it is interrupted or rerun.
    """
    folder = Folder(tables.spark, root)
    if folder.exists("table") and not folder.exists("checkpoint"):
        # Batch IDs would restart at 0, and the table would skip those batches as already committed.
        raise FileNotFoundError(
            f"the checkpoint of {folder.path('table')} is gone; start over in a new output folder"
        )

    def run_query() -> None:
        stream_df = read_landing_stream(
            tables.spark, table, landing or folder.path("landing")
        )
        catch_up(job(stream_df), folder.path("checkpoint"))

    if landing is None and not folder.exists("replay"):
        _stage_history(tables[table], folder, deliveries)
    pending_deliveries = (
        []
        if landing
        else [name for name in folder.names("replay") if name.startswith("delivery=")]
    )
    for name in pending_deliveries:
        folder.move(f"replay/{name}", f"landing/{name.replace('=', '-')}")
        run_query()
    if not pending_deliveries and (landing or folder.exists("landing")):
        run_query()
