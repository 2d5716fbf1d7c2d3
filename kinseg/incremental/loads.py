"""Select the log rows that an incremental run must ingest, using a load-date high watermark."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from kinseg.functions.dates import timestamp_ntz_lit
from kinseg.sources.stored import BatchLog


def _end_of_day(day: date) -> Column:
    return timestamp_ntz_lit(day + timedelta(days=1))


def _get_high_watermark(batch_log: BatchLog, run_date: date) -> date | None:
    watermark = max(map(date.fromisoformat, batch_log.batches()), default=None)
    if watermark and run_date < watermark:
        raise ValueError(
            f"cannot run for {run_date}: rows were already taken in through {watermark}"
        )
    return watermark


def filter_new_rows(df: DataFrame, batch_log: BatchLog, run_date: date) -> DataFrame:
    """Return the rows loaded through ``run_date`` that have not yet been ingested into ``batch_log``.

    Batch ids are run dates, so a single commit stores both a run's rows and its high watermark.
    """
    watermark = _get_high_watermark(batch_log, run_date)
    loaded_df = df.filter(col("load_dt") < _end_of_day(run_date))
    return (
        loaded_df.filter(col("load_dt") >= _end_of_day(watermark))
        if watermark
        else loaded_df
    )


def assign_new_rows_to_runs(
    df: DataFrame, batch_log: BatchLog, run_dates: Sequence[date]
) -> DataFrame:
    """Apply ``filter_new_rows`` for ascending run dates, tagging each row with the ``run_date`` that must ingest it."""
    if _get_high_watermark(batch_log, run_dates[0]) == run_dates[-1]:
        # The run was interrupted after ingesting its rows, so skip the scan.
        df = df.limit(0)
    first_eligible_run = coalesce(
        *[when(col("load_dt") < _end_of_day(day), lit(day)) for day in run_dates]
    )
    return filter_new_rows(df, batch_log, run_dates[-1]).withColumn(
        "run_date", first_eligible_run
    )
