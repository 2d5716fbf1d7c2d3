"""Streaming segment assignment against cluster centres pinned before the stream starts."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kinseg.domain import CHILDREN, DEFAULT_RUN_DATE, PARENTS
from kinseg.features import reading
from kinseg.functions.numeric import all_finite
from kinseg.operators.centres import assign_nearest
from kinseg.segments.scoring import get_pinned_centres
from kinseg.session import resolve_output_folder
from kinseg.sources import Source, Tables
from kinseg.sources.schemas import get_schema_ddl
from kinseg.sources.stored import BatchLog, KeyedTable, partition_by_month
from kinseg.streaming.feed import foreach_batch, run_stream_job
from kinseg.streaming.windows import WindowedTotals

_CHILD_SEGMENTS_SCHEMA = "chldn_cstmr_id string, active_days long, ct_click long, ct_completed long, cluster int, cluster_label int"
_SCORED_ROWS_SCHEMA = "row_id long, prnts_cstmr_id string, cluster int, cluster_label int, distance double"


def stream_child_segments(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Incrementally update child segments for a run date, rescoring each child with new reading activity.

    Daily rates cannot be updated incrementally, so the job stores the underlying counts and sets of days. Each batch
    is also logged per login and day. The log, centres and checkpoint are shared across run dates, so a new date
    starts with the full history.
    """
    tables = Tables(spark, source)
    window = reading.reading_window(run_date)
    catalog, links = tables.require("book_catalog", "reader_links")
    root = resolve_output_folder(spark, output, "live-child-segments")
    centres = get_pinned_centres(tables, CHILDREN, root)
    daily_log = BatchLog(
        spark,
        f"{root}/table",
        reading.DAILY_READING_SCHEMA,
        partition_by_month("action_day"),
        ["action_day"],
    )
    totals = KeyedTable(
        spark,
        f"{root}/totals/{run_date}",
        reading.totals_schema(window),
        ["chldn_cstmr_id"],
    )
    segments = KeyedTable(
        spark, f"{root}/segments/{run_date}", _CHILD_SEGMENTS_SCHEMA, ["chldn_cstmr_id"]
    )
    roll_up_window = partial(reading.roll_up_daily_reading, links=links, period=window)
    windowed_totals = WindowedTotals(
        daily_log, totals, roll_up_window, reading.merge_reading_totals
    )

    def rescore_updated_children() -> None:
        for batch in totals.batches()[len(segments.batches()) :]:
            rates = reading.compute_reading_rates(totals.read_batch(batch))
            segments.upsert(assign_nearest(rates, centres, invalid="skip"), batch)

    def process_batch(actions: DataFrame, batch: str) -> None:
        windowed_totals.add(reading.aggregate_daily_reading(actions, catalog), batch)
        rescore_updated_children()

    run_stream_job(
        tables,
        "child_actions",
        lambda actions: foreach_batch(actions, process_batch),
        root,
        landing,
    )
    windowed_totals.catch_up()
    rescore_updated_children()
    return segments.read()


def stream_profile_scoring(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Append the nearest segment of each incoming parent profile; quarantine rows with null or non-finite features."""
    tables = Tables(spark, source)
    root = resolve_output_folder(spark, output, "profile-scores")
    centres = get_pinned_centres(tables, PARENTS, root)
    score_log = BatchLog(spark, f"{root}/table", _SCORED_ROWS_SCHEMA)
    quarantine = BatchLog(
        spark, f"{root}/quarantine", get_schema_ddl(PARENTS.labelled_table)
    )

    def score_batch(profiles: DataFrame, batch: str) -> None:
        score_log.append(assign_nearest(profiles, centres, invalid="skip"), batch)
        quarantine.append(
            profiles.filter(~all_finite(profiles, centres.features)), batch
        )

    run_stream_job(
        tables,
        PARENTS.labelled_table,
        lambda profiles: foreach_batch(profiles, score_batch),
        root,
        landing,
    )
    return score_log.read()
