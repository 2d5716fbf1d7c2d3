"""Streaming deduplication, traffic aggregation and sessionisation of app visits.

Visits can arrive months late and must still be counted, which rules out watermarks. State that would
grow with visit volume is therefore kept out of Spark's state store: the job queries the target table instead,
and only for the days or logins present in the batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count_if, expr, lit

from kinseg.domain import SESSION_GAP_SECONDS
from kinseg.features.app_activity import (
    filter_named_menus,
    extract_product_code,
    filter_visits_by_period,
)
from kinseg.functions.dates import ISO_TIME, is_in_dates, timestamp_ntz_lit
from kinseg.operators.relational import null_safe_join_condition
from kinseg.operators.timelines import merge_spans
from kinseg.session import cached, resolve_output_folder, run_in_parallel
from kinseg.sources import Source, Tables
from kinseg.sources.schemas import get_schema_ddl
from kinseg.sources.stored import (
    FOLDERS_PER_PART,
    BatchLog,
    KeyedTable,
    partition_by_month,
)
from kinseg.streaming.feed import foreach_batch, run_stream_job, upsert_stream

LATE_AFTER_HOURS = 24

_VISIT_KEYS = ("user_seq", "menu_code", "menu_params", "visit_ts")
_VISITS_SCHEMA = "user_seq string, menu_code string, menu_params string, visit_ts timestamp_ntz, visit_day date"
_TRAFFIC_SCHEMA = "visit_day date, menu_name string, visits long, late_visits long"
_SESSIONS_SCHEMA = "user_seq string, session_start timestamp_ntz, session_end timestamp_ntz, visits long, product_visits long"


def append_new_visits(visit_log: BatchLog, batch_df: DataFrame, batch: str) -> None:
    """Append the distinct visits in ``batch_df`` that have a valid timestamp and are not already in the log."""
    visit_day = col("visit_ts").cast("date").alias("visit_day")
    join_condition = null_safe_join_condition("new", "seen", _VISIT_KEYS)
    with cached(
        filter_visits_by_period(batch_df).select(*_VISIT_KEYS, visit_day).distinct()
    ) as visits:
        batch_days = visits.agg(collect_set("visit_day")).first()[0]
        new_df = visits.alias("new")
        existing_df = (
            visit_log.read(visit_log.parts(visits))
            .filter(is_in_dates("visit_day", batch_days))
            .alias("seen")
        )
        # An anti join cannot broadcast its left side. Finding the duplicates with a semi join first avoids shuffling
        # whole days of stored visits for a small batch.
        visit_log.append(
            new_df.join(
                existing_df.join(new_df, join_condition, "left_semi"),
                join_condition,
                "left_anti",
            ),
            batch,
        )


def stream_visit_dedup(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Deduplicate visits, however late a duplicate arrives; quarantine rows without a valid timestamp."""
    root = resolve_output_folder(spark, output, "unique-visits")
    visit_log = BatchLog(
        spark,
        f"{root}/table",
        _VISITS_SCHEMA,
        partition_by_month("visit_day"),
        ["visit_day"],
    )
    quarantine = BatchLog(spark, f"{root}/quarantine", get_schema_ddl("menu_visits"))

    def process_batch(batch_df: DataFrame, batch: str) -> None:
        run_in_parallel(
            spark,
            lambda: append_new_visits(visit_log, batch_df, batch),
            lambda: quarantine.append(
                batch_df.filter(ISO_TIME.parse("reg_date").isNull()), batch
            ),
        )

    run_stream_job(
        Tables(spark, source),
        "menu_visits",
        lambda visits: foreach_batch(visits, process_batch),
        root,
        landing,
    )
    return visit_log.read().select(*_VISIT_KEYS)


def aggregate_menu_traffic(visits: DataFrame, menus: DataFrame) -> DataFrame:
    """Count on-time and late visits per day and named menu. Accepts a batch or streaming DataFrame."""
    is_late = col("load_dt") > col("visit_ts") + expr(
        f"INTERVAL {LATE_AFTER_HOURS} HOURS"
    )
    return (
        filter_visits_by_period(visits)
        .join(filter_named_menus(menus), "menu_code")
        .groupBy(col("visit_ts").cast("date").alias("visit_day"), "menu_name")
        .agg(count_if(~is_late).alias("visits"), count_if(is_late).alias("late_visits"))
    )


def stream_menu_traffic(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Maintain daily visit counts per menu, with a separate count for rows loaded over a day late.

    The state is one row per day and menu regardless of traffic volume, so it is kept in Spark's state store.
    """
    tables = Tables(spark, source)
    root = resolve_output_folder(spark, output, "menu-traffic")
    menus = tables["menus"]
    target = KeyedTable(
        spark,
        f"{root}/table",
        _TRAFFIC_SCHEMA,
        ["visit_day", "menu_name"],
        "year(visit_day)",
    )
    run_stream_job(
        tables,
        "menu_visits",
        lambda visits: upsert_stream(aggregate_menu_traffic(visits, menus), target),
        root,
        landing,
    )
    return target.read()


def _merge_sessions(spans: DataFrame) -> DataFrame:
    count_columns = ["visits", "product_visits"]
    return merge_spans(
        spans,
        "user_seq",
        "session_start",
        "session_end",
        SESSION_GAP_SECONDS,
        count_columns,
    )


def sessionise_visits(visits: DataFrame) -> DataFrame:
    """Group each login's visits into sessions, splitting on gaps longer than the inactivity timeout."""
    spans = filter_visits_by_period(visits.filter(col("user_seq").isNotNull())).select(
        "user_seq",
        col("visit_ts").alias("session_start"),
        col("visit_ts").alias("session_end"),
        lit(1).alias("visits"),
        extract_product_code().isNotNull().cast("int").alias("product_visits"),
    )
    return _merge_sessions(spans)


def open_session_table(
    spark: SparkSession, root: str, folders_per_part: int = FOLDERS_PER_PART
) -> KeyedTable:
    """Open the session table, partitioned by the month of ``session_end``. Extending a session changes its key."""
    return KeyedTable(
        spark,
        root,
        _SESSIONS_SCHEMA,
        ["session_end", "user_seq"],
        partition_by_month("session_end"),
        folders_per_part,
    )


def upsert_sessions(stored: KeyedTable, visits: DataFrame, batch: str) -> None:
    """Merge a batch of visits into the stored sessions. Sessions that ended too early to be extended are not read."""
    earliest_end = F.min("session_start") - expr(
        f"INTERVAL {SESSION_GAP_SECONDS} SECONDS"
    )
    with cached(sessionise_visits(visits)) as new_sessions:
        cutoff_ts, cutoff_month = (
            new_sessions.agg(earliest_end.alias("since"))
            .selectExpr("string(since)", partition_by_month("since"))
            .first()
        )
        if cutoff_ts:
            partitions = [
                partition for partition in stored.parts() if partition >= cutoff_month
            ]
            existing_sessions = stored.lookup(
                new_sessions.select("user_seq").distinct(), partitions
            )
            merge_candidates = existing_sessions.filter(
                col("session_end") >= timestamp_ntz_lit(cutoff_ts)
            )
            stored.replace(
                merge_candidates,
                _merge_sessions(merge_candidates.unionByName(new_sessions)),
                batch,
            )


def stream_visit_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    landing: str | None = None,
) -> DataFrame:
    """Maintain app sessions with a 30-minute inactivity timeout. A late visit may extend a session or merge two."""
    tables = Tables(spark, source)
    root = resolve_output_folder(spark, output, "sessions")
    target = open_session_table(spark, f"{root}/table")
    run_stream_job(
        tables,
        "menu_visits",
        lambda visits: foreach_batch(visits, partial(upsert_sessions, target)),
        root,
        landing,
    )
    return target.read()
