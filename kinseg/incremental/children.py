"""Incrementally maintained child tables: current segments and daily reading aggregates."""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count_distinct,
    count_if,
    when,
)

from kinseg.domain import CHILDREN, DEFAULT_RUN_DATE
from kinseg.features.reading import (
    is_click,
    is_completion,
    filter_reading_actions,
    summarise_reading,
)
from kinseg.functions.dates import (
    add_months,
    is_in_dates,
    timestamp_ntz_lit,
    monthly_dates,
)
from kinseg.functions.numeric import apply_sql_template
from kinseg.operators.centres import assign_nearest
from kinseg.operators.relational import null_safe_join_condition
from kinseg.segments.labelled import compute_population_centres
from kinseg.session import resolve_output_folder
from kinseg.sources import Source, Tables, read_table
from kinseg.sources.stored import BatchLog, KeyedTable, partition_by_month


class CurrentChildSegments:
    """A persisted table of each child's latest segment and its change type in the last run."""

    SCHEMA = "chldn_cstmr_id string, previous_cluster int, cluster int, scored_on date, change string"

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(spark, root, self.SCHEMA, ["chldn_cstmr_id"])

    def merge(self, scored_df: DataFrame, run_date: date) -> None:
        """Upsert a run's scored children. Already merged runs are skipped; out-of-order runs are rejected."""
        batch_id = run_date.isoformat()
        merged_batches = self.table.batches()
        if batch_id in merged_batches:
            return
        if merged_batches and batch_id < max(merged_batches):
            raise ValueError(
                f"cannot merge the run of {batch_id} after that of {max(merged_batches)}"
            )
        old_cluster = col("cluster")
        new_cluster = col("new_cluster")
        change_type = (
            when(old_cluster.isNull(), "new")
            .when(new_cluster.isNull(), "lapsed")
            .when(old_cluster != new_cluster, "moved")
        )
        changes_df = (
            self.table.read()
            .join(
                scored_df.select("chldn_cstmr_id", col("cluster").alias("new_cluster")),
                "chldn_cstmr_id",
                "full",
            )
            .filter(new_cluster.isNotNull() | (col("change") != "lapsed"))
            .select(
                "chldn_cstmr_id",
                old_cluster.alias("previous_cluster"),
                coalesce(new_cluster, old_cluster).alias("cluster"),
                when(new_cluster.isNull(), col("scored_on"))
                .otherwise(run_date)
                .alias("scored_on"),
                change_type.otherwise("same").alias("change"),
            )
        )
        self.table.upsert(changes_df, batch_id)


def child_segment_merge(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    months: int = 2,
) -> DataFrame:
    """Merge the latest monthly runs into the child segment table, marking each child new, moved, same or lapsed.

    The last run is merged twice to simulate a retry, which is a no-op.
    """
    tables = Tables(spark, source)
    centres = compute_population_centres(tables, CHILDREN)
    scored_by_date = {
        day: assign_nearest(
            summarise_reading(tables, day, drop_unknown=True), centres, invalid="skip"
        )
        for day in monthly_dates(run_date, months)
    }
    segments = CurrentChildSegments(
        spark, resolve_output_folder(spark, output, "current-child-segments")
    )
    for day in (*scored_by_date, run_date):
        segments.merge(scored_by_date[day], day)
    return segments.table.read()


class DailyReading:
    """A persisted table of clicks, completions and distinct books per login and day.

    Distinct counts are not additive across batches, so each batch is first logged per login, day and book, and the
    affected days are then re-aggregated from that log. A batch's id is its load-time high watermark.
    """

    KEYS = ("member_code", "action_day")
    _COUNTS = "member_code string, action_day date, clicks long, completions long"
    _BATCH_NAME = "%Y%m%dT%H%M%S.%f"

    def __init__(self, spark: SparkSession, root: str):
        partitioning = partition_by_month("action_day")
        per_book_schema = f"{self._COUNTS}, book_code string"
        self.per_book = BatchLog(
            spark, f"{root}/per_book", per_book_schema, partitioning, ["action_day"]
        )
        self.table = KeyedTable(
            spark,
            f"{root}/per_day",
            f"{self._COUNTS}, books long",
            self.KEYS,
            partitioning,
        )

    def take_in(self, actions_df: DataFrame, loaded_before: datetime) -> None:
        """Ingest the reader log rows loaded at or after the last watermark and before ``loaded_before``."""
        watermarks = [
            datetime.strptime(batch_id, self._BATCH_NAME)
            for batch_id in self.per_book.batches()
        ]
        if not watermarks or loaded_before > watermarks[-1]:
            new_actions_df = actions_df.filter(
                col("load_dt") < timestamp_ntz_lit(loaded_before)
            )
            if watermarks:
                new_actions_df = new_actions_df.filter(
                    col("load_dt") >= timestamp_ntz_lit(watermarks[-1])
                )
            count_exprs = count_if(is_click()).alias("clicks"), count_if(
                is_completion()
            ).alias("completions")
            per_book_df = (
                filter_reading_actions(new_actions_df)
                .groupBy(*self.KEYS, "book_code")
                .agg(*count_exprs)
            )
            self.per_book.append(per_book_df, loaded_before.strftime(self._BATCH_NAME))
        # This also recovers a batch that an interrupted run logged but did not upsert.
        for batch_id in self.per_book.batches()[len(self.table.batches()) :]:
            self.table.upsert(self._recount(batch_id), batch_id)

    def _recount(self, batch_id: str) -> DataFrame:
        batch_df = self.per_book.read_batch(batch_id)
        affected_keys_df = batch_df.select(*self.KEYS).distinct()
        # Only the affected month partitions are read, and their files are sorted by day, so the scan skips other days.
        affected_days = batch_df.agg(collect_set("action_day")).first()[0]
        return (
            self.per_book.read(self.per_book.parts(batch_df))
            .filter(is_in_dates("action_day", affected_days))
            .alias("log")
            .join(
                affected_keys_df.alias("touched"),
                null_safe_join_condition("log", "touched", self.KEYS),
                "left_semi",
            )
            .groupBy(*self.KEYS)
            .agg(
                *apply_sql_template(("clicks", "completions"), "sum({})"),
                count_distinct("book_code").alias("books"),
            )
        )


def child_daily_rollup_merge(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Update the table of reading counts per login and day from the reader log, and return it.

    The initial run ingests the log in three batches by load time: older history, the two months before the run
    date's month, and the rest. The middle batch is then replayed, which is a no-op. Later runs ingest only new rows.
    """
    actions_df = read_table(spark, source, "child_actions")
    month_start = run_date.replace(day=1)
    history_cutoff, recent_cutoff = (
        datetime.combine(day, time())
        for day in (add_months(month_start, -2), month_start)
    )
    final_cutoff = (
        actions_df.agg(F.max("load_dt")).first()[0] or recent_cutoff
    ) + timedelta.resolution
    daily_reading = DailyReading(
        spark, resolve_output_folder(spark, output, "daily-reading")
    )
    for loaded_before in (history_cutoff, recent_cutoff, final_cutoff, recent_cutoff):
        daily_reading.take_in(actions_df, min(loaded_before, final_cutoff))
    return daily_reading.table.read()
