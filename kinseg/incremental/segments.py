"""Customer segments, updated incrementally from daily loads, with a change log."""

from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinseg.domain import CHILDREN, DEFAULT_RUN_DATE, PARENTS, Population
from kinseg.features import app_activity, reading
from kinseg.features.age import compute_parent_ages
from kinseg.features.points import get_remaining_points
from kinseg.features.profile import PROFILE_SOURCES
from kinseg.features.purchases import order_window
from kinseg.functions.dates import Period
from kinseg.functions.day_sets import months_in_period
from kinseg.incremental.loads import assign_new_rows_to_runs
from kinseg.incremental.purchases import PurchaseFeatureStore, aggregate_daily_orders
from kinseg.operators.centres import Centres, assign_nearest
from kinseg.operators.relational import drop_incomplete, join_profiles, union_all
from kinseg.segments.scoring import get_pinned_centres
from kinseg.session import (
    map_in_parallel,
    resolve_output_folder,
    save_scratch,
    run_in_parallel,
)
from kinseg.sources import Source, Tables
from kinseg.sources.sinks import DatedOutput, Publisher
from kinseg.sources.stored import BatchLog, KeyedTable, partition_by_month

_KEY_COLUMNS = ["population", "customer_id"]
_SEGMENTS_SCHEMA = "population string, customer_id string, cluster int"
SEGMENT_CHANGES = DatedOutput(
    "changes",
    "changes/stnd_ymd={day}",
    "population string, customer_id string, from_cluster int, to_cluster int",
)


def _read_months(batch_log: BatchLog, window: Period) -> DataFrame:
    return batch_log.read(
        month.year * 100 + month.month for month in months_in_period(window)
    )


def _assign_segments(
    population: Population, features_df: DataFrame, centres: Centres
) -> DataFrame:
    customer_id = col(population.id_column)
    return assign_nearest(
        features_df.filter(customer_id.isNotNull()), centres, invalid="skip"
    ).select(
        lit(population.name).alias("population"),
        customer_id.alias("customer_id"),
        col("cluster").alias("to_cluster"),
    )


class CurrentSegments:
    """The persisted segments of all parents and children, updated one run date at a time.

    Each log row is read only once: a run adds new rows to daily totals per login or buyer, and scores all customers
    from the month partitions that overlap its windows. It then publishes the changes, and only afterwards applies
    them to ``table`` in a single commit. Replaying the change log therefore always reproduces the table, and an
    interrupted run leaves the table in the previous run's state. Cluster centres are pinned on the first run.
    """

    def __init__(self, tables: Tables, root: str):
        spark = tables.spark
        self._tables, self._root = tables, root
        self._purchases = PurchaseFeatureStore(spark, f"{root}/purchases")
        self._visits = BatchLog(
            spark,
            f"{root}/visits",
            app_activity.DAILY_VISITS_SCHEMA,
            partition_by_month("last_visit"),
            ["last_visit"],
        )
        self._reading = BatchLog(
            spark,
            f"{root}/reading",
            reading.DAILY_READING_SCHEMA,
            partition_by_month("action_day"),
            ["action_day"],
        )
        self.publisher = Publisher(spark, root)
        self.table = KeyedTable(
            spark, f"{root}/segments", _SEGMENTS_SCHEMA, _KEY_COLUMNS
        )

    def run(self, *run_dates: date) -> None:
        """Update the segments for each run date in order. Dates may be skipped; repeating a completed run is a no-op.

        Runs requested together share one scan of each log and of the point balances. Each still ingests
        only its own rows, and completes before the next one starts ingesting.
        """
        self._apply_published()
        pending_dates = sorted(
            {day for day in run_dates if day.isoformat() not in self.table.batches()}
        )
        if not pending_dates:
            return
        self._tables.require(*PROFILE_SOURCES, *reading.READING_SOURCES)
        remaining_points_df = get_remaining_points(self._tables["point_balances"])
        batch_loaders, points_df, parent_centres, child_centres = run_in_parallel(
            self._tables.spark,
            lambda: self._prepare_loads(pending_dates),
            lambda: (
                save_scratch(remaining_points_df)
                if len(pending_dates) > 1
                else remaining_points_df
            ),
            lambda: self._centres(PARENTS),
            lambda: self._centres(CHILDREN),
        )
        for run_date in pending_dates:
            for load_batch in batch_loaders:
                load_batch(run_date.isoformat())
            parents_df = _assign_segments(
                PARENTS, self._advance_profiles(run_date, points_df), parent_centres
            )
            children_df = _assign_segments(
                CHILDREN, self._reading_features(run_date), child_centres
            )
            self._publish_changes(run_date, union_all([parents_df, children_df]))
            self._apply_published()

    def changes(self, run_date: date) -> DataFrame:
        """Return the customers who entered, left or changed segment in a run. A null cluster means unscored."""
        return self.publisher.read(SEGMENT_CHANGES, run_date).select(
            lit(run_date).alias("run_date"), "*"
        )

    def _publish_changes(self, run_date: date, scored_df: DataFrame) -> None:
        joined_df = (
            self.table.read()
            .withColumnRenamed("cluster", "from_cluster")
            .join(scored_df, _KEY_COLUMNS, "full")
        )
        has_changed = ~col("from_cluster").eqNullSafe(col("to_cluster"))
        self.publisher.publish(SEGMENT_CHANGES, run_date, joined_df.filter(has_changed))

    def _apply_published(self) -> None:
        applied_batches = set(self.table.batches())
        for day in self.publisher.dates(SEGMENT_CHANGES):
            if day.isoformat() not in applied_batches:
                old_df, new_df = (
                    self.changes(day)
                    .select(*_KEY_COLUMNS, col(column).alias("cluster"))
                    .filter("cluster IS NOT NULL")
                    for column in ("from_cluster", "to_cluster")
                )
                self.table.replace(old_df, new_df, day.isoformat())

    def _prepare_loads(self, run_dates: Sequence[date]) -> list[Callable[[str], None]]:
        """Aggregate each log's new rows by run, and return one function per log that ingests a given run's totals."""
        tables = self._tables
        first_run_date = run_dates[0]
        group_columns = ["run_date"]
        orders_df = assign_new_rows_to_runs(
            tables["order_history"], self._purchases.daily_totals, run_dates
        )
        visits_df = assign_new_rows_to_runs(
            tables["menu_visits"], self._visits, run_dates
        )
        actions_df = assign_new_rows_to_runs(
            tables["child_actions"], self._reading, run_dates
        )
        visit_period = Period(app_activity.visit_window(first_run_date).first)
        reading_period = Period(reading.reading_window(first_run_date).first)
        totals_by_log = {
            self._purchases.daily_totals: aggregate_daily_orders(
                orders_df, order_window(first_run_date), group_columns
            ),
            self._visits: app_activity.aggregate_daily_visits(
                visits_df,
                tables["menus"],
                tables["materials"],
                visit_period,
                group_columns,
            ),
            self._reading: reading.aggregate_daily_reading(
                actions_df, tables["book_catalog"], reading_period, group_columns
            ),
        }
        return map_in_parallel(
            tables.spark,
            lambda log: log.prepare(totals_by_log[log], "run_date"),
            list(totals_by_log),
        )

    def _advance_profiles(self, run_date: date, points_df: DataFrame) -> DataFrame:
        tables = self._tables
        # The run's orders are already ingested, so this only advances the rolling windows.
        self._purchases.refresh(tables["order_history"], run_date)
        ages_df = compute_parent_ages(
            tables["customer_versions"], tables["child_contracts"], run_date
        )
        feature_dfs = [
            self._purchases.features.read(),
            points_df,
            ages_df,
            self._activity_features(run_date),
        ]
        return drop_incomplete(join_profiles(feature_dfs, PARENTS.id_column))

    def _activity_features(self, run_date: date) -> DataFrame:
        links_df, memberships_df = self._tables.require("app_links", "memberships")
        window = app_activity.visit_window(run_date)
        totals_df = app_activity.roll_up_daily_visits(
            _read_months(self._visits, window), links_df, memberships_df, window
        )
        return app_activity.compute_activity_features(totals_df, run_date)

    def _reading_features(self, run_date: date) -> DataFrame:
        links_df = self._tables["reader_links"]
        window = reading.reading_window(run_date)
        return reading.compute_reading_rates(
            reading.roll_up_daily_reading(
                _read_months(self._reading, window), links_df, window
            )
        )

    def _centres(self, population: Population) -> Centres:
        return get_pinned_centres(
            self._tables, population, f"{self._root}/models/{population.name}"
        )


def daily_segment_changes(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE + timedelta(days=2),
    output: str | None = None,
    days: int = 3,
) -> DataFrame:
    """Update all segments for the last ``days`` daily runs, and return each run's entries, exits and moves.

    A run ingests only newly loaded rows, but advances the rolling windows for all customers. Completed runs are
    skipped. The last run is repeated to simulate a retry, which is a no-op.
    """
    segments = CurrentSegments(
        Tables(spark, source), resolve_output_folder(spark, output, "daily-segments")
    )
    run_dates = [run_date - timedelta(days=offset) for offset in reversed(range(days))]
    segments.run(*run_dates)
    segments.run(run_date)
    return union_all(map(segments.changes, run_dates))
