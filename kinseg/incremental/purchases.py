"""Incremental refresh and historical backfill of purchase features."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when

from kinseg.domain import DEFAULT_RUN_DATE, ORDER_WINDOW_MONTHS
from kinseg.features.purchases import (
    dated_orders,
    order_window,
    filter_orders_with_buyer,
    aggregate_purchases,
)
from kinseg.functions.dates import (
    Period,
    add_months,
    is_in_dates,
    month_end,
    monthly_dates,
    recency_months,
)
from kinseg.incremental.loads import filter_new_rows
from kinseg.operators.relational import null_safe_join_condition
from kinseg.session import cached, resolve_output_folder
from kinseg.sources import Source, read_table
from kinseg.sources.stored import BatchLog, KeyedTable, partition_by_month

_DAILY_TOTALS_SCHEMA = "prnts_cstmr_id string, order_day date, n_orders long, ntprc_amt decimal(28,2), series_count long"
_FEATURES_SCHEMA = """
    prnts_cstmr_id string, recent_purchase_in_months long, total_purchase_count long, total_purchase_amount double,
    purchase_freque_last_6_months long, purchase_cost_last_6_months double, total_series_count long
"""


def _get_days_to_refresh(previous_run_date: date, run_date: date) -> list[date]:
    """Return the past order dates that may have left a window, or aged by a month, between two run dates."""
    days_of_month = {
        (previous_run_date + timedelta(days=offset)).day
        for offset in range((run_date - previous_run_date).days + 1)
    }
    if max(days_of_month) >= 28:
        # In a shorter month, these days are clamped to the month end.
        days_of_month |= {28, 29, 30, 31}
    window_start = order_window(previous_run_date).first
    days = (
        window_start + timedelta(days=offset)
        for offset in range((run_date - window_start).days + 1)
    )
    return [day for day in days if day.day in days_of_month]


def aggregate_daily_orders(
    orders_df: DataFrame, period: Period, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Aggregate the orders in ``period`` by buyer, day and ``group_columns``."""
    return (
        dated_orders(orders_df, period)
        .groupBy("prnts_cstmr_id", "order_day", *group_columns)
        .agg(
            count("*").alias("n_orders"),
            F.sum("ntprc_amt").alias("ntprc_amt"),
            F.max("series_count").alias("series_count"),
        )
    )


class PurchaseFeatureStore:
    """Persisted purchase features, refreshed incrementally so that each order is read only once.

    Running totals are not enough, because orders also leave the rolling windows. The store keeps totals per buyer and
    day, in one batch per run; the latest batch id is the high watermark. A run recomputes only the
    buyers with new orders, with pre-orders, or with orders that leave a window or age by a month.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.daily_totals = BatchLog(
            spark,
            f"{root}/daily_totals",
            _DAILY_TOTALS_SCHEMA,
            partition_by_month("order_day"),
            ["order_day"],
        )
        self.features = KeyedTable(
            spark, f"{root}/features", _FEATURES_SCHEMA, ["prnts_cstmr_id"]
        )

    def refresh(self, orders_df: DataFrame, run_date: date) -> None:
        """Ingest the orders loaded since the last run and through ``run_date``, and advance the rolling windows."""
        batch_id = run_date.isoformat()
        if batch_id in self.features.batches():
            return
        window = order_window(run_date)
        self.daily_totals.append(
            aggregate_daily_orders(
                filter_new_rows(orders_df, self.daily_totals, run_date), window
            ),
            batch_id,
        )

        with cached(self._due_buyers(run_date)) as buyers_df:
            window_totals_df = (
                self.daily_totals.read()
                .filter(col("order_day") >= window.first)
                .alias("totals")
            )
            buyer_totals_df = window_totals_df.join(
                buyers_df.alias("due"),
                null_safe_join_condition("totals", "due", buyers_df.columns),
                "left_semi",
            )
            recomputed_df = aggregate_purchases(
                buyer_totals_df, run_date, col("n_orders")
            )
            self.features.replace(
                self.features.lookup(buyers_df), recomputed_df, batch_id
            )

    def _due_buyers(self, run_date: date) -> DataFrame:
        """Return the buyers whose stored features may be stale, or all buyers if the previous run did not finish."""
        affected_df = self.daily_totals.read()
        last_committed = self.features.batches()[-1:]
        if last_committed and last_committed == self.daily_totals.batches()[-2:-1]:
            needs_refresh = is_in_dates(
                "order_day",
                _get_days_to_refresh(date.fromisoformat(*last_committed), run_date),
            )
            new_totals_df = self.daily_totals.read_batch(run_date.isoformat())
            affected_df = affected_df.filter(
                needs_refresh | (col("order_day") > run_date)
            ).unionByName(new_totals_df)
        return affected_df.select("prnts_cstmr_id").distinct()


def purchase_features_incremental(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    months: int = 3,
) -> DataFrame:
    """Refresh the stored purchase features for the latest monthly runs, and return them.

    Each run reads only newly loaded orders. The last run is repeated to simulate a retry, which is a no-op.
    """
    orders_df = read_table(spark, source, "order_history")
    store = PurchaseFeatureStore(
        spark, resolve_output_folder(spark, output, "purchase-features")
    )
    for day in (*monthly_dates(run_date, months), run_date):
        store.refresh(orders_df, day)
    return store.features.read()


def build_purchase_snapshots(
    orders_df: DataFrame, month_ends: Sequence[date]
) -> DataFrame:
    """Compute each buyer's recency, frequency and monetary value (RFM) per month end, in one scan and one shuffle."""
    windows = {
        day: Period(month_end(add_months(day, -ORDER_WINDOW_MONTHS)), day)
        for day in month_ends
    }
    snapshot_exprs = []
    for day, window in windows.items():
        in_window = col("order_day").between(window.first, window.last)
        snapshot_exprs.append(
            struct(
                lit(day).alias("snapshot_day"),
                F.max(when(in_window, col("order_day"))).alias("last_order"),
                count_if(in_window).alias("total_purchase_count"),
                F.sum(when(in_window, col("ntprc_amt")))
                .cast("double")
                .alias("total_purchase_amount"),
            )
        )
    recency = recency_months(col("last_order"), col("snapshot_day")).alias(
        "recent_purchase_in_months"
    )
    return (
        filter_orders_with_buyer(
            orders_df, Period(windows[min(windows)].first, max(windows))
        )
        .groupBy("prnts_cstmr_id")
        .agg(array(*snapshot_exprs).alias("snapshots"))
        .select("prnts_cstmr_id", inline("snapshots"))
        .filter(col("total_purchase_count") > 0)
        .select(
            "snapshot_day",
            "prnts_cstmr_id",
            recency,
            "total_purchase_count",
            "total_purchase_amount",
        )
    )


def month_end_recency_backfill(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = 6,
) -> DataFrame:
    """Backfill each buyer's month-end RFM snapshots for the months before the run date."""
    month_ends = [
        month_end(day) for day in monthly_dates(add_months(run_date, -1), months)
    ]
    return build_purchase_snapshots(
        read_table(spark, source, "order_history"), month_ends
    )
