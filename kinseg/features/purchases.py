"""Recency, frequency and monetary (RFM) purchase features per parent."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from kinseg.domain import DEFAULT_RUN_DATE, ORDER_WINDOW_MONTHS, RECENT_ORDER_MONTHS
from kinseg.functions.dates import (
    ALL_TIME,
    COMPACT_DAY,
    Period,
    add_months,
    lookback_period,
    recency_months,
)
from kinseg.sources import Source, read_table


def dated_orders(orders: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Keep orders with a valid date in ``period``, adding the parsed value as ``order_day``."""
    return COMPACT_DAY.keep(orders, "prf_ymd", "order_day", period)


def filter_orders_with_buyer(orders: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Apply ``dated_orders`` to orders with a non-null buyer id."""
    return dated_orders(orders.filter(col("prnts_cstmr_id").isNotNull()), period)


def order_window(run_date: date) -> Period:
    """Return the order lookback window. It has no upper bound, so it includes pre-orders dated after ``run_date``."""
    return lookback_period(run_date, ORDER_WINDOW_MONTHS, upper=False)


def aggregate_purchases(
    parsed_orders: DataFrame,
    run_date: date,
    orders_per_row: Column,
    recent_months: int = RECENT_ORDER_MONTHS,
) -> DataFrame:
    """Aggregate purchase features from rows with an ``order_day``, each representing ``orders_per_row`` orders.

    The two ``_last_6_months`` columns actually cover ``recent_months`` (twelve by default). Their names are
    kept for compatibility with the labelled datasets and published files.
    """
    is_recent = col("order_day") >= add_months(run_date, -recent_months)
    return parsed_orders.groupBy("prnts_cstmr_id").agg(
        recency_months(F.max("order_day"), lit(run_date)).alias(
            "recent_purchase_in_months"
        ),
        F.sum(orders_per_row).alias("total_purchase_count"),
        F.sum("ntprc_amt").cast("double").alias("total_purchase_amount"),
        F.sum(when(is_recent, orders_per_row).otherwise(0)).alias(
            "purchase_freque_last_6_months"
        ),
        F.sum(when(is_recent, col("ntprc_amt")).otherwise(0))
        .cast("double")
        .alias("purchase_cost_last_6_months"),
        F.max("series_count").alias("total_series_count"),
    )


def summarise_purchases(
    orders: DataFrame,
    run_date: date,
    within: Period = ALL_TIME,
    recent_months: int = RECENT_ORDER_MONTHS,
) -> DataFrame:
    """Compute purchase features from raw orders. ``within`` further restricts the two-year window."""
    parsed_orders = dated_orders(orders, order_window(run_date).overlap(within))
    return aggregate_purchases(parsed_orders, run_date, lit(1), recent_months)


def purchase_features(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    recent_months: int = RECENT_ORDER_MONTHS,
) -> DataFrame:
    """Compute recency, frequency and monetary (RFM) features per buyer over a two-year window.

    Refunds and duplicate rows are included, and orders without a valid date are dropped. Orders with a null
    buyer id are aggregated into one row.
    """
    return summarise_purchases(
        read_table(spark, source, "order_history"),
        run_date,
        recent_months=recent_months,
    )
