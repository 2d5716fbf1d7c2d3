"""Buyer reports: RFM scores, win-back targets, cohort retention and point balances at purchase."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    last,
    lit,
    lpad,
    month,
    struct,
    when,
    year,
)

from kinseg.domain import DEFAULT_RUN_DATE
from kinseg.features.logins import get_login_customer_pairs
from kinseg.features.points import get_remaining_points
from kinseg.features.purchases import (
    order_window,
    filter_orders_with_buyer,
    summarise_purchases,
)
from kinseg.features.reading import filter_reading_actions, reading_window
from kinseg.functions.dates import (
    COMPACT_MONTH,
    Period,
    calendar_months_between,
    recency_months,
)
from kinseg.functions.day_sets import month_start
from kinseg.operators.ranks import compute_quantile_edges
from kinseg.operators.relational import skew_join, union_all
from kinseg.session import materialise
from kinseg.sources import Source, Tables, read_table

RFM_GRADES = 5


def rfm_scores(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Score each buyer's recency, frequency and monetary value from 1 to 5 by the share of buyers ranked strictly lower.

    A score increases by one for each exact quintile edge the metric exceeds, so ties get the same score and
    the buyer rows never need sorting.
    """
    # Higher is better for all three metrics, and monetary values keep exact precision.
    metrics = {
        "r_score": -recency_months(F.max("order_day"), lit(run_date)),
        "f_score": count("*"),
        "m_score": F.sum("ntprc_amt"),
    }
    buyers = materialise(
        filter_orders_with_buyer(
            read_table(spark, source, "order_history"), order_window(run_date)
        )
        .groupBy("prnts_cstmr_id")
        .agg(
            *[
                metric.cast("decimal(28,2)").alias(name)
                for name, metric in metrics.items()
            ]
        )
        .filter(col("m_score").isNotNull())
    )
    quintiles = compute_quantile_edges(
        buyers.unpivot([], list(metrics), "measure", "value"),
        ["measure"],
        "value",
        RFM_GRADES,
    )
    edges = {row.measure: row.edges for row in quintiles.collect()}
    return buyers.withColumns(
        {
            name: sum(
                ((col(name) > edge).cast("int") for edge in edges.get(name, ())), lit(1)
            )
            for name in metrics
        }
    )


def win_back_targets(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return buyers with remaining points and no orders for a year, with their number of actively reading children."""
    tables = Tables(spark, source)
    tables.require(
        "child_actions",
        "reader_links",
        "child_contracts",
        "order_history",
        "point_balances",
    )
    active_logins = (
        filter_reading_actions(tables["child_actions"], reading_window(run_date))
        .select("member_code")
        .distinct()
    )
    child_logins = get_login_customer_pairs(
        tables["reader_links"], "member_code", "chldn_cstmr_id"
    )
    active_children = (
        skew_join(child_logins, active_logins, ["member_code"], "left_semi")
        .select("chldn_cstmr_id")
        .distinct()
    )
    parent_child_pairs = (
        tables["child_contracts"].select("prnts_cstmr_id", "chldn_cstmr_id").distinct()
    )
    active_child_counts = (
        skew_join(parent_child_pairs, active_children, ["chldn_cstmr_id"], "left_semi")
        .groupBy("prnts_cstmr_id")
        .count()
    )
    return (
        summarise_purchases(tables["order_history"], run_date)
        .filter(col("purchase_freque_last_6_months") == 0)
        .join(
            get_remaining_points(tables["point_balances"]).filter(
                col("remain_point") > 0
            ),
            "prnts_cstmr_id",
        )
        .join(active_child_counts, "prnts_cstmr_id", "left")
        .select(
            "prnts_cstmr_id",
            "recent_purchase_in_months",
            "total_purchase_amount",
            "remain_point",
            coalesce("count", lit(0)).alias("active_children"),
        )
    )


def purchase_cohort_retention(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute monthly buyer retention for cohorts defined by the month of first purchase."""
    orders = filter_orders_with_buyer(
        read_table(spark, source, "order_history"), Period(last=run_date)
    )
    # Each buyer's collect_set is bounded by the number of calendar months, regardless of order volume.
    active_months = orders.groupBy("prnts_cstmr_id").agg(
        collect_set(month_start("order_day")).alias("months")
    )
    return (
        active_months.select(
            array_min("months").alias("cohort_month"), explode("months").alias("month")
        )
        .groupBy(
            "cohort_month",
            calendar_months_between(col("cohort_month"), col("month")).alias(
                "month_offset"
            ),
        )
        .agg(count("*").alias("buyers"))
        .withColumn(
            "retention",
            col("buyers") / F.max("buyers").over(Window.partitionBy("cohort_month")),
        )
    )


def with_prior_balance(orders: DataFrame, balances: DataFrame) -> DataFrame:
    """Add ``stnd_mt`` and ``remain_point`` from the buyer's latest balance before the month of ``order_day``.

    The as-of join runs at month grain, where each buyer has few rows, and is then joined back to the orders.
    """
    join_keys = ["prnts_cstmr_id", "month"]
    orders = orders.withColumn("month", month_start("order_day"))
    monthly_balances = (
        union_all(
            [
                COMPACT_MONTH.keep(balances, "stnd_mt", "month"),
                orders.select(*join_keys),
            ]
        )
        .groupBy(*join_keys)
        .agg(
            count("stnd_mt").alias("balances"),
            F.max("remain_point").alias("remain_point"),
        )
    )
    balance = when(col("balances") > 0, struct("month", "remain_point"))
    prior_months_window = (
        Window.partitionBy("prnts_cstmr_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prior_balances = monthly_balances.withColumn(
        "prior", last(balance, ignorenulls=True).over(prior_months_window)
    ).select(
        *join_keys,
        lpad(year("prior.month") * 100 + month("prior.month"), 6, "0").alias("stnd_mt"),
        "prior.remain_point",
    )
    return skew_join(orders, prior_balances, join_keys).drop("month")


def balance_at_purchase(spark: SparkSession, source: Source) -> DataFrame:
    """Return each order with the buyer's prior point balance, to analyse whether points drive purchases."""
    orders, balances = Tables(spark, source).require("order_history", "point_balances")
    enriched_orders = with_prior_balance(filter_orders_with_buyer(orders), balances)
    return enriched_orders.select(
        "prnts_cstmr_id", "order_day", "ntprc_amt", "stnd_mt", "remain_point"
    )
