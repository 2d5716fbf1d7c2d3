"""Segment reports: summary statistics, revenue, and top products and books."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    try_divide,
    when,
)

from kinseg.domain import DEFAULT_RUN_DATE
from kinseg.features.app_activity import (
    extract_product_code,
    filter_visits_by_period,
    visit_window,
)
from kinseg.features.logins import get_login_customer_pairs
from kinseg.features.purchases import dated_orders, order_window
from kinseg.features.reading import (
    filter_catalogued_actions,
    is_completion,
    filter_reading_actions,
    reading_window,
)
from kinseg.functions.day_sets import month_start
from kinseg.operators.ranks import compute_exact_median
from kinseg.operators.reach import compute_customer_reach
from kinseg.operators.relational import skew_join, get_top_n_per_group
from kinseg.segments.scoring import scored_children, score_parents
from kinseg.session import map_in_parallel, materialise, save_scratch
from kinseg.sources import Source, Tables

_MONEY_TYPE = "decimal(38,2)"


def parent_segment_summary(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Summarise each parent segment: size, total and median spend, mean recency, points and age, and coaching usage."""
    scored = materialise(score_parents(Tables(spark, source), run_date))
    summary = scored.groupBy("cluster", "cluster_label").agg(
        count("*").alias("parents"),
        try_divide(count("*"), lit(scored.count())).alias("parent_share"),
        F.sum(col("total_purchase_amount").cast(_MONEY_TYPE))
        .cast("double")
        .alias("amount"),
        avg("recent_purchase_in_months").alias("mean_recency"),
        avg("remain_point").alias("mean_points"),
        avg("age").alias("mean_age"),
        avg((col("ai_reading_coaching_total") > 0).cast("int")).alias("coached_share"),
    )
    medians = compute_exact_median(
        scored, ["cluster"], "total_purchase_amount", "median_amount"
    )
    return summary.join(medians, "cluster").select(
        *summary.columns[:5], "median_amount", *summary.columns[5:]
    )


def segment_monthly_revenue(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Aggregate two years of monthly orders, buyers and revenue by current parent segment.

    Unscored buyers have a null segment.
    """
    tables = Tables(spark, source)
    buyer_monthly_totals = (
        dated_orders(tables["order_history"], order_window(run_date))
        .groupBy("prnts_cstmr_id", month_start("order_day").alias("order_month"))
        .agg(count("*").alias("n_orders"), F.sum("ntprc_amt").alias("revenue"))
    )
    cumulative_window = Window.partitionBy("cluster").orderBy("order_month")
    return (
        buyer_monthly_totals.join(
            score_parents(tables, run_date).select("prnts_cstmr_id", "cluster"),
            "prnts_cstmr_id",
            "left",
        )
        .groupBy("cluster", "order_month")
        .agg(
            F.sum("n_orders").alias("n_orders"),
            count("prnts_cstmr_id").alias("buyers"),
            coalesce(F.sum("revenue"), lit(0)).cast(_MONEY_TYPE).alias("revenue"),
        )
        .withColumn("running_revenue", F.sum("revenue").over(cumulative_window))
    )


def _get_scored_logins(
    links: DataFrame, scored: DataFrame, id_column: str
) -> DataFrame:
    """Return ``login``, ``customer`` and ``cluster`` for every login of a scored customer."""
    segments = scored.select(col(id_column).alias("customer"), "cluster")
    return skew_join(
        get_login_customer_pairs(links, "login", "customer"), segments, ["customer"]
    )


def segment_top_materials(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    top: int = 10,
) -> DataFrame:
    """Return each parent segment's top shop products by distinct viewers over the last two years."""
    tables = Tables(spark, source)
    materials = tables["materials"]
    login_views = (
        filter_visits_by_period(tables["menu_visits"], visit_window(run_date))
        .select(col("user_seq").alias("login"), extract_product_code().alias("mno"))
        .join(materials, "mno", "left_semi")
        .groupBy("login", "mno")
        .agg(count("*").alias("views"))
    )
    scored_logins = _get_scored_logins(
        tables["app_links"], score_parents(tables, run_date), "prnts_cstmr_id"
    )
    login_views, scored_logins = map_in_parallel(
        spark, save_scratch, [login_views, scored_logins]
    )
    segment_views = (
        skew_join(
            login_views,
            scored_logins.groupBy("login", "cluster").agg(count("*").alias("parents")),
            ["login"],
        )
        .groupBy("cluster", "mno")
        .agg(F.sum(col("views") * col("parents")).alias("views"))
    )
    viewers = compute_customer_reach(
        login_views, scored_logins, "cluster", ["mno"]
    ).withColumnRenamed("customers", "viewers")
    order_by = [desc("viewers"), desc("views"), "mno"]
    ranked = get_top_n_per_group(
        viewers.join(segment_views, ["cluster", "mno"]),
        ["cluster"],
        order_by,
        top,
        "product_rank",
    )
    return ranked.join(materials, "mno").select(
        "cluster", "product_rank", "mno", "mtrl_nm", "viewers", "views"
    )


def segment_top_books(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    top: int = 10,
) -> DataFrame:
    """Return each child segment's top books by distinct readers over the last five months, with finisher counts."""
    tables = Tables(spark, source)
    stages = when(bool_or(is_completion()), lit(["read", "finished"])).otherwise(
        lit(["read"])
    )
    login_stages = (
        filter_catalogued_actions(
            filter_reading_actions(tables["child_actions"], reading_window(run_date)),
            tables["book_catalog"],
        )
        .groupBy(col("member_code").alias("login"), "book_code")
        .agg(stages.alias("stages"))
        .select("login", "book_code", explode("stages").alias("stage"))
    )
    scored_logins = _get_scored_logins(
        tables["reader_links"], scored_children(tables, run_date), "chldn_cstmr_id"
    )
    login_stages, scored_logins = map_in_parallel(
        spark, save_scratch, [login_stages, scored_logins]
    )
    stage_counts = {
        name: F.sum(when(col("stage") == stage, col("customers")).otherwise(0)).alias(
            name
        )
        for name, stage in (("readers", "read"), ("finishers", "finished"))
    }
    grouped_reach = compute_customer_reach(
        login_stages, scored_logins, "cluster", ["book_code", "stage"]
    ).groupBy("cluster", "book_code")
    order_by = [desc("readers"), desc("finishers"), "book_code"]
    ranked = get_top_n_per_group(
        grouped_reach.agg(*stage_counts.values()),
        ["cluster"],
        order_by,
        top,
        "book_rank",
    )
    return ranked.select("cluster", "book_rank", "book_code", *stage_counts)
