"""Reports on parents' app navigation and search-to-purchase conversion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    date_sub,
    explode,
    lit,
    sequence,
)

from kinseg.domain import SEARCH_MENU, SESSION_GAP_SECONDS
from kinseg.features.app_activity import filter_visits_by_period
from kinseg.features.logins import get_login_customer_pairs
from kinseg.features.purchases import filter_orders_with_buyer
from kinseg.functions.day_sets import day_bitmask, month_start
from kinseg.operators.relational import share_of_group, skew_join, union_all
from kinseg.operators.timelines import with_next_value
from kinseg.sources import Source, Tables, read_table


def search_to_purchase(
    spark: SparkSession, source: Source, within_days: int = 7
) -> DataFrame:
    """Count parents' shop search days per month, and how many converted to a purchase within ``within_days`` days.

    Search days and days in a purchase's attribution window are stored as two bitmasks per parent and month.
    Conversions are their bitwise AND, which avoids joining searches to orders.
    """
    tables = Tables(spark, source)
    visits, menus, links, orders = tables.require(
        "menu_visits", "menus", "app_links", "order_history"
    )
    login_searches = (
        filter_visits_by_period(visits)
        .join(menus.filter(col("menu_name") == SEARCH_MENU), "menu_code", "left_semi")
        .withColumn("day", col("visit_ts").cast("date"))
        .groupBy("user_seq", month_start("day").alias("search_month"))
        .agg(bit_or(day_bitmask("day")).alias("searched"))
    )
    parent_searches = skew_join(
        get_login_customer_pairs(links, "user_seq", "prnts_cstmr_id"),
        login_searches,
        ["user_seq"],
    )
    attribution_days = (
        filter_orders_with_buyer(orders.filter(col("ntprc_amt") > 0))
        .withColumn("days_before", explode(sequence(lit(0), lit(within_days))))
        .withColumn("day", date_sub("order_day", "days_before"))
        .select(
            "prnts_cstmr_id",
            month_start("day").alias("search_month"),
            day_bitmask("day").alias("converting"),
        )
    )
    return (
        union_all([parent_searches, attribution_days])
        .fillna(0, ["searched", "converting"])
        .groupBy("prnts_cstmr_id", "search_month")
        .agg(
            bit_or("searched").alias("searched"),
            bit_or("converting").alias("converting"),
        )
        .filter(col("searched") != 0)
        .groupBy("search_month")
        .agg(
            F.sum(bit_count("searched")).alias("search_days"),
            F.sum(bit_count(col("searched").bitwiseAND(col("converting")))).alias(
                "converted_days"
            ),
        )
        .withColumn("conversion", col("converted_days") / col("search_days"))
    )


def menu_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Count transitions between app screens within a session. A null ``to_menu`` marks the end of a session."""
    visits = read_table(spark, source, "menu_visits")
    valid_visits = visits.filter(
        col("user_seq").isNotNull() & col("menu_code").isNotNull()
    )
    screen_views = (
        filter_visits_by_period(valid_visits)
        .select("user_seq", "visit_ts", col("menu_code").alias("from_menu"))
        .distinct()
    )
    return (
        with_next_value(
            screen_views,
            "user_seq",
            "visit_ts",
            "from_menu",
            "to_menu",
            SESSION_GAP_SECONDS,
        )
        .groupBy("from_menu", "to_menu")
        .agg(count("*").alias("visits"))
        .withColumn("share", share_of_group("visits", "from_menu"))
    )
