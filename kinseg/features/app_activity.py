"""App activity features for parents with an active membership.

Each visit counts once per login link row and per active contract of the parent. To avoid join fan-out, visits
are aggregated first and then weighted.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from kinseg import domain
from kinseg.features.logins import count_login_links
from kinseg.functions.dates import (
    ALL_TIME,
    ISO_TIME,
    Period,
    lookback_period,
    timestamp_ntz_lit,
    full_months_between,
)
from kinseg.functions.numeric import apply_sql_template
from kinseg.functions.text import extract_query_param, null_if_sentinel
from kinseg.operators.relational import skew_join
from kinseg.sources import Source, Tables

ACTIVITY_LOOKUPS = ("menus", "materials", "app_links", "memberships")
_STORED_COLUMNS = (
    "last_visit timestamp_ntz",
    *[f"{name} long" for name in domain.VISIT_COUNTS],
)
DAILY_VISITS_SCHEMA = ", ".join(["user_seq string", *_STORED_COLUMNS])
MEMBER_TOTALS_SCHEMA = ", ".join(["prnts_cstmr_id string", *_STORED_COLUMNS])


def extract_product_code() -> Column:
    """Extract a visit's product code, or null unless ``menu_params`` starts with the product parameter."""
    params = col("menu_params")
    return when(
        params.startswith(f"{domain.PRODUCT_PARAMETER}="),
        extract_query_param(params, domain.PRODUCT_PARAMETER),
    )


def filter_visits_by_period(visits: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Keep visits with a valid timestamp in ``period``, adding the parsed value as ``visit_ts``."""
    return ISO_TIME.keep(visits, "reg_date", "visit_ts", period)


def visit_window(run_date: date) -> Period:
    """Return the two-year visit lookback window, ending at 00:00:00 on ``run_date`` inclusive."""
    return lookback_period(run_date, domain.VISIT_WINDOW_MONTHS)


def filter_named_menus(menus: DataFrame) -> DataFrame:
    """Return menu codes and names, dropping rows whose name is null or the source's ``NULL`` sentinel string."""
    return menus.filter(null_if_sentinel(col("menu_name"), "NULL").isNotNull()).select(
        "menu_code", "menu_name"
    )


def count_active_memberships(contracts: DataFrame) -> DataFrame:
    """Count active membership contracts per parent as ``contract_rows``, omitting parents with none."""
    is_active = (col("subscriber_type") == domain.MEMBER_CHANNEL) & col(
        "mem_status"
    ).isin(*domain.LIVE_MEMBER_STATUSES)
    return (
        contracts.filter(is_active)
        .groupBy("prnts_cstmr_id")
        .agg(count("*").alias("contract_rows"))
    )


def merge_visit_totals(
    totals: DataFrame, key: str = "prnts_cstmr_id", weight: str = "1"
) -> DataFrame:
    """Merge partial visit totals into one row per ``key``, multiplying each row's counts by ``weight``."""
    weighted_counts = apply_sql_template(domain.VISIT_COUNTS, f"sum({{}} * {weight})")
    return totals.groupBy(key).agg(
        F.max("last_visit").alias("last_visit"), *weighted_counts
    )


def count_visits(
    parsed_visits: DataFrame,
    menus: DataFrame,
    materials: DataFrame,
    *extra_keys: Column,
) -> DataFrame:
    """Compute ``last_visit`` and visit counts, grouped by login and any ``extra_keys``."""
    menu_name = col("menu_name")
    return (
        parsed_visits.join(filter_named_menus(menus), "menu_code")
        .withColumn("mno", extract_product_code())
        .join(materials, "mno", "left")
        .groupBy("user_seq", *extra_keys)
        .agg(
            F.max("visit_ts").alias("last_visit"),
            count_if(menu_name == domain.HOME_MENU).alias("lounge_home_visit_count"),
            count_if(menu_name == domain.SEARCH_MENU).alias("search_count_total"),
            count("mtrl_nm").alias("mtrl_search_count"),
            count_if(menu_name == domain.COACHING_MENU).alias(
                "ai_reading_coaching_total"
            ),
        )
    )


def aggregate_visits_by_parent(
    login_totals: DataFrame, links: DataFrame, contracts: DataFrame
) -> DataFrame:
    """Aggregate ``last_visit`` and visit counts per parent. Use ``merge_visit_totals`` to combine batches."""
    link_totals = skew_join(
        count_login_links(links, "user_seq", "prnts_cstmr_id"),
        login_totals,
        ["user_seq"],
    )
    member_totals = merge_visit_totals(link_totals, weight="links").join(
        count_active_memberships(contracts), "prnts_cstmr_id"
    )
    return member_totals.select(
        "prnts_cstmr_id",
        "last_visit",
        *apply_sql_template(domain.VISIT_COUNTS, "{} * contract_rows"),
    )


def compute_visit_totals(
    visits: DataFrame,
    menus: DataFrame,
    materials: DataFrame,
    links: DataFrame,
    contracts: DataFrame,
    run_date: date,
) -> DataFrame:
    """Compute visit totals per parent over the lookback window for ``run_date``."""
    return aggregate_visits_by_parent(
        count_visits(
            filter_visits_by_period(visits, visit_window(run_date)), menus, materials
        ),
        links,
        contracts,
    )


def aggregate_daily_visits(
    visits: DataFrame,
    menus: DataFrame,
    materials: DataFrame,
    period: Period = ALL_TIME,
    extra_keys: Iterable[str] = (),
) -> DataFrame:
    """Aggregate visits by login, day and ``extra_keys``. Use ``roll_up_daily_visits`` to total any window."""
    # A window includes 00:00:00 on its end date, so midnight visits are grouped separately from the rest of the day.
    day = col("visit_ts").cast("date")
    day_keys = day.alias("visit_day"), (
        col("visit_ts") == day.cast("timestamp_ntz")
    ).alias("at_midnight")
    return count_visits(
        filter_visits_by_period(visits, period),
        menus,
        materials,
        *day_keys,
        *map(col, extra_keys),
    )


def roll_up_daily_visits(
    daily: DataFrame, links: DataFrame, contracts: DataFrame, period: Period
) -> DataFrame:
    """Roll up ``aggregate_daily_visits`` output into the same totals as ``compute_visit_totals``."""
    daily_in_period = daily.filter(
        col("last_visit").between(
            timestamp_ntz_lit(period.first), timestamp_ntz_lit(period.last)
        )
    )
    return aggregate_visits_by_parent(
        merge_visit_totals(daily_in_period, "user_seq"), links, contracts
    )


def compute_activity_features(totals: DataFrame, run_date: date) -> DataFrame:
    """Derive the five app features from ``compute_visit_totals`` output."""
    months_since_last_visit = full_months_between(col("last_visit"), run_date).alias(
        "months_since_last_visit"
    )
    return totals.select(
        "prnts_cstmr_id", months_since_last_visit, *domain.VISIT_COUNTS
    )


def summarise_activity(tables: Tables, run_date: date) -> DataFrame:
    """Compute the five app features from the source tables."""
    return compute_activity_features(
        compute_visit_totals(
            *tables.require("menu_visits", *ACTIVITY_LOOKUPS), run_date
        ),
        run_date,
    )


def app_activity_features(
    spark: SparkSession, source: Source, run_date: date = domain.DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute months since the last app visit and two-year home, search, product and coaching visits per member."""
    return summarise_activity(Tables(spark, source), run_date)
