"""Buyer profiles: one row per parent with all 13 features."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinseg.domain import DEFAULT_RUN_DATE
from kinseg.features.age import compute_parent_ages
from kinseg.features.app_activity import ACTIVITY_LOOKUPS, summarise_activity
from kinseg.features.points import get_remaining_points
from kinseg.features.purchases import summarise_purchases
from kinseg.functions.dates import ALL_TIME, COMPACT_MONTH, Period
from kinseg.operators.relational import drop_incomplete, join_profiles
from kinseg.session import materialise
from kinseg.sources import Source, Tables
from kinseg.sources.sinks import preview

PROFILE_SOURCES = (
    *(
        "order_history",
        "point_balances",
        "customer_versions",
        "child_contracts",
        "menu_visits",
    ),
    *ACTIVITY_LOOKUPS,
)


def build_profile_feature_tables(
    tables: Tables, run_date: date, hindsight: bool = False
) -> dict[str, DataFrame]:
    """Build the profile's four feature tables, each with one row per parent.

    Set ``hindsight`` for a historical run to exclude orders and balances dated after ``run_date``.
    """
    tables.require(*PROFILE_SOURCES)
    balances = tables["point_balances"]
    order_period = ALL_TIME
    if hindsight:
        month = col("stnd_mt")
        balances = balances.filter(
            month.isNull() | (month <= COMPACT_MONTH.render(run_date))
        )
        order_period = Period(last=run_date)
    return {
        "purchase": summarise_purchases(
            tables["order_history"], run_date, order_period
        ),
        "points": get_remaining_points(balances),
        "age": compute_parent_ages(
            tables["customer_versions"], tables["child_contracts"], run_date
        ),
        "activity": summarise_activity(tables, run_date),
    }


def build_complete_profiles(
    tables: Tables, run_date: date, hindsight: bool = False
) -> DataFrame:
    """Build profiles for parents present in all four feature tables with no missing values."""
    return drop_incomplete(
        join_profiles(
            build_profile_feature_tables(tables, run_date, hindsight).values(),
            "prnts_cstmr_id",
        )
    )


def buyer_profile(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Build profiles for parents with complete purchase, points, age and app features, and print five rows.

    Missing values are not imputed, as that would affect segment assignment. ``profile_dropouts`` lists the
    excluded parents.
    """
    profiles = materialise(build_complete_profiles(Tables(spark, source), run_date))
    preview(profiles, "Buyer profile")
    return profiles
