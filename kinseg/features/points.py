"""Loyalty point balances per parent."""

from pyspark.sql import DataFrame, SparkSession

from kinseg.operators.relational import get_latest_per_key
from kinseg.sources import Source, read_table


def get_latest_balances(balances: DataFrame) -> DataFrame:
    """Return the latest monthly balance row per parent from a batch or streaming DataFrame.

    Months are compared as strings. A null month ranks as the latest, matching the source warehouse's sort
    order. Ties within a month are broken by highest balance.
    """
    return get_latest_per_key(
        balances,
        ["prnts_cstmr_id"],
        "stnd_mt",
        ties=["remain_point"],
        null_stamp_wins=True,
    )


def get_remaining_points(balances: DataFrame) -> DataFrame:
    """Return the latest ``remain_point`` per parent."""
    return get_latest_balances(balances).select("prnts_cstmr_id", "remain_point")


def latest_point_balance(spark: SparkSession, source: Source) -> DataFrame:
    """Return each parent's remaining points from their latest monthly balance."""
    return get_remaining_points(read_table(spark, source, "point_balances"))
