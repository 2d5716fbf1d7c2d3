"""Age feature for parents with a qualifying child contract."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinseg.domain import (
    DEFAULT_RUN_DATE,
    QUALIFYING_BUSINESS_UNIT,
    QUALIFYING_CONTRACT_STATUSES,
)
from kinseg.functions.dates import COMPACT_DAY, full_years_between
from kinseg.operators.relational import semi_join, get_latest_per_key
from kinseg.sources import Source, Tables


def compute_parent_ages(
    customer_versions: DataFrame, contracts: DataFrame, run_date: date
) -> DataFrame:
    """Compute ``age`` per parent with a qualifying contract; null if the latest record has no valid birth date."""
    qualifying_contracts = contracts.filter(
        col("chldn_cstmr_id").isNotNull()
        & col("cntrt_sts_cd").isin(*QUALIFYING_CONTRACT_STATUSES)
        & (col("bsns_orgn_scn_cd") == QUALIFYING_BUSINESS_UNIT)
    )
    birth_date = COMPACT_DAY.parse("lgal_brthy").alias("born")
    birth_records = customer_versions.select(
        col("cstmr_id").alias("prnts_cstmr_id"),
        "last_updt_dt",
        "lgal_brthy",
        birth_date,
    )
    latest_records = get_latest_per_key(
        birth_records, ["prnts_cstmr_id"], "last_updt_dt", ties=["lgal_brthy"]
    )
    age = full_years_between(col("born"), run_date)
    return semi_join(latest_records, qualifying_contracts, ["prnts_cstmr_id"]).select(
        "prnts_cstmr_id", age.alias("age")
    )


def parent_age(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute the age in whole years of each parent with a qualifying child contract."""
    return compute_parent_ages(
        *Tables(spark, source).require("customer_versions", "child_contracts"), run_date
    )
