"""Current customer records and customer status history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kinseg.domain import DEFAULT_RUN_DATE
from kinseg.functions.dates import timestamp_ntz_lit
from kinseg.operators.relational import get_latest_per_key
from kinseg.operators.timelines import build_validity_periods
from kinseg.session import resolve_output_folder
from kinseg.sources import Source, read_table
from kinseg.sources.schemas import get_schema_ddl
from kinseg.sources.stored import KeyedTable


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the most recently updated version of each customer."""
    return get_latest_per_key(
        versions,
        ["cstmr_id"],
        "last_updt_dt",
        ties=["lgal_brthy", "sxdn_cd", "cstmr_sts_cd"],
    )


class CurrentCustomers:
    """A persisted table of each customer's latest version."""

    def __init__(self, spark: SparkSession, root: str):
        self.table = KeyedTable(
            spark, root, get_schema_ddl("customer_versions"), ["cstmr_id"]
        )

    def apply(self, versions: DataFrame, batch_id: str) -> None:
        """Upsert a batch of versions. Conflicts are resolved by update timestamp, so batches may arrive in any order."""
        self.table.merge(get_latest_versions(versions), batch_id, get_latest_versions)


def customer_upsert(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Upsert change batches into the table of current customer records, and return it.

    Last year's changes are applied first, then this year's, then older rows and those with no timestamp, and finally
    last year's again. Neither late-arriving versions nor the replayed batch can overwrite a newer record.
    """
    versions_df = read_table(spark, source, "customer_versions")
    updated_at = col("last_updt_dt")
    this_year_start, last_year_start = (
        timestamp_ntz_lit(date(run_date.year - offset, 1, 1)) for offset in (0, 1)
    )
    batch_filters = {
        "last-year": (updated_at >= last_year_start) & (updated_at < this_year_start),
        "this-year": updated_at >= this_year_start,
        "archive": updated_at.isNull() | (updated_at < last_year_start),
    }
    batch_filters["last-year-again"] = batch_filters["last-year"]
    customers = CurrentCustomers(
        spark, resolve_output_folder(spark, output, "customers")
    )
    for name, condition in batch_filters.items():
        customers.apply(versions_df.filter(condition), f"{run_date}.{name}")
    return customers.table.read()


def build_status_history(versions: DataFrame) -> DataFrame:
    """Build each customer's status validity periods. Timestamp ties resolve to the highest status code."""
    statuses_df = (
        versions.filter(col("last_updt_dt").isNotNull())
        .groupBy("cstmr_id", "last_updt_dt")
        .agg(F.max("cstmr_sts_cd").alias("cstmr_sts_cd"))
    )
    return build_validity_periods(
        statuses_df, "cstmr_id", "last_updt_dt", "cstmr_sts_cd"
    )


def customer_status_history(spark: SparkSession, source: Source) -> DataFrame:
    """Return each customer's status history (SCD Type 2) for point-in-time lookups."""
    return build_status_history(read_table(spark, source, "customer_versions"))
