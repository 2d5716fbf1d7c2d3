"""Copy warehouse tables into the data lake and reconcile the copies against their sources."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    lit,
    xxhash64,
)

from kinseg.operators.relational import union_all
from kinseg.session import resolve_output_folder
from kinseg.sources import Source, Tables
from kinseg.sources.sinks import publish_tables

# Tables to copy, each mapped to the control column whose sum must match the source.
CONTROL_COLUMNS = {"order_history": "ntprc_amt", "point_balances": "remain_point"}


class ReconciliationError(Exception):
    """Raised when a copied table does not match its source."""


def compute_control_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's row count, null parent id count, distinct parent count and control column sum."""
    return union_all(
        df.agg(
            lit(name).alias("table_name"),
            count("*").alias("n_rows"),
            count_if(col("prnts_cstmr_id").isNull()).alias("null_ids"),
            count_distinct("prnts_cstmr_id").alias("parents"),
            coalesce(
                F.sum(col(CONTROL_COLUMNS[name]).cast("decimal(28,2)")), lit(0)
            ).alias("total"),
        )
        for name, df in tables.items()
    )


def reconcile(
    sources: Mapping[str, DataFrame], targets: Mapping[str, DataFrame]
) -> None:
    """Raise if a target differs from its source in row count or checksum (the sum of row hashes over all columns)."""
    signed_hashes = union_all(
        df.select(
            lit(name).alias("table_name"),
            lit(sign).alias("sign"),
            xxhash64(*df.columns).alias("hash"),
        )
        for sign, tables in ((1, sources), (-1, targets))
        for name, df in tables.items()
    )
    differences = signed_hashes.groupBy("table_name").agg(
        F.sum("sign").alias("rows"),
        F.sum(col("hash").cast("decimal(20,0)") * col("sign")).alias("hashes"),
    )
    mismatches = [
        f"{row.table_name} ({-row.rows:+} rows)"
        for row in differences.collect()
        if row.rows or row.hashes
    ]
    if mismatches:
        raise ReconciliationError(
            f"the copy differs from its source: {', '.join(sorted(mismatches))}"
        )


def copy_to_lake(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Copy the order and point tables into the lake and return control totals for the copies.

    The new copies replace the previous version only after they pass reconciliation.
    """
    sources = dict(
        zip(
            CONTROL_COLUMNS,
            Tables(spark, source).require(*CONTROL_COLUMNS),
            strict=True,
        )
    )
    lake_path = resolve_output_folder(spark, output, "lake")
    return compute_control_totals(
        publish_tables(
            lake_path,
            "warehouse",
            sources,
            audit=lambda targets: reconcile(sources, targets),
        )
    )
