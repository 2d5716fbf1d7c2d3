"""Repair customer ids on orders where an export stripped leading zeros or added padding."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, ltrim, nullif, trim, when

from kinseg.operators.relational import skew_join
from kinseg.session import resolve_output_folder, save_scratch
from kinseg.sources import Source, Tables
from kinseg.sources.sinks import publish_tables


def normalise_id(column: str) -> Column:
    """Trim surrounding spaces and then leading zeros from an id. Return null if the result is empty."""
    return nullif(ltrim(trim(column), lit("0")), lit(""))


def find_unmatched_ids(orders_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return each ``source_id`` in the orders with no exact customer match, with its ``status`` and any ``repaired_id``."""
    customer_ids_df = versions_df.select("cstmr_id").distinct()
    normalised_ids_df = customer_ids_df.groupBy(
        normalise_id("cstmr_id").alias("bare")
    ).agg(count("*").alias("customers"), F.min("cstmr_id").alias("customer"))
    unmatched_df = (
        orders_df.select(col("prnts_cstmr_id").alias("source_id"))
        .filter(col("source_id").isNotNull())
        .distinct()
        .join(customer_ids_df, col("source_id") == col("cstmr_id"), "left_anti")
    )
    match_count = col("customers")
    return skew_join(
        unmatched_df.withColumn("bare", normalise_id("source_id")),
        normalised_ids_df,
        ["bare"],
        "left",
    ).select(
        "source_id",
        when(match_count == 1, "repaired")
        .when(match_count > 1, "ambiguous")
        .otherwise("unknown")
        .alias("status"),
        when(match_count == 1, col("customer")).alias("repaired_id"),
    )


def resolve_order_customers(orders_df: DataFrame, versions_df: DataFrame) -> DataFrame:
    """Return every order with its source id, a ``status``, and the resolved customer id if there is a unique match.

    Each id is resolved once. Orders are joined only to the unmatched ids, which avoids a shuffle while those are few.
    """
    other_columns = [name for name in orders_df.columns if name != "prnts_cstmr_id"]
    source_orders_df = orders_df.withColumnRenamed("prnts_cstmr_id", "source_id")
    source_id = col("source_id")
    return skew_join(
        source_orders_df,
        save_scratch(find_unmatched_ids(orders_df, versions_df)),
        ["source_id"],
        "left",
    ).select(
        source_id,
        coalesce(
            "status", when(source_id.isNull(), "missing").otherwise("known")
        ).alias("status"),
        when(col("status").isNull(), source_id)
        .otherwise(col("repaired_id"))
        .alias("prnts_cstmr_id"),
        *other_columns,
    )


def buyer_id_repair(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the orders with their resolved customer ids, quarantine the unresolved ones, and return both.

    An unmatched id is ``repaired`` if it matches exactly one customer id, ignoring surrounding spaces and
    leading zeros. It is ``ambiguous`` if it matches several, and otherwise ``unknown``; a null id is ``missing``. The
    accepted table can serve as the ``order_history`` source. A rerun overwrites both tables.
    """
    orders_df = resolve_order_customers(
        *Tables(spark, source).require("order_history", "customer_versions")
    )
    is_resolved = col("prnts_cstmr_id").isNotNull()
    tables = {
        "accepted": orders_df.filter(is_resolved),
        "quarantine": orders_df.filter(~is_resolved),
    }
    published_tables = publish_tables(
        resolve_output_folder(spark, output, "lake"), "orders", tables
    )
    return published_tables["accepted"].unionByName(published_tables["quarantine"])
