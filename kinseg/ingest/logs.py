"""Ingest the reader log and the app log into typed tables, quarantining rejected rows.

Each load writes the accepted and quarantine tables to a new folder, which is published only when both writes
are complete. Loads are therefore idempotent: a rerun replaces the previous load without creating duplicates.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from kinseg.features.app_activity import (
    filter_named_menus,
    extract_product_code,
    filter_visits_by_period,
)
from kinseg.features.reading import (
    is_click,
    is_completion,
    is_counted_format,
    filter_reading_actions,
)
from kinseg.functions.dates import ISO_DAY, ISO_TIME
from kinseg.session import resolve_output_folder
from kinseg.sources import Source, Tables, read_table
from kinseg.sources.sinks import publish_tables

ACCEPTED = "accepted"


def action_status() -> Column:
    """Return ``accepted`` for a valid reading action, otherwise the first matching rejection reason."""
    return (
        when(ISO_DAY.parse("stnd_ymd").isNull(), "bad_date")
        .when(~(is_click() | is_completion()).eqNullSafe(True), "other_action")
        .when(~is_counted_format().eqNullSafe(True), "other_media")
        .otherwise(ACCEPTED)
    )


def child_actions_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write reading actions partitioned by day, quarantine other rows, and return row counts by status and day.

    The accepted table can be used as the ``child_actions`` source, so downstream jobs benefit from partition pruning.
    """
    actions = read_table(spark, source, "child_actions")
    accepted = filter_reading_actions(actions).select(*actions.columns)
    rejected = actions.withColumn("status", action_status()).filter(
        col("status") != ACCEPTED
    )
    published = publish_tables(
        resolve_output_folder(spark, output, "lake"),
        "child_actions",
        {"accepted": accepted, "quarantine": rejected},
        partition_by={"accepted": "stnd_ymd"},
    )
    return (
        published["accepted"]
        .withColumn("status", lit(ACCEPTED))
        .unionByName(published["quarantine"])
        .groupBy("status", ISO_DAY.parse("stnd_ymd").alias("action_day"))
        .agg(count("*").alias("n_rows"))
    )


def enrich_visits(
    visits: DataFrame, menus: DataFrame, materials: DataFrame
) -> DataFrame:
    """Return visits with a valid timestamp, enriched with the menu name, product code and product name."""
    return (
        filter_visits_by_period(visits)
        .withColumn("product_code", extract_product_code())
        .join(filter_named_menus(menus), "menu_code", "left")
        .join(
            materials.withColumnRenamed("mno", "product_code"), "product_code", "left"
        )
        .select(
            "user_seq", "visit_ts", "menu_code", "menu_name", "product_code", "mtrl_nm"
        )
    )


def enriched_visits(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write the app log as a typed, enriched table and quarantine rows without a valid timestamp."""
    visits, menus, materials = Tables(spark, source).require(
        "menu_visits", "menus", "materials"
    )
    tables = {
        "accepted": enrich_visits(visits, menus, materials),
        "quarantine": visits.filter(ISO_TIME.parse("reg_date").isNull()),
    }
    return publish_tables(
        resolve_output_folder(spark, output, "lake"), "visits", tables
    )["accepted"]
