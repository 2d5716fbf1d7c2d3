"""The segmentation pipeline with separate source tables for the app, reader, membership and sales systems."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from kinseg.domain import DEFAULT_RUN_DATE
from kinseg.functions.dates import Period
from kinseg.operators.relational import union_all
from kinseg.plans.run import SCORED_OUTPUTS, run_segmentation
from kinseg.session import resolve_output_folder
from kinseg.sources import Location, Source, Tables
from kinseg.sources.sinks import Publisher
from kinseg.sources.tables import as_config

_REPORT_COLUMNS = (
    "population",
    "customer_id",
    "age",
    "lounge_home_visit_count",
    "ct_click",
    "cluster",
    "cluster_label",
)


def segment_from_systems(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    app_links: str | None = None,
    reader_links: str | None = None,
    memberships: str | None = None,
    sales_contracts: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Run the full pipeline with separate link and contract tables, and return every scored customer.

    The four paths point to Parquet tables, each validated only for the columns its role requires; omitted tables are
    read from ``source``. App links apply only to parents and reader links only to children, so login codes may overlap
    between the two systems. ``first_day`` and ``last_day`` restrict the date range of the reading features. The result
    includes one feature derived through each link table, which makes a misconfigured source easy to spot.
    """
    paths = {
        "app_links": app_links,
        "reader_links": reader_links,
        "memberships": memberships,
        "child_contracts": sales_contracts,
    }
    config = as_config(source)
    overrides = {
        role: Location("parquet", path) for role, path in paths.items() if path
    }
    tables = Tables(spark, replace(config, tables={**config.tables, **overrides}))
    publisher = Publisher(spark, resolve_output_folder(spark, output, "segmentation"))
    run_segmentation(tables, publisher, run_date, within=Period(first_day, last_day))
    return union_all(
        publisher.read(scored_output, run_date).withColumns(
            {
                "population": lit(population.name),
                "customer_id": col(population.id_column),
            }
        )
        for population, scored_output in SCORED_OUTPUTS.items()
    ).select(*_REPORT_COLUMNS)
