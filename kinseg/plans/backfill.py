"""Backfill of child segments for historical run dates."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kinseg.domain import CHILDREN, DEFAULT_RUN_DATE
from kinseg.features.reading import READING_SOURCES, summarise_reading
from kinseg.functions.dates import monthly_dates
from kinseg.operators.centres import Centres
from kinseg.operators.relational import union_all
from kinseg.plans.run import publish_children
from kinseg.segments.labelled import compute_population_centres
from kinseg.segments.outputs import SCORED_CHILDREN
from kinseg.session import map_in_parallel, resolve_output_folder
from kinseg.sources import Source, Tables
from kinseg.sources.sinks import Publisher


def backfill_children(
    tables: Tables, centres: Centres, publisher: Publisher, run_dates: Sequence[date]
) -> None:
    """Publish the child outputs for each run date. Dates write to separate folders, so they run in parallel."""
    tables.require(*READING_SOURCES)

    def backfill_date(day: date) -> None:
        publish_children(summarise_reading(tables, day), centres, publisher, day)

    map_in_parallel(tables.spark, backfill_date, sorted(set(run_dates)))


def dated_output_backfill(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    months: int = 3,
    rewrite: int = 1,
) -> DataFrame:
    """Backfill child segments for the latest monthly run dates, and return them with the date as ``stnd_ymd``.

    The ``rewrite`` dates before the last are then republished, as they would be when late-arriving data falls in
    their windows. This overwrites only the folders for those dates.
    """
    tables = Tables(spark, source)
    centres = compute_population_centres(tables, CHILDREN)
    publisher = Publisher(spark, resolve_output_folder(spark, output, "child-segments"))
    run_dates = monthly_dates(run_date, months)
    backfill_children(tables, centres, publisher, run_dates)
    backfill_children(tables, centres, publisher, run_dates[-1 - rewrite : -1])
    columns = ("chldn_cstmr_id", "cluster", "cluster_label")
    return union_all(
        publisher.read(SCORED_CHILDREN, day).select(
            lit(day).alias("stnd_ymd"), *columns
        )
        for day in run_dates
    )
