"""Lineage from published segments to the centres that produced them, using only the stored files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, struct, when

from kinseg.domain import Population
from kinseg.operators.centres import Centres, assign_nearest
from kinseg.operators.local import create_local_df
from kinseg.plans.run import CENTRE_OUTPUTS, SCORED_OUTPUTS
from kinseg.session import map_in_parallel
from kinseg.sources import SourceError
from kinseg.sources.sinks import Publisher

_LINEAGE_SCHEMA = """
    run_date date, population string, cluster int, feature string, cluster_label int, n_rows long,
    centre_mean double, customers long, mean_distance double
"""


class LineageError(SourceError):
    """Raised when published segments or their centres are missing or inconsistent with each other."""


def read_published_centres(
    publisher: Publisher, population: Population, run_date: date
) -> Centres:
    """Read the centres that a population was scored against on a run date."""
    if not publisher.folder.holds(CENTRE_OUTPUTS[population].folder(run_date)):
        raise LineageError(
            f"the {population.name} segments of {run_date} are published without their centres"
        )
    return Centres.from_frame(publisher.read(CENTRE_OUTPUTS[population], run_date))


def trace_run(
    publisher: Publisher, population: Population, run_date: date
) -> list[tuple]:
    """Validate a run by rescoring its published rows, and return one lineage row per centre and feature.

    A single scan validates and counts. Mismatched rows share one null group, so the size of the collected result
    depends only on the model.
    """
    centres = read_published_centres(publisher, population, run_date)
    segment = struct("cluster", "cluster_label")
    published_df = publisher.read(SCORED_OUTPUTS[population], run_date).withColumn(
        "published", segment
    )
    stats_df = (
        assign_nearest(published_df, centres, invalid="keep")
        .groupBy(when(col("published") == segment, col("cluster")))
        .agg(count("*"), avg("distance"))
    )
    stats = {
        cluster: (n_customers, mean_distance)
        for cluster, n_customers, mean_distance in stats_df.collect()
    }
    if None in stats:
        raise LineageError(
            f"{stats[None][0]} {population.name} rows of {run_date} disagree with the stored centres"
        )
    return [
        (
            run_date,
            population.name,
            cluster,
            feature,
            label,
            n_rows,
            mean,
            *stats.get(cluster, (0, None)),
        )
        for cluster, label, n_rows, means in centres.segments
        for feature, mean in zip(centres.features, means, strict=True)
    ]


def trace_published_runs(spark: SparkSession, source: str) -> DataFrame:
    """Return the centres of every run published in the ``source`` folder, with customer counts and mean distances.

    Only the stored files are read, because the meaning of a cluster number changes with the labelled sets. Raises
    ``LineageError`` if a run's centres are missing or would assign any published row to a different segment.
    """
    publisher = Publisher(spark, source)
    runs = [
        (population, day)
        for population, output in SCORED_OUTPUTS.items()
        for day in publisher.dates(output)
    ]
    if not runs:
        raise LineageError(f"no segments are published in {source}")
    lineage_per_run = map_in_parallel(
        spark, lambda run: trace_run(publisher, *run), runs
    )
    return create_local_df(
        spark, (row for rows in lineage_per_run for row in rows), _LINEAGE_SCHEMA
    )
