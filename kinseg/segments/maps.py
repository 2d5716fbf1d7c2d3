"""2D projections of the labelled datasets, used to check whether the segments form distinct clusters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from kinseg.domain import CHILDREN, PARENTS, Population
from kinseg.operators.neighbour_map import build_neighbour_map
from kinseg.operators.projection import project_2d
from kinseg.segments.labelled import map_labelled_sets
from kinseg.session import save_scratch
from kinseg.sources import Source, read_table


def compute_projected_centres(positions: DataFrame, label_column: str) -> DataFrame:
    """Return the row count (``n_rows``) and mean ``x`` and ``y`` for each ``cluster_label``."""
    by_label = positions.filter(col(label_column).isNotNull()).groupBy(
        col(label_column).alias("cluster_label")
    )
    return by_label.agg(
        count("*").alias("n_rows"), avg("x").alias("x"), avg("y").alias("y")
    )


def parent_projection_2d(spark: SparkSession, source: Source) -> DataFrame:
    """Project the labelled parent dataset onto the first two principal components of its standardised features."""
    labelled_df = read_table(spark, source, PARENTS.labelled_table)
    return project_2d(labelled_df, PARENTS.features).select(
        "row_id", "cluster", "x", "y"
    )


def child_projection_2d(spark: SparkSession, source: Source) -> DataFrame:
    """Project the labelled child dataset onto the first two principal components of its standardised features."""
    labelled_df = read_table(spark, source, CHILDREN.labelled_table)
    return project_2d(labelled_df, CHILDREN.features).select(
        "row_id", "cluster", "x", "y"
    )


def projected_segment_centres(spark: SparkSession, source: Source) -> DataFrame:
    """Return the mean position of each parent and child segment in its population's 2D PCA projection."""

    def project_centres(labelled_df: DataFrame, population: Population) -> DataFrame:
        return compute_projected_centres(
            project_2d(labelled_df, population.features), "cluster"
        )

    return map_labelled_sets(spark, source, project_centres)


def neighbour_map_2d(spark: SparkSession, source: Source) -> DataFrame:
    """Embed all rows of each labelled dataset with nested t-SNE, placing similar customers close together.

    Each row has its own position, ``x`` and ``y``, and its segment's mean position, ``segment_x`` and
    ``segment_y``, which is null for an unlabelled row. The two populations are embedded separately.
    """

    def embed_population(labelled_df: DataFrame, population: Population) -> DataFrame:
        features_df = labelled_df.select(
            "row_id", col("cluster").alias("cluster_label"), *population.features
        )
        positions = save_scratch(build_neighbour_map(features_df, population.features))
        centres = compute_projected_centres(
            positions, "cluster_label"
        ).withColumnsRenamed({"x": "segment_x", "y": "segment_y"})
        # Writing the centres gives Spark accurate size statistics, so it broadcasts them and avoids a shuffle.
        joined_df = positions.join(save_scratch(centres), "cluster_label", "left")
        return joined_df.select(
            "row_id", "cluster_label", "x", "y", "segment_x", "segment_y"
        )

    return map_labelled_sets(spark, source, embed_population)
