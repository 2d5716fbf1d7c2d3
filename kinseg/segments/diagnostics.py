"""Diagnostics for segment separation and assignment confidence."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    count,
    desc,
    element_at,
    get,
    lit,
    sqrt,
    try_divide,
    zip_with,
)

from kinseg.domain import CHILDREN, DEFAULT_RUN_DATE, PARENTS, POPULATIONS, Population
from kinseg.functions.numeric import as_vector, filter_finite_rows
from kinseg.operators.centres import (
    assign_nearest,
    compute_segment_centres,
    with_nearest_centres,
)
from kinseg.operators.relational import share_of_group, get_top_n_per_group, union_all
from kinseg.operators.scaling import Scaler
from kinseg.operators.silhouette import compute_silhouette_scores
from kinseg.segments.labelled import (
    SAMPLE_SIZE,
    compute_population_centres,
    map_labelled_sets,
)
from kinseg.segments.scoring import build_features_and_centres
from kinseg.session import map_in_parallel
from kinseg.sources import Source, Tables, read_table


def parent_segments_standardised(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compare each parent's segment assignment using standardised versus raw scoring features."""
    tables = Tables(spark, source)
    profiles, centres = build_features_and_centres(tables, PARENTS, run_date)
    scaler = Scaler.fit(tables[PARENTS.labelled_table], PARENTS.scoring_features)
    raw_assignments = assign_nearest(profiles, centres).withColumnRenamed(
        "cluster", "raw_cluster"
    )
    has_changed = (col("cluster") != col("raw_cluster")).alias("changed")
    rescored = assign_nearest(raw_assignments, centres, scaler.scales)
    return rescored.select(
        "prnts_cstmr_id", "raw_cluster", "cluster", "distance", has_changed
    )


def child_assignment_margins(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return each child's two nearest segments. A ``distance_ratio`` near 1 indicates an ambiguous assignment."""
    children, centres = build_features_and_centres(
        Tables(spark, source), CHILDREN, run_date
    )
    nearest = get("nearest", 0)
    second_nearest = get("nearest", 1)
    return (
        with_nearest_centres(
            filter_finite_rows(children, centres.features), centres, "nearest", count=2
        )
        .select(
            "chldn_cstmr_id",
            nearest.cluster.alias("cluster"),
            sqrt(nearest.squared_distance).alias("distance"),
            second_nearest.cluster.alias("second_cluster"),
            sqrt(second_nearest.squared_distance).alias("second_distance"),
        )
        .withColumn("distance_ratio", try_divide("distance", "second_distance"))
    )


def parent_segment_outliers(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    top: int = 20,
) -> DataFrame:
    """Return the parents farthest from their segment centre, each with the feature that deviates most."""
    profiles, centres = build_features_and_centres(
        Tables(spark, source), PARENTS, run_date
    )
    scored = assign_nearest(profiles, centres)
    outliers = get_top_n_per_group(
        scored, ["cluster"], [desc("distance"), "prnts_cstmr_id"], top, "outlier_rank"
    )
    feature_vector = as_vector(centres.features)
    max_deviation_position = array_position("gaps", array_max("gaps")).cast("int")
    return (
        outliers.join(
            centres.to_frame(spark).select("cluster", feature_vector.alias("centre")),
            "cluster",
            "left",
        )
        .withColumn(
            "gaps",
            zip_with(
                feature_vector, "centre", lambda value, centre: F.abs(value - centre)
            ),
        )
        .withColumn(
            "top_feature",
            element_at(lit(list(centres.features)), max_deviation_position),
        )
        .select("cluster", "outlier_rank", "prnts_cstmr_id", "distance", "top_feature")
    )


def label_agreement(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the confusion matrix of given labels against nearest-centre assignments for each labelled set."""

    def compute_confusion_matrix(
        labelled: DataFrame, population: Population
    ) -> DataFrame:
        centres = compute_segment_centres(
            labelled, "cluster", population.scoring_features
        )
        ground_truth = filter_finite_rows(
            labelled, ["cluster", *centres.features]
        ).withColumnRenamed("cluster", "given_label")
        return (
            assign_nearest(ground_truth, centres, invalid="keep")
            .groupBy("given_label", col("cluster_label").alias("assigned_label"))
            .agg(count("*").alias("n_rows"))
            .withColumn("share", share_of_group("n_rows", "given_label"))
        )

    return map_labelled_sets(spark, source, compute_confusion_matrix)


def sampled_scoring_agreement(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    sample_size: int = SAMPLE_SIZE,
) -> DataFrame:
    """Count current customers who keep or change their label when the centres are computed from a sample.

    Use this to assess the impact of running with ``sample_size`` before relying on it.
    """
    tables = Tables(spark, source)

    def compare_assignments(population: Population) -> DataFrame:
        customers, centres = build_features_and_centres(tables, population, run_date)
        scored = assign_nearest(customers, centres, invalid="skip").withColumnRenamed(
            "cluster_label", "full_label"
        )
        return (
            assign_nearest(
                scored,
                compute_population_centres(tables, population, sample_size),
                invalid="keep",
            )
            .withColumn("population", lit(population.name))
            .groupBy(
                "population", "full_label", col("cluster_label").alias("sampled_label")
            )
            .agg(count("*").alias("customers"))
            .withColumn("share", share_of_group("customers", "full_label"))
        )

    return union_all(map_in_parallel(spark, compare_assignments, POPULATIONS))


def child_segment_silhouette(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the mean silhouette score of each labelled child segment.

    A score near 1 indicates a well-separated segment; 0 or less indicates overlap with other segments.
    """
    return compute_silhouette_scores(
        read_table(spark, source, CHILDREN.labelled_table), "cluster", CHILDREN.features
    )
