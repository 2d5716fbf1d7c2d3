"""Samples, centres and statistics of the two labelled sets."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, get, lit, percentile_approx, when

from kinseg.domain import CHILDREN, DEFAULT_RUN_DATE, PARENTS, POPULATIONS, Population
from kinseg.operators.centres import Centres, compute_segment_centres
from kinseg.operators.relational import union_all
from kinseg.operators.sampling import seeded_sample
from kinseg.operators.scaling import (
    compute_feature_stats,
    unpivot_features,
    standardise,
)
from kinseg.segments.outputs import CHILD_CENTRES
from kinseg.session import map_in_parallel, resolve_output_folder
from kinseg.sources import Source, Tables, read_table
from kinseg.sources.sinks import Publisher

SAMPLE_SIZE = 5000
SAMPLE_SEED = 42
# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def map_labelled_sets(
    spark: SparkSession,
    source: Source,
    transform: Callable[[DataFrame, Population], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each labelled set and union the results, with ``population`` as the first column."""

    def process_population(population: Population) -> DataFrame:
        result = transform(
            read_table(spark, source, population.labelled_table), population
        )
        return result.select(lit(population.name).alias("population"), "*")

    return union_all(map_in_parallel(spark, process_population, POPULATIONS))


def draw(
    labelled: DataFrame, size: int = SAMPLE_SIZE, seed: int = SAMPLE_SEED
) -> DataFrame:
    """Return a deterministic sample of a labelled set, or the full set if it has at most ``size`` rows."""
    return seeded_sample(labelled, size, seed, ["row_id"], allow_fewer=True)


def load_labelled_rows(
    tables: Tables, population: Population, sample_size: int | None = None
) -> DataFrame:
    """Load a population's full labelled set, or a sample if ``sample_size`` is given."""
    labelled = tables[population.labelled_table]
    return draw(labelled, sample_size) if sample_size else labelled


def compute_population_centres(
    tables: Tables, population: Population, sample_size: int | None = None
) -> Centres:
    """Compute a population's segment centres from the rows returned by ``load_labelled_rows``."""
    return compute_segment_centres(
        load_labelled_rows(tables, population, sample_size),
        "cluster",
        population.scoring_features,
    )


def parent_segment_centres(spark: SparkSession, source: Source) -> DataFrame:
    """Return the centres used to score parents: the means of the 8 scoring features in each labelled segment."""
    return compute_population_centres(Tables(spark, source), PARENTS).to_frame(spark)


def child_segment_centres(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Compute the means of the 10 features per labelled child segment and publish them as CSV for the run date."""
    publisher = Publisher(spark, resolve_output_folder(spark, output, "child-centres"))
    publisher.publish(
        CHILD_CENTRES,
        run_date,
        compute_population_centres(Tables(spark, source), CHILDREN)
        .to_frame(spark)
        .coalesce(1),
    )
    return publisher.read(CHILD_CENTRES, run_date)


def training_sample(
    spark: SparkSession, source: Source, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Return a deterministic uniform sample of each labelled set for manual review."""

    def sample_population(labelled: DataFrame, population: Population) -> DataFrame:
        customer_id = col(population.id_column).alias("customer_id")
        return draw(labelled, sample_size).select(
            "draw_no", "row_id", customer_id, "cluster"
        )

    return map_labelled_sets(spark, source, sample_population)


def sampled_centres(
    spark: SparkSession, source: Source, sample_size: int = SAMPLE_SIZE
) -> DataFrame:
    """Compare each segment's feature means between the sample and the full labelled set to show sampling error."""

    def compare_means(labelled: DataFrame, population: Population) -> DataFrame:
        sampled_ids = draw(labelled.select("row_id"), sample_size)
        flagged_rows = labelled.filter(col("cluster").isNotNull()).join(
            sampled_ids, "row_id", "left"
        )
        sampled_value = when(col("draw_no").isNotNull(), col("value"))
        return (
            unpivot_features(
                flagged_rows, ["cluster", "draw_no"], population.scoring_features
            )
            .groupBy(col("cluster").alias("cluster_label"), "feature")
            .agg(
                avg("value").alias("full_mean"),
                count(sampled_value).alias("n_sampled"),
                avg(sampled_value).alias("sample_mean"),
            )
        )

    return map_labelled_sets(spark, source, compare_means)


def feature_scaling_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return the standardisation statistics (count, mean, spread and scale) for each feature of both labelled sets."""
    return map_labelled_sets(
        spark,
        source,
        lambda labelled, population: compute_feature_stats(
            labelled, population.features
        ),
    )


def parent_features_standardised(spark: SparkSession, source: Source) -> DataFrame:
    """Standardise all 13 features of the labelled parents so that amounts do not dominate counts."""
    return standardise(
        read_table(spark, source, PARENTS.labelled_table), PARENTS.features
    )


def approx_segment_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate p10, p50 and p90 of each feature per labelled parent segment, with at most 0.1% rank error."""
    labelled = read_table(spark, source, PARENTS.labelled_table).filter(
        col("cluster").isNotNull()
    )
    percentiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    return (
        unpivot_features(labelled, ["cluster"], PARENTS.features)
        .groupBy(col("cluster").alias("cluster_label"), "feature")
        .agg(
            count("value").alias("n_values"),
            percentile_approx(
                "value", list(percentiles.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: get("quantiles", index) for index, name in enumerate(percentiles)}
        )
        .drop("quantiles")
    )
