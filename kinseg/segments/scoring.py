"""Assign each customer to the segment with the nearest centre.

Distances are computed on unscaled features, so the monetary columns dominate for parents.
``parent_segments_standardised`` shows the effect of weighting all features equally.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kinseg.domain import CHILDREN, PARENTS, Population
from kinseg.features.profile import build_complete_profiles
from kinseg.features.reading import summarise_reading
from kinseg.functions.dates import ALL_TIME, Period
from kinseg.operators.centres import (
    Centres,
    assign_nearest,
    assign_nearest_vector,
    centres_schema,
    compute_vector_centres,
)
from kinseg.segments.labelled import compute_population_centres
from kinseg.session import run_in_parallel
from kinseg.sources import Source, Tables, read_table
from kinseg.sources.stored import BatchLog

EMBEDDING_WIDTH = 64


def build_features_and_centres(
    tables: Tables,
    population: Population,
    run_date: date,
    sample_size: int | None = None,
    within: Period = ALL_TIME,
) -> tuple[DataFrame, Centres]:
    """Build a population's features as of the run date, and its centres. ``within`` filters reading activity."""
    build_features = (
        build_complete_profiles
        if population == PARENTS
        else partial(summarise_reading, within=within)
    )
    features, centres = run_in_parallel(
        tables.spark,
        lambda: build_features(tables, run_date),
        lambda: compute_population_centres(tables, population, sample_size),
    )
    return features, centres


def get_pinned_centres(tables: Tables, population: Population, root: str) -> Centres:
    """Return the centres saved under ``root`` on the job's first run. New labels require a new output folder."""
    centres_log = BatchLog(
        tables.spark, f"{root}/centres", centres_schema(population.scoring_features)
    )
    if not centres_log.batches():
        centres = compute_population_centres(tables, population)
        centres.require_usable()
        centres_log.append(centres.to_frame(tables.spark).coalesce(1), "first-start")
    return Centres.from_frame(centres_log.read())


def score_parents(tables: Tables, run_date: date) -> DataFrame:
    """Score every complete buyer profile, adding ``cluster``, ``cluster_label`` and ``distance``."""
    return assign_nearest(*build_features_and_centres(tables, PARENTS, run_date))


def scored_children(tables: Tables, run_date: date) -> DataFrame:
    """Score the reading features of children of known age, adding ``cluster``, ``cluster_label`` and ``distance``."""
    return assign_nearest(
        *build_features_and_centres(tables, CHILDREN, run_date), invalid="skip"
    )


def vector_nearest_centre(
    spark: SparkSession, source: Source, width: int = EMBEDDING_WIDTH
) -> DataFrame:
    """Assign each embedding to its nearest labelled centre, for feature sets too wide to store as columns."""
    embeddings = read_table(spark, source, "embeddings")
    scored_df = assign_nearest_vector(
        embeddings,
        compute_vector_centres(embeddings, "label", "embedding", width),
        "embedding",
    )
    return scored_df.select("vec_id", "cluster", "cluster_label", "distance")
