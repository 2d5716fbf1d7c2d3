"""Find lookalike parents with nearest-neighbour search."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from kinseg.domain import DEFAULT_RUN_DATE, PARENTS
from kinseg.features.profile import build_complete_profiles
from kinseg.functions.numeric import as_vector
from kinseg.operators.neighbours import find_nearest_neighbours
from kinseg.operators.scaling import standardise
from kinseg.session import materialise
from kinseg.sources import Source, Tables


def lookalike_parents(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    top: int = 10,
) -> DataFrame:
    """Find each parent's nearest neighbours by standardised profile, for campaign audience expansion.

    The search is approximate and may miss a few true nearest neighbours, but the returned distances are exact.
    """
    profiles = standardise(
        materialise(build_complete_profiles(Tables(spark, source), run_date)),
        PARENTS.features,
    )
    points = profiles.select(
        col("prnts_cstmr_id").alias("id"), as_vector(PARENTS.features).alias("vector")
    )
    return find_nearest_neighbours(points, top).toDF(
        "prnts_cstmr_id", "neighbour_rank", "neighbour_id", "distance"
    )
