"""Drift detection between the labelled sets and current customers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    get,
    greatest,
    least,
    lit,
    ln,
    posexplode,
    try_divide,
    when,
)

from kinseg.domain import CHILDREN, DEFAULT_RUN_DATE, PARENTS
from kinseg.features.profile import build_complete_profiles
from kinseg.functions.dates import add_months
from kinseg.functions.numeric import as_vector, filter_finite_rows, apply_sql_template
from kinseg.operators.centres import assign_nearest
from kinseg.operators.local import create_local_df
from kinseg.operators.ranks import compute_quantile_edges
from kinseg.operators.relational import share_of_group
from kinseg.operators.scaling import compute_feature_stats, unpivot_features
from kinseg.segments.labelled import compute_population_centres
from kinseg.segments.scoring import build_features_and_centres
from kinseg.sources import Source, Tables

DRIFT_BINS = 10
# Lower bound on bin shares, since an empty bin would make the stability index infinite.
MIN_BIN_SHARE = 0.0001


def child_centre_drift(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure the shift of each child segment's current feature means from its centre, in standard deviations."""
    tables = Tables(spark, source)
    children, centres = build_features_and_centres(tables, CHILDREN, run_date)
    features = list(centres.features)
    current_means = (
        assign_nearest(
            children.filter(col("chldn_cstmr_id").isNotNull()), centres, invalid="skip"
        )
        .groupBy("cluster")
        .agg(count("*").alias("children"), *apply_sql_template(features, "avg({})"))
        .unpivot(["cluster", "children"], features, "feature", "current_mean")
    )
    return (
        centres.to_frame(spark)
        .unpivot("cluster", features, "feature", "centre_mean")
        .join(
            compute_feature_stats(tables[CHILDREN.labelled_table], features), "feature"
        )
        .join(current_means, ["cluster", "feature"], "left")
        .select(
            "cluster",
            "feature",
            "centre_mean",
            coalesce("children", lit(0)).alias("children"),
            "current_mean",
            ((col("current_mean") - col("centre_mean")) / col("scale")).alias("shift"),
        )
    )


def _count_rows_per_bin(
    df: DataFrame, edges: dict[str, list[float]], alias: str
) -> DataFrame:
    """Count the rows of ``df`` by feature index (``place``) and ``bin``, excluding missing values."""
    bin_index = sum(
        coalesce((get("edges", i) < col("value")).cast("int"), lit(0))
        for i in range(DRIFT_BINS)
    )
    return (
        df.select(posexplode(as_vector(list(edges))).alias("place", "value"))
        .transform(filter_finite_rows, ["value"])
        .withColumn(
            "edges",
            get(lit(list(edges.values())).cast("array<array<double>>"), "place"),
        )
        .groupBy("place", bin_index.alias("bin"))
        .agg(count("*").alias(alias))
    )


def compute_stability_index(
    baseline: DataFrame, current: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's population stability index (``psi``), using the baseline's exact deciles as bin edges."""
    deciles = dict(
        compute_quantile_edges(
            unpivot_features(baseline, [], features), ["feature"], "value", DRIFT_BINS
        ).collect()
    )
    edges = {name: sorted(set(deciles.get(name, ()))) for name in features}
    bin_rows = [
        (feature_index, name, bin_index)
        for feature_index, name in enumerate(features)
        for bin_index in range(len(edges[name]) + 1)
    ]
    bin_counts = (
        create_local_df(
            baseline.sparkSession, bin_rows, "place int, feature string, bin int"
        )
        .join(_count_rows_per_bin(baseline, edges, "old"), ["place", "bin"], "left")
        .join(_count_rows_per_bin(current, edges, "new"), ["place", "bin"], "left")
        .fillna(0)
    )
    p, q = (
        greatest(
            try_divide(column, F.sum(column).over(Window.partitionBy("feature"))),
            lit(MIN_BIN_SHARE),
        )
        for column in ("old", "new")
    )
    return (
        bin_counts.withColumn("term", (q - p) * ln(q / p))
        .groupBy("feature")
        .agg(
            F.sum("old").alias("n_old"),
            F.sum("new").alias("n_new"),
            count("*").cast("int").alias("n_bins"),
            when(least(F.sum("old"), F.sum("new")) > 0, F.sum("term")).alias("psi"),
        )
    )


def parent_feature_drift(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Measure each feature's distribution drift between the labelled parents and current profiles.

    A ``psi`` above about 0.25 is commonly treated as a signal to relabel.
    """
    tables = Tables(spark, source)
    return compute_stability_index(
        tables[PARENTS.labelled_table],
        build_complete_profiles(tables, run_date),
        PARENTS.features,
    )


def parent_segment_migration(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    months: int = 6,
) -> DataFrame:
    """Count parent transitions between segments over the last ``months`` months. A null segment means unscored."""
    tables = Tables(spark, source)
    centres = compute_population_centres(tables, PARENTS)

    def assign_segments(profiles: DataFrame, alias: str) -> DataFrame:
        return assign_nearest(profiles, centres).select(
            "prnts_cstmr_id", col("cluster").alias(alias)
        )

    previous_segments = assign_segments(
        build_complete_profiles(tables, add_months(run_date, -months), hindsight=True),
        "from_cluster",
    )
    return (
        previous_segments.join(
            assign_segments(build_complete_profiles(tables, run_date), "to_cluster"),
            "prnts_cstmr_id",
            "full",
        )
        .groupBy("from_cluster", "to_cluster")
        .agg(count("*").alias("parents"))
        .withColumn("share", share_of_group("parents", "from_cluster"))
    )
