"""Refine existing segment centres or fit new ones from the data."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, monotonically_increasing_id

from kinseg.domain import CHILDREN, DEFAULT_RUN_DATE, PARENTS
from kinseg.functions.numeric import filter_finite_rows
from kinseg.operators.centres import (
    Centre,
    Centres,
    assign_nearest,
    compute_segment_centres,
)
from kinseg.operators.kmeans import (
    add_centre,
    compute_cluster_stats,
    run_iterations,
    sample_candidate_centres,
    fit_until_converged,
    init_centres,
)
from kinseg.operators.local import build_double_schema, create_local_df
from kinseg.operators.medians import compute_geometric_medians
from kinseg.operators.points import cached_points
from kinseg.operators.scaling import Scaler
from kinseg.segments.labelled import SAMPLE_SEED, compute_population_centres
from kinseg.segments.scoring import build_features_and_centres
from kinseg.session import materialise, resolve_output_folder
from kinseg.sources import Source, Tables, read_table
from kinseg.sources.schemas import get_schema_ddl
from kinseg.sources.sinks import DatedOutput, Publisher

# k-means has converged when another iteration would reduce its cost by less than this fraction.
SWEEP_TOLERANCE = 1e-3
DISCOVERY_TOLERANCE = 1e-4
MEDIAN_TOLERANCE = 5e-4

DISCOVERED_PARENTS = DatedOutput(
    "discovered_parents",
    "parents_labelled_{day}.csv",
    get_schema_ddl(PARENTS.labelled_table),
)


def child_centre_refinement(
    spark: SparkSession, source: Source, passes: int = 10
) -> DataFrame:
    """Refine the labelled child centres with ``passes`` k-means iterations and report how far each ``moved``.

    A large shift indicates a label that is poorly supported by the data.
    """
    tables = Tables(spark, source)
    features = CHILDREN.features
    centres = compute_population_centres(tables, CHILDREN).usable
    rows = []
    if centres:
        initial_centres = np.array([centre.means for centre in centres])
        with cached_points(
            filter_finite_rows(tables[CHILDREN.labelled_table], features), features
        ) as points:
            fit = run_iterations(points, initial_centres, passes)
        results = zip(
            centres,
            fit.n_rows,
            np.linalg.norm(fit.means - initial_centres, axis=1),
            fit.means,
            strict=True,
        )
        rows = [
            (centre.cluster, centre.label, int(n_rows), shift, *mean)
            for centre, n_rows, shift, mean in results
        ]
    return create_local_df(
        spark,
        rows,
        f"cluster int, cluster_label int, n_rows long, moved double, {build_double_schema(features)}",
    )


def segment_count_sweep(
    spark: SparkSession, source: Source, max_segments: int = 8
) -> DataFrame:
    """Run k-means on the labelled children for each k from 2 to ``max_segments``, ignoring the labels.

    Use the elbow method on ``within_ss`` to choose the number of segments. All models are fitted in the
    same passes over the data.
    """
    features = CHILDREN.features
    labelled = filter_finite_rows(
        read_table(spark, source, CHILDREN.labelled_table), features
    )
    rng = np.random.default_rng(SAMPLE_SEED)
    with cached_points(labelled, features) as points:
        k_values, fits = range(2, min(max_segments, points.n_distinct) + 1), []
        if k_values:
            candidates = sample_candidate_centres(points, k_values[-1], SAMPLE_SEED)
            fits = fit_until_converged(
                points,
                [init_centres(*candidates, k, rng) for k in k_values],
                SWEEP_TOLERANCE,
            )
        for i in range(1, len(fits)):
            # A higher cost than at k - 1 means a local minimum. Adding a centre to that fit cannot increase its cost.
            if fits[i].cost > fits[i - 1].cost:
                warm_start = add_centre(*candidates, fits[i - 1].centres, rng)
                (fits[i],) = fit_until_converged(points, [warm_start], SWEEP_TOLERANCE)
    rows = [
        (
            len(fit.centres),
            segment,
            int(fit.n_rows[segment]),
            fit.within_ss[segment],
            *centre,
        )
        for fit in fits
        for segment, centre in enumerate(fit.centres)
    ]
    return create_local_df(
        spark,
        rows,
        f"k int, segment int, n_rows long, within_ss double, {build_double_schema(features)}",
    )


def refit_centres(
    df: DataFrame, scaler: Scaler, old_cluster_col: str, k: int
) -> Centres:
    """Fit at most ``k`` non-empty clusters on the standardised features and return their unscaled centres.

    k-means starts from a fresh initialisation. If it does not improve on the old cluster means, it is warm-started
    from those instead, so the result is never worse than the old clustering.
    """
    old_centres = compute_segment_centres(df, old_cluster_col, scaler.features)
    if not old_centres.segments:
        return old_centres
    old_means = (
        np.array([centre.means for centre in old_centres.segments]) - scaler.means
    ) / scaler.scales
    with cached_points(df, scaler.features, scaler) as points:
        candidates = sample_candidate_centres(points, k, SAMPLE_SEED)
        initial_centres = init_centres(
            *candidates, min(k, len(candidates[0])), np.random.default_rng(SAMPLE_SEED)
        )
        (best_fit,) = fit_until_converged(
            points, [initial_centres], DISCOVERY_TOLERANCE
        )
        # The margin stops floating-point noise from breaking ties between equal fits, keeping reruns deterministic.
        if best_fit.cost > compute_cluster_stats(points, [old_means])[0].cost * (
            1 - 1e-9
        ):
            (best_fit,) = fit_until_converged(points, [old_means], DISCOVERY_TOLERANCE)
    raw_centres = best_fit.centres * scaler.scales + scaler.means
    clusters = [
        (int(n_rows), tuple(centre))
        for n_rows, centre in zip(best_fit.n_rows, raw_centres, strict=True)
        if n_rows
    ]
    return Centres(
        scaler.features,
        tuple(Centre(i, i, *cluster) for i, cluster in enumerate(clusters)),
    )


def parent_segment_discovery(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
) -> DataFrame:
    """Recluster the standardised parent profiles as of the run date and return each parent's old and new cluster.

    Also publishes the profiles with their new labels, in a format that a later run can use as its labelled set.
    """
    profiles, centres = build_features_and_centres(
        Tables(spark, source), PARENTS, run_date
    )
    profiles = materialise(
        assign_nearest(profiles, centres).withColumnRenamed("cluster", "old_cluster")
    )
    scaler = Scaler.fit(profiles, PARENTS.features)
    new_centres = refit_centres(profiles, scaler, "old_cluster", len(centres.segments))
    reassigned = assign_nearest(profiles, new_centres, scaler.scales, invalid="keep")

    publisher = Publisher(
        spark, resolve_output_folder(spark, output, "discovered-segments")
    )
    publisher.publish(
        DISCOVERED_PARENTS,
        run_date,
        reassigned.withColumn("row_id", monotonically_increasing_id()),
    )
    return reassigned.select(
        "prnts_cstmr_id", "old_cluster", col("cluster").alias("new_cluster")
    )


def parent_median_centres(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each labelled parent segment's geometric median, which is robust to spend outliers and label noise."""
    features = PARENTS.scoring_features
    labelled = filter_finite_rows(
        read_table(spark, source, PARENTS.labelled_table), ["cluster", *features]
    )
    medians = compute_geometric_medians(labelled, "cluster", features, MEDIAN_TOLERANCE)
    return create_local_df(
        spark,
        [
            (median.label, median.n_rows, median.total_distance, *median.point)
            for median in medians
        ],
        f"cluster_label int, n_rows long, total_distance double, {build_double_schema(features)}",
    )
