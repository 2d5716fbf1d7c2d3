"""The segmentation pipeline for parents and children: build features, compute centres, score and publish."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from kinseg.domain import CHILDREN, DEFAULT_RUN_DATE, PARENTS, POPULATIONS, Population
from kinseg.features.profile import PROFILE_SOURCES, build_complete_profiles
from kinseg.features.reading import READING_SOURCES, summarise_reading
from kinseg.functions.dates import ALL_TIME, Period
from kinseg.functions.numeric import all_finite
from kinseg.operators.centres import Centres, assign_nearest
from kinseg.operators.projection import project_2d
from kinseg.operators.relational import union_all
from kinseg.plans.progress import RunProgress
from kinseg.segments.labelled import compute_population_centres, load_labelled_rows
from kinseg.segments.maps import compute_projected_centres
from kinseg.segments.outputs import (
    CHILD_CENTRES,
    PARENT_CENTRES,
    SCORED_CHILDREN,
    SCORED_PARENTS,
    UNSCORED_CHILDREN,
)
from kinseg.segments.scoring import build_features_and_centres
from kinseg.session import (
    map_in_parallel,
    materialise,
    resolve_output_folder,
    run_in_parallel,
)
from kinseg.sources import Source, Tables
from kinseg.sources.sinks import DatedOutput, Publisher, preview

SCORED_OUTPUTS = {PARENTS: SCORED_PARENTS, CHILDREN: SCORED_CHILDREN}
CENTRE_OUTPUTS = {PARENTS: PARENT_CENTRES, CHILDREN: CHILD_CENTRES}
PARENT_OUTPUTS = (SCORED_PARENTS, PARENT_CENTRES)
CHILD_OUTPUTS = (SCORED_CHILDREN, UNSCORED_CHILDREN, CHILD_CENTRES)


def build_parent_outputs(
    profiles: DataFrame, centres: Centres
) -> dict[DatedOutput, DataFrame]:
    """Build the parent outputs: the scored parents and, for lineage, the centres used to score them."""
    centres_df = centres.to_frame(profiles.sparkSession).coalesce(1)
    return {
        SCORED_PARENTS: assign_nearest(profiles, centres),
        PARENT_CENTRES: centres_df,
    }


def build_child_outputs(
    features: DataFrame, centres: Centres
) -> dict[DatedOutput, DataFrame]:
    """Build all child outputs, materialising the features so that they are computed only once."""
    features = materialise(features)
    return {
        SCORED_CHILDREN: assign_nearest(features, centres, invalid="skip"),
        UNSCORED_CHILDREN: features.filter(~all_finite(features, centres.features)),
        CHILD_CENTRES: centres.to_frame(features.sparkSession).coalesce(1),
    }


def _publish_all(
    outputs: dict[DatedOutput, DataFrame], publisher: Publisher, run_date: date
) -> None:
    map_in_parallel(
        publisher.spark,
        lambda output: publisher.publish(output, run_date, outputs[output]),
        list(outputs),
    )


def publish_children(
    features: DataFrame, centres: Centres, publisher: Publisher, run_date: date
) -> None:
    """Score the child features and publish all child outputs for a run date."""
    _publish_all(build_child_outputs(features, centres), publisher, run_date)


def run_segmentation(
    tables: Tables,
    publisher: Publisher,
    run_date: date,
    sample_size: int | None = None,
    within: Period = ALL_TIME,
) -> dict[Population, Centres]:
    """Publish all outputs for a run date, or only the pending ones when resuming, and return the centres.

    All sources and both sets of centres are validated before any file is written. The parent and child branches
    then run in parallel, and a failure in one does not prevent the other from finishing. ``within`` restricts
    the date range of the reading features.
    """
    tables.require(
        *PROFILE_SOURCES,
        *READING_SOURCES,
        *[population.labelled_table for population in POPULATIONS],
    )
    models = map_in_parallel(
        tables.spark,
        lambda population: compute_population_centres(tables, population, sample_size),
        POPULATIONS,
    )
    centres = dict(zip(POPULATIONS, models, strict=True))
    for population in POPULATIONS:
        centres[population].require_usable()
        preview(tables[population.labelled_table], f"Labelled {population.name} set")
    progress = RunProgress(
        publisher.folder, run_date, (*PARENT_OUTPUTS, *CHILD_OUTPUTS)
    )

    def publish_pending(outputs: dict[DatedOutput, DataFrame]) -> None:
        def publish(output: DatedOutput) -> None:
            publisher.publish(output, run_date, outputs[output])
            progress.record(output)

        map_in_parallel(tables.spark, publish, progress.pending(outputs))

    def segment_parents() -> None:
        if progress.pending(PARENT_OUTPUTS):
            profiles = materialise(build_complete_profiles(tables, run_date))
            preview(profiles, "Buyer profile")
            publish_pending(build_parent_outputs(profiles, centres[PARENTS]))

    def segment_children() -> None:
        if progress.pending(CHILD_OUTPUTS):
            publish_pending(
                build_child_outputs(
                    summarise_reading(tables, run_date, within), centres[CHILDREN]
                )
            )

    run_in_parallel(tables.spark, segment_parents, segment_children)
    return centres


def read_published_segments(publisher: Publisher, run_date: date) -> DataFrame:
    """Read every customer's segment from the published outputs for a run date."""
    return union_all(
        publisher.read(output, run_date).select(
            lit(population.name).alias("population"),
            col(population.id_column).alias("customer_id"),
            "cluster",
            "cluster_label",
        )
        for population, output in SCORED_OUTPUTS.items()
    )


def segmentation_run(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    sample_size: int | None = None,
    show_positions: bool = False,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Run the full pipeline: score parents and children, publish all dated outputs, and return the segment sizes.

    If the last run for this date was interrupted, only its pending outputs are written. With ``sample_size``, the
    centres are computed from a sample of each labelled set. The centres and a few scored rows are printed, and
    ``show_positions`` also prints each segment's position in the 2D projection. ``first_day`` and ``last_day``
    restrict the five-month lookback window of the reading features.
    """
    tables = Tables(spark, source)
    publisher = Publisher(spark, resolve_output_folder(spark, output, "segmentation"))
    centres = run_segmentation(
        tables, publisher, run_date, sample_size, Period(first_day, last_day)
    )
    for population, model in centres.items():
        preview(
            model.to_frame(spark),
            f"Centres of the {population.name} segments",
            len(model.segments),
        )
        preview(
            publisher.read(SCORED_OUTPUTS[population], run_date),
            f"Scored {population.name} rows",
        )
        if show_positions:
            positions = project_2d(
                load_labelled_rows(tables, population, sample_size), population.features
            )
            title = f"Positions of the {population.name} segments"
            preview(
                compute_projected_centres(positions, "cluster"),
                title,
                len(model.segments),
            )
    segments = union_all(
        model.to_frame(spark).select(
            lit(population.name).alias("population"), "cluster", "cluster_label"
        )
        for population, model in centres.items()
    )
    customers = read_published_segments(publisher, run_date).withColumn(
        "scored", lit(True)
    )
    return (
        union_all([segments, customers])
        .groupBy(*segments.columns)
        .agg(count("scored").alias("customers"))
    )


def parent_segmentation(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    sample_size: int | None = None,
) -> DataFrame:
    """Assign each parent with a complete profile to the nearest segment, and publish the results and centres as CSV.

    ``cluster`` is the zero-based index of the segment's label; ``cluster_label`` is the label itself.
    """
    outputs = build_parent_outputs(
        *build_features_and_centres(
            Tables(spark, source), PARENTS, run_date, sample_size
        )
    )
    publisher = Publisher(
        spark, resolve_output_folder(spark, output, "parent-segments")
    )
    _publish_all(outputs, publisher, run_date)
    return publisher.read(SCORED_PARENTS, run_date)


def child_segmentation(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    output: str | None = None,
    sample_size: int | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Assign each child with recent reading activity to the nearest segment, and publish the results and centres.

    Children with an unknown age cannot be scored, and are written to a quarantine output instead of failing the run.
    ``first_day`` and ``last_day`` restrict the five-month lookback window of the reading features.
    """
    within = Period(first_day, last_day)
    features, centres = build_features_and_centres(
        Tables(spark, source), CHILDREN, run_date, sample_size, within
    )
    publisher = Publisher(spark, resolve_output_folder(spark, output, "child-segments"))
    publish_children(features, centres, publisher, run_date)
    return publisher.read(SCORED_CHILDREN, run_date)
