"""Tests for lineage from published rows to stored cluster centres, and for segmentation across source systems."""

from datetime import date

import pytest
from pyspark.sql.types import StructType

from kinseg.domain import CHILD_FEATURES
from kinseg.operators.centres import Centre, Centres
from kinseg.operators.local import create_local_df
from kinseg.plans import segment_from_systems, trace_published_runs
from kinseg.plans.lineage import LineageError
from kinseg.segments.outputs import CHILD_CENTRES, SCORED_CHILDREN
from kinseg.sources import SourceError
from kinseg.sources.sinks import Publisher
from tests.support import to_sorted_rows, write_table

DAY = date(2024, 8, 12)
NO_READING = (0,) * (len(CHILD_FEATURES) - 1)


def publish(spark, root, children, mean_ages: dict | None) -> None:
    """Publish children from (age, cluster, label) tuples and, if given, centres from a label-to-mean-age mapping."""
    publisher = Publisher(spark, str(root))
    schema = ", ".join(
        f"{name} int" for name in (*CHILD_FEATURES, "cluster", "cluster_label")
    )
    children_df = create_local_df(
        spark, [(age, *NO_READING, *segment) for age, *segment in children], schema
    )
    publisher.publish(
        SCORED_CHILDREN, DAY, children_df.to(StructType.fromDDL(SCORED_CHILDREN.schema))
    )
    if mean_ages:
        centres = (
            Centre(index, label, 9, (age, *NO_READING))
            for index, (label, age) in enumerate(mean_ages.items())
        )
        publisher.publish(
            CHILD_CENTRES, DAY, Centres(CHILD_FEATURES, tuple(centres)).to_frame(spark)
        )


def test_lineage_includes_unused_and_invalid_centres(spark, tmp_path):
    publish(spark, tmp_path, [(7, 1, 4), (10, 1, 4)], {2: None, 4: 8.0, 9: 12.0})
    age_lineage_df = trace_published_runs(spark, str(tmp_path)).filter(
        "feature = 'age'"
    )
    assert to_sorted_rows(age_lineage_df) == [
        (DAY, "child", 0, "age", 2, 9, None, 0, None),
        (DAY, "child", 1, "age", 4, 9, 8.0, 2, 1.5),
        (DAY, "child", 2, "age", 9, 9, 12.0, 0, None),
    ]


@pytest.mark.parametrize(
    ("child", "mean_ages", "complaint"),
    [
        ((7, 0, 4), None, "without their centres"),
        ((11, 0, 4), {4: 8.0, 9: 12.0}, "1 child rows of 2024-08-12 disagree"),
        ((7, 0, 5), {4: 8.0}, "disagree"),
        ((None, None, None), {4: 8.0}, "disagree"),
    ],
)
def test_raises_when_centres_are_missing_or_do_not_match_assignments(
    spark, tmp_path, child, mean_ages, complaint
):
    publish(spark, tmp_path, [child], mean_ages)
    with pytest.raises(LineageError, match=complaint):
        trace_published_runs(spark, str(tmp_path))


def test_each_link_table_affects_only_its_own_population(spark, tiny_tables, tmp_path):
    write_table(tmp_path, "member_links", [])
    empty_links_path = f"{tmp_path}/member_links.parquet"
    baseline_df = segment_from_systems(spark, tiny_tables)
    no_app_links_df = segment_from_systems(
        spark, tiny_tables, app_links=empty_links_path
    )
    no_reader_links_df = segment_from_systems(
        spark, tiny_tables, reader_links=empty_links_path
    )
    assert (
        to_sorted_rows(no_app_links_df)
        == to_sorted_rows(baseline_df.filter("population = 'child'"))
        != []
    )
    assert (
        to_sorted_rows(no_reader_links_df.dropna(subset="customer_id"))
        == to_sorted_rows(baseline_df.filter("population = 'parent'"))
        != []
    )


def test_missing_required_columns_fail_run_before_writing(spark, tiny_tables, tmp_path):
    links_path = f"{tiny_tables}/member_links.parquet"
    with pytest.raises(SourceError, match="memberships.*mem_status is missing"):
        segment_from_systems(
            spark, tiny_tables, output=str(tmp_path), memberships=links_path
        )
    assert not list(tmp_path.iterdir())
