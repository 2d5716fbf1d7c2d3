"""Tests for physical plan properties that matter on a large cluster but do not show in small-scale results."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from kinseg import features, reports
from kinseg.domain import CHILDREN, DEFAULT_RUN_DATE
from kinseg.features.profile import build_complete_profiles
from kinseg.operators.centres import assign_nearest, compute_segment_centres
from kinseg.operators.neighbours import find_nearest_neighbours
from kinseg.operators.relational import skew_join, get_top_n_per_group
from kinseg.session import cached
from kinseg.sources import Tables
from kinseg.sources.stored import KeyedTable
from tests.support import get_executed_plan


@pytest.fixture
def nothing_is_small(configure):
    """Disable automatic broadcast joins to simulate inputs too large to broadcast."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


@pytest.mark.parametrize(
    ("job", "bound"),
    [
        (features.purchase_features, "GreaterThanOrEqual(prf_ymd,20220812)"),
        (
            features.app_activity_features,
            "LessThanOrEqual(reg_date,2024-08-12 00:00:00)",
        ),
        (features.child_reading_features, "GreaterThanOrEqual(stnd_ymd,2024-03-12)"),
    ],
)
def test_log_is_scanned_once_with_predicate_pushdown_and_column_pruning(
    spark, tiny_tables, nothing_is_small, job, bound
):
    plan = get_executed_plan(job(spark, tiny_tables))
    assert plan.count(bound) == 1
    assert "load_dt" not in plan


def test_profile_joins_reuse_aggregation_shuffles(spark, tiny_tables, nothing_is_small):
    plan = get_executed_plan(
        build_complete_profiles(Tables(spark, tiny_tables), DEFAULT_RUN_DATE)
    )
    exchange_inputs = re.findall(
        r"Exchange hashpartitioning\(prnts_cstmr_id#\d+, \d+\).*\n(.*)", plan
    )
    assert exchange_inputs and all("Aggregate" in node for node in exchange_inputs)
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("n_labels", [7, 300])
def test_scoring_uses_jvm_projection_with_literal_centres(spark, n_labels):
    df = spark.range(600).selectExpr(
        f"int(id % {n_labels}) AS label", *[f"label AS {f}" for f in CHILDREN.features]
    )
    scored_df = assign_nearest(
        df, compute_segment_centres(df, "label", CHILDREN.features), invalid="skip"
    )
    assert not re.search("Exchange|Join|Python|(?i:json)", get_executed_plan(scored_df))
    assert scored_df.filter("cluster_label = label AND distance = 0").count() == 600


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_skew_join_splits_hot_key_with_aggregated_lookup(
    spark, configure, nothing_is_small, how
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        }
    )
    skewed_df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    lookup_df = (
        spark.range(0, 300_000, 1, 8)
        .groupBy((col("id") % 200_000).alias("key"))
        .count()
    )
    assert "skew=true" in get_executed_plan(
        skew_join(skewed_df, lookup_df, ["key"], how).agg(F.max(F.hash("*")))
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 1000, 1, 4).withColumn("segment", col("id") % 2)
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(get_top_n_per_group(df, ["segment"], ["id"], 3, "rank")),
    )


def test_menu_transitions_do_not_partition_by_login_alone(spark, tiny_tables):
    plan = get_executed_plan(reports.menu_transitions(spark, tiny_tables))
    assert "_stretch" in plan and not re.search(
        r"hashpartitioning\(user_seq#\d+, \d+\)", plan
    )


def test_small_batch_lookup_does_not_shuffle_stored_table(spark, configure, tmp_path):
    configure({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    table = KeyedTable(spark, str(tmp_path), "id long", ["id"])
    table.upsert(spark.range(100_000), "all")
    with cached(
        spark.range(100_000).select((col("id") % 10).alias("id")).distinct()
    ) as batch_df:
        plan = get_executed_plan(table.lookup(batch_df))
    assert "BroadcastHashJoin" in plan and "Shuffle" not in plan.split("FileScan")[0]


def test_single_cell_neighbour_search_avoids_nested_loop_join(spark):
    points_df = spark.range(50).selectExpr(
        "string(id) AS id", "array(double(id)) AS vector"
    )
    assert not re.search(
        "NestedLoop|Cartesian", get_executed_plan(find_nearest_neighbours(points_df, 3))
    )
