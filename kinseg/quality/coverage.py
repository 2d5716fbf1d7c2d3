"""Checks for customers with missing features, counts inflated by join fan-out, or conflicting labels."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, struct, when

from kinseg.domain import DEFAULT_RUN_DATE, Population
from kinseg.features.app_activity import (
    count_active_memberships,
    filter_named_menus,
    filter_visits_by_period,
    visit_window,
)
from kinseg.features.logins import count_login_links
from kinseg.features.profile import build_profile_feature_tables
from kinseg.operators.relational import is_complete, join_profiles, skew_join
from kinseg.segments.labelled import map_labelled_sets
from kinseg.sources import Source, Tables


def contract_fanout_audit(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return parents whose app visits are overcounted due to join fan-out from multiple contracts or login rows."""
    visits, menus, links, contracts = Tables(spark, source).require(
        "menu_visits", "menus", "app_links", "memberships"
    )
    visits_per_login = (
        filter_visits_by_period(visits, visit_window(run_date))
        .join(filter_named_menus(menus), "menu_code", "left_semi")
        .groupBy("user_seq")
        .agg(count("*").alias("visits"))
    )
    counted_visits = col("counted_visits")
    true_visits = col("true_visits")
    return (
        skew_join(
            count_login_links(links, "user_seq", "prnts_cstmr_id"),
            visits_per_login,
            ["user_seq"],
        )
        .groupBy("prnts_cstmr_id")
        .agg(
            F.sum(col("visits") * col("links")).alias("linked_visits"),
            F.sum("visits").alias("true_visits"),
        )
        .join(count_active_memberships(contracts), "prnts_cstmr_id")
        .withColumn("counted_visits", col("linked_visits") * col("contract_rows"))
        .filter(counted_visits > true_visits)
        .select(
            "prnts_cstmr_id",
            counted_visits,
            true_visits,
            "contract_rows",
            (counted_visits / true_visits).alias("inflation"),
        )
    )


def profile_dropouts(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return parents who cannot be scored, with their status in each feature table: ok, incomplete or absent."""
    feature_tables = {
        f"{name}_state": df
        for name, df in build_profile_feature_tables(
            Tables(spark, source), run_date
        ).items()
    }
    status_dfs = [
        df.filter(col("prnts_cstmr_id").isNotNull()).select(
            "prnts_cstmr_id",
            when(is_complete(df), "ok").otherwise("incomplete").alias(name),
        )
        for name, df in feature_tables.items()
    ]
    parents = join_profiles(status_dfs, "prnts_cstmr_id", "full").fillna(
        "absent", list(feature_tables)
    )
    return parents.filter(greatest(*[col(name) != "ok" for name in feature_tables]))


def find_label_conflicts(labelled: DataFrame, population: Population) -> DataFrame:
    """Return customers with more than one label in a labelled set, along with their most frequent label."""
    label_counts = (
        labelled.select(col(population.id_column).alias("customer_id"), "cluster")
        .dropna()
        .groupBy("customer_id", "cluster")
        .agg(count("*").alias("rows"))
    )
    customer_stats = label_counts.groupBy("customer_id").agg(
        F.sum("rows").alias("n_rows"),
        count("*").alias("n_labels"),
        F.min(struct(-col("rows"), "cluster")).cluster.alias("top_label"),
        F.max("rows").alias("top_rows"),
    )
    return customer_stats.filter(col("n_labels") > 1)


def training_label_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Return customers with conflicting labels across the combined exports. These conflicts distort the centres."""
    return map_labelled_sets(spark, source, find_label_conflicts)
