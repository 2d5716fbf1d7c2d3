"""Family and household reports that link parents to children through their contracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    inline,
    struct,
)

from kinseg.domain import DEFAULT_RUN_DATE
from kinseg.operators.components import find_component_roots
from kinseg.operators.relational import share_of_group, skew_join
from kinseg.segments.scoring import scored_children, score_parents
from kinseg.session import save_scratch
from kinseg.sources import Source, Tables, read_table


def family_segment_matrix(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count parent-child pairs by parent segment and child segment.

    A ``lift`` above 1 means the two segments co-occur more often than expected by chance.
    """
    tables = Tables(spark, source)
    parents = score_parents(tables, run_date).select(
        "prnts_cstmr_id", col("cluster").alias("parent_cluster")
    )
    children = scored_children(tables, run_date).select(
        "chldn_cstmr_id", col("cluster").alias("child_cluster")
    )
    parent_child_pairs = (
        tables["child_contracts"].select("prnts_cstmr_id", "chldn_cstmr_id").distinct()
    )
    matrix = (
        skew_join(
            skew_join(parent_child_pairs, parents, ["prnts_cstmr_id"]),
            children,
            ["chldn_cstmr_id"],
        )
        .groupBy("parent_cluster", "child_cluster")
        .agg(count("*").alias("pairs"))
    )
    # From here on there is only one row per segment pair.
    matrix_with_total = matrix.agg(
        collect_list(struct("*")).alias("cells"), F.sum("pairs").alias("all_pairs")
    )
    expected_share = F.sum("pairs").over(Window.partitionBy("child_cluster")) / col(
        "all_pairs"
    )
    lift = share_of_group("pairs", "parent_cluster") / expected_share
    return (
        matrix_with_total.select(inline("cells"), "all_pairs")
        .withColumn("lift", lift)
        .drop("all_pairs")
    )


def assign_households(contracts: DataFrame) -> DataFrame:
    """Return the ``household_id``, ``household_size`` and ``payers`` count for each customer in ``contracts``.

    Most families have a single payer and need no graph traversal. Each customer is mapped to their minimum payer
    ID, with payers counted as paying for themselves. Connected components are then computed only over payers
    who share a customer.
    """
    payer = col("prnts_cstmr_id")
    child = col("chldn_cstmr_id")
    customer_payers = contracts.select(
        explode(array(payer, child)).alias("customer_id"), payer.alias("payer")
    )
    customer_payers = customer_payers.filter(col("customer_id").isNotNull())
    customers = save_scratch(
        customer_payers.groupBy("customer_id").agg(
            coalesce(F.min("payer"), "customer_id").alias("node"),
            bool_or(col("payer") == col("customer_id")).alias("pays"),
        )
    )
    non_self_payers = customer_payers.filter(
        col("payer") != col("customer_id")
    ).distinct()
    edges = skew_join(non_self_payers, customers, ["customer_id"]).select(
        "payer", "node"
    )
    roots = find_component_roots(
        edges.union(customers.filter("pays").select("customer_id", "node")),
        "payer",
        "node",
    )
    members = skew_join(customers, roots, ["node"], "left").withColumn(
        "root", coalesce("root", "node")
    )
    households = members.groupBy("root").agg(
        F.min("customer_id").alias("household_id"),
        count("*").alias("household_size"),
        count_if("pays").alias("payers"),
    )
    return skew_join(members, households, ["root"]).select(
        "customer_id", "household_id", "household_size", "payers"
    )


def household_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group customers transitively linked by contracts into households, so each family is contacted only once."""
    return assign_households(read_table(spark, source, "child_contracts"))
