"""Exact ranks and quantiles of groups of any size.

Spark's built-in exact percentile, like a window over a group, processes the whole group in one task. Here the
distinct values are range-partitioned, cumulative counts are computed within each partition, and each
partition is offset by the totals of the preceding ones.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    explode,
    expr,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
)

from kinseg.session import materialise


def compute_value_ranks(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Return one row per group and distinct non-null value, with three row counts within the group.

    ``n_equal`` counts rows with that value, ``n_below`` those with a smaller value, and ``n_total`` those with any
    non-null value. The group columns must not be null.
    """
    counts = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("n_equal"))
    )
    # Range bounds come from a random sample, so materialise to give both downstream branches the same partitioning.
    ranges = materialise(
        counts.repartitionByRange(*group_cols, value_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    group_window = Window.partitionBy(struct(*group_cols))
    offsets = (
        ranges.groupBy(*group_cols, "_range")
        .agg(F.sum("n_equal").alias("size"))
        .select(
            *group_cols,
            "_range",
            (F.sum("size").over(group_window.orderBy("_range")) - col("size")).alias(
                "_offset"
            ),
            F.sum("size").over(group_window).alias("n_total"),
        )
    )
    running_count = F.sum("n_equal").over(
        Window.partitionBy(*group_cols, "_range").orderBy(value_col)
    )
    n_below = (col("_offset") + running_count - col("n_equal")).alias("n_below")
    return ranges.join(offsets, [*group_cols, "_range"]).select(
        *group_cols, value_col, "n_equal", n_below, "n_total"
    )


def contains_rank(rank: Column) -> Column:
    """Check whether a ``compute_value_ranks`` row holds the ``rank``-th smallest value of its group (1-based)."""
    return (col("n_below") < rank) & (rank <= col("n_below") + col("n_equal"))


def compute_quantile_edges(
    df: DataFrame, group_cols: Sequence[str], value_col: str, n_bins: int
) -> DataFrame:
    """Return each group's ``n_bins - 1`` ascending ``edges`` for equal-frequency bins. Edges may repeat.

    Edge ``i`` (1-based) is the smallest value whose cumulative fraction of rows is at least ``i / n_bins``.
    """
    first_edge = expr(f"n_below * {n_bins} div n_total + 1")
    last_edge = expr(f"least((n_below + n_equal) * {n_bins} div n_total, {n_bins - 1})")
    edge_values = compute_value_ranks(df, group_cols, value_col).filter(
        first_edge <= last_edge
    )
    edges = edge_values.select(
        *group_cols, value_col, explode(sequence(first_edge, last_edge))
    )
    return edges.groupBy(*group_cols).agg(
        sort_array(collect_list(value_col)).alias("edges")
    )


def compute_exact_median(
    df: DataFrame, group_cols: Sequence[str], value_col: str, alias: str
) -> DataFrame:
    """Compute the exact median of each group: its middle value, or the mean of the two middle values."""
    is_middle = contains_rank(expr("(n_total + 1) div 2")) | contains_rank(
        expr("n_total div 2 + 1")
    )
    return (
        compute_value_ranks(df, group_cols, value_col)
        .filter(is_middle)
        .groupBy(*group_cols)
        .agg(avg(value_col).alias(alias))
    )
