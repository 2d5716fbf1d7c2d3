"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations is logarithmic rather than linear in the graph diameter, and the edge count never
increases. Each step is a per-node min aggregation and a join, so high-degree nodes are not a bottleneck.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, greatest, least, when

from kinseg.operators.relational import skew_join
from kinseg.session import save_scratch


def _get_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(F.min("low").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_neighbour = col("lowest")
    joined = skew_join(edges, _get_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select(
        "high",
        coalesce(min_neighbour, "low").alias("low"),
        min_neighbour.isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    is_rewired = col("low") != col("lowest")
    return (
        skew_join(edges, _get_min_neighbours(edges, "high"), ["high"])
        .groupBy(
            when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
        )
        .agg(bool_or(is_rewired | col("moved")).alias("moved"))
    )


def find_component_roots(links: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Map each non-root ``node`` in ``links`` to its ``root``, the minimum node in its connected component."""
    endpoints = greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias(
        "low"
    )
    edges = save_scratch(
        links.filter(col(src_col) != col(dst_col)).select(*endpoints).distinct()
    )
    while True:
        edges = save_scratch(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            return edges.select(col("high").alias("node"), col("low").alias("root"))
