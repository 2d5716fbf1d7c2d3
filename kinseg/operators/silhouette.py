"""Exact silhouette scores without computing pairwise distances.

Under squared Euclidean distance, the mean distance from a point to a cluster is its distance to the cluster's
mean plus the cluster's variance. Two passes over the rows therefore replace the all-pairs comparison.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    element_at,
    get,
    greatest,
    lit,
    sort_array,
    try_divide,
)

from kinseg.functions.numeric import filter_finite_rows, with_squared_distances
from kinseg.operators.moments import compute_group_moments


def compute_silhouette_scores(
    df: DataFrame, label_col: str, features: Sequence[str]
) -> DataFrame:
    """``n_rows`` and mean ``silhouette`` per ``cluster_label``, over the labelled rows with no missing feature.

    A row scores 0 if it is alone in its label, if there is no other label, or if both its distances are 0.
    """
    valid_df = filter_finite_rows(df, [label_col, *features])
    moments = compute_group_moments(valid_df, label_col, features)
    means = [group.means for group in moments.values()]
    variances = [group.variances.sum() for group in moments.values()]
    cluster_index = array_position(lit(list(moments)), col(label_col)).cast("int")
    cluster_size = element_at(
        lit([group.n_rows for group in moments.values()]), cluster_index
    )
    own_distance = element_at("_to_groups", cluster_index)
    sorted_distances = sort_array("_to_groups")
    distances_df = with_squared_distances(
        valid_df, features, means, "_to_groups", offsets=variances
    ).select(
        col(label_col).alias("cluster_label"),
        try_divide(own_distance * cluster_size, cluster_size - 1).alias("within"),
        get(
            sorted_distances, (get(sorted_distances, 0) == own_distance).cast("int")
        ).alias("between"),
    )
    within = col("within")
    between = col("between")
    score = coalesce(try_divide(between - within, greatest(within, between)), lit(0.0))
    return distances_df.groupBy("cluster_label").agg(
        count("*").alias("n_rows"), avg(score).alias("silhouette")
    )
