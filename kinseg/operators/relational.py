"""Joins and per-key selections that handle skewed keys."""

from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnan, struct, xxhash64

from kinseg.session import save_scratch


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution (AQE) can split hot keys across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle. A side that was just
    aggregated by the join key does not, so the hot key stays in one task. Adding a hash of the keys to the
    join forces a new shuffle on that side. A side that Spark measures as small is still broadcast.
    """
    key_hash = xxhash64(*keys)
    joined = rows.withColumn("_key_hash", key_hash).join(
        lookup.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose keys occur in ``other``, which is deduplicated first. Null keys never match."""
    return rows.join(other.select(*keys).distinct(), list(keys), "left_semi")


def null_safe_join_condition(
    left_alias: str, right_alias: str, keys: Sequence[str]
) -> Column:
    """Build a join condition between two aliased DataFrames that treats null keys as equal."""
    return reduce(
        and_,
        (
            col(f"{left_alias}.{key}").eqNullSafe(col(f"{right_alias}.{key}"))
            for key in keys
        ),
    )


def join_profiles(dfs: Iterable[DataFrame], key: str, how: str = "inner") -> DataFrame:
    """Join DataFrames that have one row per key, reusing the partitioning of their aggregations."""
    return reduce(lambda left, right: left.join(right, key, how), dfs)


def is_complete(df: DataFrame, columns: Sequence[str] | None = None) -> Column:
    """Build a predicate that is true for rows with no null or NaN in ``columns`` (all columns by default)."""
    dtypes = dict(df.dtypes)
    names = columns or df.columns
    conditions = [col(name).isNotNull() for name in names]
    conditions += [
        ~isnan(name) for name in names if dtypes[name] in ("float", "double")
    ]
    return reduce(and_, conditions)


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with null or NaN. Unlike ``dropna``, the per-column predicates can be pushed down through joins."""
    return df.filter(is_complete(df, columns))


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    timestamp_col: str,
    ties: Sequence[str] = (),
    null_stamp_wins: bool = False,
) -> DataFrame:
    """Return the row with the greatest ``timestamp_col`` for each key.

    Ties are broken by the greatest ``ties`` and then by the remaining columns, with nulls lowest, so the result
    never depends on row order. This uses an aggregation instead of a window, so each task shuffles only one row
    per key and streaming DataFrames are supported.
    """
    order_cols = [timestamp_col, *ties]
    other_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    null_priority = (
        [col(timestamp_col).isNull().alias("_unstamped")] if null_stamp_wins else []
    )
    latest = df.groupBy(*keys).agg(
        F.max(struct(*null_priority, *order_cols, *other_cols)).alias("_latest")
    )
    return latest.select(
        *[name if name in keys else f"_latest.{name}" for name in df.columns]
    )


def get_top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark also applies the limit before the shuffle, so each task shuffles at most ``n`` rows per group.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def cogroup_in_arrow(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by key and apply ``func`` to each group. The keys must bound the size of a group."""
    # Renaming the columns to themselves avoids ambiguous references when both sides derive from one table.
    groups = [df.toDF(*df.columns).groupBy(*keys) for df in (left, right)]
    return groups[0].cogroup(groups[1]).applyInArrow(func, schema)


def share_of_group(count_col: str, *keys: str) -> Column:
    """Return each row's fraction of its group total. Intended for pre-aggregated counts."""
    return col(count_col) / F.sum(count_col).over(Window.partitionBy(*keys))


def find_heavy_hitters(df: DataFrame, columns: Sequence[str], one_in: int) -> DataFrame:
    """Return each column's non-null values that occur in at least ``1 / one_in`` of the rows, with their counts.

    The counts are exact and take one scan. Partial aggregation reduces a hot key to one row per task before the
    shuffle. This is faster than Spark's frequent-items summary, which also merges all partial results in one task.
    """
    unpivoted = df.select(*columns).unpivot(
        [], list(columns), "column_name", "key_value"
    )
    counts = save_scratch(
        unpivoted.groupBy(*unpivoted.columns).agg(count("*").alias("n_rows"))
    )
    n_rows = (counts.agg(F.sum("n_rows")).first()[0] or 0) // len(columns)
    return counts.filter(
        col("key_value").isNotNull() & (col("n_rows") * one_in >= n_rows)
    )
