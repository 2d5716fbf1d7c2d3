"""Approximate nearest neighbours of every row, with a bounded amount of work per row.

The vector space is recursively partitioned into cells around pivot rows until no cell is oversized. Each row
tracks its nearest pivots at every level, and is finally compared only with the rows in those cells. The pivots
stay in a DataFrame, so nothing that grows with the data is broadcast or collected.
"""

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    explode,
    expr,
    flatten,
    get,
    lit,
    pmod,
    posexplode,
    sort_array,
    struct,
    xxhash64,
)

from kinseg.operators.kernels import find_nearest_centres, to_matrix
from kinseg.operators.relational import cogroup_in_arrow, skew_join, get_top_n_per_group
from kinseg.session import save_scratch

_NEIGHBOURS_TYPE = "array<struct<distance: double, target: string>>"


@dataclass(frozen=True)
class SearchConfig:
    """Settings that trade runtime for recall. Each row searches ``probes`` cells of about ``cell_size`` rows.

    The table is always split at least once, into at most ``fan_out`` cells per split, and again while any cell has
    more than ``max_cell_size`` members. A task compares one cell's members with about ``rows_per_group`` query rows.
    """

    probes: int = 16
    cell_size: int = 512
    max_cell_size: int = 4096
    fan_out: int = 256
    rows_per_group: int = 4096


def _count_rows_per_cell(df: DataFrame) -> DataFrame:
    return df.groupBy("cell").agg(count("*").alias("size"))


def _search_cells(
    query_df: DataFrame, target_df: DataFrame, k: int, config: SearchConfig
) -> DataFrame:
    """Replace each query row's ``found`` cells with the ``k`` nearest targets in those cells.

    Queries that probe the same cell are salted into groups of bounded size, each with a copy of the cell's targets.
    """

    def search_group(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        candidates = candidates.sort_by("id")
        indices = np.empty((len(queries), 0), dtype=np.int64)
        sq_distances = np.empty(0)
        if len(queries) and len(candidates):
            matrices = [
                to_matrix(table["vector"], len(table["vector"][0]))
                for table in (queries, candidates)
            ]
            indices, sq_distances = find_nearest_centres(*matrices, k, fast=True)
        target_ids = candidates["id"].combine_chunks().take(indices.ravel())
        pairs = pa.StructArray.from_arrays(
            [np.sqrt(sq_distances).ravel(), target_ids], ["distance", "target"]
        )
        offsets = np.arange(len(queries) + 1, dtype=np.int32) * indices.shape[1]
        return pa.table(
            {"id": queries["id"], "found": pa.ListArray.from_arrays(offsets, pairs)}
        )

    probes = query_df.select("id", "vector", explode("found.target").alias("cell"))
    salt_counts = _count_rows_per_cell(probes).select(
        "cell", ceil(col("size") / config.rows_per_group).alias("parts")
    )
    queries = skew_join(probes, salt_counts, ["cell"]).withColumn(
        "part", pmod(xxhash64("id"), "parts")
    )
    candidates = skew_join(target_df, salt_counts, ["cell"]).withColumn(
        "part", explode(expr("sequence(0L, parts - 1)"))
    )
    inputs = [df.select("cell", "part", "id", "vector") for df in (queries, candidates)]
    matches = cogroup_in_arrow(
        *inputs, ["cell", "part"], search_group, f"id string, found {_NEIGHBOURS_TYPE}"
    )
    # Each id has one match list per probed cell, so merge them and keep the k nearest.
    return matches.groupBy("id").agg(
        F.slice(sort_array(flatten(collect_list("found"))), 1, k).alias("found")
    )


def _get_cell_members(df: DataFrame) -> DataFrame:
    """Return the rows eligible as neighbours, each assigned to the cell of its nearest pivot."""
    nearest_pivot = get("found", 0)
    members = df.filter(col("copy").isNotNull())
    return members.select("id", "vector", "copy", nearest_pivot.target.alias("cell"))


def _refine_pivots(members: DataFrame, config: SearchConfig) -> DataFrame:
    """Keep each cell's current pivot and sample more from its distinct vectors, in proportion to its size."""
    order_by = [col("id") != col("cell"), xxhash64("cell", "id"), "id"]
    sampled = get_top_n_per_group(
        members.filter(col("copy") == 1), ["cell"], order_by, config.fan_out, "draw"
    )
    is_pivot = (col("draw") == 1) | (col("draw") * config.cell_size <= col("size"))
    return sampled.join(_count_rows_per_cell(members), "cell").filter(is_pivot)


def find_nearest_neighbours(
    points: DataFrame, k: int, config: SearchConfig = SearchConfig()
) -> DataFrame:
    """Return ``k`` approximate neighbours per ``id``, as ``rank``, ``neighbour`` and exact Euclidean ``distance``.

    ``points`` must have a unique string ``id`` and a ``vector`` of finite doubles. It is read twice.
    """
    if config.max_cell_size < 2 * max(config.cell_size, k + 1):
        raise ValueError(
            f"the cells of {config} are too small to be divided in a search for {k} neighbours"
        )
    # Every cell contains at least its pivot, so k + 1 probes always yield k neighbours.
    config = replace(config, probes=max(config.probes, k + 1))
    # Only the first k + 1 duplicates of a vector are eligible as neighbours. The rest act only as queries, so
    # duplicates, which no pivot can separate, never make a cell oversized.
    fingerprints = points.select("id", xxhash64("vector").alias("fingerprint"))
    duplicate_ranks = get_top_n_per_group(
        fingerprints, ["fingerprint"], ["id"], k + 1, "copy"
    ).select("id", "copy")
    root_cell = array(struct(lit(0.0).alias("distance"), lit("").alias("target")))
    df = save_scratch(
        points.join(duplicate_ranks, "id", "left").withColumn("found", root_cell)
    )
    largest_size = math.inf
    while largest_size > config.max_cell_size:
        nearest_pivots = _search_cells(
            df, _refine_pivots(_get_cell_members(df), config), config.probes, config
        )
        df = save_scratch(df.drop("found").join(nearest_pivots, "id"))
        prev_size = largest_size
        largest_size = (
            _count_rows_per_cell(_get_cell_members(df)).agg(F.max("size")).first()[0]
            or 0
        )
        if largest_size == prev_size:
            raise ArithmeticError(
                f"a cell of {largest_size} nearly equal vectors cannot be divided"
            )

    neighbours = F.slice(
        F.filter("found", lambda match: match.target != col("id")), 1, k
    )
    ranked = _search_cells(df, _get_cell_members(df), k + 1, config).select(
        "id", posexplode(neighbours)
    )
    return ranked.selectExpr(
        "id", "pos + 1 AS rank", "col.target AS neighbour", "col.distance"
    )
