"""Scalable non-linear 2D embedding using t-SNE within nested cells.

Standard t-SNE (van der Maaten and Hinton, 2008) compares all pairs of rows in one process. Here rows are
recursively partitioned into cells of similar rows until every cell is small. Each task embeds the subcells of one
cell, or the rows of one leaf cell, within the disc allocated to that cell. Every row therefore takes part in a
layout, the depth grows with the table size, and each process holds a bounded amount of data.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    xxhash64,
)

from kinseg.functions.numeric import apply_sql_template
from kinseg.operators.kernels import (
    find_nearest_centres,
    register_pickle_by_value,
    squared_distances,
    to_matrix,
)
from kinseg.operators.relational import (
    cogroup_in_arrow,
    skew_join,
    get_top_n_per_group,
    union_all,
)
from kinseg.operators.scaling import Scaler
from kinseg.session import save_scratch

CELL_ROWS = 400
FAN_OUT = 48
_PERPLEXITY = 10
_STEPS = 120
_EXAGGERATED_STEPS = 30
_EXAGGERATION = 4
_ROWS_PER_TASK = 8192
_ASSIGNED_SCHEMA = (
    "cell long, n_parts long, id long, vector array<double>, subcell long"
)
_DISCS_SCHEMA = "cell long, x double, y double, radius double"


def _compute_affinities(sq_distances: np.ndarray, perplexity: float) -> np.ndarray:
    """Convert squared distances to row-normalised Gaussian affinities that approximate the target ``perplexity``."""
    shifted = sq_distances - sq_distances.min(axis=1, keepdims=True)
    shifted = np.float32(
        shifted / np.maximum(shifted.mean(axis=1, keepdims=True), 1e-300)
    )
    log_precision = np.zeros((len(sq_distances), 1), dtype=np.float32)
    for step_size in 4 * 0.5 ** np.arange(8):
        energy = np.minimum(shifted * np.exp(log_precision), 30)
        weights = np.exp(-energy)
        row_sums = weights.sum(axis=1, keepdims=True)
        entropy = (
            np.log(row_sums) + (weights * energy).sum(axis=1, keepdims=True) / row_sums
        )
        log_precision += np.where(entropy > np.log(perplexity), step_size, -step_size)
    return weights / row_sums


def _run_tsne(points: np.ndarray) -> np.ndarray:
    """Embed the points in the unit disc with t-SNE, using PCA initialisation for deterministic results."""
    n_points = len(points)
    if n_points == 1:
        return np.zeros((1, 2))
    off_diagonal = ~np.eye(n_points, dtype=bool)
    sq_distances = squared_distances(points, points)[off_diagonal].reshape(n_points, -1)
    affinities = np.zeros((n_points, n_points), dtype=np.float32)
    affinities[off_diagonal] = _compute_affinities(
        sq_distances, min(_PERPLEXITY, n_points / 2)
    ).ravel()
    affinities = (affinities + affinities.T) / (2 * n_points)

    positions = np.float32(
        np.linalg.svd(points - points.mean(axis=0), full_matrices=False).U[:, :2] * 0.1
    )
    velocity = np.zeros_like(positions)
    for step in range(_STEPS):
        exaggeration = _EXAGGERATION if step < _EXAGGERATED_STEPS else 1
        norm_terms = np.square(positions).sum(axis=1, keepdims=True) + 0.5
        kernel = (
            np.hstack([-2 * positions, norm_terms, norm_terms**0])
            @ np.hstack([positions, norm_terms**0, norm_terms]).T
        )
        np.reciprocal(kernel, out=kernel)
        np.fill_diagonal(kernel, 0)
        forces = kernel * (affinities - kernel * (1 / (exaggeration * kernel.sum())))
        grad_terms = forces @ np.hstack([positions, norm_terms**0])
        velocity = 0.8 * velocity - n_points * (
            grad_terms[:, 2:] * positions - grad_terms[:, :2]
        )
        positions = positions + velocity
    centred = np.float64(positions - positions.mean(axis=0))
    return centred / max(np.linalg.norm(centred, axis=1).max(), 1e-300)


def _compute_cell_layout(members: pa.Table) -> pa.Table:
    """Allocate a non-overlapping disc to each member of a cell, inside the cell's own disc."""
    members = members.sort_by("id")
    positions = _run_tsne(to_matrix(members["vector"], len(members["vector"][0])))
    sq_distances = squared_distances(positions, positions) + 4 * np.eye(len(positions))
    radii = np.sqrt(sq_distances.min(axis=1)) / 2
    scale = (
        members["radius"][0].as_py() / (np.linalg.norm(positions, axis=1) + radii).max()
    )
    x, y = (
        members[axis][0].as_py() + scale * offsets
        for axis, offsets in zip("xy", positions.T, strict=True)
    )
    return pa.table({"cell": members["id"], "x": x, "y": y, "radius": scale * radii})


def _compute_layouts(members: DataFrame) -> DataFrame:
    """Lay out members joined to their cell's disc. Partitions are small but CPU-heavy, so they are not coalesced."""
    n_partitions = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        members.repartition(n_partitions, "cell")
        .groupBy("cell")
        .applyInArrow(_compute_cell_layout, _DISCS_SCHEMA)
    )


def _assign_subcells_arrow(points: pa.Table, centres: pa.Table) -> pa.Table:
    centres = centres.sort_by("id")
    indices, _ = find_nearest_centres(
        *[
            to_matrix(table["vector"], len(centres["vector"][0]))
            for table in (points, centres)
        ]
    )
    return points.drop_columns("part").append_column(
        "subcell", centres["id"].take(indices[:, 0])
    )


def _assign_subcells(points: DataFrame, centres: DataFrame) -> DataFrame:
    """Add ``subcell``, the id of the nearest centre in each point's cell. Large cells are salted across tasks."""
    columns = "cell", "n_parts", "id", "vector"
    salted_points = points.select(*columns, pmod("id", "n_parts").alias("part"))
    replicated_centres = centres.select(
        *columns, explode(expr("sequence(0L, n_parts - 1)")).alias("part")
    )
    return cogroup_in_arrow(
        salted_points,
        replicated_centres,
        ["cell", "part"],
        _assign_subcells_arrow,
        _ASSIGNED_SCHEMA,
    )


def _aggregate_subcells(assigned: DataFrame, dim: int) -> DataFrame:
    centroid = expr(f"array({', '.join(f'avg(vector[{i}])' for i in range(dim))})")
    subcells = assigned.groupBy("cell", "n_parts", col("subcell").alias("id"))
    return subcells.agg(centroid.alias("vector"), count("*").alias("size"))


def _split_cells(oversized_df: DataFrame, dim: int, max_cell_rows: int) -> DataFrame:
    """Split each cell around hash-sampled pivots, then refine the split with one k-means iteration."""
    points = oversized_df.withColumn("n_parts", ceil(col("size") / _ROWS_PER_TASK))
    sampled = get_top_n_per_group(
        points, ["cell"], [xxhash64("cell", "id")], FAN_OUT, "draw"
    )
    pivots = sampled.filter(
        (col("draw") - 1) * max_cell_rows < 3 * col("size")
    ).withColumn("id", xxhash64("cell", "id"))
    return save_scratch(
        _assign_subcells(
            points, _aggregate_subcells(_assign_subcells(points, pivots), dim)
        )
    )


def build_neighbour_map(
    df: DataFrame, features: Sequence[str], max_cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Replace the features with ``x`` and ``y`` in the unit disc, placing similar standardised rows close together.

    Rows with identical features get the same coordinates.
    """
    # Round so that run-to-run floating-point noise from the scaler does not affect the hashes.
    vector = array(*apply_sql_template(features, "rint({} * 1e6) / 1e6 + 0D"))
    scaled = (
        Scaler.fit(df, features).centre(df).withColumn("vector", vector).drop(*features)
    )
    keyed_df = save_scratch(scaled.withColumn("id", xxhash64("vector")))
    points = save_scratch(
        keyed_df.select("id", "vector", lit(0).cast("long").alias("cell")).distinct()
    )
    discs = df.sparkSession.range(0, 1, 1, 1).selectExpr(
        "id AS cell", "0D AS x", "0D AS y", "1D AS radius"
    )
    largest_size = points.count()
    cell_sizes = discs.select("cell", lit(largest_size).alias("size"))
    leaf_dfs = []
    while True:
        points_with_size = skew_join(points, cell_sizes, ["cell"])
        leaf_dfs.append(
            points_with_size.filter(col("size") <= max_cell_rows).join(discs, "cell")
        )
        if largest_size <= max_cell_rows:
            positions = _compute_layouts(union_all(leaf_dfs)).select(
                col("cell").alias("id"), "x", "y"
            )
            return keyed_df.join(positions, "id").drop("id", "vector")
        assigned = _split_cells(
            points_with_size.filter(col("size") > max_cell_rows),
            len(features),
            max_cell_rows,
        )
        subcells = save_scratch(_aggregate_subcells(assigned, len(features)))
        discs = save_scratch(_compute_layouts(subcells.join(discs, "cell")))
        points = assigned.select("id", "vector", col("subcell").alias("cell"))
        cell_sizes = subcells.select(col("id").alias("cell"), "size")
        largest_size = subcells.agg(F.max("size")).first()[0]


register_pickle_by_value(__name__)
