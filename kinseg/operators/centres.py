"""Compute segment centres and assign rows to the nearest one.

The centres form a small model with an enforced size limit. Scoring is a projection with no join or shuffle,
so it works on both batch and streaming DataFrames.
"""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    array_min,
    assert_true,
    avg,
    col,
    expr,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    sqrt,
    when,
)

from kinseg.functions.numeric import all_finite, finite_or_null
from kinseg.operators.local import collect_bounded, build_double_schema, create_local_df

# Maximum number of values (segments * features) in a model: 16 MB of doubles.
MAX_CENTRE_VALUES = 2_000_000

_MODEL_TYPE = "array<struct<cluster: int, label: int, means: array<double>>>"
_CANDIDATES_TYPE = (
    "array<struct<squared_distance: double, cluster: int, cluster_label: int>>"
)


class Centre(NamedTuple):
    """A segment centre. ``cluster`` is its label's index in ascending order; a feature with no values has mean None."""

    cluster: int
    label: int
    n_rows: int
    means: tuple[float | None, ...]


@dataclass(frozen=True)
class Centres:
    """The centres of all segments for a set of features, ordered by ``cluster``."""

    features: tuple[str, ...]
    segments: tuple[Centre, ...]

    @property
    def usable(self) -> list[Centre]:
        """The centres that have a mean for every feature. Rows are only assigned to these."""
        return [centre for centre in self.segments if None not in centre.means]

    def require_usable(self) -> list[Centre]:
        """Return the usable centres, raising ``ValueError`` if there are none."""
        if not self.usable:
            raise ValueError(
                "the labelled set has no segment with a value for every feature"
            )
        return self.usable

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Convert to a DataFrame matching ``centres_schema``, with one row per centre."""
        rows = [
            (centre.cluster, centre.label, centre.n_rows, *centre.means)
            for centre in self.segments
        ]
        return create_local_df(spark, rows, centres_schema(self.features))

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Centres":
        """Load centres from a DataFrame produced by ``to_frame``."""
        features = tuple(df.columns[3:])
        rows = collect_bounded(df, MAX_CENTRE_VALUES // len(features), "stored centres")
        return cls(
            features,
            tuple(
                Centre(*row[:3], row[3:])
                for row in sorted(rows, key=lambda row: row.cluster)
            ),
        )


def centres_schema(features: Sequence[str]) -> str:
    """Return the DDL schema for a table of centres."""
    return (
        f"cluster int, cluster_label int, n_rows long, {build_double_schema(features)}"
    )


def compute_segment_centres(
    df: DataFrame, label_col: str, features: Sequence[str]
) -> Centres:
    """Compute the mean of the raw features for each label, skipping unlabelled rows and missing values."""
    means = (
        df.filter(col(label_col).isNotNull())
        .groupBy(label_col)
        .agg(F.count("*"), *[avg(finite_or_null(f)) for f in features])
    )
    rows = sorted(
        collect_bounded(means, MAX_CENTRE_VALUES // len(features), "segment labels")
    )
    return Centres(
        tuple(features),
        tuple(Centre(i, row[0], row[1], row[2:]) for i, row in enumerate(rows)),
    )


def _build_distance_array_sql(centres: Sequence[Centre], sq_distance_sql: str) -> str:
    """Build a SQL array that evaluates ``sq_distance_sql``, which may reference ``_centre.means``, for each centre.

    Spark constant-folds the centres into one literal, so the expression size is independent of their number.
    """
    model_json = json.dumps([centre._asdict() for centre in centres])
    fields = f"{sq_distance_sql} AS squared_distance, _centre.cluster AS cluster, _centre.label AS cluster_label"
    return f"transform(from_json('{model_json}', '{_MODEL_TYPE}'), _centre -> struct({fields}))"


def build_candidates_sql(
    centres: Centres, scales: Sequence[float] | None = None
) -> str:
    """Build a SQL array with the ``squared_distance``, ``cluster`` and ``cluster_label`` of each usable centre."""
    diffs = [
        f"`{name}` - _centre.means[{i}]" for i, name in enumerate(centres.features)
    ]
    if scales:
        diffs = [
            f"({diff}) / double('{float(scale)!r}')"
            for diff, scale in zip(diffs, scales, strict=True)
        ]
    return _build_distance_array_sql(
        centres.require_usable(), " + ".join(f"pow({diff}, 2)" for diff in diffs)
    )


def with_nearest_centres(
    df: DataFrame,
    centres: Centres,
    output_col: str,
    count: int = 1,
    scales: Sequence[float] | None = None,
) -> DataFrame:
    """Add each row's ``count`` nearest centres, as an array of ``squared_distance``, ``cluster`` and ``cluster_label``.

    Ties are broken by lowest cluster. If ``scales`` is given, each feature's difference is divided by its scale.
    The result is only valid for rows with no missing features.
    """
    candidates = expr(build_candidates_sql(centres, scales))
    return df.withColumn(output_col, F.slice(sort_array(candidates), 1, count))


def _unpack_nearest_centre(
    df: DataFrame, is_scorable: Column | None = None
) -> DataFrame:
    """Flatten the first centre in ``_nearest`` into columns. Rows that fail ``is_scorable``, if given, get nulls."""
    first_centre = get("_nearest", 0)
    nearest = col("_nearest")
    columns = {"cluster": nearest.cluster, "cluster_label": nearest.cluster_label}
    return (
        df.withColumn(
            "_nearest",
            first_centre if is_scorable is None else when(is_scorable, first_centre),
        )
        .withColumns({**columns, "distance": sqrt(nearest.squared_distance)})
        .drop("_nearest")
    )


def _with_null_assignment(df: DataFrame) -> DataFrame:
    return _unpack_nearest_centre(
        df.withColumn("_nearest", lit(None).cast(_CANDIDATES_TYPE))
    )


def assign_nearest(
    df: DataFrame,
    centres: Centres,
    scales: Sequence[float] | None = None,
    invalid: Literal["error", "skip", "keep"] = "error",
) -> DataFrame:
    """Add the ``cluster``, ``cluster_label`` and Euclidean ``distance`` of each row's nearest centre.

    ``invalid`` controls how rows with a missing feature are handled: ``error`` fails the job, ``skip`` drops them
    and ``keep`` assigns nulls. Only ``keep`` accepts a model with no usable centres, assigning nulls to every row.
    """
    is_scorable = all_finite(df, centres.features)
    if invalid == "keep":
        if not centres.usable:
            return _with_null_assignment(df)
        return _unpack_nearest_centre(
            with_nearest_centres(df, centres, "_nearest", 1, scales), is_scorable
        )
    if invalid == "skip":
        assigned = _unpack_nearest_centre(
            with_nearest_centres(df.filter(is_scorable), centres, "_nearest", 1, scales)
        )
    elif invalid == "error":
        assertion = assert_true(
            is_scorable, "cannot assign a segment to a row with a missing feature"
        ).isNull()
        assigned = _unpack_nearest_centre(
            with_nearest_centres(df, centres, "_nearest", 1, scales), assertion
        )
    else:
        raise ValueError(f"invalid must be 'error', 'skip' or 'keep', not {invalid!r}")
    # The cluster is never null here. Marking it non-nullable stops downstream null checks from recomputing distances.
    return assigned.fillna({"cluster": -1})


def _is_valid_vector(vector_col: str, n_dims: int) -> Column:
    # array_max and array_min skip nulls and sort NaN last; array_contains returns null given a null and no match.
    has_finite_bounds = (
        finite_or_null(array_max(vector_col)).isNotNull()
        & finite_or_null(array_min(vector_col)).isNotNull()
    )
    return (
        (size(vector_col) == n_dims)
        & has_finite_bounds
        & array_contains(vector_col, float("inf")).isNotNull()
    )


def compute_vector_centres(
    df: DataFrame, label_col: str, vector_col: str, n_dims: int
) -> list[Centre]:
    """Compute the mean vector for each label, using only finite vectors of length ``n_dims``."""
    elements = df.filter(
        col(label_col).isNotNull() & _is_valid_vector(vector_col, n_dims)
    ).select(label_col, posexplode(vector_col))
    means = elements.groupBy(label_col, "pos").agg(
        F.count("*").alias("n_rows"), avg("col").alias("mean")
    )
    by_label = groupby(
        sorted(collect_bounded(means, MAX_CENTRE_VALUES, "means")),
        lambda row: (row[label_col], row.n_rows),
    )
    return [
        Centre(i, *key, tuple(row.mean for row in rows))
        for i, (key, rows) in enumerate(by_label)
    ]


def assign_nearest_vector(
    df: DataFrame, centres: list[Centre], vector_col: str
) -> DataFrame:
    """Like ``assign_nearest``, but for an array column. Assigns nulls to invalid vectors or if there are no centres."""
    if not centres:
        return _with_null_assignment(df)
    diffs = f"zip_with(`{vector_col}`, _centre.means, (own, mean) -> own - mean)"
    candidates = expr(
        _build_distance_array_sql(
            centres, f"aggregate({diffs}, 0D, (total, gap) -> total + gap * gap)"
        )
    )
    is_valid = _is_valid_vector(vector_col, len(centres[0].means))
    return _unpack_nearest_centre(
        df.withColumn("_nearest", array(array_min(candidates))), is_valid
    )
