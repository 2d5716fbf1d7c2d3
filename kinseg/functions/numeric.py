"""Arithmetic on feature columns. A feature value is *missing* if it is null, NaN or infinite."""

import math
from collections.abc import Iterable, Sequence

import numpy as np
from numpy.typing import ArrayLike
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, when


def finite_or_null(value: Column | str) -> Column:
    """Cast ``value`` to double, replacing NaN and infinity with null so that aggregates skip them."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    if isinstance(value, str):
        return expr(
            f"if(abs(double(`{value}`)) < double('inf'), double(`{value}`), NULL)"
        )
    return when(F.abs(value) < math.inf, value.cast("double"))


def all_finite(df: DataFrame, columns: Sequence[str]) -> Column:
    """Check that all the given numeric columns are non-null and finite. The result is never null."""
    dtypes = dict(df.dtypes)
    predicates = [f"`{name}` IS NOT NULL" for name in columns]
    predicates += [
        f"abs(`{name}`) < double('inf')"
        for name in columns
        if dtypes[name] in ("float", "double")
    ]
    return expr(" AND ".join(predicates))


def filter_finite_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keep rows where all the given numeric columns are non-null and finite."""
    return df.filter(all_finite(df, columns))


def apply_sql_template(columns: Iterable[str], template: str) -> list[Column]:
    """Apply a SQL template to each column, preserving its name, e.g. ``apply_sql_template(counts, "sum({})")``."""
    return [expr(f"{template.format(f'`{name}`')} AS `{name}`") for name in columns]


def exact_mean(name: str) -> Column:
    """Return a mean aggregate that has no rounding error when all values are equal."""
    return expr(
        f"if(min(`{name}`) = max(`{name}`), min(`{name}`), sum(`{name}`) / count(`{name}`))"
    )


def exact_variance(name: str) -> Column:
    """Return a population variance aggregate that is exactly 0 when all values are equal."""
    return expr(f"if(min(`{name}`) = max(`{name}`), 0D, var_pop(`{name}`))")


def _double_literal(number: float) -> str:
    return f"double('{float(number)!r}')"


def with_squared_distances(
    df: DataFrame,
    features: Sequence[str],
    points: ArrayLike,
    output_col: str,
    scales: ArrayLike = 1.0,
    offsets: ArrayLike = 0.0,
) -> DataFrame:
    """Add an array column of squared Euclidean distances to each of ``points``, plus that point's offset.

    Each difference is divided by its scale; ``scales`` holds one value per feature, or one per point and
    feature. Rows with a missing feature get non-finite distances.
    """
    # Coalesce nulls up front: per-term null checks would make the generated method too large for the JVM to compile.
    input_cols = {f"_input_{index}": name for index, name in enumerate(features)}
    coalesced_df = df.selectExpr(
        "*",
        *[
            f"coalesce(double(`{name}`), double('NaN')) AS {alias}"
            for alias, name in input_cols.items()
        ],
    )

    def build_squared_diff(name: str, coordinate: float, scale: float) -> str:
        diff = f"{name} - {_double_literal(coordinate)}"
        return (
            f"pow({diff}, 2)"
            if scale == 1
            else f"pow(({diff}) * {_double_literal(1 / scale)}, 2)"
        )

    scales, offsets = np.broadcast_to(
        scales, (len(points), len(features))
    ), np.broadcast_to(offsets, len(points))
    distance_exprs = [
        " + ".join(
            [
                *map(build_squared_diff, input_cols, point, point_scales),
                _double_literal(offset),
            ]
        )
        for point, point_scales, offset in zip(points, scales, offsets, strict=True)
    ]
    return coalesced_df.withColumn(
        output_col, expr(f"array({', '.join(distance_exprs)})").cast("array<double>")
    ).drop(*input_cols)


def dot_product(features: Sequence[str], weights: Sequence[float]) -> Column:
    """Return the dot product of the feature columns and ``weights``."""
    return expr(
        " + ".join(
            f"`{name}` * {_double_literal(weight)}"
            for name, weight in zip(features, weights, strict=True)
        )
    )


def as_vector(features: Sequence[str]) -> Column:
    """Assemble the feature columns into an array of doubles."""
    return array(*features).cast("array<double>")
