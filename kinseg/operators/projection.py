"""PCA projection of features onto their first two principal axes."""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode

from kinseg.functions.numeric import dot_product
from kinseg.operators.scaling import Scaler

# Loadings within this tolerance are treated as equal, to allow for rounding error.
_WEIGHT_TOLERANCE = 1e-9


def compute_principal_axes(
    df: DataFrame, features: Sequence[str], n_components: int
) -> np.ndarray:
    """Return the top ``n_components`` principal axes of centred features, one unit vector per row.

    Spark computes the scatter matrix in one pass; only that small matrix is decomposed on the driver. Each axis is
    signed so that its largest-magnitude loading is positive, which keeps the projection from flipping between runs.
    """
    exploded_df = df.select(
        posexplode(array(*features)).alias("_feature", "_value"), *features
    )
    products = exploded_df.groupBy("_feature").agg(
        *[F.sum(col("_value") * col(name)) for name in features]
    )
    scatter = np.zeros((len(features), len(features)))
    for row in products.collect():
        scatter[row[0]] = row[1:]
    axes = np.linalg.eigh(scatter).eigenvectors.T[::-1][:n_components]
    abs_loadings = np.abs(axes)
    max_indices = (
        abs_loadings >= abs_loadings.max(axis=1, keepdims=True) - _WEIGHT_TOLERANCE
    ).argmax(axis=1)
    return axes * np.sign(axes[np.arange(n_components), max_indices])[:, None]


def project_2d(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Replace the features with ``x`` and ``y``, the first two principal components of the standardised data."""
    scaled = Scaler.fit(df, features).centre(df)
    pc1, pc2 = compute_principal_axes(scaled, features, 2)
    return scaled.withColumns(
        {"x": dot_product(features, pc1), "y": dot_product(features, pc2)}
    ).drop(*features)
