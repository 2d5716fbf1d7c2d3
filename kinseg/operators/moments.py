"""Row counts, feature means and variances for a small number of groups, collected to the driver."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count

from kinseg.functions.numeric import exact_mean, exact_variance
from kinseg.operators.centres import MAX_CENTRE_VALUES
from kinseg.operators.local import collect_bounded


class Moments(NamedTuple):
    """A group's row count, and the mean and population variance of each feature."""

    n_rows: int
    means: np.ndarray
    variances: np.ndarray


def compute_group_moments(
    df: DataFrame, label_col: str, features: Sequence[str]
) -> dict[int, Moments]:
    """Compute per-label moments in one pass, in ascending label order. Labels and features must not be missing."""
    agg_exprs = [
        array(*map(agg_fn, features)) for agg_fn in (exact_mean, exact_variance)
    ]
    rows = collect_bounded(
        df.groupBy(label_col).agg(count("*"), *agg_exprs),
        MAX_CENTRE_VALUES // len(features),
        "labels",
    )
    return {
        label: Moments(n_rows, *np.array(stats))
        for label, n_rows, *stats in sorted(rows)
    }
