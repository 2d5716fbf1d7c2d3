"""Deterministic fixed-size sampling, independent of row order and partitioning."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat_ws, expr, lit, md5, row_number


def seeded_sample(
    df: DataFrame, n: int, seed: int, keys: Sequence[str], allow_fewer: bool = False
) -> DataFrame:
    """Sample ``n`` rows without replacement, numbered from 1 in ``draw_no``. ``keys`` must uniquely identify a row.

    The sample is the ``n`` rows with the lowest MD5 hash of the seed and keys, so any SQL engine can
    reproduce it. A first pass over the keys finds how many leading zeros a sampled hash must have,
    which leaves at most about ``16 * n`` rows to rank, regardless of table size.

    Raises ``ValueError`` if the table has fewer than ``n`` rows, unless ``allow_fewer`` is set.
    """
    hashed_df = df.withColumn("_ticket", md5(concat_ws(":", lit(seed), *keys)))
    leading_zeros = expr("length(_ticket) - length(trim(LEADING '0' FROM _ticket))")
    min_zeros, n_candidates = 0, 0
    for min_zeros, n_rows in sorted(
        hashed_df.groupBy(leading_zeros).count().collect(), reverse=True
    ):
        n_candidates += n_rows
        if n_candidates >= n:
            break
    if n_candidates < n and not allow_fewer:
        raise ValueError(f"cannot draw {n} rows from {n_candidates}")
    sample_df = (
        hashed_df.filter(col("_ticket").startswith("0" * min_zeros))
        .orderBy("_ticket", *keys)
        .limit(n)
    )
    # This window is unpartitioned, but only processes the n sampled rows.
    return sample_df.withColumn(
        "draw_no", row_number().over(Window.orderBy("_ticket", *keys))
    ).drop("_ticket")
