"""Time-ordered operations per key that avoid sorting a key's entire history in one task.

A window partitioned only by key would send all rows of a hot key, such as a kiosk login, to one task. Instead, the
history is split into time buckets that are processed independently, and only one or two rows per bucket are combined.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    lag,
    lead,
    max_by,
    row_number,
    sequence,
    when,
)

from kinseg.functions.dates import epoch_seconds_ntz

_SECONDS_PER_HOUR = 3600


def with_next_value(
    events: DataFrame,
    key: str,
    time_col: str,
    value_col: str,
    output_col: str,
    within_seconds: int,
) -> DataFrame:
    """Add ``output_col`` with the value of the key's next event, or null if none occurs within ``within_seconds``.

    Events are ordered by time, then by value. An event near the start of a time bucket is replicated into the
    previous bucket, so that bucket's last event can look ahead across the boundary.
    """
    bucket_seconds = 24 * within_seconds
    event_seconds = col("_second")
    event_bucket = floor(col("_second") / bucket_seconds)
    buckets = sequence(
        floor((event_seconds - within_seconds) / bucket_seconds), event_bucket
    )
    window = Window.partitionBy(key, "_stretch").orderBy("_second", value_col)
    next_in_range = lead(event_seconds).over(window) - event_seconds <= within_seconds
    return (
        events.withColumn("_second", epoch_seconds_ntz(col(time_col)))
        .withColumn("_stretch", explode(buckets))
        .withColumn(output_col, when(next_in_range, lead(value_col).over(window)))
        .filter(col("_stretch") == event_bucket)
        .drop("_second", "_stretch")
    )


def merge_spans(
    spans: DataFrame,
    key: str,
    start_col: str,
    end_col: str,
    gap_seconds: int,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Merge each key's time intervals that overlap or are at most ``gap_seconds`` apart, summing ``sum_cols``.

    Intervals that start in the same ``gap_seconds`` bucket always merge, so they are pre-aggregated. The
    window then processes at most one row per bucket, regardless of how many events a key has.
    """
    agg_exprs = [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *[F.sum(name).alias(name) for name in sum_cols],
    ]
    bucket = floor(epoch_seconds_ntz(col(start_col)) / gap_seconds).alias("_stretch")
    window = Window.partitionBy(key).orderBy(start_col)
    max_previous_end = F.max(epoch_seconds_ntz(col(end_col))).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy(key, bucket)
        .agg(*agg_exprs)
        .withColumn(
            "_opens", epoch_seconds_ntz(col(start_col)) - max_previous_end > gap_seconds
        )
        .withColumn(
            "_span",
            count_if("_opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(key, "_span")
        .agg(*agg_exprs)
        .drop("_span")
    )


def build_validity_periods(
    states: DataFrame, key: str, time_col: str, value_col: str
) -> DataFrame:
    """Collapse consecutive equal values (null-safe) into SCD Type 2 periods. Expects one row per key and time.

    Returns the key, ``valid_from``, ``valid_to`` (null for the current period), the value and ``n_stamps``. Runs of
    equal values are found within hourly buckets. Only an hour's first and last run can cross an hour boundary, so
    only those are compared with the rest of the key's history.
    """
    hour_partition = Window.partitionBy(key, "_hour")
    hour_window = hour_partition.orderBy(time_col)
    runs = (
        states.withColumn(
            "_hour", floor(epoch_seconds_ntz(col(time_col)) / _SECONDS_PER_HOUR)
        )
        .withColumns(
            {
                "_place": row_number().over(hour_window),
                "_after_last": count("*").over(hour_partition) + 1,
                "_repeats": lag(value_col).over(hour_window).eqNullSafe(col(value_col)),
            }
        )
        .filter((col("_place") == 1) | ~col("_repeats"))
        .withColumns(
            {
                "n_stamps": coalesce(lead("_place").over(hour_window), "_after_last")
                - col("_place"),
                "_next_in_hour": lead(time_col).over(hour_window),
            }
        )
        .withColumn(
            "_inside",
            when((col("_place") > 1) & col("_next_in_hour").isNotNull(), col("_hour")),
        )
    )
    merge_window = Window.partitionBy(key, "_inside").orderBy(time_col)
    is_continuation = (col("_place") == 1) & lag(value_col).over(
        merge_window
    ).eqNullSafe(col(value_col))
    return (
        runs.withColumns(
            {
                "_opens": ~is_continuation,
                "_next": coalesce("_next_in_hour", lead(time_col).over(merge_window)),
            }
        )
        .withColumn("_period", count_if("_opens").over(merge_window))
        .groupBy(key, "_inside", "_period", value_col)
        .agg(
            F.min(time_col).alias("valid_from"),
            max_by("_next", time_col).alias("valid_to"),
            F.sum("n_stamps").alias("n_stamps"),
        )
        .select(key, "valid_from", "valid_to", value_col, "n_stamps")
    )
