"""Reading reports: content mix, streaks, book co-occurrence and active readers."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    datediff,
    desc,
    explode,
    grouping_id,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    lit,
    sequence,
    struct,
    unix_date,
    when,
    xxhash64,
)

from kinseg.domain import DEFAULT_RUN_DATE
from kinseg.features.logins import get_login_customer_pairs
from kinseg.features.reading import (
    is_click,
    is_completion,
    filter_reading_actions,
    reading_window,
)
from kinseg.functions.dates import Period
from kinseg.functions.day_sets import (
    day_bitmask,
    month_start,
    streak_length,
    is_streak_start,
)
from kinseg.operators.overlaps import count_shared_owners
from kinseg.operators.relational import skew_join, get_top_n_per_group
from kinseg.session import save_scratch
from kinseg.sources import Source, Tables, read_table

# HyperLogLog sketches with 2 ** 14 registers, which have a standard error of 0.8%.
SKETCH_BITS = 14


def reading_mix_rollup(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Roll up five months of clicks, completions and readers by age band, subject and content type.

    ``depth`` is the number of dimensions a row is grouped by, which distinguishes subtotals from null values.
    """
    actions, catalog = Tables(spark, source).require("child_actions", "book_catalog")
    dimensions = ["age_range", "cnts_rlm_nm", "cnts_ty_cd"]
    book_categories = catalog.groupBy(
        col("book_cd").alias("book_code"), *dimensions[1:]
    ).agg(count("*").alias("listings"))
    listing_count = coalesce("listings", lit(1))
    # Rollup duplicates each row once per grouping level, so pre-aggregate to one row per reader and group.
    reader_totals = (
        skew_join(
            filter_reading_actions(actions, reading_window(run_date)),
            book_categories,
            ["book_code"],
            "left",
        )
        .groupBy(*dimensions, "member_code")
        .agg(
            F.sum(when(is_click(), listing_count).otherwise(0)).alias("clicks"),
            F.sum(when(is_completion(), listing_count).otherwise(0)).alias(
                "completions"
            ),
        )
    )
    totals = reader_totals.rollup(*dimensions).agg(
        (len(dimensions) - bit_count(grouping_id())).alias("depth"),
        F.sum("clicks").alias("clicks"),
        F.sum("completions").alias("completions"),
        count_distinct("member_code").alias("readers"),
    )
    return totals.select("depth", *dimensions, "clicks", "completions", "readers")


def reading_streaks(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Compute each child's active days, streak count, longest streak and current streak as of the run date."""
    actions, links = Tables(spark, source).require("child_actions", "reader_links")
    login_activity = (
        filter_reading_actions(actions, Period(last=run_date))
        .groupBy("member_code", month_start("action_day").alias("month"))
        .agg(bit_or(day_bitmask("action_day")).alias("days"))
    )
    # Aggregate to one row per child and month, then repartition by child so all later steps share one shuffle.
    days_mask, offset = col("days"), col("offset")
    monthly_streaks = (
        skew_join(
            get_login_customer_pairs(links, "member_code", "chldn_cstmr_id"),
            login_activity,
            ["member_code"],
        )
        .groupBy("chldn_cstmr_id", "month")
        .agg(bit_or("days").alias("days"))
        .repartition("chldn_cstmr_id")
        .withColumn("offset", explode(sequence(lit(0), lit(30))))
        .filter(is_streak_start(days_mask, offset))
        .select(
            "chldn_cstmr_id",
            date_add("month", offset).alias("day"),
            streak_length(days_mask, offset).alias("length"),
        )
    )
    # Gaps and islands: parts of a streak that spans a month boundary have the same number of preceding idle days.
    cumulative_active_days = F.sum("length").over(
        Window.partitionBy("chldn_cstmr_id").orderBy("day")
    )
    streaks = (
        monthly_streaks.withColumn(
            "idle_days", unix_date("day") + col("length") - cumulative_active_days
        )
        .groupBy("chldn_cstmr_id", "idle_days")
        .agg(F.sum("length").alias("length"), F.min("day").alias("first_day"))
    )
    is_current = datediff(lit(run_date), "first_day") + 1 == col("length")
    return streaks.groupBy("chldn_cstmr_id").agg(
        F.sum("length").alias("active_days"),
        count("*").alias("streaks"),
        F.max("length").alias("longest_streak"),
        F.min(struct(-col("length"), "first_day")).first_day.alias("longest_start"),
        F.max(when(is_current, col("length")).otherwise(0)).alias("current_streak"),
    )


def books_finished_together(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    top: int = 5,
    min_readers: int = 3,
) -> DataFrame:
    """For each book, return the top other books by number of readers who finished both in the last five months.

    Counts are exact and include every login, even outliers such as a classroom tablet that finished the whole
    catalogue.
    """
    completions = save_scratch(
        filter_reading_actions(
            read_table(spark, source, "child_actions"), reading_window(run_date)
        )
        .filter(is_completion())
        .select(col("member_code").alias("owner"), col("book_code").alias("item"))
        .dropna()
        .distinct()
    )
    book_pairs = count_shared_owners(completions, min_readers)
    return get_top_n_per_group(
        book_pairs, ["item"], [desc("shared"), "other_item"], top, "pair_rank"
    ).select(
        col("item").alias("book_code"),
        "pair_rank",
        col("other_item").alias("other_book"),
        col("shared").alias("shared_readers"),
        (col("shared") / col("owners")).alias("confidence"),
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    # Union the sketch with itself, because the estimator for an unmerged sketch depends on row order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def approx_active_readers(
    spark: SparkSession, source: Source, window_days: int = 30
) -> DataFrame:
    """Count daily reading actions and estimate distinct logins per day and over the trailing ``window_days`` days.

    The log is aggregated to one small HyperLogLog sketch per day during the scan, and the rolling counts merge
    those sketches.
    """
    actions = filter_reading_actions(read_table(spark, source, "child_actions")).filter(
        col("member_code").isNotNull()
    )
    daily_sketches = actions.groupBy("action_day").agg(
        count("*").alias("n_actions"),
        hll_sketch_agg(xxhash64("member_code"), SKETCH_BITS).alias("sketch"),
    )
    is_same_day = col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("action_day", "days_later").alias("action_day"))
        .agg(
            F.max(when(is_same_day, col("n_actions"))).alias("n_actions"),
            F.max(when(is_same_day, _estimate_distinct_count(col("sketch")))).alias(
                "daily_readers"
            ),
            _estimate_distinct_count(hll_union_agg("sketch")).alias("monthly_readers"),
        )
        .filter(col("n_actions").isNotNull())
    )
