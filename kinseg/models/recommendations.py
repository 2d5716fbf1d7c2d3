"""Personalised book recommendations.

A category (the ``shelf`` column) is a combination of subject and content type. A reader's preference is the share
of their books in each category, smoothed toward the global distribution when their history is short. A book's
score is P(category | reader) * P(book | category).

The ranking within a category is the same for all readers. If a reader has read n books in a category, their top k
unread books are among its first n + k, which avoids scoring each reader against the whole catalogue.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    col,
    collect_list,
    count,
    desc,
    explode,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from kinseg.domain import DEFAULT_RUN_DATE
from kinseg.features.reading import filter_reading_actions
from kinseg.functions.dates import Period, add_months
from kinseg.operators.relational import skew_join
from kinseg.session import save_scratch
from kinseg.sources import Source, Tables

# Smoothing pseudocount: the global prior has the same weight as this many books in a reader's history.
PRIOR_BOOKS = 10
# The global ranking supplies candidates from unread categories. Category IDs are odd, so this ID cannot collide.
_GLOBAL_RANKING_ID = 0


def _rank_books_by_popularity(history: DataFrame) -> DataFrame:
    """Rank books by reader count, per category and globally. ``chart`` is the ranking ID and ``place`` the rank."""
    ranking_window = Window.partitionBy("chart")
    return (
        history.groupBy("book_code", "shelf")
        .agg(count("*").alias("readers"))
        .select(
            "book_code",
            "readers",
            explode(array("shelf", lit(_GLOBAL_RANKING_ID))).alias("chart"),
        )
        .withColumn(
            "place",
            row_number().over(ranking_window.orderBy(desc("readers"), "book_code")),
        )
        .withColumn("chart_reads", F.sum("readers").over(ranking_window))
    )


def recommend_books(actions: DataFrame, catalog: DataFrame, top: int) -> DataFrame:
    """Recommend the ``top`` unread books for each member in ``actions``, from those that other members have read.

    The history is deduplicated by member and book, so arrays collected per member are bounded by the catalogue size.
    """
    category_id = F.min(xxhash64("cnts_rlm_nm", "cnts_ty_cd")).bitwiseOR(1)
    book_categories = catalog.groupBy(col("book_cd").alias("book_code")).agg(
        category_id.alias("shelf")
    )
    reads = skew_join(
        actions.select("member_code", "book_code").dropna(),
        book_categories,
        ["book_code"],
    )
    history = save_scratch(reads.distinct())
    rankings = save_scratch(_rank_books_by_popularity(history))

    top_unread_ranks = F.slice(
        array_except(sequence(lit(1), size("places") + top), "places"), 1, top
    )
    category_read_count = when(col("chart") == _GLOBAL_RANKING_ID, 0).otherwise(
        size("places")
    )
    score = col("readers") * (
        col("own_books") / col("chart_reads") + PRIOR_BOOKS / max(history.count(), 1)
    )
    ranked_books = sort_array(collect_list(struct(-score, "book_code"))).book_code
    return (
        skew_join(history, rankings, ["book_code"])
        .repartition("member_code")
        .groupBy("member_code", "chart")
        .agg(collect_list("place").alias("places"))
        .select(
            "member_code",
            "chart",
            category_read_count.alias("own_books"),
            explode(top_unread_ranks).alias("place"),
        )
        .transform(skew_join, rankings, ["chart", "place"])
        .groupBy("member_code")
        .agg(F.slice(array_distinct(ranked_books), 1, top).alias("books"))
        .select("member_code", posexplode("books").alias("book_rank", "book_code"))
        .withColumn("book_rank", col("book_rank") + 1)
    )


def book_recommendations(
    spark: SparkSession,
    source: Source,
    run_date: date = DEFAULT_RUN_DATE,
    top: int = 10,
    held_out_months: int = 1,
) -> DataFrame:
    """Recommend unread books for each member based on their subject and content type preferences.

    By default, the month before the run date is held out so that recommendations can be evaluated against
    actual reads. Set ``held_out_months`` to 0 to generate recommendations for serving.
    """
    actions, catalog = Tables(spark, source).require("child_actions", "book_catalog")
    return recommend_books(
        filter_reading_actions(
            actions, Period(last=add_months(run_date, -held_out_months))
        ),
        catalog,
        top,
    )
