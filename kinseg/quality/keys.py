"""Referential integrity and key skew checks for the logs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from kinseg.operators.relational import find_heavy_hitters, union_all
from kinseg.sources import Source, Tables, read_table

# Foreign keys used to build the features, as (log table, log key, lookup table, lookup key).
FOREIGN_KEYS = {
    "action_member": ("child_actions", "member_code", "reader_links", "member_code"),
    "action_book": ("child_actions", "book_code", "book_catalog", "book_cd"),
    "visit_member": ("menu_visits", "user_seq", "app_links", "member_code"),
    "visit_menu": ("menu_visits", "menu_code", "menus", "menu_code"),
    "order_customer": (
        "order_history",
        "prnts_cstmr_id",
        "customer_versions",
        "cstmr_id",
    ),
}


def count_key_matches(
    log_df: DataFrame, log_key: str, lookup_df: DataFrame, lookup_key: str
) -> DataFrame:
    """Return a one-row summary counting log rows with a null key, no lookup match, or multiple matches.

    Both sides are unioned and counted per key in one aggregation. There is no join, so duplicate keys cause no fan-out.
    """
    tagged_keys = [
        log_df.select(col(log_key).alias("key"), lit(True).alias("logged")),
        lookup_df.select(col(lookup_key).alias("key"), lit(False).alias("logged")),
    ]
    count_exprs = count_if("logged").alias("rows"), count_if(~col("logged")).alias(
        "matches"
    )
    has_key = col("key").isNotNull()
    is_orphan = has_key & (col("matches") == 0)

    def count_rows_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("rows"))), lit(0))

    key_counts = union_all(tagged_keys).groupBy("key").agg(*count_exprs)
    return key_counts.agg(
        count_rows_where(lit(True)).alias("n_rows"),
        count_rows_where(~has_key).alias("null_rows"),
        count_rows_where(is_orphan).alias("orphan_rows"),
        count_if(is_orphan).alias("orphan_keys"),
        count_rows_where(has_key & (col("matches") > 1)).alias("multi_rows"),
    )


def orphan_key_report(spark: SparkSession, source: Source) -> DataFrame:
    """For each foreign key, count the log rows that its join drops (no match) or duplicates (multiple matches)."""
    tables = Tables(spark, source)
    tables.require(
        *[
            table
            for log, _, lookup, _ in FOREIGN_KEYS.values()
            for table in (log, lookup)
        ]
    )
    return union_all(
        count_key_matches(tables[log], log_key, tables[lookup], lookup_key).select(
            lit(fk_name).alias("link"), "*"
        )
        for fk_name, (log, log_key, lookup, lookup_key) in FOREIGN_KEYS.items()
    )


def approx_heavy_keys(
    spark: SparkSession, source: Source, one_in: int = 1000
) -> DataFrame:
    """Return logins and books in at least 0.1% (by default) of reader log rows, such as a shared classroom tablet."""
    heavy_hitters = find_heavy_hitters(
        read_table(spark, source, "child_actions"), ["member_code", "book_code"], one_in
    )
    return heavy_hitters.withColumnRenamed("n_rows", "est_rows")
