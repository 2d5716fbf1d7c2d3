"""Data quality checks for source date validity and late-arriving rows."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, when

from kinseg.domain import DEFAULT_RUN_DATE
from kinseg.functions.dates import COMPACT_DAY, COMPACT_MONTH, ISO_DAY, ISO_TIME
from kinseg.functions.day_sets import month_start
from kinseg.operators.relational import union_all
from kinseg.sources import Source, Tables

# Each table's string-typed date column and its format.
DATE_COLUMNS = {
    "order_history": ("prf_ymd", COMPACT_DAY),
    "menu_visits": ("reg_date", ISO_TIME),
    "child_actions": ("stnd_ymd", ISO_DAY),
    "customer_versions": ("lgal_brthy", COMPACT_DAY),
    "point_balances": ("stnd_mt", COMPACT_MONTH),
}
LOG_TABLES = ("order_history", "menu_visits", "child_actions")
# The logs are loaded overnight, so a row that arrives the next day is on time.
ON_TIME_DAYS = 1


def _parse_event_date(table: str) -> Column:
    column, date_format = DATE_COLUMNS[table]
    return date_format.parse(column).cast("date")


def source_date_audit(
    spark: SparkSession, source: Source, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Count null, invalid, valid and future values in each string-typed date column.

    This surfaces rows that the feature windows silently drop.
    """
    audits = []
    for table, df in zip(
        DATE_COLUMNS, Tables(spark, source).require(*DATE_COLUMNS), strict=True
    ):
        column = DATE_COLUMNS[table][0]
        audits.append(
            df.withColumn("day", _parse_event_date(table)).agg(
                lit(column).alias("column_name"),
                (count("*") - count(column)).alias("n_null"),
                (count(column) - count("day")).alias("n_invalid"),
                count("day").alias("n_valid"),
                count_if(col("day") > run_date).alias("n_future"),
                F.min("day").alias("first_day"),
                F.max("day").alias("last_day"),
            )
        )
    return union_all(audits)


def late_arrival_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report late row counts and ingestion lag per log table and load month, to size the backfill window.

    The 99th percentile is exact. It is computed from a histogram of lag in whole days, whose size does not
    grow with the row count.
    """
    load_date = col("load_dt").cast("date")
    lags = union_all(
        df.select(
            lit(table).alias("table_name"),
            month_start(load_date).alias("load_month"),
            datediff(load_date, _parse_event_date(table)).alias("lag"),
        )
        for table, df in zip(
            LOG_TABLES, Tables(spark, source).require(*LOG_TABLES), strict=True
        )
    )
    histogram = (
        lags.groupBy("table_name", "load_month", "lag")
        .agg(count("lag").alias("rows"))
        .filter("rows > 0")
    )
    month_window = Window.partitionBy("table_name", "load_month")
    reaches_p99 = (
        F.sum("rows").over(month_window.orderBy("lag")) * 100
        >= F.sum("rows").over(month_window) * 99
    )
    return (
        histogram.withColumn("covers_99", reaches_p99)
        .groupBy("table_name", "load_month")
        .agg(
            F.sum("rows").alias("n_rows"),
            F.sum(when(col("lag") > ON_TIME_DAYS, col("rows")).otherwise(0)).alias(
                "late_rows"
            ),
            F.min(when(col("covers_99"), col("lag"))).alias("p99_lag_days"),
            F.max("lag").alias("max_lag_days"),
        )
    )
