"""Reading activity features per child.

Each action counts once per catalogue row of its book and per link row of its login. The reader log is the
largest source, so its raw rows are never fanned out or shuffled: it is joined to one row of weights per book
and pre-aggregated per login in the scan stage.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    count_if,
    lit,
    try_divide,
    when,
)

from kinseg import domain
from kinseg.features.logins import join_customer_links
from kinseg.functions.dates import ALL_TIME, ISO_DAY, Period, lookback_period
from kinseg.functions.day_sets import day_bitmap_agg, months_in_period
from kinseg.functions.numeric import apply_sql_template
from kinseg.functions.text import parse_double
from kinseg.operators.relational import skew_join
from kinseg.sources import Source, Tables

READING_SOURCES = ("child_actions", "book_catalog", "reader_links")

_CODE_COLUMNS = ("age_range", "gender", "privilege_code")
_ACTION_COUNTS = ("ct_click", "ct_completed")
_BOOK_COUNTS = (*domain.CONTENT_TYPES, *domain.SUBJECTS)
_BOOK_SUMS = (*_BOOK_COUNTS, "levels", "level_sum")
_SUM_COLUMNS = (*_ACTION_COUNTS, *_BOOK_SUMS)
_DAYS_PREFIX = "days_"
_STORED_COLUMNS = (
    "age int",
    *[f"{name} string" for name in _CODE_COLUMNS],
    *[f"{name} {'double' if name == 'level_sum' else 'long'}" for name in _SUM_COLUMNS],
)
DAILY_READING_SCHEMA = ", ".join(
    ["member_code string", "action_day date", *_STORED_COLUMNS]
)


def is_click() -> Column:
    """Return a predicate matching book-open events."""
    return col("rms_action").isin(*domain.CLICK_ACTIONS)


def is_completion() -> Column:
    """Return a predicate matching book-completion events."""
    return col("rms_action").isin(*domain.COMPLETION_ACTIONS)


def is_counted_format() -> Column:
    """Return a predicate matching file formats that count as reading."""
    return col("media_fm").isin(*domain.COUNTED_FORMATS)


def filter_reading_actions(actions: DataFrame, period: Period = ALL_TIME) -> DataFrame:
    """Keep clicks and completions in a counted format with a valid date in ``period``, parsed as ``action_day``."""
    reading_actions = actions.filter(
        (is_click() | is_completion()) & is_counted_format()
    )
    return ISO_DAY.keep(reading_actions, "stnd_ymd", "action_day", period)


def filter_catalogued_actions(actions: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep actions whose book is in the catalogue."""
    book_codes = catalog.select(col("book_cd").alias("book_code")).distinct()
    return skew_join(actions, book_codes, ["book_code"], "left_semi")


def reading_window(run_date: date) -> Period:
    """Return the reading lookback window for ``run_date``."""
    return lookback_period(run_date, domain.READING_WINDOW_MONTHS)


def _compute_book_weights(catalog: DataFrame) -> DataFrame:
    """Compute, for each book, a single action's contribution to the reading totals."""
    level = parse_double(col("book_idx"))
    return catalog.groupBy(col("book_cd").alias("book_code")).agg(
        count("*").alias("listings"),
        *[
            count_if(col("cnts_ty_cd") == code).alias(name)
            for name, code in domain.CONTENT_TYPES.items()
        ],
        *[
            count_if(col("cnts_rlm_nm") == subject).alias(name)
            for name, subject in domain.SUBJECTS.items()
        ],
        count(level).alias("levels"),
        F.sum(level).alias("level_sum"),
    )


def _day_columns(period: Period) -> dict[str, date]:
    return {f"{_DAYS_PREFIX}{month:%Y_%m}": month for month in months_in_period(period)}


def totals_schema(period: Period) -> str:
    """Return the DDL schema for storing ``compute_reading_totals`` output."""
    return ", ".join(
        [
            "chldn_cstmr_id string",
            *[f"{name} int" for name in _day_columns(period)],
            *_STORED_COLUMNS,
        ]
    )


def merge_reading_totals(
    totals: DataFrame, key: str = "chldn_cstmr_id", weight: str = "1"
) -> DataFrame:
    """Merge partial reading totals into one row per ``key``, multiplying each row's sums by ``weight``."""
    bitmap_cols = [name for name in totals.columns if name.startswith(_DAYS_PREFIX)]
    return totals.groupBy(key).agg(
        *apply_sql_template(("age", *_CODE_COLUMNS), "max({})"),
        *apply_sql_template(_SUM_COLUMNS, f"sum({{}} * {weight})"),
        *apply_sql_template(bitmap_cols, "bit_or({})"),
    )


def _day_bitmap_aggs(period: Period) -> list[Column]:
    return [
        day_bitmap_agg(col("action_day"), month).alias(name)
        for name, month in _day_columns(period).items()
    ]


def _sum_actions(
    reading_actions: DataFrame,
    catalog: DataFrame,
    group_keys: Iterable[str],
    extra_aggs: Iterable[Column] = (),
) -> DataFrame:
    listing_count = coalesce("listings", lit(1))
    # Group by the code columns here: max() on strings would force a sort aggregate over the log, not a hash aggregate.
    return (
        skew_join(
            reading_actions, _compute_book_weights(catalog), ["book_code"], "left"
        )
        .groupBy(*group_keys, *_CODE_COLUMNS)
        .agg(
            F.max("age").alias("age"),
            F.sum(when(is_click(), listing_count)).alias("ct_click"),
            F.sum(when(is_completion(), listing_count)).alias("ct_completed"),
            *apply_sql_template(_BOOK_SUMS, "sum({})"),
            *extra_aggs,
        )
    )


def _aggregate_by_child(partial_totals: DataFrame, links: DataFrame) -> DataFrame:
    link_totals = join_customer_links(
        merge_reading_totals(partial_totals, "member_code"), links, "chldn_cstmr_id"
    )
    return merge_reading_totals(link_totals, weight="links")


def compute_reading_totals(
    actions: DataFrame, catalog: DataFrame, links: DataFrame, period: Period
) -> DataFrame:
    """Compute reading counts and active-day bitmaps per child. Use ``merge_reading_totals`` to combine batches."""
    partial_totals = _sum_actions(
        filter_reading_actions(actions, period),
        catalog,
        ["member_code"],
        _day_bitmap_aggs(period),
    )
    return _aggregate_by_child(partial_totals, links)


def aggregate_daily_reading(
    actions: DataFrame,
    catalog: DataFrame,
    period: Period = ALL_TIME,
    extra_keys: Iterable[str] = (),
) -> DataFrame:
    """Aggregate actions by login, day and ``extra_keys``. Use ``roll_up_daily_reading`` to total any period."""
    return _sum_actions(
        filter_reading_actions(actions, period),
        catalog,
        ["member_code", "action_day", *extra_keys],
    )


def roll_up_daily_reading(
    daily: DataFrame, links: DataFrame, period: Period
) -> DataFrame:
    """Roll up ``aggregate_daily_reading`` output into the same totals as ``compute_reading_totals``."""
    partial_totals = (
        daily.filter(col("action_day").between(period.first, period.last))
        .groupBy("member_code", *_CODE_COLUMNS)
        .agg(
            F.max("age").alias("age"),
            *apply_sql_template(_SUM_COLUMNS, "sum({})"),
            *_day_bitmap_aggs(period),
        )
    )
    return _aggregate_by_child(partial_totals, links)


def daily_rates(count_cols: Iterable[str]) -> list[Column]:
    """Divide each count column by ``active_days``, rounding down."""
    return apply_sql_template(count_cols, "coalesce({} div active_days, 0)")


def compute_reading_rates(totals: DataFrame) -> DataFrame:
    """Derive the reading features, followed by ``active_days``, from ``compute_reading_totals`` output."""
    active_days = sum(
        bit_count(name) for name in totals.columns if name.startswith(_DAYS_PREFIX)
    )
    return totals.withColumn("active_days", active_days.cast("long")).select(
        "chldn_cstmr_id",
        "age",
        *_CODE_COLUMNS,
        *daily_rates(_ACTION_COUNTS),
        try_divide("level_sum", "levels").alias("avg_book_idx"),
        *daily_rates(_BOOK_COUNTS),
        "active_days",
    )


def summarise_reading(
    tables: Tables,
    run_date: date,
    within: Period = ALL_TIME,
    drop_unknown: bool = False,
) -> DataFrame:
    """Compute the reading features from the source tables.

    ``within`` further restricts the five-month window; ``drop_unknown`` drops the row with a null child id.
    """
    totals = compute_reading_totals(
        *tables.require(*READING_SOURCES), reading_window(run_date).overlap(within)
    )
    if drop_unknown:
        totals = totals.filter(col("chldn_cstmr_id").isNotNull())
    return compute_reading_rates(totals).drop("active_days")


def child_reading_features(
    spark: SparkSession,
    source: Source,
    run_date: date = domain.DEFAULT_RUN_DATE,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Compute each child's reading rates over five months by action type, content type and subject.

    Rates are actions per active day, rounded down. Actions from logins with no matching child are aggregated
    into one row with a null id. ``first_day`` and ``last_day`` further restrict the window.
    """
    return summarise_reading(
        Tables(spark, source), run_date, Period(first_day, last_day)
    )
