"""Tests for the date, text and numeric functions. The malformed values are synthetic."""

import math
from datetime import date, datetime, timedelta

import duckdb
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import bit_or, col, date_add, explode, lit

from kinseg.functions import dates, day_sets, numeric, text
from kinseg.functions.dates import COMPACT_DAY, COMPACT_MONTH, ISO_DAY, ISO_TIME, Period
from kinseg.operators.local import create_local_df


def evaluate(spark, data_type, values, expression):
    """Load ``values`` into column ``v``, evaluate ``expression`` and return the results as a list."""
    return (
        create_local_df(spark, [(value,) for value in values], f"v {data_type}")
        .select(expression)
        .toArrow()[0]
        .to_pylist()
    )


@pytest.mark.parametrize(
    ("text_format", "valid", "invalid"),
    [
        (
            COMPACT_DAY,
            {
                "20240229": date(2024, 2, 29),
                "00010101": date(1, 1, 1),
                "15821010": date(1582, 10, 10),
            },
            [
                "20230229",
                "00000000",
                "00000101",
                "2024031",
                "20240301\n",
                " 20240301",
                "２０２４０３０１",
                "",
                None,
            ],
        ),
        (
            COMPACT_MONTH,
            {"202412": date(2024, 12, 1)},
            ["202413", "202400", "2024-7", "000012"],
        ),
        (
            ISO_DAY,
            {"2024-06-03": date(2024, 6, 3)},
            ["2024-6-3", "2024-06-3 ", "2024-06-03T", "2024-04-31", "2024"],
        ),
        (
            ISO_TIME,
            {"2024-03-10 02:30:00": datetime(2024, 3, 10, 2, 30)},
            [
                "2024-03-10T02:30:00",
                "2024-03-10",
                "2024-03-10 24:00:00",
                "2024-03-10 23:59:60",
                "2024-03-10 02:30:00Z",
            ],
        ),
    ],
)
def test_parses_only_valid_dates_in_exact_format(spark, text_format, valid, invalid):
    parsed = evaluate(spark, "string", [*valid, *invalid], text_format.parse("v"))
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_timestamp_period_ends_at_midnight(spark):
    timestamps = [
        "2022-08-11 23:59:59",
        "2022-08-12 00:00:00",
        "2024-08-12 00:00:00",
        "2024-08-12 00:00:01",
        "2023-02-30 x",
    ]
    visits_df = create_local_df(spark, [(ts,) for ts in timestamps], "v string")
    filtered_df = ISO_TIME.keep(
        visits_df, "v", "parsed", dates.lookback_period(date(2024, 8, 12), 24)
    )
    assert [row.v for row in filtered_df.collect()] == timestamps[1:3]


def test_period_overlap_supports_open_ended_periods():
    open_ended = dates.lookback_period(date(2024, 3, 31), 1, upper=False)
    assert open_ended == Period(date(2024, 2, 29), None)
    assert open_ended.overlap(Period(date(2024, 1, 1), date(2024, 5, 1))) == Period(
        date(2024, 2, 29), date(2024, 5, 1)
    )


@given(st.dates(date(1900, 1, 1), date(2100, 1, 1)), st.integers(-300, 300))
def test_add_months_preserves_day_or_clamps_to_month_end(start, months):
    shifted = dates.add_months(start, months)
    assert (shifted.year - start.year) * 12 + shifted.month - start.month == months
    assert shifted.day == start.day or (
        shifted.day < start.day and (shifted + timedelta(days=1)).day == 1
    )


@pytest.mark.parametrize(
    "as_of",
    [date(2024, 8, 12), date(2024, 2, 29), date(2023, 2, 28), date(2024, 4, 30)],
)
def test_full_months_and_years_between_match_duckdb(spark, as_of):
    midnight = datetime.combine(as_of, datetime.min.time())
    start_times = [
        midnight - timedelta(days=days, seconds=-second)
        for days in range(1, 1500)
        for second in (0, 1)
    ]
    for unit, diff_fn in (
        ("month", dates.full_months_between),
        ("year", dates.full_years_between),
    ):
        expected = duckdb.execute(
            "SELECT date_sub(?, unnest(?), ?)", [unit, start_times, midnight]
        ).fetchall()
        assert evaluate(
            spark, "timestamp_ntz", start_times, diff_fn(col("v"), as_of)
        ) == [row[0] for row in expected]


def test_full_years_between_truncates_toward_zero_for_future_birth_dates(spark):
    birth_dates = [
        date(2024, 8, 13),
        date(2025, 8, 11),
        date(2025, 8, 12),
        date(2086, 3, 21),
    ]
    assert evaluate(
        spark,
        "date",
        birth_dates,
        dates.full_years_between(col("v"), date(2024, 8, 12)),
    ) == [0, 0, -1, -61]


def test_recency_counts_full_month_between_month_ends(spark):
    days = [
        date(2024, 1, 31),
        date(2024, 1, 30),
        date(2024, 1, 29),
        date(2024, 2, 29),
        date(2024, 3, 1),
    ]
    recency = dates.recency_months(col("v"), lit(date(2024, 2, 29)))
    assert evaluate(spark, "date", days, recency) == [2, 1, 2, 1, 0]


def test_epoch_seconds_ntz_ignores_daylight_saving(spark):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59),
        datetime(2024, 3, 10, 1, 30),
        datetime(2024, 3, 10, 3, 30),
    ]
    expected = [int((ts - datetime(1970, 1, 1)).total_seconds()) for ts in timestamps]
    assert (
        evaluate(spark, "timestamp_ntz", timestamps, dates.epoch_seconds_ntz(col("v")))
        == expected
    )


def test_extracts_streaks_from_day_bitmasks(spark):
    days = [date(2024, 1, day) for day in range(1, 32)] + [
        date(2024, 2, day) for day in (2, 3, 3, 29)
    ]
    days_df = create_local_df(spark, [(day,) for day in days], "day date")
    bitmasks_df = days_df.groupBy(day_sets.month_start("day").alias("month")).agg(
        bit_or(day_sets.day_bitmask("day")).alias("days")
    )
    mask_and_offset = col("days"), col("offset")
    streak_starts_df = bitmasks_df.withColumn(
        "offset", explode(lit(list(range(31))))
    ).filter(day_sets.is_streak_start(*mask_and_offset))
    streaks_df = streak_starts_df.select(
        date_add("month", "offset"), day_sets.streak_length(*mask_and_offset)
    )
    assert sorted(streaks_df.collect()) == [
        (date(2024, 1, 1), 31),
        (date(2024, 2, 2), 2),
        (date(2024, 2, 29), 1),
    ]


def test_extract_query_param_returns_first_non_empty_value(spark):
    values = [
        "k=A1&x=2",
        "k=",
        "k=&k=B2",
        "x=1",
        "k=a%20b c",
        "k=" + "z" * 50_000,
        None,
    ]
    expected = ["A1", None, "B2", None, "a%20b c", "z" * 50_000, None]
    assert (
        evaluate(spark, "string", values, text.extract_query_param(col("v"), "k"))
        == expected
    )


def test_parse_double_accepts_only_finite_decimals(spark):
    valid = {"3": 3.0, " -2.5 ": -2.5, "+.5": 0.5, "4.": 4.0, "1E2": 100.0}
    invalid = ["3,5", "N/A", "", "NaN", "Infinity", "1e999", "1d", "0x1p3", "٣", None]
    parsed = evaluate(spark, "string", [*valid, *invalid], text.parse_double(col("v")))
    assert parsed == [*valid.values(), *[None] * len(invalid)]


def test_null_nan_and_infinity_are_treated_as_missing(spark):
    values = [1.5, None, math.nan, math.inf, -math.inf]
    assert evaluate(spark, "double", values, numeric.finite_or_null("v")) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    df = create_local_df(
        spark, [(value, n) for value in values for n in (1, None)], "v double, n int"
    )
    assert numeric.filter_finite_rows(df, ["v", "n"]).collect() == [(1.5, 1)]
    assert df.filter(~numeric.all_finite(df, ["v", "n"])).count() == 9
