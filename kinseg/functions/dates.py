"""Date string parsing, lookback periods and calendar arithmetic."""

import calendar
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    concat_ws,
    dayofmonth,
    expr,
    floor,
    hour,
    least,
    lit,
    minute,
    month,
    months_between,
    second,
    unix_date,
    when,
)

_SECONDS_PER_DAY = 86400
_GREGORIAN_CUTOVER = date(1582, 10, 15)


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])


def add_months(day: date, months: int) -> date:
    """Add ``months`` to ``day``, clamping to the last day of the target month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 + months, 12)
    target_month_end = month_end(date(year, month_index + 1, 1))
    return target_month_end.replace(day=min(day.day, target_month_end.day))


def monthly_dates(end_date: date, count: int) -> list[date]:
    """Return ``count`` dates at monthly intervals in ascending order, ending on ``end_date``."""
    return [
        add_months(end_date, -months_back) for months_back in reversed(range(count))
    ]


@dataclass(frozen=True)
class Period:
    """An inclusive date range from ``first`` to ``last``; ``None`` means unbounded.

    When applied to timestamps, each bound is 00:00:00 on its date.
    """

    first: date | None = None
    last: date | None = None

    def overlap(self, other: "Period") -> "Period":
        """Return the intersection of the two periods."""
        return Period(
            max(filter(None, (self.first, other.first)), default=None),
            min(filter(None, (self.last, other.last)), default=None),
        )


ALL_TIME = Period()


def lookback_period(as_of: date, months: int, upper: bool = True) -> Period:
    """Return the period covering the ``months`` up to ``as_of``. If ``upper`` is false, it has no upper bound."""
    return Period(add_months(as_of, -months), as_of if upper else None)


@dataclass(frozen=True)
class DateFormat:
    """A fixed-width date or timestamp format.

    Parsing is strict: a string must fully match the ``shape`` regex, without trimming, and be a valid calendar date.
    """

    shape: str
    convert: Callable[[Column], Column]
    template: str

    def parse(self, column: str) -> Column:
        """Parse ``column`` as a date or timestamp, returning null for invalid strings."""
        text = col(column)
        return when(text.rlike(rf"\A(?!0000){self.shape}\z"), self.convert(text))

    def render(self, day: date) -> str:
        """Return ``day`` as a string in this format."""
        return self.template.format(year=day.year, month=day.month, day=day.day)

    def keep(
        self, df: DataFrame, column: str, output_col: str, period: Period = ALL_TIME
    ) -> DataFrame:
        """Keep rows whose ``column`` is valid and within ``period``, adding the parsed value as ``output_col``.

        Valid strings sort chronologically, so the bounds are applied to the raw string. This allows predicate
        pushdown to the Parquet scan or the warehouse, which comparing parsed values would prevent.
        """
        text = col(column)
        predicate = self.parse(column).isNotNull()
        if period.last:
            predicate = (text <= self.render(period.last)) & predicate
        if period.first:
            predicate = (text >= self.render(period.first)) & predicate
        return df.filter(predicate).withColumn(output_col, self.convert(text))


def _parse_compact_day(text: Column) -> Column:
    return concat_ws(
        "-", text.substr(1, 4), text.substr(5, 2), text.substr(7, 2)
    ).try_cast("date")


def _parse_compact_month(text: Column) -> Column:
    return concat_ws("-", text.substr(1, 4), text.substr(5, 2)).try_cast("date")


COMPACT_DAY = DateFormat(r"\d{8}", _parse_compact_day, "{year:04}{month:02}{day:02}")
COMPACT_MONTH = DateFormat(r"\d{6}", _parse_compact_month, "{year:04}{month:02}")
ISO_DAY = DateFormat(
    r"\d{4}-\d\d-\d\d",
    lambda text: text.try_cast("date"),
    "{year:04}-{month:02}-{day:02}",
)
ISO_TIME = DateFormat(
    r"\d{4}-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    lambda text: text.try_cast("timestamp_ntz"),
    "{year:04}-{month:02}-{day:02} 00:00:00",
)


def timestamp_ntz_lit(value: date | datetime | str) -> Column:
    """Return ``value`` as a ``timestamp_ntz`` literal. Dates map to 00:00:00."""
    return lit(str(value)).cast("timestamp_ntz")


def is_in_dates(column: str, dates: Collection[date]) -> Column:
    """Return a predicate matching ``column`` against ``dates`` that allows partition and Parquet row group pruning."""
    # Spark shifts dates in the Gregorian cutover gap when passing them to Parquet, so they must not be pushed down.
    pre_cutover_days = [
        (day - date(1970, 1, 1)).days for day in dates if day < _GREGORIAN_CUTOVER
    ]
    literals = ", ".join(
        f"DATE'{day.isoformat()}'" for day in dates if day >= _GREGORIAN_CUTOVER
    )
    predicate = expr(f"`{column}` IN ({literals})") if literals else lit(False)
    return (
        predicate
        | (
            (col(column) < _GREGORIAN_CUTOVER)
            & unix_date(column).isin(pre_cutover_days)
        )
        if pre_cutover_days
        else predicate
    )


def _second_of_day(timestamp: Column) -> Column:
    return hour(timestamp) * 3600 + minute(timestamp) * 60 + second(timestamp)


def epoch_seconds_ntz(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` to epoch seconds, independent of the session time zone and daylight saving."""
    return unix_date(timestamp.cast("date")).cast(
        "long"
    ) * _SECONDS_PER_DAY + _second_of_day(timestamp)


def calendar_months_between(start: Column, end: Column) -> Column:
    """Count the month boundaries between two dates; negative if ``start`` is in a later month."""
    return (F.year(end) - F.year(start)) * 12 + month(end) - month(start)


def recency_months(day: Column, as_of: Column) -> Column:
    """Return the 1-based recency of ``day`` in months, counting back from ``as_of``."""
    return floor(months_between(as_of, day)) + 1


def full_months_between(start: Column, as_of: date) -> Column:
    """Count full months from a date or timestamp to the start of ``as_of``, truncated toward zero.

    Reaching the end of a shorter month also completes a month: 31 January to 29 February is one month.
    """
    start = start.cast("timestamp_ntz")
    start_day = dayofmonth(start)
    if as_of == month_end(as_of):
        start_day = least(start_day, lit(as_of.day))
    offset_seconds = (start_day - as_of.day) * _SECONDS_PER_DAY + _second_of_day(start)
    # A 32-day month is longer than any real one, so integer division truncates exactly the partial month.
    month_seconds = lit(32 * _SECONDS_PER_DAY).cast("long")
    return call_function(
        "div",
        calendar_months_between(start, lit(as_of)) * month_seconds - offset_seconds,
        month_seconds,
    ).cast("int")


def full_years_between(start: Column, as_of: date) -> Column:
    """Count full years from a date or timestamp to the start of ``as_of``, truncated toward zero."""
    return call_function("div", full_months_between(start, as_of), lit(12))
