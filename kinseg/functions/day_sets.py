"""Sets of days stored as bitmaps: one integer per month, with one bit per day.

Bitmaps are merged with ``bit_or`` in a regular partial aggregation and counted with ``bit_count``. Counting
distinct days therefore needs no extra shuffle, and a high-volume login is reduced to one row before the shuffle.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    dayofmonth,
    getbit,
    lit,
    shiftleft,
    trunc,
    when,
)

from kinseg.functions.dates import Period, add_months, month_end


def month_start(day: Column | str) -> Column:
    """Truncate ``day`` to the first of the month, which is the key of its bitmap."""
    return trunc(day, "month")


def day_bitmask(day: Column | str) -> Column:
    """Return a bitmask with only the bit for ``day`` set."""
    return call_function("shiftleft", lit(1), dayofmonth(day) - 1)


def is_streak_start(bitmap: Column, offset: Column) -> Column:
    """Check whether the bit at the zero-based day ``offset`` is set and the previous day's bit is not."""
    return getbit(bitmap.bitwiseAND(bitwise_not(shiftleft(bitmap, 1))), offset) == 1


def streak_length(bitmap: Column, offset: Column) -> Column:
    """Count consecutive days set in ``bitmap``, starting at the zero-based day ``offset``."""
    shifted = call_function("shiftright", bitmap.cast("long"), offset)
    # Adding 1 flips the trailing ones and the lowest zero bit.
    return bit_count(shifted.bitwiseXOR(shifted + 1)) - 1


def months_in_period(period: Period) -> list[date]:
    """Return the first day of each month that overlaps ``period``, which must have both bounds."""
    months = [period.first.replace(day=1)]
    while add_months(months[-1], 1) <= period.last:
        months.append(add_months(months[-1], 1))
    return months


def day_bitmap_agg(day: Column, month: date) -> Column:
    """Aggregate the days that fall in ``month`` into a bitmap."""
    return bit_or(
        when(day.between(month, month_end(month)), day_bitmask(day)).otherwise(0)
    )
