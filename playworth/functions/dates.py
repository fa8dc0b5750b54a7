"""Date expressions that are independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BITMASK_DAYS = 63


def timestamp_ntz_literal(moment: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal, comparable with the warehouse's UTC timestamps."""
    return F.lit(moment.isoformat(sep=" ")).cast("timestamp_ntz")


def date_array_literal(dates: Iterable[date | str]) -> Column:
    """Return an ``array<date>`` literal from dates or date strings."""
    return F.lit([str(day) for day in dates]).cast("array<date>")


def week_start(day: Column | str) -> Column:
    """Return the Monday on or before a date."""
    return F.trunc(day, "week")


def day_bit(day_index: Column) -> Column:
    """Return the bitmask for a zero-based day in a period of up to :data:`MAX_BITMASK_DAYS` days.

    Bitmasks combine with ``bit_or``, so distinct days can be counted from partial aggregates and
    in streaming queries without shuffling the dates themselves.
    """
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), day_index)


def count_days(mask: Column | str) -> Column:
    """Count the days set in a bitmask of :func:`day_bit` values."""
    return F.bit_count(mask).cast("bigint")


def first_midnight(moment: Column) -> Column:
    """Return the date of the first midnight at or after a timestamp."""
    day = moment.cast("date")
    return F.when(moment == day.cast("timestamp_ntz"), day).otherwise(
        F.date_add(day, 1)
    )
