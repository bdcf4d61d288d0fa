"""Dates and clock times.

Feeds give a flight's date as epoch microseconds, and its times as microseconds on a dummy day in
1899 of which only the time of day counts. Everything here is integer arithmetic on zoneless
timestamps, so neither the session's time zone nor daylight saving can move a flight.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from airledger.functions.numbers import div_floor, div_toward_zero

MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR
MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = DAY * MICROS_PER_SECOND

DATE_PARTS = {
    "Year": F.year,
    "Month": F.month,
    "DayOfMonth": F.dayofmonth,
    "DayOfWeek": F.dayofweek,
}

# The first and last day of the 64-bit range are incomplete, so not every clock time fits on them.
_WHOLE_DAYS_LIMIT = (2**63 - 1) // MICROS_PER_DAY * MICROS_PER_DAY


def epoch() -> Column:
    """Midnight of 1970-01-01 as a zoneless timestamp."""
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def date_literal(day: datetime.date) -> Column:
    """A constant date. It travels as text, which no calendar or zone conversion can shift."""
    return F.lit(day.isoformat()).cast("date")


def date_between(
    day: Column, first: datetime.date | None, last: datetime.date | None
) -> Column:
    """Whether a date lies in a range that includes its ends; ``None`` leaves an end open."""
    from_first = F.lit(True) if first is None else day >= date_literal(first)
    return from_first if last is None else from_first & (day <= date_literal(last))


def midnight_micros(day: datetime.date) -> int:
    """The epoch microseconds at which a UTC day begins."""
    return (day - datetime.date(1970, 1, 1)).days * MICROS_PER_DAY


def is_valid_date_micros(micros: Column) -> Column:
    """Whether `micros_to_date` finds a date, as a condition that Parquet can check."""
    return micros.try_cast("bigint").between(-_WHOLE_DAYS_LIMIT, _WHOLE_DAYS_LIMIT - 1)


def micros_to_date(micros: Column) -> Column:
    """The UTC day that contains an instant given in epoch microseconds."""
    days = div_floor(micros.try_cast("bigint"), MICROS_PER_DAY)
    return F.when(is_valid_date_micros(micros), F.date_from_unix_date(days.cast("int")))


def second_of_day(micros: Column) -> Column:
    """Whole seconds since midnight of a clock time in microseconds, on whichever day it lies."""
    since_midnight = F.pmod(micros.try_cast("bigint"), F.lit(MICROS_PER_DAY))
    return div_toward_zero(since_midnight, MICROS_PER_SECOND).cast("int")


def add_seconds(start: Column, seconds: Column) -> Column:
    """A date's midnight or a zoneless timestamp, moved by whole seconds; null if out of range."""
    return F.try_add(start.cast("timestamp_ntz"), seconds.cast("interval second"))


def seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds between zoneless timestamps. ``timestamp_diff`` would apply the session's zone."""
    return (end - start).cast("interval second").cast("bigint")


def epoch_seconds(timestamp: Column) -> Column:
    """Whole seconds from 1970-01-01 to a zoneless timestamp."""
    return seconds_between(epoch(), timestamp)


def within_half_day(seconds: Column) -> Column:
    """Shift a difference of clock times by whole days to lie above -12 and at most +12 hours."""
    return DAY // 2 - F.pmod(DAY // 2 - seconds, F.lit(DAY))


def date_parts(date: Column) -> dict[str, Column]:
    """Year, month, day of month and day of week (Sunday is 1), by column name."""
    return {name: part(date) for name, part in DATE_PARTS.items()}


def month_start(date: Column) -> Column:
    """The first day of a date's month."""
    return F.trunc(date, "month")
