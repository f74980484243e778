"""Calendar fields and cyclical encodings of epoch timestamps.

Everything is computed in UTC with integer arithmetic, independent of the session time zone.
For another time zone, add its UTC offset in seconds to the timestamp first.
"""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    dayofmonth,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    when,
)

from habitscope.functions.numbers import floor_divide

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

# Epoch-second bounds for the years 1 to 9999. Out-of-range timestamps convert to null dates.
MIN_EPOCH_SECONDS = -62_135_596_800
MAX_EPOCH_SECONDS = 253_402_300_799


def whole_seconds(milliseconds: Column) -> Column:
    """Convert epoch milliseconds to epoch seconds, rounding down."""
    return floor_divide(milliseconds, 1000)


def to_instant(seconds: Column) -> Column:
    return timestamp_seconds(_valid_epoch_or_null(seconds))


def to_date(seconds: Column) -> Column:
    days = floor(_valid_epoch_or_null(seconds) / SECONDS_PER_DAY)
    return date_from_unix_date(days.cast("int"))


def month(seconds: Column) -> Column:
    return F.month(to_date(seconds))


def day(seconds: Column) -> Column:
    """Return the day of the month."""
    return dayofmonth(to_date(seconds))


def weekday(seconds: Column) -> Column:
    """Return the day of the week, with Monday as 0."""
    return F.weekday(to_date(seconds))


def hour(seconds: Column) -> Column:
    return (pmod(seconds, SECONDS_PER_DAY) / SECONDS_PER_HOUR).cast("int")


def minute(seconds: Column) -> Column:
    return (pmod(seconds, SECONDS_PER_HOUR) / SECONDS_PER_MINUTE).cast("int")


def second(seconds: Column) -> Column:
    return pmod(seconds, SECONDS_PER_MINUTE).cast("int")


def calendar_parts(seconds: Column) -> dict[str, Column]:
    """Return the month, day, weekday, hour, minute and second columns, keyed by name."""
    return {
        part.__name__: part(seconds)
        for part in (month, day, weekday, hour, minute, second)
    }


def days_to_anchor(seconds: Column, anchor: date) -> Column:
    """Return the days from a timestamp's date to the anchor date; negative after the anchor."""
    return datediff(lit(anchor), to_date(seconds))


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Return the seconds between epoch timestamps, as a double to avoid overflow on bad data."""
    return end.cast("double") - start


def elapsed_days(start: Column, end: Column) -> Column:
    """Return the fractional days between two epoch timestamps."""
    return elapsed_seconds(start, end) / SECONDS_PER_DAY


def fractional_hour(seconds: Column) -> Column:
    """Return the hour of the day, with minutes as the fractional part."""
    return hour(seconds) + minute(seconds) / 60


def fractional_day(seconds: Column) -> Column:
    """Return the day of the month, with hours as the fractional part."""
    return day(seconds) + hour(seconds) / 24


def hour_angle(seconds: Column) -> Column:
    """Encode the time of day as an angle in radians, with noon at 0."""
    return (fractional_hour(seconds) - 12) / 24 * math.tau


def day_angle(seconds: Column) -> Column:
    """Encode the day of a 30-day month as an angle in radians, with day 30 at 0."""
    return (fractional_day(seconds) - 30) / 30 * math.tau


def _valid_epoch_or_null(seconds: Column) -> Column:
    return when(
        (seconds >= MIN_EPOCH_SECONDS) & (seconds <= MAX_EPOCH_SECONDS), seconds
    )
