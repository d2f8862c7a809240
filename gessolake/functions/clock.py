"""Weekday and AM/PM time helpers. A time of day is an integer number of minutes since midnight."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    concat,
    floor,
    format_string,
    lit,
    lower,
    nullif,
    pmod,
    raise_error,
    substring,
    when,
)

from gessolake.functions.columns import coalesce_zero, single_bit_mask

WEEKDAYS = [
    "Sunday",
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
]
MINUTES_PER_DAY = 24 * 60

# Starts with hh:mm and ends with AM or PM. Anything in between is ignored.
TIME_OF_DAY_PATTERN = r"(?is)\A[0-9]{2}:[0-5][0-9].*[AP]M\z"


def weekday_number(day: Column) -> Column:
    """Map a full English day name, ignoring case, to 0 (Sunday) to 6 (Saturday); otherwise null."""
    position = array_position(lit([name.lower() for name in WEEKDAYS]), lower(day))
    return (nullif(position, lit(0)) - 1).cast("int")


def clock_minutes(text: Column, strict: bool = False) -> Column:
    """Parse a time such as ``09:30:AM`` or ``05:30 pm`` into minutes since midnight.

    Valid hours are 00-12 for AM and 01-23 for PM. Invalid input returns null, or fails the job if
    ``strict`` is set. Null input counts as missing rather than invalid and always returns null.
    """
    hour = substring(text, 1, 2).try_cast("int")
    minute = substring(text, 4, 2).try_cast("int")
    is_pm = substring(text, -2, 1).isin("P", "p")
    is_valid_hour = when(is_pm, hour.between(1, 23)).otherwise(hour <= 12)
    minutes = when(
        text.rlike(TIME_OF_DAY_PATTERN) & is_valid_hour,
        (hour % 12 + is_pm.cast("int") * 12) * 60 + minute,
    )
    if not strict:
        return minutes
    return minutes.when(
        text.isNotNull(), raise_error(concat(lit("unreadable clock text: "), text))
    )


def minutes_between(start: Column, end: Column, wrap: bool = False) -> Column:
    """Return the signed difference in minutes; ``wrap`` treats an earlier end as the next day."""
    return pmod(end - start, lit(MINUTES_PER_DAY)) if wrap else end - start


def format_time_of_day(minutes: Column) -> Column:
    """Format minutes since midnight as 24-hour ``HH:mm:00``."""
    formatted = format_string("%02d:%02d:00", floor(minutes / 60), minutes % 60)
    return when(minutes.isNotNull(), formatted)


def count_weekdays(day: Column) -> Column:
    """Return an aggregate that counts the distinct valid days of the week in a group."""
    return coalesce_zero(bit_count(bit_or(single_bit_mask(weekday_number(day))))).cast(
        "long"
    )
