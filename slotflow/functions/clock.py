"""Time-of-day helpers. Times are integer seconds since midnight internally and ``HH:mm:ss`` strings when published."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotflow.functions import ColumnOrName, as_column, built_once
from slotflow.functions.dates import ISO_DATE_PATTERN
from slotflow.functions.numbers import floor_divide
from slotflow.functions.text import is_full_match, null_unless_match

_HOUR_PATTERN = r"(?:[01]\d|2[0-3])"
_MINUTE_OR_SECOND_PATTERN = r":[0-5]\d"
_ZERO_PADDED_NUMBERS = " ".join(f"{number:02}" for number in range(60))


def _parse_seconds(text: ColumnOrName, *multipliers: int) -> Column:
    """Convert a string's trailing colon-separated fields to seconds, given each field's seconds per unit."""
    first, *rest = (
        F.substring(text, 1 - 3 * (len(multipliers) - index), 2).cast("int")
        * multiplier
        for index, multiplier in enumerate(multipliers)
    )
    return sum(rest, first)


@built_once
def parse_clock(text: ColumnOrName) -> Column:
    """Parse ``HH:mm:ss`` to seconds since midnight; null if invalid."""
    return F.when(
        is_full_match(text, _HOUR_PATTERN + _MINUTE_OR_SECOND_PATTERN * 2),
        _parse_seconds(text, 3600, 60, 1),
    )


@built_once
def parse_mixed_times(text: ColumnOrName) -> Column:
    """Parse ``H:mm``, ``H:mm:ss`` or ``yyyy-MM-dd HH:mm:ss`` to seconds since midnight; null if invalid."""
    time_pattern = rf"(?:{_HOUR_PATTERN}|\d){_MINUTE_OR_SECOND_PATTERN}"
    timestamp_pattern = (
        f"{ISO_DATE_PATTERN} {_HOUR_PATTERN}{_MINUTE_OR_SECOND_PATTERN * 2}"
    )
    is_valid_timestamp = (
        is_full_match(text, timestamp_pattern)
        & as_column(text).try_cast("date").isNotNull()
    )
    has_seconds = is_valid_timestamp | is_full_match(
        text, time_pattern + _MINUTE_OR_SECOND_PATTERN
    )
    return F.when(
        is_full_match(text, time_pattern), _parse_seconds(text, 3600, 60)
    ).when(has_seconds, _parse_seconds(text, 3600, 60, 1))


@built_once
def format_clock(seconds: ColumnOrName) -> Column:
    """Format seconds since midnight as ``HH:mm:ss``. The end of the day is formatted as ``00:00:00``."""
    # A lookup in a constant array is several times faster than formatting a timestamp.
    padded_numbers = F.split(F.lit(_ZERO_PADDED_NUMBERS), " ")
    colon = F.lit(":")
    hour = hour_of_day(seconds) % 24
    minute = minute_of_day(seconds) % 60
    second = as_column(seconds) % 60
    return F.concat(
        F.get(padded_numbers, hour),
        colon,
        F.get(padded_numbers, minute),
        colon,
        F.get(padded_numbers, second),
    )


def timestamp_at_seconds(day: ColumnOrName, seconds: ColumnOrName) -> Column:
    """Combine a date and seconds since midnight into a naive timestamp."""
    return as_column(day).cast("timestamp_ntz") + as_column(seconds).cast(
        "interval second"
    )


def minute_of_day(seconds: ColumnOrName) -> Column:
    """Convert seconds since midnight to whole minutes, rounding down."""
    return floor_divide(seconds, 60)


def seconds_to_minutes_columns(*columns: str) -> dict[str, Column]:
    """Return a ``withColumns`` mapping that converts the given columns from seconds to minutes since midnight."""
    return {name: minute_of_day(name) for name in columns}


def hour_of_day(seconds: ColumnOrName) -> Column:
    """Return the hour of the day, 0 to 23."""
    return floor_divide(seconds, 3600).cast("int")


@built_once
def minutes_between(starts: ColumnOrName, ends: ColumnOrName) -> Column:
    """Return the signed difference in minutes. Both times are truncated to the minute, so adjacent intervals add up."""
    return minute_of_day(ends) - minute_of_day(starts)


def convert_12h_times(text: ColumnOrName) -> Column:
    """Convert ``h:mm:ss am`` or ``pm`` to a 24-hour time string; null for any other format.

    Morning hours keep their original padding, so ``9:05:00 am`` is not zero-padded.
    """
    valid_time = null_unless_match(text, r"(?:0?[1-9]|1[0-2]):[0-5]\d:[0-5]\d ?[ap]m")
    raw_hour = F.substring_index(valid_time, ":", 1)
    pm_hour = (raw_hour.cast("int") % 12 + 12).cast("string")
    hour = (
        F.when(valid_time.endswith("pm"), pm_hour)
        .when(raw_hour == "12", "00")
        .otherwise(raw_hour)
    )
    return F.concat(hour, F.regexp_extract(valid_time, r":\d\d:\d\d", 0))
