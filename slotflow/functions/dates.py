"""Helpers for dates and naive local timestamps, all independent of the session time zone."""

from collections.abc import Iterable
from datetime import date, datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotflow.functions import ColumnOrName, as_column, built_once
from slotflow.functions.text import null_unless_match

_YEAR_PATTERN = r"(?!0000)\d{4}"
ISO_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"


@built_once
def parse_iso_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date; null if invalid."""
    return null_unless_match(text, ISO_DATE_PATTERN).try_cast("date")


@built_once
def parse_day_first_dates(text: ColumnOrName) -> Column:
    """Parse a day/month/year date, with or without zero padding; null if invalid."""
    parts = F.split(null_unless_match(text, rf"\d\d?/\d\d?/{_YEAR_PATTERN}"), "/")
    return F.array_join(F.reverse(parts), "-").try_cast("date")


@built_once
def parse_local_timestamp(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-ddTHH:mm:ss`` local timestamp, with ``T`` or a space as the separator; null if invalid."""
    return null_unless_match(text, rf"{ISO_DATE_PATTERN}[T ]\d\d:\d\d:\d\d").try_cast(
        "timestamp_ntz"
    )


def parse_local_minute(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd HH:mm`` local timestamp; null if invalid."""
    return null_unless_match(text, rf"{ISO_DATE_PATTERN} \d\d:\d\d").try_cast(
        "timestamp_ntz"
    )


def local_timestamp(instant: date | datetime) -> Column:
    """Create a ``timestamp_ntz`` literal. ``F.lit`` alone would attach a time zone."""
    return F.lit(instant.isoformat()).cast("timestamp_ntz")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock difference between two naive timestamps in whole seconds."""
    return (as_column(end) - as_column(start)).cast("bigint")


def elapsed_years(since: ColumnOrName, until: ColumnOrName) -> Column:
    """Count the year boundaries between two dates, so 31 December to 1 January is one year."""
    return F.year(until) - F.year(since)


def elapsed_months(since: ColumnOrName, until: ColumnOrName) -> Column:
    """Count the month boundaries between two dates."""
    return elapsed_years(since, until) * 12 + F.month(until) - F.month(since)


def truncate_to_month(day: ColumnOrName) -> Column:
    """Return the first day of the date's month."""
    return F.trunc(day, "month")


def day_of_week(day: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return F.dayofweek(day) - 1


def is_weekend(day: ColumnOrName) -> Column:
    """Return whether the date is a Saturday or Sunday."""
    return F.weekday(day) >= 5


def weekday_columns(
    day: ColumnOrName, sunday: int = 0, full_names: bool = False
) -> dict[str, Column]:
    """Return a ``withColumns`` mapping of the fact tables' weekday columns. Day numbering starts at ``sunday``."""
    return {
        "day_of_week": day_of_week(day) + sunday,
        "day_of_week_name": (
            F.date_format(day, "EEEE") if full_names else F.dayname(day)
        ),
        "is_weekend": is_weekend(day),
    }


def flag_closed_season(
    day: ColumnOrName, seasons: Iterable[tuple[date, date]]
) -> Column:
    """Return whether the date falls in any of the inclusive ranges; false if ``seasons`` is empty."""
    return reduce(
        or_,
        (as_column(day).between(start, end) for start, end in seasons),
        F.lit(False),
    )


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of a Python date's month, shifted by ``month_offset`` months."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)
