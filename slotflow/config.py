"""Build configuration. Jobs never read the system clock; the current date is always ``as_of``."""

import tomllib
from dataclasses import dataclass
from datetime import date, time
from typing import NamedTuple

MINUTES_PER_DAY = 1440
SECONDS_PER_DAY = 86_400


class OpeningHours(NamedTuple):
    """The half-open interval in which a resource can be booked, in seconds since midnight."""

    opens: int
    closes: int


@dataclass(frozen=True)
class ClubConfig:
    """Calendar, court and data load settings for a club.

    Attributes:
        as_of: Last day of the calendar, and the reference date for calculating ages.
        start_date: First day of the calendar.
        opening_time: Time the courts open.
        closing_time: Time the courts close; midnight means the end of the day.
        court_numbers: Court numbers present at every venue.
        winter_breaks: Closed seasons, as (first day, last day).
        booked_types: Reservation types that count as playing time.
        rain_alert_mm: Hourly precipitation above which outdoor play is unsuitable.
        lookback_days: Number of already loaded days that an incremental load of court statistics reprocesses.
        lookback_months: Number of months before the current one that a reload of booking events overwrites.
        hold_marks_at_as_of: Cap the high-water mark for incremental loads of court statistics at the previous run's
            as-of date. Otherwise a single advance booking moves its venue's mark forward to the reservation date.
        compact_to_bytes: Target file size for compacting closed months after each incremental load.
            The ``stream`` command also compacts its tables to this size between batches.
        strict_parsing: Fail on an unparseable raw value instead of quarantining it.
    """

    as_of: date = date(2023, 12, 31)
    start_date: date = date(2022, 1, 1)
    opening_time: time = time(8)
    closing_time: time = time(23)
    court_numbers: tuple[int, ...] = (1, 2, 3, 4, 5)
    winter_breaks: tuple[tuple[date, date], ...] = (
        (date(2022, 1, 1), date(2022, 3, 19)),
        (date(2022, 12, 6), date(2023, 3, 26)),
    )
    booked_types: tuple[str, ...] = ("Gereserveerd",)
    rain_alert_mm: float = 2.0
    lookback_days: int = 0
    lookback_months: int = 3
    hold_marks_at_as_of: bool = False
    compact_to_bytes: int | None = None
    strict_parsing: bool = False

    def __post_init__(self) -> None:
        if self.hours.opens >= self.hours.closes:
            raise ValueError(
                f"opening time {self.opening_time} is not before closing time {self.closing_time}"
            )
        if min(self.lookback_days, self.lookback_months) < 0:
            raise ValueError("a lookback cannot be negative")

    @classmethod
    def from_toml(cls, path: str) -> "ClubConfig":
        """Load settings from a TOML file keyed by attribute name. Omitted settings keep their defaults."""
        with open(path, "rb") as file:
            return cls(
                **{
                    name: _lists_to_tuples(value)
                    for name, value in tomllib.load(file).items()
                }
            )

    @property
    def hours(self) -> OpeningHours:
        return OpeningHours(
            _seconds_since_midnight(self.opening_time),
            _seconds_since_midnight(self.closing_time) or SECONDS_PER_DAY,
        )


def _lists_to_tuples(value: object) -> object:
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value


def _seconds_since_midnight(time_of_day: time) -> int:
    return time_of_day.hour * 3600 + time_of_day.minute * 60 + time_of_day.second


DEFAULTS = ClubConfig()
