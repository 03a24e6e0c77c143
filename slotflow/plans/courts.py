"""Build the court timeline and utilization statistics from staged bookings and weather."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotflow.config import ClubConfig, OpeningHours
from slotflow.functions import built_once
from slotflow.functions.clock import (
    timestamp_at_seconds,
    format_clock,
    hour_of_day,
    minutes_between,
)
from slotflow.functions.dates import weekday_columns, flag_closed_season, month_start
from slotflow.functions.keys import readable_key, surrogate_key
from slotflow.functions.weather import flag_ideal_weather
from slotflow.operators import timeline
from slotflow.operators.dedup import dedup_stable
from slotflow.operators.frames import keys_with_bucket
from slotflow.operators.joins import (
    join_dimension,
    get_first_per_hour,
    semi_join,
    disable_broadcast,
)
from slotflow.operators.utilization import SlotStates, compute_slot_utilization
from slotflow.plans.staging import with_clock_text

COURT_KEY = ("venue_id", "court_number")
COURT_DAY_KEY = (*COURT_KEY, "reservation_date")
BOOKING_KEY = (*COURT_DAY_KEY, "starts")
VENUE_HOUR_KEY = ("venue_id", "reservation_date", "start_hour")

# The club's Dutch labels for unbooked slots: "available" and "closed" as types,
# "not booked" and "club not open" as descriptions.
FREE_TYPE = "Beschikbaar"
CLOSED_TYPE = "Gesloten"
NOT_BOOKED = "Niet geboekt"
NOT_OPEN = "Club niet open"


@built_once
def reservation_id(starts: str = "starts") -> Column:
    """Build a booking's surrogate key from its court-day and start time in seconds since midnight."""
    return surrogate_key(*COURT_DAY_KEY, format_clock(starts))


def with_id_and_duration(bookings: DataFrame) -> DataFrame:
    """Add the reservation id and duration. Deriving them late keeps them out of upstream shuffles and files."""
    duration = minutes_between("starts", "ends")
    return bookings.withColumns(
        {"reservation_id": reservation_id(), "duration_in_mins": duration}
    )


def build_slot_states(booked_types: Sequence[str]) -> SlotStates:
    slot_type = F.col("reservation_type")
    return SlotStates(booked=slot_type.isin(*booked_types), free=slot_type == FREE_TYPE)


def deduplicate_bookings(readable: DataFrame) -> DataFrame:
    """Keep one staged row per booking key. Deduplicating subsets and then their union gives the same result."""
    return dedup_stable(readable, BOOKING_KEY)


def bookings(readable: DataFrame) -> DataFrame:
    """Return deduplicated bookings with their reservation and member ids, excluding player names."""
    return deduplicate_bookings(readable).select(
        reservation_id().alias("reservation_id"),
        *BOOKING_KEY,
        "ends",
        minutes_between("starts", "ends").alias("duration_in_mins"),
        "member_id",
        "reservation_type",
        "event_description",
    )


def booking_times(readable: DataFrame) -> DataFrame:
    """Return only the court, date and time columns of ``bookings``.

    Deduplication orders by end time first, so the retained row has the minimum end time. Computing that takes a
    hash aggregate over five columns instead of a sort over thirteen.
    """
    return readable.groupBy(*BOOKING_KEY).agg(F.min("ends").alias("ends"))


def reservations(bookings: DataFrame) -> DataFrame:
    """Add start and end timestamps. Both use the reservation date, so a midnight end precedes its start."""
    timestamps = {
        "reservation_start": timestamp_at_seconds("reservation_date", "starts"),
        "reservation_end": timestamp_at_seconds("reservation_date", "ends"),
    }
    return with_clock_text(with_id_and_duration(bookings).withColumns(timestamps))


def member_bookings(bookings: DataFrame, members: DataFrame) -> DataFrame:
    """Return the bookings made by members on the roster."""
    return with_id_and_duration(semi_join(bookings, members, ["member_id"]))


def played_bookings(
    bookings: DataFrame, *, booked_types: Sequence[str], start_date: date, as_of: date
) -> DataFrame:
    """Filter bookings to ``booked_types`` within the calendar range, extended to whole months."""
    reservation_date = F.col("reservation_date")
    in_month_range = (reservation_date >= month_start(start_date)) & (
        reservation_date < month_start(as_of, 1)
    )
    return _with_weekday_and_hour(
        bookings.filter(build_slot_states(booked_types).booked & in_month_range)
    )


def _with_weekday_and_hour(bookings: DataFrame) -> DataFrame:
    return bookings.withColumns(
        {**weekday_columns("reservation_date"), "start_hour": hour_of_day("starts")}
    )


def reservation_events(
    played: DataFrame,
    members: DataFrame,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Enrich played bookings with member attributes. ``member_id`` is null for non-members.

    Columns derived from the court, date and times are computed last, after any shuffle in ``arrange``.
    """
    profile_cols = [
        "gender",
        "age_group",
        "city",
        "current_type_of_membership",
        "is_club_member",
        "is_knltb_member",
    ]
    enriched = join_dimension(
        played, members, ["member_id"], ["member_id AS known_member_id", *profile_cols]
    )
    events = arrange(
        enriched.select(
            *BOOKING_KEY,
            "ends",
            F.col("known_member_id").alias("member_id"),
            *profile_cols,
        )
    )
    return with_clock_text(_with_weekday_and_hour(with_id_and_duration(events)))


def court_days(
    raw: DataFrame, *, court_numbers: Sequence[int], start_date: date, as_of: date
) -> DataFrame:
    """Build the court-day grid: one row per court and calendar date for every venue in the raw bookings."""
    return build_court_day_grid(
        raw.select("venue_id").distinct(), court_numbers, start_date, as_of
    )


def build_court_day_grid(
    venues: DataFrame,
    court_numbers: Sequence[int],
    start_date: date,
    end_date: date,
    start_date_col: str | None = None,
) -> DataFrame:
    """Build the court-day grid for the given venues. ``start_date_col`` can set a later start date per venue."""
    courts = venues.withColumn(
        "court_number", F.explode(F.lit(list(court_numbers)).cast("array<int>"))
    )
    return timeline.build_resource_date_grid(
        courts, start_date, end_date, "reservation_date", start_date_col
    )


def is_on_grid(config: ClubConfig) -> Column:
    """Return a predicate that checks whether a booking's court-day is in ``court_days``."""
    in_calendar = F.col("reservation_date").between(config.start_date, config.as_of)
    return in_calendar & F.col("court_number").isin(*config.court_numbers)


def timeline_bookings(times: DataFrame, *, hours: OpeningHours) -> DataFrame:
    """Return the times and ids of the bookings on the timeline, without generating free or closed slots."""
    non_overlapping = timeline.drop_overlaps(
        timeline.filter_within_hours(times, hours), COURT_DAY_KEY
    )
    return non_overlapping.withColumn("reservation_id", reservation_id())


def slots(
    bookings: DataFrame,
    grid: DataFrame,
    ranges: Sequence[str] = (),
    *,
    hours: OpeningHours,
    winter_breaks: Sequence[tuple[date, date]],
) -> DataFrame:
    """Build the court timeline, with ``starts`` and ``ends`` in seconds and the ``kind`` of each slot.

    See ``build_day_slots`` for ``ranges``.
    """
    intervals = bookings.select(
        *BOOKING_KEY, "ends", "reservation_type", "event_description"
    )
    kind = F.col("kind")
    is_booking = kind == timeline.BOOKING
    unbooked_type = F.when(kind == timeline.CLOSED, CLOSED_TYPE).otherwise(FREE_TYPE)
    unbooked_description = F.when(
        kind.isin(timeline.GAP, timeline.EMPTY_DAY), NOT_BOOKED
    ).otherwise(NOT_OPEN)
    return timeline.build_day_slots(
        intervals, grid, COURT_DAY_KEY, hours, ranges
    ).withColumns(
        {
            # Recomputing the hash is cheaper than shuffling 32 incompressible bytes per row.
            "reservation_id": F.when(is_booking, reservation_id()),
            "reservation_type": F.when(is_booking, F.col("reservation_type")).otherwise(
                unbooked_type
            ),
            "event_description": F.when(
                is_booking, F.col("event_description")
            ).otherwise(unbooked_description),
            "duration_in_mins": minutes_between("starts", "ends"),
            "is_winter_break": flag_closed_season("reservation_date", winter_breaks),
        }
    )


def court_usage(slots: DataFrame) -> DataFrame:
    """Format the timeline for publishing, adding time strings and a human-readable slot key."""
    return with_clock_text(slots).withColumn(
        "slot_key", readable_key(*COURT_DAY_KEY, "start_time")
    )


def daily_utilization(slots: DataFrame, *, booked_types: Sequence[str]) -> DataFrame:
    """Aggregate slot counts and minutes per court-day, excluding winter breaks."""
    in_season = slots.filter("NOT is_winter_break")
    totals = compute_slot_utilization(
        in_season, COURT_DAY_KEY, build_slot_states(booked_types), "duration_in_mins"
    )
    return totals.withColumn("daily_court_key", readable_key(*COURT_DAY_KEY))


def _with_ideal_weather_flag(observations: DataFrame) -> DataFrame:
    return observations.withColumn(
        "ideal_weather",
        flag_ideal_weather("temperature", "precipitation", "wind_speed"),
    )


def _select_columns_through(df: DataFrame, last_col: str) -> DataFrame:
    """Select columns up to and including ``last_col``. Later columns only break ties during deduplication."""
    return df.select(keys_with_bucket(df, df.columns[: df.columns.index(last_col) + 1]))


def weather(staged: DataFrame) -> DataFrame:
    """Deduplicate observations by venue and local time, and flag ideal weather."""
    return _with_ideal_weather_flag(
        dedup_stable(
            _select_columns_through(staged, "solar_energy"), ["venue_id", "datetime"]
        )
    )


def hourly_weather(staged: DataFrame) -> DataFrame:
    """Return the first observation per venue, ``reservation_date`` and ``start_hour``.

    A fully rebuilt ``fct_weather`` gives the same result. Between full builds, it lacks late-arriving readings.
    """
    readings = _select_columns_through(staged, "wind_speed")
    venue_keys = keys_with_bucket(staged, ["venue_id"])
    hourly = _with_ideal_weather_flag(
        get_first_per_hour(
            readings, venue_keys, "datetime", "reservation_date", "start_hour"
        )
    )
    return hourly.select(
        *keys_with_bucket(hourly, VENUE_HOUR_KEY),
        "temperature",
        "precipitation",
        "wind_speed",
        "ideal_weather",
    )


def hourly_utilization(usage: DataFrame, *, booked_types: Sequence[str]) -> DataFrame:
    """Aggregate slot counts per court and hour. Each slot counts only toward its start hour."""
    playable = usage.filter(
        ~F.col("is_winter_break") & (F.col("reservation_type") != CLOSED_TYPE)
    )
    with_start_hour = playable.withColumn(
        "start_hour", F.substring("start_time", 1, 2).cast("int")
    )
    group_keys = keys_with_bucket(with_start_hour, [*COURT_DAY_KEY, "start_hour"])
    return compute_slot_utilization(
        with_start_hour, group_keys, build_slot_states(booked_types), "duration_in_mins"
    )


def hourly_weather_usage(
    usage_by_hour: DataFrame, weather_by_hour: DataFrame
) -> DataFrame:
    """Left join hourly usage to weather. Each join key matches one row per court, so the join cannot be skewed."""
    return usage_by_hour.join(
        disable_broadcast(weather_by_hour),
        keys_with_bucket(usage_by_hour, VENUE_HOUR_KEY),
        "left",
    )
