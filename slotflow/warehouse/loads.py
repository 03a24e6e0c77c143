"""Incremental loads that update the four large fact tables and the member history between full builds."""

from collections.abc import Callable
from datetime import date
from operator import call

from pyspark.sql import DataFrame

from slotflow.functions.dates import parse_iso_date, parse_local_timestamp
from slotflow.operators.history import snapshot_scd2
from slotflow.operators.incremental import (
    Watermarks,
    load_append,
    load_delete_insert,
    load_merge,
    load_microbatch,
    get_reload_month_range,
)
from slotflow.operators.sightings import LastSeenIndex
from slotflow.plans import courts
from slotflow.plans.club import Club
from slotflow.plans.dimensions import TRACKED_MEMBER_COLUMNS, member_states
from slotflow.plans.publish import build_clustered_fact
from slotflow.plans.schemas import TABLE_CONTRACTS
from slotflow.session import map_concurrently
from slotflow.sources.tables import StoredTable
from slotflow.warehouse.compaction import compact_closed_months
from slotflow.warehouse.raw_index import RawFileIndex


def _get_daily_watermarks(club: Club, table: StoredTable) -> Watermarks:
    last_as_of = table.stored_tags.get("as_of")
    watermark_cap = (
        date.fromisoformat(last_as_of)
        if last_as_of and club.config.hold_marks_at_as_of
        else None
    )
    return Watermarks(
        table, "venue_id", "reservation_date", club.config.lookback_days, watermark_cap
    )


def _load_incrementally(
    watermarks: Watermarks, load: Callable[[], list[str]], *indexes: RawFileIndex
) -> None:
    """Update the file indexes, run the load and advance the watermarks.

    An initial load reads all files, so it runs concurrently with the index updates.
    """
    index_steps = [index.update for index in indexes]
    load_steps = [lambda: watermarks.advance(load())]
    for steps in (
        (index_steps, load_steps)
        if watermarks.table.exists
        else (index_steps + load_steps,)
    ):
        map_concurrently(watermarks.table.spark, call, steps)


def _with_incremental_timeline(
    club: Club, watermarks: Watermarks, bookings_index: RawFileIndex
) -> Club:
    """Return the club with its timeline restricted to days after the watermarks.

    Days are independent, so earlier data is neither parsed nor shuffled, and each venue's grid starts at its watermark.
    An initial load needs every day, so it reuses whatever the club has already materialized.
    """
    if not watermarks.table.exists:
        return club
    batch_club = club.sources_only().using(
        {"court_usage": bookings_index.rows_above_marks()}
    )
    config = club.config
    venues = watermarks.first_new_days(bookings_index.unmarked_venues(), "first_day")
    grid = courts.build_court_day_grid(
        venues, config.court_numbers, config.start_date, config.as_of, "first_day"
    )
    return batch_club.using(
        {
            "readable_bookings": watermarks.newer(batch_club["readable_bookings"]),
            "court_days": grid,
        }
    )


def _append_weather(club: Club, table: StoredTable) -> None:
    watermarks = Watermarks(table, "venue_id", "datetime")
    weather_index = RawFileIndex(
        club, "weather_data", watermarks, parse_local_timestamp("datetime")
    )

    def load() -> list[str]:
        readings = club.using({"weather_data": weather_index.rows_above_marks()})[
            "stg_weather"
        ]
        return load_append(
            table,
            readings,
            watermarks,
            lambda new_df: club.using({"stg_weather": new_df})["fct_weather"],
        )

    _load_incrementally(watermarks, load, weather_index)


def _replace_daily_stats(club: Club, table: StoredTable) -> None:
    watermarks = _get_daily_watermarks(club, table)
    bookings_index = RawFileIndex(
        club, "court_usage", watermarks, parse_iso_date("startdatum")
    )

    def load() -> list[str]:
        batch = _with_incremental_timeline(club, watermarks, bookings_index)[
            "fct_daily_court_stats"
        ]
        return (
            load_delete_insert(table, batch, courts.COURT_DAY_KEY)
            if watermarks.restate
            else table.append(batch)
        )

    _load_incrementally(watermarks, load, bookings_index)


def _upsert_hourly_usage(club: Club, table: StoredTable) -> None:
    name = "fct_hourly_weather_usage"
    watermarks = _get_daily_watermarks(club, table)
    bookings_index = RawFileIndex(
        club, "court_usage", watermarks, parse_iso_date("startdatum")
    )
    weather_index = RawFileIndex(
        club, "weather_data", watermarks, parse_local_timestamp("datetime").cast("date")
    )

    def load() -> list[str]:
        # Skip venues without bookings: they never get a watermark and need no weather data.
        raw_weather = weather_index.rows_above_marks(
            watermarks.first_new_days(bookings_index.unmarked_venues(), "first_day")
        )
        readings = club.using({"weather_data": raw_weather})["stg_weather"]
        new_readings = watermarks.newer(
            readings.selectExpr("*", "date(datetime) AS reservation_date")
        ).drop("reservation_date")
        inputs = _with_incremental_timeline(club, watermarks, bookings_index).using(
            {"stg_weather": new_readings}
        )
        return load_merge(
            table,
            build_clustered_fact(inputs, name, table.partition_by),
            TABLE_CONTRACTS[name].key,
        )

    _load_incrementally(watermarks, load, bookings_index, weather_index)


def _reload_event_months(club: Club, table: StoredTable) -> None:
    start, end = get_reload_month_range(
        table, club.config.start_date, club.config.lookback_months, club.config.as_of
    )
    events = build_clustered_fact(
        club.dated_from("court_usage", start),
        "fct_reservation_events",
        table.partition_by,
    )
    load_microbatch(table, events, "reservation_date", (start, end), is_clustered=True)


def get_member_observations(history_table: StoredTable) -> LastSeenIndex:
    """Return the index that records which loads each member appeared in, and their state in each."""
    return LastSeenIndex(history_table, "member_id", "loaded_at")


def extend_member_history(club: Club, table: StoredTable) -> DataFrame:
    """Apply unprocessed roster loads, including late-arriving ones, and return the stored history.

    The club's roster only needs to contain the unprocessed loads.
    """

    def stage_loads(unprocessed_df: DataFrame) -> DataFrame:
        return club.using({"club_members": unprocessed_df})["roster_loads"]

    snapshot_scd2(
        table,
        get_member_observations(table),
        club["club_members"],
        stage_loads,
        member_states,
        TRACKED_MEMBER_COLUMNS,
    )
    return table.read()


INCREMENTAL_LOADERS: dict[str, Callable[[Club, StoredTable], None]] = {
    "fct_weather": _append_weather,
    "fct_daily_court_stats": _replace_daily_stats,
    "fct_hourly_weather_usage": _upsert_hourly_usage,
    "fct_reservation_events": _reload_event_months,
}


def load_fact(
    club: Club, name: str, table: StoredTable, full_refresh: bool = False
) -> DataFrame:
    """Run one load of an incremental fact table and return the stored result. A full refresh ignores existing data."""
    target = table.afresh() if full_refresh else table
    INCREMENTAL_LOADERS[name](club, target)
    if club.config.compact_to_bytes:
        compact_closed_months(club.spark, table.path, club.config.compact_to_bytes)
    return target.read()
