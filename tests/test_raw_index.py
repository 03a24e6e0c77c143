"""Test that an incremental load reads only the raw files in its batch."""

from dataclasses import replace
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from slotflow.config import DEFAULTS
from slotflow.sources.tables import SchemaDriftError
from slotflow.warehouse.refresh import (
    append_weather,
    refresh_fact,
    replace_daily_court_stats,
)
from tests.builders import (
    make_booking,
    list_data_files,
    make_weather_reading,
    corrupt_parquet_file,
    write_raw,
)
from tests.comparison import assert_rows_equal

TODAY = date(2023, 6, 16)


def _get_closing_date(venue_id: int) -> date:
    return TODAY - timedelta(days=1 + venue_id % 70)


@pytest.fixture
def raw_dir(spark, tmp_path):
    """Write raw data for 200 odd-numbered venues with varying last activity dates, plus one weather-only venue."""
    for part in range(4):
        venue_ids = range(1 + 2 * part, 400, 8)
        bookings = [
            make_booking(
                "09:00", "10:00", str(_get_closing_date(venue_id)), venue_id=venue_id
            )
            for venue_id in venue_ids
        ]
        readings = [
            make_weather_reading(
                f"{_get_closing_date(venue_id)}T09:00:00", venue_id=venue_id
            )
            for venue_id in [*venue_ids, 1000]
        ]
        write_raw(tmp_path / f"raw/court_usage/{part}.parquet", "court_usage", bookings)
        write_raw(
            tmp_path / f"raw/weather_data/{part}.parquet",
            "weather_data",
            [*readings, make_weather_reading("?", venue_id=4)],
        )
    write_raw(tmp_path / "raw/weather_data/empty.parquet", "weather_data", [])
    return tmp_path / "raw"


@pytest.mark.parametrize(
    ("name", "is_new"),
    [
        ("fct_weather", "temperature = 20"),
        ("fct_daily_court_stats", "booked_minutes = 90"),
        ("fct_hourly_weather_usage", "booked_slots = 1 AND temperature = 20"),
    ],
)
def test_daily_batch_skips_old_files_despite_closed_and_new_venues(
    spark, raw_dir, target_dir, name, is_new
):
    config = replace(
        DEFAULTS,
        start_date=date(2023, 6, 14),
        as_of=date(2023, 6, 15),
        court_numbers=(1,),
    )
    refresh_fact(name, spark, str(raw_dir), target_dir, config)
    for file in list_data_files(raw_dir):
        corrupt_parquet_file(file, footer=True)
    batch = [(7, TODAY), (2, date(2023, 4, 1))]
    bookings = [
        make_booking("09:00", "10:30", str(day), venue_id=venue_id)
        for venue_id, day in batch
    ]
    readings = [
        make_weather_reading(f"{day}T09:00:00", venue_id=venue_id, temp=20.0)
        for venue_id, day in batch
    ]
    write_raw(raw_dir / "court_usage/new.parquet", "court_usage", bookings)
    write_raw(raw_dir / "weather_data/new.parquet", "weather_data", readings)
    stored_df = refresh_fact(
        name, spark, str(raw_dir), target_dir, replace(config, as_of=TODAY)
    )
    date_expr = "date(datetime)" if name == "fct_weather" else "reservation_date"
    assert_rows_equal(stored_df.filter(is_new).selectExpr("venue_id", date_expr), batch)
    venue_count_today = (
        stored_df.filter(f"{date_expr} = '{TODAY}'")
        .select("venue_id")
        .distinct()
        .count()
    )
    assert venue_count_today == (1 if name == "fct_weather" else 201)


def test_settled_index_entries_are_reread_only_when_watermarks_move_back(
    spark, tmp_path, target_dir
):
    config = replace(DEFAULTS, start_date=date(2023, 6, 1), court_numbers=(1,))

    def run_daily_load(
        day: int, *late_bookings: dict, lookback_days: int = 0
    ) -> list[int]:
        bookings = [make_booking("09:00", "10:00", f"2023-06-0{day}"), *late_bookings]
        write_raw(tmp_path / f"raw/court_usage/{day}.parquet", "court_usage", bookings)
        run_config = replace(
            config, as_of=date(2023, 6, day), lookback_days=lookback_days
        )
        stored_df = replace_daily_court_stats(
            spark, str(tmp_path / "raw"), target_dir, run_config
        )
        return [
            row.booked_minutes for row in stored_df.sort("reservation_date").collect()
        ]

    run_daily_load(1)
    run_daily_load(2)
    settled_index_dir = (
        f"{target_dir}/_loads/fct_daily_court_stats/court_usage_files/kind=settled"
    )
    index_backup = {
        file: file.read_bytes() for file in list_data_files(settled_index_dir)
    }
    for file in index_backup:
        corrupt_parquet_file(file, footer=True)
    assert index_backup and run_daily_load(
        3, make_booking("12:00", "12:30", "2023-06-01")
    ) == [60, 60, 60]
    for file, content in index_backup.items():
        file.write_bytes(content)
    assert run_daily_load(4, lookback_days=3) == [90, 60, 60, 60]


def test_overwritten_file_is_reprocessed_and_schema_checked(spark, raw_dir, target_dir):
    initial_count = append_weather(spark, str(raw_dir), target_dir).count()
    file = raw_dir / "weather_data/0.parquet"
    write_raw(
        file,
        "weather_data",
        [
            make_weather_reading(f"{_get_closing_date(65)}T{hour}:00:00", venue_id=65)
            for hour in ("08", "10")
        ],
    )
    stored_df = append_weather(spark, str(raw_dir), target_dir)
    assert stored_df.count() == initial_count + 1
    assert_rows_equal(
        stored_df.filter("venue_id = 65").select("datetime"),
        [(datetime(2023, 4, 11, hour),) for hour in (9, 10)],
    )
    pq.write_table(pq.read_table(file).drop_columns("temp"), file)
    with pytest.raises(SchemaDriftError, match="0.parquet"):
        append_weather(spark, str(raw_dir), target_dir)
