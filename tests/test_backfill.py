"""Test that a backfill corrects only the requested date range."""

from dataclasses import replace
from datetime import date

import pytest

from slotflow import Club, read_table
from slotflow.config import DEFAULTS
from slotflow.session import map_concurrently
from slotflow.sources.folders import Folder
from slotflow.sources.tables import SchemaDriftError, StoredTable
from slotflow.warehouse.backfill import backfill_facts
from slotflow.warehouse.loads import INCREMENTAL_LOADERS
from slotflow.warehouse.refresh import append_weather, refresh_fact
from tests.builders import make_booking, list_data_files, make_weather_reading
from tests.comparison import assert_rows_equal, to_multiset

CONFIG = replace(
    DEFAULTS, start_date=date(2023, 5, 30), as_of=date(2023, 6, 3), court_numbers=(1,)
)
DAY = date(2023, 6, 2)
DAYS = ("2023-05-31", "2023-06-01", str(DAY))
ON_TIME_SOURCES = {
    "court_usage": [make_booking("09:00", "11:00", day) for day in DAYS],
    "weather_data": [
        make_weather_reading(f"{day}T09:00:00", temp=20.0) for day in DAYS
    ],
}
# For each day, a shorter training session replaces the booking, one reading is updated and one is inserted.
LATE_SOURCES = {
    "court_usage": [
        make_booking("09:00", "10:00", day, type="Training") for day in DAYS
    ],
    "weather_data": [
        make_weather_reading(f"{day}T{hour}:00:00", temp=5.0)
        for day in DAYS
        for hour in ("09", "12")
    ],
}


@pytest.fixture
def source_dir(spark, sources, target_dir) -> str:
    """Load on-time rows into the warehouse and return a source directory that also has the late-arriving rows."""
    on_time_dir = sources(**ON_TIME_SOURCES)
    map_concurrently(
        spark,
        lambda name: refresh_fact(name, spark, on_time_dir, target_dir, CONFIG),
        INCREMENTAL_LOADERS,
    )
    return sources(
        **{
            source: ON_TIME_SOURCES[source] + LATE_SOURCES[source]
            for source in LATE_SOURCES
        }
    )


def test_loads_late_rows_only_within_date_range(spark, source_dir, target_dir):
    may_files = {
        file for file in list_data_files(target_dir) if "2023-05-01" in str(file)
    }
    report_df = backfill_facts(spark, source_dir, target_dir, DAY, DAY, CONFIG)
    assert_rows_equal(
        report_df.filter("inserted_rows + updated_rows + deleted_rows > 0"),
        [
            ("fct_weather", 7, DAY, 1, 1, 0, 2, 0),
            ("fct_daily_court_stats", 7, DAY, 0, 1, 0, 1, 0),
            ("fct_hourly_weather_usage", 7, DAY, 1, 1, 1, 3, 0),
            ("fct_reservation_events", 7, DAY, 0, 0, 1, 0, 0),
        ],
    )
    assert (
        report_df.filter("table_name = 'fct_daily_court_stats' AND total = 120").count()
        == 2
    )
    files = list_data_files(target_dir)
    backfill_facts(spark, source_dir, target_dir, DAY, DAY, CONFIG)
    assert may_files < files == list_data_files(target_dir)
    assert append_weather(spark, source_dir, target_dir, CONFIG).count() == 4


def test_recovers_from_interruption_and_rejects_schema_drift(
    spark, source_dir, target_dir, stopping
):
    full_year_args = (
        spark,
        source_dir,
        target_dir,
        date(2023, 1, 1),
        date(2023, 12, 31),
        CONFIG,
    )
    with stopping(Folder, "move_into", "target/fct_daily_court_stats"):
        backfill_facts(*full_year_args)
    backfill_facts(*full_year_args)
    for name in INCREMENTAL_LOADERS:
        assert to_multiset(read_table(spark, f"{target_dir}/{name}")) == to_multiset(
            Club(spark, source_dir, CONFIG)[name]
        )

    weather_table = StoredTable.as_found(spark, f"{target_dir}/fct_weather")
    weather_table.replace(weather_table.read().drop("snow"))
    with pytest.raises(SchemaDriftError, match="snow"):
        backfill_facts(*full_year_args)
