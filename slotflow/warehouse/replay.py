"""Replay the 2023 runs in a new scratch directory to show which rows each load strategy captures or misses.

A replayed run reads only rows loaded by its run date. Replays take no target directory, so they cannot modify
production tables.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from slotflow.plans.club import Club
from slotflow.quality.drift import incremental_drift
from slotflow.reports.dashboard import FEED_INPUTS, publish_dashboard_feed
from slotflow.sources.folders import new_scratch_dir
from slotflow.warehouse import refresh
from slotflow.warehouse.backfill import backfill_facts
from slotflow.warehouse.build import WarehouseBuild, group_by_dependency_level
from slotflow.warehouse.refresh import RefreshRun

_JUNE_RUN = RefreshRun(date(2023, 6, 15), is_past=True)
_AUGUST_RUN = RefreshRun(date(2023, 8, 15), is_past=True, lookback_days=30)
_YEAR_END_RUN = RefreshRun(date(2023, 12, 31), run_id="year-end-2023")

RUNS_OF_2023 = (_JUNE_RUN, _AUGUST_RUN, _YEAR_END_RUN)


def replayed_refreshes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return row and key counts after three refreshes, the last of which is interrupted and resumed."""
    partial_run = _YEAR_END_RUN._replace(only=("fct_weather", "fct_daily_court_stats"))
    return refresh.refresh_warehouse(
        spark, source_dir, runs=(_JUNE_RUN, _AUGUST_RUN, partial_run, _YEAR_END_RUN)
    )


def replayed_weather(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ``fct_weather`` after three runs of ``append_weather``."""
    return refresh.append_weather(spark, source_dir, runs=RUNS_OF_2023)


def replayed_daily_court_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """``fct_daily_court_stats`` as three runs of ``replace_daily_court_stats`` leave it."""
    return refresh.replace_daily_court_stats(spark, source_dir, runs=RUNS_OF_2023)


def replayed_hourly_weather_usage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return ``fct_hourly_weather_usage`` after three runs of ``merge_hourly_weather_usage``."""
    return refresh.merge_hourly_weather_usage(spark, source_dir, runs=RUNS_OF_2023)


def replayed_reservation_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """``fct_reservation_events`` as three runs of ``reload_reservation_months`` leave it."""
    return refresh.reload_reservation_months(spark, source_dir, runs=RUNS_OF_2023)


def _replay_fact_loads(spark: SparkSession, source_dir: str) -> str:
    scratch_dir = new_scratch_dir(spark, "replay")
    refresh.refresh_facts(spark, source_dir, scratch_dir, runs=RUNS_OF_2023)
    return scratch_dir


def replayed_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the monthly drift of the four incremental fact tables from a full rebuild after three runs."""
    return incremental_drift(spark, source_dir, _replay_fact_loads(spark, source_dir))


def replayed_backfill(
    spark: SparkSession,
    source_dir: str,
    first: date = date(2023, 4, 10),
    last: date = date(2023, 8, 10),
) -> DataFrame:
    """Backfill a date range in the four fact tables after three runs, and return the changes per venue and day."""
    return backfill_facts(
        spark, source_dir, _replay_fact_loads(spark, source_dir), first, last
    )


def replayed_dashboard_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the dashboard feed from tables published in June and overwritten at year end."""
    scratch_dir = new_scratch_dir(spark, "replay")
    for loaded_through in (_JUNE_RUN.as_of, None):
        build = WarehouseBuild(
            Club(spark, source_dir, loaded_through=loaded_through), scratch_dir
        )
        for level in group_by_dependency_level(["bookings", *FEED_INPUTS]):
            build.store(level)
    return publish_dashboard_feed(spark, scratch_dir)
