"""Incremental refresh jobs that update stored tables as new rows arrive.

By default, each job performs a single run as of ``config.as_of``, whether or not the target tables exist. Pass
``runs`` to perform a sequence of runs in order instead.
"""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import replace
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.plans.club import Club
from slotflow.plans.publish import open_table
from slotflow.session import map_concurrently
from slotflow.sources.folders import materialized, resolve_output_dir
from slotflow.warehouse.build import WarehouseBuild, LoadMode, get_table_counts
from slotflow.warehouse.loads import INCREMENTAL_LOADERS, load_fact


class RefreshRun(NamedTuple):
    """Parameters for a single refresh run.

    Attributes:
        as_of: The last date in the run's calendar.
        is_past: Simulate a historical run by reading only rows loaded by the end of ``as_of``.
        lookback_days: Number of stored days of court statistics to reprocess. Overrides the configured value.
        full_refresh: Rebuild the incremental facts from scratch. The member history is preserved.
        run_id: Identifier that lets an interrupted warehouse run resume and skip completed tables.
        only: Limit a warehouse run to these tables and their dependencies.
    """

    as_of: date
    is_past: bool = False
    lookback_days: int | None = None
    full_refresh: bool = False
    run_id: str | None = None
    only: Sequence[str] | None = None

    def club(self, spark: SparkSession, source_dir: str, config: ClubConfig) -> Club:
        lookback_days = (
            config.lookback_days if self.lookback_days is None else self.lookback_days
        )
        config = replace(config, as_of=self.as_of, lookback_days=lookback_days)
        return Club(
            spark,
            source_dir,
            config,
            loaded_through=self.as_of if self.is_past else None,
        )


def refresh_warehouse(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
    runs: Sequence[RefreshRun] = (),
    strict: bool = False,
) -> DataFrame:
    """Load the four large fact tables incrementally, update the member history and overwrite the other tables.

    Every run includes data quality checks; see ``WarehouseBuild.run`` for ``strict``. Returns the row and key counts
    of the published tables and the member history.
    """
    target_dir = resolve_output_dir(spark, target_dir)
    profiles = {}
    for run in runs or [RefreshRun(config.as_of)]:
        mode = LoadMode.FULL_REFRESH if run.full_refresh else LoadMode.INCREMENTAL
        build = WarehouseBuild(
            run.club(spark, source_dir, config), target_dir, mode, run.run_id
        )
        build.run(run.only, strict)
        profiles |= build.profiles
    return get_table_counts(spark, profiles)


def refresh_fact(
    name: str,
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
    runs: Sequence[RefreshRun] = (),
) -> DataFrame:
    """Load a single incremental fact table and return its stored contents."""
    target_dir = resolve_output_dir(spark, target_dir)
    for run in runs or [RefreshRun(config.as_of)]:
        table = open_table(spark, target_dir, name, {"as_of": run.as_of.isoformat()})
        fact_df = load_fact(
            run.club(spark, source_dir, config), name, table, run.full_refresh
        )
    return fact_df


def refresh_facts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    config: ClubConfig = DEFAULTS,
    runs: Sequence[RefreshRun] = (),
) -> None:
    """Load the four incremental fact tables concurrently. A full load parses and ranks the bookings only once."""
    for run in runs or [RefreshRun(config.as_of)]:
        _load_facts(run.club(spark, source_dir, config), target_dir, run)


def _load_facts(club: Club, target_dir: str, run: RefreshRun) -> None:
    tags = {"as_of": run.as_of.isoformat()}
    tables = {
        name: open_table(club.spark, target_dir, name, tags)
        for name in INCREMENTAL_LOADERS
    }
    with ExitStack() as stack:
        if run.full_refresh or not any(table.exists for table in tables.values()):
            bookings_df = stack.enter_context(
                materialized(club["bookings"].drop("reservation_id"))
            )
            club = club.using({"bookings": bookings_df})
        map_concurrently(
            club.spark,
            lambda name: load_fact(club, name, tables[name], run.full_refresh),
            tables,
        )


def append_weather(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
    runs: Sequence[RefreshRun] = (),
) -> DataFrame:
    """Append readings newer than each venue's high-water mark to ``fct_weather``. Late-arriving rows are ignored."""
    return refresh_fact("fct_weather", spark, source_dir, target_dir, config, runs)


def replace_daily_court_stats(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
    runs: Sequence[RefreshRun] = (),
) -> DataFrame:
    """Add new days to ``fct_daily_court_stats``, and delete and reinsert those inside the lookback."""
    return refresh_fact(
        "fct_daily_court_stats", spark, source_dir, target_dir, config, runs
    )


def merge_hourly_weather_usage(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
    runs: Sequence[RefreshRun] = (),
) -> DataFrame:
    """Upsert new days and the lookback window into ``fct_hourly_weather_usage``. Existing rows are never deleted."""
    return refresh_fact(
        "fct_hourly_weather_usage", spark, source_dir, target_dir, config, runs
    )


def reload_reservation_months(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
    runs: Sequence[RefreshRun] = (),
) -> DataFrame:
    """Replace the recent months of ``fct_reservation_events`` whole, which lets late bookings in."""
    return refresh_fact(
        "fct_reservation_events", spark, source_dir, target_dir, config, runs
    )
