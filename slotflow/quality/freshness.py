"""Freshness checks for the raw sources."""

from collections.abc import Collection
from datetime import datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.functions.dates import (
    local_timestamp,
    parse_day_first_dates,
    parse_iso_date,
    parse_local_timestamp,
    seconds_between,
)
from slotflow.operators.frames import create_local_df, union_by_name
from slotflow.plans.club import Club
from slotflow.quality.suite import ERROR, PASS, WARN
from slotflow.sources.folders import resolve_output_dir
from slotflow.sources.schemas import SOURCES
from slotflow.sources.tables import publish_table

WARN_AFTER = timedelta(days=90)
ERROR_AFTER = timedelta(days=365)

# An export can be reloaded without containing new data, so freshness for these sources is based on event time,
# with severity capped at a warning. All other sources use ``loaded_at``.
_EVENT_TIME_COLUMNS = {
    "court_usage": (parse_iso_date, "startdatum"),
    "club_members": (parse_day_first_dates, "actieve_lidmaatschap_pen_datum"),
    "weather_data": (parse_local_timestamp, "datetime"),
}


def check_freshness(
    club: Club, instant: datetime | None = None, unreadable: Collection[str] = ()
) -> DataFrame:
    """Return each source's latest timestamp, age and status at ``instant`` (default: the end of the as-of day).

    Sources listed in ``unreadable`` are treated as empty.
    """
    instant = instant or datetime.combine(club.config.as_of + timedelta(days=1), time())

    def get_latest_timestamp(source: str) -> DataFrame:
        parse, column = _EVENT_TIME_COLUMNS.get(source, (F.col, "loaded_at"))
        latest_at = F.max(parse(column)).cast("timestamp_ntz")
        df = (
            create_local_df(club.spark, [], SOURCES[source])
            if source in unreadable
            else club[source]
        )
        return df.agg(F.lit(source).alias("source_name"), latest_at.alias("latest_at"))

    age = F.col("age_seconds")
    max_severity = F.when(
        F.col("source_name").isin(*_EVENT_TIME_COLUMNS), WARN
    ).otherwise(ERROR)
    status = F.when(age <= WARN_AFTER.total_seconds(), PASS).when(
        age <= ERROR_AFTER.total_seconds(), WARN
    )
    return (
        union_by_name(
            get_latest_timestamp(source)
            for source in SOURCES
            if source != "export_files"
        )
        .withColumn(
            "age_seconds", seconds_between("latest_at", local_timestamp(instant))
        )
        .withColumn("status", status.otherwise(max_severity))
    )


def store_freshness(
    club: Club,
    target_dir: str,
    instant: datetime | None = None,
    unreadable: Collection[str] = (),
) -> DataFrame:
    return publish_table(
        check_freshness(club, instant, unreadable).coalesce(1),
        f"{target_dir}/source_freshness",
    )


def source_freshness(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
    instant: datetime | None = None,
) -> DataFrame:
    """Write and return the freshness of each of the 13 sources against its warning and error thresholds."""
    return store_freshness(
        Club(spark, source_dir, config), resolve_output_dir(spark, target_dir), instant
    )
