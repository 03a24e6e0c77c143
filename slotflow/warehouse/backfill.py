"""Backfill a date range in the incremental fact tables, whose regular loads ignore late-arriving rows."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.functions.dates import month_start
from slotflow.operators.frames import union_by_name
from slotflow.operators.incremental import load_delete_insert
from slotflow.plans import courts
from slotflow.plans.club import Club
from slotflow.plans.publish import open_table
from slotflow.plans.schemas import TABLE_CONTRACTS
from slotflow.session import map_concurrently
from slotflow.sources.folders import materialize, materialized
from slotflow.sources.raw import is_dated_on_or_after
from slotflow.sources.schemas import DATE_STRING_COLUMNS
from slotflow.sources.tables import StoredTable

# Maps each fact table to its date column and the expression summed for its daily control total.
_FACTS = {
    "fct_weather": ("datetime", "int(ideal_weather)"),
    "fct_daily_court_stats": ("reservation_date", "booked_minutes"),
    "fct_hourly_weather_usage": ("reservation_date", "booked_slots"),
    "fct_reservation_events": ("reservation_date", "duration_in_mins"),
}
_CHANGE_CONDITIONS = {
    "inserted_rows": "old IS NULL",
    "updated_rows": "old <> new",
    "deleted_rows": "new IS NULL",
}


def backfill_facts(
    spark: SparkSession,
    source_dir: str,
    target_dir: str,
    start_date: date,
    end_date: date,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Restate the four fact tables from ``start_date`` through ``end_date`` (inclusive) to match a full rebuild.

    Only files containing changed rows are rewritten, so a rerun writes nothing. Rows outside the range are unchanged.
    If any table is missing or has a schema mismatch, no table is modified. Incremental loads resume after each venue's
    latest stored row, so a range that extends past that row should not leave a gap after it.

    Returns one row per table, venue and ``date_key`` that has data before or after the backfill, with the number of
    keys inserted, updated and deleted, and the resulting ``row_count`` and ``total``. Depending on the table, ``total``
    sums ideal weather readings, booked minutes, booked slots or minutes played.
    """
    if start_date > end_date:
        raise ValueError(f"the range from {start_date} to {end_date} is empty")
    filtered_club = _filter_to_date_range(
        Club(spark, source_dir, config), start_date, end_date
    )
    tables = {name: open_table(spark, target_dir, name) for name in _FACTS}
    for table in tables.values():
        table.tags = table.stored_tags
        table.require_fit(table.stored.schema)
    with materialized(filtered_club["bookings"].drop("reservation_id")) as bookings_df:
        filtered_club = filtered_club.using({"bookings": bookings_df})
        summaries = map_concurrently(
            spark,
            lambda name: _restate_fact(
                tables[name], name, filtered_club[name], start_date, end_date
            ),
            tables,
        )
    return union_by_name(summaries.values())


def _filter_to_date_range(club: Club, start_date: date, end_date: date) -> Club:
    """Return the club with bookings, weather and court-days filtered to a date range. All venues remain in the grid."""
    config = club.config
    end_exclusive = end_date + timedelta(days=1)
    filtered_sources = {
        name: club[name].filter(
            is_dated_on_or_after(name, start_date)
            & ~is_dated_on_or_after(name, end_exclusive)
        )
        for name in DATE_STRING_COLUMNS
    }
    venues_df = club["court_usage"].select("venue_id").distinct()
    grid_df = courts.build_court_day_grid(
        venues_df,
        config.court_numbers,
        max(start_date, config.start_date),
        min(end_date, config.as_of),
    )
    return club.using(
        {**filtered_sources, "court_days": grid_df.filter(courts.is_on_grid(config))}
    )


def _restate_fact(
    table: StoredTable,
    table_name: str,
    rebuilt_df: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    date_column, measure = _FACTS[table_name]
    date_key = F.col(date_column).cast("date")
    key_columns = TABLE_CONTRACTS[table_name].key

    def prepare_for_diff(df: DataFrame, alias: str) -> DataFrame:
        group_columns = (
            "venue_id",
            date_key.alias("date_key"),
            F.struct(*key_columns).alias("key"),
        )
        return df.filter(date_key.between(start_date, end_date)).select(
            *group_columns, F.struct(*rebuilt_df.columns).alias(alias)
        )

    months = [
        month
        for month in table.partitions
        if month_start(start_date).isoformat() <= month <= end_date.isoformat()
    ]
    grouped = union_by_name(
        [
            prepare_for_diff(table.read(months), "old"),
            prepare_for_diff(rebuilt_df, "new"),
        ]
    ).groupBy("venue_id", "date_key", "key")
    pairs_df = grouped.agg(
        F.max("old").alias("old"),
        F.max("new").alias("new"),
        F.count("old").alias("copies"),
    )
    with materialized(pairs_df.filter("NOT old <=> new OR copies > 1")) as diff_df:
        count_exprs = (
            F.expr(f"count_if({condition}) AS {change}")
            for change, condition in _CHANGE_CONDITIONS.items()
        )
        change_counts_df = materialize(
            diff_df.groupBy("venue_id", "date_key").agg(*count_exprs)
        )
        if not change_counts_df.isEmpty():
            old_df, new_df = (
                diff_df.filter(f"{alias} IS NOT NULL").select(f"{alias}.*")
                for alias in ("old", "new")
            )
            load_delete_insert(table, new_df, key_columns, restated=old_df)

    measure_exprs = ("1 AS row_count", f"{measure} AS total")
    stored_df = (
        table.read()
        .withColumn("date_key", date_key)
        .selectExpr("venue_id", "date_key", *measure_exprs)
    )
    sum_exprs = (
        F.zeroifnull(F.sum(column)).alias(column)
        for column in (*_CHANGE_CONDITIONS, "row_count", "total")
    )
    return (
        union_by_name([change_counts_df, stored_df])
        .groupBy(F.lit(table_name).alias("table_name"), "venue_id", "date_key")
        .agg(*sum_exprs)
    )
