"""Streaming job that detects spells (consecutive hours) of heavy rain in the weather feed."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.functions.numbers import exceeds
from slotflow.operators.incremental import load_delete_insert
from slotflow.operators.intervals import merge_intervals
from slotflow.operators.joins import anti_join, semi_join
from slotflow.plans.staging import stage_weather
from slotflow.sources.folders import materialized, resolve_output_dir
from slotflow.sources.raw import scan_source
from slotflow.sources.tables import StoredTable, by_day, read_table
from slotflow.streaming.inbox import BatchTags, Inbox, backfill

_SPELLS_SCHEMA = """
    venue_id bigint, spell_start timestamp_ntz, spell_end timestamp_ntz, wet_hours bigint, max_precipitation double"""
_FEED_COLUMNS = ("venue_id", "datetime", "precip", "loaded_at")


def _to_epoch_hour(timestamp: str) -> Column:
    return F.expr(f"unix_date(date({timestamp})) * 24L + hour({timestamp})")


def _from_epoch_hour(number: str) -> Column:
    return F.expr(f"TIMESTAMP_NTZ '1970-01-01' + {number} * INTERVAL 1 HOUR")


def extend_spells(spells_df: DataFrame, heavy_rain_df: DataFrame) -> DataFrame:
    """Bucket new heavy rain readings into hourly intervals and merge them with the existing spells."""
    existing_df = spells_df.select(
        "venue_id",
        _to_epoch_hour("spell_start").alias("starts"),
        _to_epoch_hour("spell_end").alias("ends"),
        F.col("max_precipitation").alias("peak"),
    )
    hours_df = (
        heavy_rain_df.groupBy("venue_id", _to_epoch_hour("datetime").alias("starts"))
        .agg(F.max("precipitation").alias("peak"))
        .withColumn("ends", F.col("starts") + 1)
    )
    return merge_intervals(
        existing_df.unionByName(hours_df),
        ["venue_id"],
        F.max("peak").alias("max_precipitation"),
    ).select(
        "venue_id",
        _from_epoch_hour("starts").alias("spell_start"),
        _from_epoch_hour("ends").alias("spell_end"),
        F.expr("ends - starts AS wet_hours"),
        "max_precipitation",
    )


def _read_adjacent_spells(
    table: StoredTable, heavy_rain_df: DataFrame, max_spell_hours: int
) -> DataFrame:
    """Read the stored spells that overlap or adjoin a reading's hour. These end at most ``max_spell_hours`` after it."""
    hours_df = heavy_rain_df.select(
        "venue_id", _to_epoch_hour("datetime").alias("hour")
    ).distinct()
    end_dates = F.sequence(
        F.to_date(_from_epoch_hour("hour")),
        F.to_date(_from_epoch_hour(f"(hour + 1 + {max_spell_hours})")),
    )
    candidates_df = table.read(
        table.partitions_of(hours_df.select(F.explode(end_dates).alias("spell_end")))
    )
    join_hour = F.explode(
        F.sequence(_to_epoch_hour("spell_start") - 1, _to_epoch_hour("spell_end"))
    )
    return (
        semi_join(
            candidates_df.withColumn("hour", join_hour), hours_df, ["venue_id", "hour"]
        )
        .drop("hour")
        .distinct()
    )


def start_rain_spells(
    inbox: Inbox, target_dir: str, config: ClubConfig = DEFAULTS
) -> StreamingQuery:
    """Maintain ``rain_spells``: each venue's maximal runs of consecutive hours with a reading above the alert threshold.

    Spells and hours are both merged as intervals, so the output table doubles as state and replays are idempotent.
    Each batch reads only the day partitions in which an adjacent spell could end, and rewrites those that change.
    """

    def upsert_batch(batch_df: DataFrame, _: BatchTags) -> None:
        table = StoredTable(
            inbox.spark,
            f"{target_dir}/rain_spells",
            _SPELLS_SCHEMA,
            by_day("spell_end"),
        )
        max_spell_hours = int(table.stored_tags.get("longest_spell", 0))
        with (
            materialized(
                _read_adjacent_spells(table, batch_df, max_spell_hours)
            ) as existing_df,
            materialized(extend_spells(existing_df, batch_df)) as merged_df,
        ):
            table.tags = {
                "longest_spell": str(
                    max(
                        max_spell_hours,
                        merged_df.agg(F.max("wet_hours")).first()[0] or 0,
                    )
                )
            }
            inserts_df, deletes_df = (
                anti_join(*pair, merged_df.columns)
                for pair in ((merged_df, existing_df), (existing_df, merged_df))
            )
            load_delete_insert(
                table, inserts_df, ["venue_id", "spell_start"], restated=deletes_df
            )

    readings_df = stage_weather(inbox.stream("weather_data")).select(
        "venue_id", "datetime", "precipitation"
    )
    heavy_rain_df = readings_df.filter(
        exceeds("precipitation", config.rain_alert_mm) & F.col("datetime").isNotNull()
    )
    return inbox.start(
        heavy_rain_df,
        upsert_batch,
        f"{target_dir}/checkpoints/rain_spells",
        tables=[f"{target_dir}/rain_spells"],
    )


def stream_rain_spells(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = DEFAULTS,
) -> DataFrame:
    """Stream the weather feed into ``rain_spells`` and return the table."""
    target_dir = resolve_output_dir(spark, target_dir)
    sources = {
        "weather_data": scan_source(spark, source_dir, "weather_data").select(
            *_FEED_COLUMNS
        )
    }
    backfill(partial(start_rain_spells, config=config), sources, target_dir)
    return read_table(spark, f"{target_dir}/rain_spells")
