"""End-to-end pipeline: land the export files, union them with the raw history and publish every table."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.config import DEFAULTS, ClubConfig
from slotflow.functions.dates import truncate_to_month
from slotflow.operators.audits import Rule, first_violated_rule
from slotflow.operators.frames import union_by_name
from slotflow.plans.club import Club
from slotflow.plans.schemas import TABLE_CONTRACTS
from slotflow.session import map_concurrently
from slotflow.sources.folders import resolve_output_dir
from slotflow.sources.landing import land_exports
from slotflow.sources.schemas import NOT_NULL_COLUMNS
from slotflow.sources.tables import publish_table, read_table
from slotflow.warehouse.build import WarehouseBuild

_DATE_COLUMNS = ("reservation_date", "datetime", "date_key")
_MINUTE_COLUMNS = ("duration_in_mins", "booked_minutes")
_EXPORTS_CONFIG = replace(DEFAULTS, as_of=date(2024, 3, 31))


def build_from_exports(
    spark: SparkSession,
    source_dir: str,
    target_dir: str | None = None,
    config: ClubConfig = _EXPORTS_CONFIG,
    export_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build the star schema from the raw sources and all exports.

    ``export_dir`` contains one subdirectory per source; if omitted, the ``export_files`` table is read instead. Landed
    rows, ledgers and quarantine tables are written under ``landed`` in the target and overwritten on each run. The raw
    sources are not modified. Returns the row count, null count and total minutes per table and month.
    """
    target_dir, club = resolve_output_dir(spark, target_dir), Club(
        spark, source_dir, config
    )

    def union_landed_rows(source: str) -> DataFrame:
        input_dir = f"{export_dir}/{source}" if export_dir else source_dir
        reject_reason = first_violated_rule(
            [Rule(f"no {name}", f"{name} IS NULL") for name in NOT_NULL_COLUMNS[source]]
        )
        checked_df = land_exports(
            spark, input_dir, source, f"{target_dir}/landed"
        ).withColumn("reason", reject_reason)
        publish_table(
            checked_df.filter("reason IS NOT NULL"),
            f"{target_dir}/landed/quarantine/{source}_rows",
        )
        return club[source].unionByName(
            checked_df.filter("reason IS NULL").drop("file_path", "reason")
        )

    WarehouseBuild(
        club.using(map_concurrently(spark, union_landed_rows, NOT_NULL_COLUMNS)),
        target_dir,
    ).run(strict=strict)
    return union_by_name(
        _profile_by_month(read_table(spark, f"{target_dir}/{name}"), name)
        for name in TABLE_CONTRACTS
    )


def _profile_by_month(rows: DataFrame, name: str) -> DataFrame:
    date_col = next(
        (F.col(column) for column in _DATE_COLUMNS if column in rows.columns),
        F.lit(None),
    )
    minutes_col = next(
        (F.col(column) for column in _MINUTE_COLUMNS if column in rows.columns),
        F.lit(None),
    )
    return rows.groupBy(
        F.lit(name).alias("table_name"),
        truncate_to_month(date_col.cast("date")).alias("month"),
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(
            F.expr(" + ".join(f"int(`{column}` IS NULL)" for column in rows.columns))
        ).alias("null_values"),
        F.sum(minutes_col.cast("bigint")).alias("minutes"),
    )
