"""Reload raw tables from delivered exports, applying each delivery in full or not at all.

A delivery is the set of files for one source and venue; the member roster has no venue, so its files form one delivery.
A partial delivery would look like a low-activity month, and an unreadable one like a closed venue, so a single bad file
rejects the delivery and leaves the existing rows unchanged.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.operators.frames import parse_schema, union_by_name
from slotflow.operators.incremental import load_delete_insert
from slotflow.operators.joins import anti_join, allow_skew_split
from slotflow.session import map_concurrently
from slotflow.sources.exports import BAD_FILE_OUTCOMES, SKIPPED, decode_exports
from slotflow.sources.folders import Folder, materialize, materialized
from slotflow.sources.landing import (
    deliveries_by_source,
    landing_tables,
    publish_all,
    strict_layout,
)
from slotflow.sources.raw import scan_source, resolve_source_path
from slotflow.sources.schemas import RAW_TABLES
from slotflow.sources.tables import StoredTable

REPLACED = "replaced"
KEPT = "kept"
NO_DELIVERY = "no delivery"


def reload_raw_sources(
    spark: SparkSession, export_dir: str, raw_dir: str, strict: bool = False
) -> DataFrame:
    """Replace each venue's rows in the raw tables with its delivery, unless the delivery contains a bad file.

    A file is bad if it is empty, cannot be decoded, or lacks a key column; rejected records alone do not fail a
    delivery. With ``strict``, one bad file leaves the source's entire table unchanged. ``export_dir`` contains the
    ``export_files`` table or one directory per source. Each source's ledger and quarantine in ``raw_dir`` are
    overwritten. Each table is updated in one load, so an interruption never leaves a venue with both old and new rows.

    Returns one row per source and venue with files or existing rows, reporting ``outcome``, ``file_count``,
    ``bad_files``, ``rows_before`` and ``rows_after``. Use ``has_failed_deliveries`` to check the report for failures.
    """
    files_by_source = deliveries_by_source(spark, export_dir)
    reports = map_concurrently(
        spark,
        lambda name: reload_source(files_by_source[name], name, raw_dir, strict),
        files_by_source,
    )
    return union_by_name(reports.values())


def has_failed_deliveries(report_df: DataFrame) -> bool:
    return not report_df.filter(F.col("outcome") == KEPT).isEmpty()


def reload_source(
    files_df: DataFrame, source_name: str, raw_dir: str, strict: bool = False
) -> DataFrame:
    """Reload a single source from its files. See ``reload_raw_sources``."""
    spark = files_df.sparkSession
    table = StoredTable.as_found(
        spark, resolve_source_path(spark, raw_dir, source_name)
    )
    venue_col = (
        F.col("venue_id")
        if "venue_id" in parse_schema(RAW_TABLES[source_name]).names
        else F.lit(None).cast("bigint")
    )
    counts_before_df = _count_rows_per_venue(
        venue_col, scan_source(spark, raw_dir, source_name), "rows_before"
    )
    with materialized(
        decode_exports(
            files_df.withColumn("venue_id", venue_col), strict_layout(source_name)
        )
    ) as decoded_df:
        deliveries_df = materialize(
            _sum_counts_per_venue(_count_files(decoded_df), counts_before_df)
        )
        reject_all = strict and not deliveries_df.filter("bad_files > 0").isEmpty()
        outcome = F.when(F.col("file_count") == 0, NO_DELIVERY).when(
            (F.col("bad_files") > 0) | reject_all, KEPT
        )
        deliveries_df = deliveries_df.withColumn("outcome", outcome.otherwise(REPLACED))

        outcomes_df = allow_skew_split(
            deliveries_df.selectExpr("venue_id AS delivery", "outcome AS verdict")
        )
        joined_df = decoded_df.join(
            outcomes_df, F.expr("venue_id <=> delivery"), "left"
        )
        landing_dfs = landing_tables(
            joined_df, source_name, is_held_back=F.col("verdict").eqNullSafe(KEPT)
        )
        incoming_df = landing_dfs.pop(source_name).to(table.stored.schema.toNullable())
        publish_all(landing_dfs, raw_dir)
        if not (
            replaced_venues_df := deliveries_df.filter(F.col("outcome") == REPLACED)
        ).isEmpty():
            _replace_venues(table, incoming_df, replaced_venues_df)

    counts_after_df = _count_rows_per_venue(
        venue_col, table.read(), "rows_after"
    ).withColumnRenamed("venue_id", "counted")
    report_df = deliveries_df.join(
        counts_after_df, F.expr("venue_id <=> counted"), "left"
    ).selectExpr(
        *(
            f"'{source_name}' AS source_name",
            "venue_id",
            "outcome",
            "file_count",
            "bad_files",
        ),
        *("rows_before", "zeroifnull(rows_after) AS rows_after"),
    )
    return materialize(report_df)


def _replace_venues(
    table: StoredTable, incoming_df: DataFrame, venues_df: DataFrame
) -> None:
    if "venue_id" not in incoming_df.columns:
        table.replace(incoming_df)
    elif Folder(table.spark, table.path).is_file:
        table.replace(
            anti_join(table.read(), venues_df, ["venue_id"]).unionByName(incoming_df)
        )
    else:
        load_delete_insert(table, incoming_df, ["venue_id"], restated=venues_df)


def _count_files(decoded_df: DataFrame) -> DataFrame:
    by_file = decoded_df.filter(F.col("outcome") != SKIPPED).groupBy(
        "venue_id", "file_path"
    )
    is_bad = F.bool_or(F.col("outcome").isin(*BAD_FILE_OUTCOMES))
    return by_file.agg(
        F.lit(1).alias("file_count"), is_bad.cast("int").alias("bad_files")
    ).drop("file_path")


def _count_rows_per_venue(
    venue_col: Column, df: DataFrame, count_alias: str
) -> DataFrame:
    return df.groupBy(venue_col.alias("venue_id")).agg(F.count("*").alias(count_alias))


def _sum_counts_per_venue(*count_dfs: DataFrame) -> DataFrame:
    df = union_by_name(count_dfs)
    return df.groupBy("venue_id").agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in df.columns[1:])
    )
