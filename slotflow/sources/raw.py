"""Read raw sources with their declared schemas."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.functions.dates import local_timestamp
from slotflow.operators.frames import parse_schema
from slotflow.sources.exports import LOADED, NO_RECORDS, ExportLayout, decode_exports
from slotflow.sources.folders import Folder
from slotflow.sources.reconcile import read_with_schema_check
from slotflow.sources.schemas import DATE_STRING_COLUMNS, RAW_DUMPS, SOURCES
from slotflow.sources.tables import read_table


def scan_source(
    spark: SparkSession,
    source_dir: str,
    source_name: str,
    loaded_through: date | None = None,
    files: Sequence[str] | None = None,
    is_checked: bool = False,
) -> DataFrame:
    """Read the declared columns of a raw source, optionally restricted to ``files``.

    Raises ``SchemaDriftError`` identifying files with a missing column or type mismatch. Set ``is_checked`` to skip
    this check for files that have already passed it. ``loaded_through`` excludes rows and files ingested after that
    date, to reproduce an earlier run.
    """
    schema = parse_schema(SOURCES[source_name])
    if source_name in RAW_DUMPS:
        dumps_df = scan_source(
            spark, source_dir, "export_files", loaded_through
        ).filter(F.col("source_name") == source_name)
        decoded_df = decode_exports(
            dumps_df.select("content"),
            ExportLayout(RAW_DUMPS[source_name], null_tokens=("",)),
        )
        return decoded_df.filter(F.col("outcome") == LOADED).select(*schema.names)
    df = read_with_schema_check(
        spark,
        resolve_source_path(spark, source_dir, source_name),
        schema,
        files,
        is_checked,
    )
    return df.filter(is_loaded_by(loaded_through)) if loaded_through else df


def rejected_dump_records(files: DataFrame) -> DataFrame:
    """Return the rejected records and files from the tournament entry and rental dumps, each with a ``reason``."""
    dumps_df = files.filter(F.col("source_name").isin(*RAW_DUMPS)).select(
        "source_name", "file_path", "content"
    )
    rejected_df = decode_exports(dumps_df, ExportLayout()).filter(
        ~F.col("outcome").isin(LOADED, NO_RECORDS)
    )
    return rejected_df.selectExpr(
        "source_name",
        "file_path",
        "record_number",
        "outcome AS reason",
        "rejected_fields",
    )


def is_loaded_by(cutoff_date: date) -> Column:
    """Return a predicate for rows whose ``loaded_at`` falls on or before ``cutoff_date``."""
    return F.col("loaded_at") < local_timestamp(cutoff_date + timedelta(days=1))


def read_raw_table(spark: SparkSession, source_dir: str, source_name: str) -> DataFrame:
    """Read a raw table as stored, without applying its declared schema."""
    return read_table(spark, resolve_source_path(spark, source_dir, source_name))


def resolve_source_path(spark: SparkSession, source_dir: str, source_name: str) -> str:
    """Return the path of ``<source_name>.parquet``, falling back to the landed table of the same name."""
    folder = Folder(spark, source_dir)
    for candidate in (f"{source_name}.parquet", source_name):
        # A table is briefly absent during an overwrite, or until the job is rerun if that overwrite was interrupted.
        if folder.has(candidate) or folder.has(f"_loads/{candidate}"):
            return f"{source_dir}/{candidate}"
    raise FileNotFoundError(
        f"{source_dir} holds neither {source_name}.parquet nor a landed table {source_name}"
    )


def is_dated_on_or_after(source_name: str, start_date: date) -> Column:
    """Return a predicate for raw bookings or weather readings dated on or after ``start_date``.

    ISO dates sort lexicographically, so the filter compares the raw string column. This enables predicate pushdown to
    the Parquet scan, so row groups from earlier years are neither read nor parsed.
    """
    return F.col(DATE_STRING_COLUMNS[source_name]) >= start_date.isoformat()
