"""Validate every raw source file against the declared schema.

Spark infers a table's schema from one of its files, and reads a column missing from another file as null. A delivery
with a renamed column can therefore go undetected among valid ones. Only Parquet footers are read here, so the cost
scales with the number of files, not their size.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type, to_arrow_schema

from slotflow.operators.frames import (
    parse_schema,
    repartition_for_fanout,
    union_by_name,
)
from slotflow.quality.suite import ERROR, PASS
from slotflow.sources.raw import resolve_source_path
from slotflow.sources.schemas import RAW_TABLES

_FOOTER_SCHEMA = """source_name string, file_path string, declared map<string, string>, found map<string, string>,
    row_count bigint"""


def check_source_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the row count, missing columns and type mismatches for each Parquet file of the raw tables.

    Either problem sets ``status`` to error, as does an unreadable footer, which leaves the other results null; use
    ``has_errors`` for the overall result. Extra columns and partition columns found only in the path are allowed.
    Hidden and zero-byte files, which no job reads, are not listed. Executors open the files with pyarrow.
    """
    footers_df = _read_footers(
        union_by_name(_list_files(spark, source_dir, source) for source in RAW_TABLES)
    )

    def list_columns_where(condition: str) -> Column:
        names = F.expr(f"map_keys(map_filter(declared, (name, type) -> {condition}))")
        return F.when(F.col("found").isNotNull(), F.array_join(names, ", "))

    report_df = footers_df.select(
        *("source_name", "file_path", "row_count"),
        list_columns_where(
            "found[name] IS NULL AND NOT contains(file_path, '/' || name || '=')"
        ).alias("missing_columns"),
        list_columns_where("found[name] <> type").alias("retyped_columns"),
    )
    is_valid = F.concat("missing_columns", "retyped_columns") == ""
    return report_df.withColumn("status", F.when(is_valid, PASS).otherwise(ERROR))


def _list_files(spark: SparkSession, source_dir: str, source: str) -> DataFrame:
    files = spark.read.load(
        resolve_source_path(spark, source_dir, source),
        "binaryFile",
        recursiveFileLookup=True,
    )
    types_sql = ", ".join(
        f"'{f.name}', '{f.dataType.simpleString()}'"
        for f in parse_schema(RAW_TABLES[source])
    )
    return files.selectExpr(
        f"'{source}' AS source_name",
        "_metadata.file_path",
        f"map({types_sql}) AS declared",
    )


def _read_footers(files: DataFrame) -> DataFrame:
    schema = to_arrow_schema(parse_schema(_FOOTER_SCHEMA))

    def to_spark_type_name(arrow_type: pa.DataType) -> str:
        try:
            return from_arrow_type(arrow_type, prefer_timestamp_ntz=True).simpleString()
        except TypeError:
            return str(arrow_type)

    def read_footer(uri: str) -> dict:
        file_system, path = FileSystem.from_uri(uri)
        with file_system.open_input_file(path) as source:
            try:
                file = pq.ParquetFile(source)
            except (pa.ArrowInvalid, OSError):
                return {}
            types = {
                field.name.lower(): to_spark_type_name(field.type)
                for field in file.schema_arrow
            }
            # Spark reads legacy INT96 timestamps as instants, whereas pyarrow treats them as timezone-naive.
            types |= {
                column.path.lower(): "timestamp"
                for column in file.schema
                if column.physical_type == "INT96"
            }
            return {"found": types, "row_count": file.metadata.num_rows}

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [row | read_footer(row["file_path"]) for row in batch.to_pylist()],
                schema,
            )

    return repartition_for_fanout(files, ["file_path"]).mapInArrow(
        process_batches, _FOOTER_SCHEMA
    )
