"""Schema inference and ingestion for exports without a declared schema.

Spark's built-in inference applies one header to a whole directory and cannot read workbooks. Instead, a first pass
over all records counts the values matching each type pattern per column name; only those counts are shuffled. A second
pass ingests the files using the narrowest lossless types.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotflow.functions.text import is_full_match
from slotflow.operators.frames import create_local_df, union_by_name
from slotflow.session import map_concurrently
from slotflow.sources.exports import (
    BAD_FILE_OUTCOMES,
    LOADED,
    ExportLayout,
    decode_cells,
    decode_exports,
)
from slotflow.sources.folders import materialized, resolve_output_dir
from slotflow.sources.landing import (
    LAYOUTS,
    accounts,
    deliveries_by_source,
    publish_all,
)

_INTEGER_PATTERN = "[+-]?[0-9]{1,18}"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_PROFILE_SCHEMA = """source_name string, column_name string, row_count bigint, value_count bigint, inferred_type string,
    declared_type string"""


def infer_export_schemas(
    spark: SparkSession, source_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Ingest the booking, roster and weather exports, including undeclared columns; see ``ingest_with_inferred_schema``.

    The returned profile shows schema drift: columns added upstream and columns that no longer fit their declared type.
    """
    target_dir, files_by_source = resolve_output_dir(
        spark, target_dir
    ), deliveries_by_source(spark, source_dir)

    def ingest_source(source: str) -> DataFrame:
        return ingest_with_inferred_schema(
            files_by_source[source], source, f"{target_dir}/inferred", LAYOUTS[source]
        )

    return union_by_name(
        map_concurrently(spark, ingest_source, files_by_source).values()
    )


def ingest_with_inferred_schema(
    files: DataFrame,
    name: str,
    target_dir: str,
    layout: ExportLayout = ExportLayout(has_workbooks=True),
) -> DataFrame:
    """Overwrite table ``name`` and its ledger and quarantine tables from ``files``, inferring types from all records.

    A column is ``bigint`` if every record has an integer of up to 18 digits, otherwise ``double`` if all its non-null
    values are decimal numbers, otherwise ``string``. Values are not trimmed, and workbook dates remain serial numbers.
    The layout's PII columns are dropped. File metadata columns, such as ``_file_path``, are prefixed with an
    underscore.

    Returns one row per column with its row count, non-null count, inferred type and declared type, if any.
    """
    declared_types = {
        field.name: field.dataType.simpleString() for field in layout.fields
    }
    layout = replace(layout, columns="", spells_out_dates=False)
    profile = _profile_columns(decode_cells(files, layout))
    inferred_layout = replace(
        layout,
        columns=", ".join(
            f"`{column}` {data_type}" for column, _, _, data_type in profile
        ),
    )
    with materialized(
        decode_exports(files, inferred_layout, into="record" if profile else None)
    ) as decoded_df:
        metadata_cols = (
            f"{column} AS _{column}"
            for column in ("file_path", "venue_id", "loaded_at")
        )
        loaded_df = decoded_df.filter(F.col("outcome") == LOADED).selectExpr(
            *metadata_cols, *(["record.*"] if profile else [])
        )
        publish_all(
            {name: loaded_df, **accounts(decoded_df, name, is_held_back=F.lit(False))},
            target_dir,
        )
    return create_local_df(
        files.sparkSession,
        ((name, *stats, declared_types.get(stats[0])) for stats in profile),
        _PROFILE_SCHEMA,
    )


def _profile_columns(decoded_df: DataFrame) -> list[tuple[str, int, int, str]]:
    """Return each column's name, row count, non-null count and inferred type. An unnamed sentinel cell counts rows."""
    sentinel_cell = F.struct(
        F.lit("").alias("name"), F.when(F.col("outcome") == LOADED, "").alias("text")
    )
    cells_df = decoded_df.filter(~F.col("outcome").isin(*BAD_FILE_OUTCOMES)).select(
        F.inline(F.array_append("cells", sentinel_cell))
    )
    match_counts = (
        F.count_if(is_full_match("text", pattern))
        for pattern in (_INTEGER_PATTERN, _DECIMAL_PATTERN)
    )
    counts_by_column = {
        name: counts
        for name, *counts in cells_df.groupBy("name")
        .agg(F.count("text"), *match_counts)
        .collect()
    }
    row_count = counts_by_column.pop("", [0])[0]
    return [
        (
            name,
            row_count,
            value_count,
            (
                "bigint"
                if 0 < integer_count == row_count
                else "double" if decimal_count == value_count else "string"
            ),
        )
        for name, (value_count, integer_count, decimal_count) in sorted(
            counts_by_column.items()
        )
    ]
