"""Decode export files with differing headers into typed records.

Spark's CSV source applies one header to a whole directory, so it would misread files whose columns or column order
differ. Instead, each file is read as a single binary row, then parsed and mapped to the declared columns using its
own header, within the scan task and without a shuffle. CSV is parsed in the JVM; only workbooks are sent to Python,
which returns their records in bounded chunks.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from slotflow.functions.numbers import parse_float
from slotflow.functions.text import sanitize_headers
from slotflow.operators.frames import (
    parse_schema,
    union_by_name,
    with_columns_no_pushdown,
)
from slotflow.sources import workbook
from slotflow.sources.folders import without_wildcards
from slotflow.sources.listing import list_files

cloudpickle.register_pickle_by_value(workbook)

# Possible values of a decoded row's ``outcome`` column.
LOADED = "loaded"
WRONG_FIELD_COUNT = "field count differs from header"
UNCLOSED_QUOTE = "quote never closes"
NOT_UTF8 = "record is not UTF-8"
TOO_LARGE = "record is too large for a row"
UNREADABLE = "unreadable"
MISSING_COLUMN = "header lacks a required column"
SKIPPED = "skipped"
NO_RECORDS = "no records"
REJECTED_RECORD_OUTCOMES = (WRONG_FIELD_COUNT, UNCLOSED_QUOTE, NOT_UTF8, TOO_LARGE)
BAD_FILE_OUTCOMES = (UNREADABLE, MISSING_COLUMN)

# Matches the contents of a quoted CSV field. Possessive quantifiers prevent a stack overflow on long fields.
_QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'
_EXPORT_FILE_GLOB = "*.{[cC][sS][vV],[xX][lL][sS][xX]}"


@dataclass(frozen=True)
class ExportLayout:
    """Schema and parsing options for one source's files.

    Attributes:
        columns: DDL schema of the columns to read. Missing columns are null and undeclared columns are ignored.
        separator: The CSV field separator.
        null_tokens: Values to read as null.
        personal_headers: Exact headers of PII columns, whose values must not appear in any output.
        has_workbooks: Whether the source includes ``.xlsx`` files (the extension is case-insensitive).
        spells_out_dates: Whether numeric workbook cells formatted as dates or times are read as dates or times.
        required: Columns that must be present for a file to be loaded.
    """

    columns: str = ""
    separator: str = ","
    null_tokens: tuple[str, ...] = ("", "NA")
    personal_headers: tuple[str, ...] = ()
    has_workbooks: bool = False
    spells_out_dates: bool = True
    required: tuple[str, ...] = ()

    @property
    def fields(self) -> list[StructField]:
        return parse_schema(self.columns).fields if self.columns else []


def read_export_folder(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a directory recursively, returning one row per file.

    ``loaded_at`` is the file's modification time, and ``venue_id`` is parsed from a path segment such as ``venue=7``.
    A file is flagged ``is_skipped`` and not read if its extension is neither ``.csv`` nor ``.xlsx``, or if its name or
    a parent directory's starts with an underscore or a dot, as with incomplete uploads.
    """
    options = {"recursiveFileLookup": True, "pathGlobFilter": _EXPORT_FILE_GLOB}
    exports_df = spark.read.load(
        without_wildcards(export_dir), "binaryFile", **options
    ).filter("length > 0")
    contents_df = exports_df.selectExpr(
        "path AS file_path",
        "cast(modificationTime AS timestamp_ntz) AS loaded_at",
        "content",
        "false AS is_skipped",
    )
    is_skipped = F.col("is_hidden") | ~F.col("file_path").rlike(r"(?i)\.(csv|xlsx)\z")
    unread_df = list_files(spark, export_dir).join(
        contents_df, "file_path", "left_anti"
    )
    files_df = union_by_name(
        [contents_df, unread_df.select("file_path", is_skipped.alias("is_skipped"))]
    )
    return files_df.withColumn(
        "venue_id",
        F.regexp_extract("file_path", "/venue=([0-9]+)/", 1).try_cast("bigint"),
    )


def split_csv(content: Column, separator: str) -> Column:
    """Parse file bytes with ``split_records`` after stripping any byte-order mark. Return null for invalid UTF-8."""
    return split_records(
        F.regexp_replace(F.try_validate_utf8(content.cast("string")), "^\ufeff", ""),
        separator,
    )


def split_records(text: Column, separator: str) -> Column:
    """Parse CSV text into an array of records, each an array of fields. Blank lines are skipped.

    Quoted fields may contain separators, doubled quotes and line breaks. An unclosed quote consumes the rest of
    the text, and its record is marked with a trailing null field.
    """
    separator_pattern = _escape_separator(separator)
    field_pattern = _field_pattern(separator)

    def unquote_field(value: Column) -> Column:
        quoted_text, suffix = (
            F.regexp_extract(value, f'^"({_QUOTED_TEXT_PATTERN})"?((?s).*)', group)
            for group in (1, 2)
        )
        unquoted = F.concat(F.replace(quoted_text, F.lit('""'), F.lit('"')), suffix)
        return F.when(value.startswith('"'), unquoted).otherwise(value)

    def split_fields(record: Column) -> Column:
        raw_fields = F.regexp_extract_all(
            F.concat(F.lit(separator), record),
            F.lit(f"{separator_pattern}({field_pattern})"),
            1,
        )
        unclosed_marker = F.array_repeat(
            F.lit(None).cast("string"),
            ends_inside_quotes(record, separator).cast("int"),
        )
        parsed_fields = F.concat(
            F.transform(raw_fields, unquote_field), unclosed_marker
        )
        return F.when(record.contains('"'), parsed_fields).otherwise(
            F.split(record, separator_pattern)
        )

    return F.transform(
        F.regexp_extract_all(
            text,
            F.lit(
                rf"(?=[^\r\n]){field_pattern}(?:{separator_pattern}{field_pattern})*+"
            ),
            0,
        ),
        split_fields,
    )


def ends_inside_quotes(text: Column, separator: str) -> Column:
    """Check whether CSV text ends inside a quoted field. The text must start at a field boundary."""
    terminators = rf"{_escape_separator(separator)}\r\n"
    return text.rlike(
        rf'\A(?:(?:"{_QUOTED_TEXT_PATTERN}"|(?!"))[^{terminators}]*+[{terminators}])*+"{_QUOTED_TEXT_PATTERN}\z'
    )


def count_separators(text: Column, separator: str) -> Column:
    """Count the unquoted separators in CSV text. The text must start at a field boundary."""
    return (
        F.regexp_count(
            F.concat(F.lit(separator), text),
            F.lit(_escape_separator(separator) + _field_pattern(separator)),
        )
        - 1
    )


def _field_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_TEXT_PATTERN}"?)?+[^{_escape_separator(separator)}\r\n]*+'


def _escape_separator(separator: str) -> str:
    return separator if separator.isalnum() else f"\\{separator}"


def decode_exports(
    files_df: DataFrame, layout: ExportLayout, into: str | None = None
) -> DataFrame:
    """Decode files into one row per data record, with a placeholder row for each file that has no records.

    Keeps the file's columns except ``content``, and adds ``outcome``, ``record_number``, the declared columns,
    ``dropped_columns`` (the PII headers found in the file) and ``rejected_fields``. Fields in a misaligned record
    cannot be mapped to columns, so ``rejected_fields`` is always null for layouts with PII headers. Pass ``into`` to
    nest the declared columns in a struct of that name and avoid name collisions.
    """
    data_cols = (
        [F.struct(*_declared_columns(layout)).alias(into)]
        if into
        else _declared_columns(layout)
    )
    return _extract_records(files_df, layout).select(
        *_file_metadata_columns(files_df), *_audit_columns(layout), *data_cols
    )


def decode_cells(files_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Decode files like ``decode_exports``, with a ``cells`` array of all header columns instead of the declared ones.

    Each cell has a ``name`` and a ``text``, which is null unless the record is loaded. PII and unnamed columns are
    omitted. If several headers normalize to the same name, only the first is kept.
    """

    def build_cell(name: Column, index: Column) -> Column:
        text = F.when(
            F.col("outcome") == LOADED, _nullify_tokens(F.get("_fields", index), layout)
        )
        return F.struct(name.alias("name"), text.alias("text"))

    cells = F.filter(
        F.transform("_first_names", build_cell), lambda cell: cell["name"] != ""
    )
    return _extract_records(files_df, layout).select(
        *_file_metadata_columns(files_df), *_audit_columns(layout), cells.alias("cells")
    )


def decode_records(
    records_df: DataFrame,
    fields: Column,
    header: list[str] | None,
    layout: ExportLayout,
) -> DataFrame:
    """Decode a single file's records like ``decode_exports``. ``header`` is None if it could not be read.

    Each record has a ``record_number``, and a ``verdict`` if its outcome is already known. ``fields`` is evaluated
    only to validate a record with no verdict or to read its values. A row with neither a record number nor a verdict
    is a placeholder for the file.
    """
    header_col = F.lit(header).cast("array<string>")
    names_df = records_df.sparkSession.range(1).select(
        _normalize_header(header_col, layout).alias("_names")
    )
    header_df = _match_header(names_df, header_col, header_col.isNull(), layout).select(
        "_places", "_width", "_file_fault", "dropped_columns"
    )
    header_info = header_df.first().asDict()
    column_indices = header_info.pop("_places") or [None] * len(layout.fields)
    header_literals = {
        name: F.lit(value).cast(header_df.schema[name].dataType)
        for name, value in header_info.items()
    }
    parsed_df = with_columns_no_pushdown(
        records_df, {"_fields": F.when(F.isnull("verdict"), fields)}
    ).withColumns(header_literals)
    validated_df = _with_outcome(
        parsed_df.withColumn("_file_fault", F.coalesce("_file_fault", "verdict"))
    )
    passthrough_cols = [
        name for name in records_df.columns if name not in ("verdict", "record_number")
    ]
    # With a single header every column index is a literal, so value extraction can use codegen.
    raw_values = (
        _nullify_tokens(F.get("_loaded", F.lit(index).cast("int")), layout)
        for index in column_indices
    )
    loaded_df = validated_df.withColumn(
        "_loaded", F.when(F.col("outcome") == LOADED, fields)
    )
    return loaded_df.select(
        *passthrough_cols,
        *_audit_columns(layout),
        *map(_cast_field, raw_values, layout.fields),
    )


def _file_metadata_columns(files_df: DataFrame) -> list[str]:
    return [name for name in files_df.columns if name != "content"]


def _extract_records(files_df: DataFrame, layout: ExportLayout) -> DataFrame:
    header = F.get("_records", 0)
    parsed_df = with_columns_no_pushdown(
        _split_files(files_df, layout), {"_names": _normalize_header(header, layout)}
    )
    data_records_sql = (
        "IF(_file_fault IS NULL, slice(_records, 2, array_size(_records)), NULL)"
    )
    records_df = _match_header(
        parsed_df, header, F.isnull("_records"), layout
    ).selectExpr("*", f"posexplode_outer({data_records_sql}) AS (_index, _fields)")
    validated_df = _with_outcome(
        records_df.withColumn("record_number", F.expr("_records_before + _index + 1"))
    )
    raw_values = F.transform(
        "_places", lambda index: _nullify_tokens(F.get("_fields", index), layout)
    )
    return validated_df.withColumn(
        "_texts", F.when(F.col("outcome") == LOADED, raw_values)
    )


def _split_files(files_df: DataFrame, layout: ExportLayout) -> DataFrame:
    """Parse each CSV file or workbook chunk into ``_records``, header first, with its offset in ``_records_before``."""
    csv_records = split_csv(
        F.when(F.length("content") > 0, F.col("content")), layout.separator
    )
    csv_cols = (
        *_file_metadata_columns(files_df),
        F.lit(0).alias("_records_before"),
        csv_records.alias("_records"),
    )
    if not layout.has_workbooks:
        return files_df.select(*csv_cols)
    is_workbook = F.lower("file_path").endswith(".xlsx").eqNullSafe(True)
    csv_df = files_df.filter(~is_workbook).select(*csv_cols)
    parse_dates = layout.spells_out_dates

    def split_workbooks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents = (content.as_py() or b"" for content in batch["content"])
            for chunks in workbook.read_workbook_batches(contents, parse_dates):
                workbook_indices, offsets, records = zip(*chunks, strict=True)
                output_batch = batch.drop_columns("content").take(
                    pa.array(workbook_indices)
                )
                output_batch = output_batch.append_column(
                    "_records_before", pa.array(offsets, pa.int32())
                )
                yield output_batch.append_column(
                    "_records", pa.array(records, pa.list_(pa.list_(pa.string())))
                )

    return csv_df.union(
        files_df.filter(is_workbook).mapInArrow(
            split_workbooks, csv_df.schema.toNullable()
        )
    )


def _match_header(
    files_df: DataFrame, header: Column, is_unreadable: Column, layout: ExportLayout
) -> DataFrame:
    """Add any file-level error as ``_file_fault``, and each declared column's index in ``_names`` as ``_places``."""
    declared_names, required_names = (
        F.expr(f"cast(array({', '.join(map(repr, names))}) AS array<string>)")
        for names in ([field.name for field in layout.fields], layout.required)
    )
    file_error = (
        F.when(
            F.col("is_skipped") if "is_skipped" in files_df.columns else F.lit(False),
            SKIPPED,
        )
        .when(is_unreadable | F.exists(header, F.isnull), UNREADABLE)
        .when(
            F.size(F.array_except(required_names, F.coalesce("_names", F.array()))) > 0,
            MISSING_COLUMN,
        )
    )
    return files_df.withColumns(
        {
            "_places": F.transform(
                declared_names,
                lambda name: F.array_position("_names", name).cast("int") - 1,
            ),
            "_first_names": F.expr(
                "transform(_names, (name, at) -> IF(array_position(_names, name) > at, name, ''))"
            ),
            "_width": F.array_size("_names"),
            "_file_fault": file_error,
            "dropped_columns": F.filter(
                header, lambda text: text.isin(*layout.personal_headers)
            ),
        }
    )


def _with_outcome(records_df: DataFrame) -> DataFrame:
    """Validate each record and add the result as ``outcome``."""
    outcome_sql = f"""
        CASE WHEN _file_fault IS NOT NULL THEN _file_fault WHEN _fields IS NULL THEN '{NO_RECORDS}'
        WHEN array_size(_fields) > 0 AND try_element_at(_fields, -1) IS NULL THEN '{UNCLOSED_QUOTE}'
        WHEN array_size(_fields) <> _width THEN '{WRONG_FIELD_COUNT}' ELSE '{LOADED}' END"""
    return records_df.withColumn("outcome", F.expr(outcome_sql))


def _audit_columns(layout: ExportLayout) -> list[Column | str]:
    should_keep_fields = F.col("outcome").isin(*REJECTED_RECORD_OUTCOMES) & F.lit(
        not layout.personal_headers
    )
    rejected_fields = F.when(should_keep_fields, F.array_compact("_fields")).alias(
        "rejected_fields"
    )
    return ["outcome", "record_number", "dropped_columns", rejected_fields]


def _declared_columns(layout: ExportLayout) -> list[Column]:
    return [
        _cast_field(F.get("_texts", index), field)
        for index, field in enumerate(layout.fields)
    ]


def _normalize_header(header: Column, layout: ExportLayout) -> Column:
    """Sanitize header names, blanking PII headers so that no declared column can match them."""
    return sanitize_headers(
        F.transform(
            header, lambda text: F.when(~text.isin(*layout.personal_headers), text)
        )
    )


def _nullify_tokens(text: Column, layout: ExportLayout) -> Column:
    return F.when(~text.isin(*layout.null_tokens), text)


def _cast_field(text: Column, field: StructField) -> Column:
    return (
        parse_float(text)
        if field.dataType == DoubleType()
        else text.try_cast(field.dataType)
    ).alias(field.name)
