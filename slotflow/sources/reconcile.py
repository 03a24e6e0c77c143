"""Validate every file of a Parquet table against its declared schema before the table is used.

Spark infers a table's schema from one file, and reads columns missing from other files as null. Two validation passes
detect this drift. Both use Spark's own reader, so they support the same file systems and credentials as the scan:

1. Merging the schemas of all footers detects type mismatches.
2. Missing columns are given sentinel defaults that do not occur in real data. When filtering on these sentinels,
   footer statistics prune all rows of valid files, so only files with schema drift return rows. Spark cannot use
   statistics on ``timestamp_ntz``, so columns of that type are scanned.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    StructField,
    StructType,
)

from slotflow.operators.checks import SchemaDrift, check_schema_contract
from slotflow.operators.frames import union_by_name
from slotflow.sources.folders import (
    Folder,
    list_data_files,
    url_to_path,
    without_wildcards,
)
from slotflow.sources.tables import SchemaDriftError, require_complete_load

# One file with schema drift is enough to fail the job. This caps the files reported in the error per kind of drift.
_MAX_REPORTED_FILES = 10

# Two sentinels per type, far outside the range of the source data where the type allows it. Footers
# have no min/max statistics for long binary values, but they do have null counts.
_SENTINELS_BY_TYPE = {
    "string": ("'\U0010fffe'", "'\U0010ffff'"),
    "bigint": ("-9223372036854775807L", "-9223372036854775806L"),
    "double": ("-1E300D", "-2E300D"),
    "date": ("DATE '9876-01-01'", "DATE '9876-01-02'"),
    "timestamp_ntz": (
        "TIMESTAMP_NTZ '9876-01-01 00:00:00'",
        "TIMESTAMP_NTZ '9876-01-02 00:00:00'",
    ),
    "boolean": ("false", "true"),
    "binary": ("NULL", "X'FFFE00FEFF00FFFE'"),
}
_TYPES_WITHOUT_USEFUL_STATS = ("timestamp_ntz", "boolean")


def read_with_schema_check(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files: Sequence[str] | None = None,
    is_checked: bool = False,
) -> DataFrame:
    """Read the declared columns of a Parquet table, optionally restricted to ``files``.

    Raises ``SchemaDriftError`` listing the offending files if a non-empty file lacks a declared column, or a file has
    a type mismatch or an unreadable footer. Extra columns are allowed. Set ``is_checked`` to skip validation.
    """
    require_complete_load(spark, path)
    source = _ParquetSource(spark, path, schema)
    paths = [path] if files is None else list(files)
    if paths and not is_checked:
        if drift_by_file := dict(
            islice(source.retyped(paths), _MAX_REPORTED_FILES)
        ) or source.incomplete(paths):
            raise SchemaDriftError(drift_by_file)
    return source.read(spark.read.schema(schema), paths).select(*schema.names)


def read_with_lazy_schema_check(
    read_fn: Callable[[StructType], DataFrame], schema: StructType
) -> DataFrame:
    """Read the declared columns from a source whose files are not known in advance, such as a stream.

    A query that uses a column missing from a file fails with that file's path; the reader itself rejects incompatible
    types. Boolean columns have no unused value to serve as a sentinel, so they are not checked.
    """
    fields, columns = [], []
    for field in schema:
        name, dtype = field.name, field.dataType
        widened_type = (
            DecimalType(dtype.precision + 1, dtype.scale)
            if isinstance(dtype, DecimalType)
            else dtype
        )
        sentinel = (
            "NULL" if dtype == BooleanType() else _get_sentinel_values(widened_type)[1]
        )
        fields.append(
            StructField(name, widened_type, metadata={"EXISTS_DEFAULT": sentinel})
        )
        error_expr = f"raise_error('columns of ' || _metadata.file_path || ' differ: {name} (missing)')"
        columns.append(
            F.expr(f"IF(`{name}` = {sentinel}, {error_expr}, `{name}`)")
            .cast(dtype)
            .alias(name)
        )
    return read_fn(StructType(fields)).select(*columns)


class _ParquetSource:
    def __init__(self, spark: SparkSession, path: str, schema: StructType) -> None:
        self.spark = spark
        self.path = path
        self.declared = schema
        self.is_one_file = Folder(spark, path).is_file

    def read(self, reader: DataFrameReader, paths: Sequence[str]) -> DataFrame:
        configured_reader = (
            reader.option("basePath", self.path)
            if paths and not self.is_one_file
            else reader
        )
        return configured_reader.parquet(*map(without_wildcards, paths))

    def retyped(self, paths: Sequence[str]) -> Iterator[tuple[str, list[SchemaDrift]]]:
        """Bisect ``paths`` to find the files that make the merged schema differ from the declared schema."""
        if not (drift := self._merged_drift(paths)):
            return
        is_folder = paths == [self.path] and not self.is_one_file
        if is_folder and (files := list_data_files(self.spark, self.path).collect()):
            yield from self.retyped(
                sorted(url_to_path(file.file_path) for file in files)
            )
        elif len(paths) == 1:
            yield paths[0], drift
        else:
            yield from self.retyped(paths[: len(paths) // 2])
            yield from self.retyped(paths[len(paths) // 2 :])

    def incomplete(self, paths: Sequence[str]) -> dict[str, list[SchemaDrift]]:
        """Find files missing a column that other files have. Their first row matches the sentinel in both reads."""
        if (
            self.is_one_file
            or not (candidates_df := self._showing_default(paths, 0)).count()
        ):
            return {}
        incomplete_df = (
            candidates_df.intersect(self._showing_default(paths, 1))
            .select("file_path")
            .distinct()
        )
        files = [
            url_to_path(file)
            for (file,) in incomplete_df.sort("file_path").take(_MAX_REPORTED_FILES)
        ]
        return {file: self._merged_drift([file]) for file in files}

    def _merged_drift(self, paths: Sequence[str]) -> list[SchemaDrift]:
        try:
            merged_schema = self.read(
                self.spark.read.option("mergeSchema", True), paths
            ).schema
        except (PySparkException, Py4JJavaError) as error:
            reason = next(
                (line for line in str(error).splitlines() if "[" in line),
                type(error).__name__,
            )
            return [
                SchemaDrift(
                    "all columns",
                    f"unreadable: {reason[reason.find('[') :]}",
                    None,
                    None,
                )
            ]
        return [
            drift
            for drift in check_schema_contract(merged_schema, self.declared)
            if drift.issue != "extra"
        ]

    def _showing_default(self, paths: Sequence[str], sentinel_index: int) -> DataFrame:
        """Return the (file, column) pairs whose first row matches the selected sentinel default."""
        field_groups = defaultdict(list)
        for field in self.declared:
            metadata = {
                "EXISTS_DEFAULT": _get_sentinel_values(field.dataType)[sentinel_index]
            }
            requires_scan = field.dataType.simpleString() in _TYPES_WITHOUT_USEFUL_STATS
            field_groups[requires_scan].append(
                StructField(field.name, field.dataType, metadata=metadata)
            )

        def find_sentinel_matches(fields: list[StructField]) -> DataFrame:
            predicates = {
                field.name: f"`{field.name}` <=> {field.metadata['EXISTS_DEFAULT']}"
                for field in fields
            }
            name_exprs = ", ".join(
                f"IF({predicate}, '{name}', NULL)"
                for name, predicate in predicates.items()
            )
            df = self.read(self.spark.read.schema(StructType(fields)), paths).filter(
                " OR ".join(predicates.values())
            )
            first_rows_df = df.filter(F.col("_metadata.row_index") == 0)
            return first_rows_df.selectExpr(
                "_metadata.file_path", f"explode(array({name_exprs})) AS column_name"
            ).dropna()

        return union_by_name(map(find_sentinel_matches, field_groups.values()))


def _get_sentinel_values(dtype: DataType) -> tuple[str, str]:
    if isinstance(dtype, DecimalType):
        max_literal = f"{'9' * (dtype.precision - dtype.scale)}.{'9' * dtype.scale}BD"
        return f"-{max_literal}", max_literal
    return _SENTINELS_BY_TYPE[dtype.simpleString()]
