"""Utilities for combining and reusing DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A DataFrame with this column is partitioned by it. Its value is derived from the next grouping or join keys.
BUCKET_COLUMN = "_share"


@cache
def parse_schema(ddl: str) -> StructType:
    """Parse a DDL schema string (``name type, ...``). Requires an active SparkSession."""
    return StructType.fromDDL(ddl)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_no_pushdown(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns, such as parsed text, that must be evaluated only once per row.

    Catalyst pushes a filter below a projection by inlining the projected expression at every reference.
    Filters on generator output are not pushed down, so the columns are emitted by a single-row generator.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(column.alias(name) for name, column in columns.items())))
        ),
    )


def repartition_for_fanout(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` ahead of an operation that fans out rows.

    Adaptive query execution (AQE) sizes partitions by input bytes, so it would coalesce a few rows that each
    generate thousands into one task. An explicit partition count prevents this.
    """
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def keys_with_bucket(df: DataFrame, keys: Sequence[str]) -> list[str]:
    """Return ``keys`` plus ``BUCKET_COLUMN`` if present, which yields the same groups without a shuffle."""
    return [*keys, *{BUCKET_COLUMN}.intersection(df.columns)]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small metadata DataFrame as a local relation, which can be read without a Python worker."""
    schema = parse_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
