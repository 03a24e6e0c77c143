"""Helpers for comparing a job's rows and schema with the result of its SQL specification."""

import math
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from slotflow.sources.schemas import RAW_TABLES
from slotflow.specs import load_specification


def run_sql(source_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in RAW_TABLES:
            path = Path(source_dir, f"{name}.parquet")
            conn.sql(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return conn.sql(sql).to_arrow_table()


def run_reference_query(source_dir: str, spec_name: str) -> pa.Table:
    return run_sql(source_dir, load_specification(spec_name))


def _normalize_nan(value):
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    return Counter(
        zip(
            *(map(_normalize_nan, column.to_pylist()) for column in table.columns),
            strict=True,
        )
    )


def assert_rows_equal(actual: DataFrame | pa.Table, expected) -> None:
    actual_rows = to_multiset(actual)
    expected = Counter(expected)
    assert (
        actual_rows == expected
    ), f"unexpected: {list(actual_rows - expected)[:3]}\nmissing: {list(expected - actual_rows)[:3]}"


def assert_matches_table(actual: DataFrame | pa.Table, expected: pa.Table) -> None:
    actual = actual.toArrow() if isinstance(actual, DataFrame) else actual
    actual_cols, expected_cols = (
        [(f.name, str(f.type)) for f in table.schema] for table in (actual, expected)
    )
    assert (
        actual_cols == expected_cols
    ), f"columns differ: {set(actual_cols) ^ set(expected_cols) or actual_cols}"
    assert_rows_equal(actual, to_multiset(expected))
