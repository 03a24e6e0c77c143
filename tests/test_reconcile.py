"""Test that schema drift in a single file fails any read of its source with an error naming the file."""

from datetime import date, datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from slotflow.operators.frames import parse_schema
from slotflow.plans.publish import dim_coaches
from slotflow.sources.raw import scan_source
from slotflow.sources.reconcile import read_with_schema_check
from slotflow.sources.tables import SchemaDriftError
from tests.builders import list_data_files, corrupt_parquet_file, write_raw


@pytest.fixture
def folder(spark, tmp_path):
    for index in range(12):
        write_raw(
            tmp_path / "raw 1/coaches" / f"{index:02}.parquet",
            "coaches",
            [{"coach_id": f"C{index}"}],
        )
    return tmp_path / "raw 1/coaches"


def _make_column_cast(column: str, data_type: pa.DataType):
    return lambda table: table.drop_columns(column).append_column(
        column, table[column].cast(data_type)
    )


@pytest.mark.parametrize(
    ("change", "finding"),
    [
        (lambda table: table.rename_columns({"email": "mail"}), ("email", "missing")),
        (lambda table: table.drop_columns("hourly_rate"), ("hourly_rate", "missing")),
        (lambda table: table.drop_columns("is_active"), ("is_active", "missing")),
        (lambda table: table.drop_columns("loaded_at"), ("loaded_at", "missing")),
        (_make_column_cast("hire_date", pa.string()), ("hire_date", "type")),
        (
            _make_column_cast("loaded_at", pa.timestamp("us", "UTC")),
            ("loaded_at", "type"),
        ),
    ],
)
def test_schema_drift_reports_file_and_writes_nothing(
    spark, folder, target_dir, change, finding
):
    pq.write_table(change(pq.read_table(folder / "07.parquet")), folder / "07.parquet")
    with pytest.raises(SchemaDriftError, match="raw 1/coaches/07.parquet") as exc_info:
        dim_coaches(spark, str(folder.parent), target_dir)
    assert [drift[:2] for drift in exc_info.value.drift] == [
        finding
    ] and not list_data_files(target_dir)


def test_file_with_corrupt_footer_is_reported(spark, folder):
    corrupt_parquet_file(folder / "03.parquet", footer=True)
    with pytest.raises(
        SchemaDriftError, match=r"03.parquet differ: all columns \(unreadable"
    ):
        scan_source(spark, str(folder.parent), "coaches")


def test_extra_columns_and_extreme_values_are_allowed(spark, folder):
    extreme_values = {
        "coach_id": "\U0010fffe",
        "hire_date": date(9876, 1, 1),
        "hourly_rate": Decimal("-9999.99"),
    }
    write_raw(
        folder / "00.parquet",
        "coaches",
        [{**extreme_values, "is_active": False, "loaded_at": datetime(9876, 1, 1)}],
    )
    for file_name, note in (("01.parquet", 1), ("10.parquet", "one")):
        pq.write_table(
            pq.read_table(folder / file_name).append_column("note", pa.array([note])),
            folder / file_name,
        )
    assert scan_source(spark, str(folder.parent), "coaches").count() == 12


def test_schema_check_skips_zero_byte_files_like_spark_scan(spark, tmp_path):
    write_raw(tmp_path / "coaches/sound.parquet", "coaches", [{"coach_id": "C1"}])
    (tmp_path / "coaches/empty.parquet").touch()
    assert scan_source(spark, str(tmp_path), "coaches").count() == 1


def test_schema_check_does_not_read_rows_of_conforming_files(spark, folder):
    for file in list_data_files(folder):
        corrupt_parquet_file(file)
    expected_schema = parse_schema(
        "coach_id string, email string, hire_date date, hourly_rate decimal(6,2)"
    )
    assert (
        read_with_schema_check(spark, str(folder), expected_schema).schema
        == expected_schema
    )
