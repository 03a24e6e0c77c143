"""Test that a table with failing data tests never replaces the published version. All records are synthetic."""

from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from slotflow import read_table
from slotflow.config import DEFAULTS
from slotflow.quality.report import DataTestError
from slotflow.sources.schemas import RAW_TABLES
from slotflow.sources.tables import SchemaDriftError, StoredTable
from slotflow.warehouse.build import build_warehouse
from slotflow.warehouse.deploy import has_unpublished_tables, publish_after_tests
from slotflow.warehouse.refresh import RefreshRun, refresh_warehouse
from tests.builders import (
    make_booking,
    make_export_file,
    list_data_files,
    make_member,
    make_weather_reading,
    write_raw,
)
from tests.comparison import assert_rows_equal

ONE_DAY_CONFIG = replace(
    DEFAULTS, start_date=date(2023, 6, 15), as_of=date(2023, 6, 15), court_numbers=(1,)
)


def _make_lessons(*ids: str) -> list[dict]:
    return [{"lesson_id": lesson_id, "coach_id": "unknown"} for lesson_id in ids]


def test_duplicate_keys_block_publishing_until_source_is_fixed(
    spark, sources, target_dir, stopping
):
    def deploy(*ids: str):
        report_df = publish_after_tests(
            spark,
            sources(lessons=_make_lessons(*ids)),
            target_dir,
            only=["fct_lessons"],
        )
        return report_df.filter("table_name = 'fct_lessons'").first()[
            1:
        ], has_unpublished_tables(report_df)

    assert deploy("L1") == (("published", None, 0, 1, 1), False)
    published_files = list_data_files(f"{target_dir}/fct_lessons")
    with stopping(StoredTable, "commit", "fct_lessons"):
        publish_after_tests(
            spark,
            sources(lessons=_make_lessons("L2", "L2")),
            target_dir,
            only=["fct_lessons"],
        )
    assert deploy("L2", "L2", "L3", "L3", "L4") == (("rejected", None, 2, 1, 1), True)
    assert list_data_files(f"{target_dir}/fct_lessons") == published_files
    build_report_df, warehouse_report_df = (
        read_table(spark, f"{target_dir}/{name}_report")
        for name in ("build", "warehouse")
    )
    assert_rows_equal(
        build_report_df.filter("outcome <> 'published'"),
        [("fct_lessons", "rejected", None, 2)],
    )
    assert_rows_equal(
        warehouse_report_df.filter("failures > 0").select("check_name", "target"),
        [("unique", "fct_lessons")],
    )
    assert deploy("L2", "L3", "L4") == (("published", None, 0, 3, 3), False)


def test_blocking_tests_are_configurable(spark, sources, target_dir):
    source_dir = sources(lessons=_make_lessons("L1", "L1"))
    blocking_tests = ["check_foreign_keys"]
    report_df = publish_after_tests(
        spark, source_dir, target_dir, blocking=blocking_tests, only=["fct_lessons"]
    )
    assert_rows_equal(
        report_df.filter("outcome <> 'published'"),
        [("fct_lessons", "rejected", None, 2, 0, 0)],
    )
    with pytest.raises(ValueError, match="no such test"):
        publish_after_tests(spark, source_dir, target_dir, blocking=["check_nothing"])


def test_skips_tables_downstream_of_failed_source_or_rejected_table(
    spark, tmp_path, target_dir
):
    entries_csv = "entry_id,tournament_id\nE1,T1\nE1,T1\nshort\n"
    tables = {
        "court_usage": [make_booking("09:00", "10:00")],
        "weather_data": [make_weather_reading("unreadable")],
        "products": [{"name": "without an id"}],
        "club_members": [make_member(1)],
        "export_files": [
            make_export_file("entries.csv", "tournament_entries", entries_csv)
        ],
    }
    for source in RAW_TABLES:
        write_raw(
            tmp_path / f"raw/{source}/sound.parquet", source, tables.get(source, [])
        )
    members_dir = tmp_path / "raw/club_members"
    pq.write_table(
        pq.read_table(members_dir / "sound.parquet").drop_columns("woonplaats"),
        members_dir / "thin.parquet",
    )

    report_df = publish_after_tests(
        spark, str(tmp_path / "raw"), target_dir, ONE_DAY_CONFIG
    )
    downstream_of_members = [
        "dim_members",
        "bridge_member_reservations",
        "fct_reservation_events",
        "fct_lessons",
        "fct_invoices",
    ]
    downstream_of_members += [
        "fct_tournament_entries",
        "fct_sales_transactions",
        "fct_equipment_rentals",
    ]
    assert_rows_equal(
        report_df.filter("outcome <> 'published'").select(
            "table_name", "outcome", "blocked_by", "failures"
        ),
        [
            ("fct_weather", "rejected", None, 1),
            ("fct_hourly_weather_usage", "skipped", "fct_weather", None),
            ("dim_products", "skipped", "products", None),
            *(
                (name, "skipped", "club_members", None)
                for name in downstream_of_members
            ),
        ],
    )
    failed_checks_df = (
        read_table(spark, f"{target_dir}/source_report")
        .filter("status = 'error'")
        .select("target")
    )
    expected_targets = [
        "products.product_id",
        "tournament_entries.entry_id",
        f"club_members: file:{members_dir}/thin.parquet",
    ]
    assert_rows_equal(failed_checks_df, [(target,) for target in expected_targets])
    (quarantined_row,) = read_table(
        spark, f"{target_dir}/quarantine/rejected_dump_records"
    ).collect()
    assert quarantined_row == (
        "tournament_entries",
        "entries.csv",
        3,
        "field count differs from header",
        ["short"],
    )

    with pytest.raises(SchemaDriftError, match="thin.parquet"):
        build_warehouse(spark, str(tmp_path / "raw"), str(tmp_path / "unguarded"))
    assert {path.name for path in Path(tmp_path, "unguarded").iterdir()} == {
        "_loads",
        "source_report",
    }


def test_non_strict_build_records_source_test_results(spark, sources, target_dir):
    assert (
        build_warehouse(spark, sources(coaches=[{}]), target_dir, only=["dim_coaches"])
        .first()
        .row_count
        == 1
    )
    build_warehouse(spark, sources(), target_dir, only=["dim_products"])
    expected = [
        ("not_null", "coaches.coach_id", 1, 1, "error"),
        ("not_null", "products.product_id", 0, 0, "pass"),
    ]
    assert_rows_equal(read_table(spark, f"{target_dir}/source_report"), expected)


def test_strict_refresh_also_validates_existing_rows_of_incremental_table(
    spark, sources, target_dir
):
    runs = [RefreshRun(DEFAULTS.as_of, only=["fct_weather"])]
    readings = [make_weather_reading("2023-06-15T09:00:00")]
    build_warehouse(
        spark,
        sources(weather_data=[make_weather_reading("unreadable")]),
        target_dir,
        only=["fct_weather"],
    )
    with pytest.raises(DataTestError, match="not published: fct_weather"):
        refresh_warehouse(
            spark, sources(weather_data=readings), target_dir, runs=runs, strict=True
        )
    assert_rows_equal(
        read_table(spark, f"{target_dir}/fct_weather").select("datetime"), [(None,)]
    )
    runs = [runs[0]._replace(full_refresh=True)]
    counts_df = refresh_warehouse(
        spark, sources(weather_data=readings), target_dir, runs=runs, strict=True
    )
    assert_rows_equal(counts_df, [("fct_weather", 1, 1)])
