"""Test full warehouse builds, incremental refreshes, strict mode and change validation."""

import inspect
import re
from dataclasses import replace
from datetime import date, datetime, time
from pathlib import Path

import pytest

from slotflow import Club, read_table
from slotflow.config import DEFAULTS
from slotflow.plans.graph import MODELS
from slotflow.plans.publish import open_table
from slotflow.plans.schemas import TABLE_CONTRACTS
from slotflow.quality.drift import incremental_drift
from slotflow.quality.report import DataTestError, has_errors
from slotflow.quality.stored import check_stored_warehouse
from slotflow.sources.tables import StoredTable
from slotflow.warehouse.build import WarehouseBuild, build_warehouse
from slotflow.warehouse.changes import find_affected_tables, validate_changes
from slotflow.warehouse.from_exports import build_from_exports
from slotflow.warehouse.refresh import (
    RefreshRun,
    refresh_fact,
    refresh_warehouse,
    reload_reservation_months,
)
from slotflow.warehouse.replay import RUNS_OF_2023
from tests.builders import (
    make_booking,
    make_export_file,
    make_member,
    make_weather_reading,
)
from tests.comparison import assert_rows_equal, to_multiset

INCREMENTAL = {
    "fct_weather": "replayed_weather",
    "fct_daily_court_stats": "replayed_daily_court_stats",
    "fct_hourly_weather_usage": "replayed_hourly_weather_usage",
    "fct_reservation_events": "replayed_reservation_events",
}


def _list_tables(warehouse_dir: str) -> set[str]:
    return {
        metadata_file.parent.name
        for metadata_file in Path(warehouse_dir).rglob("last_load.json")
    }


@pytest.fixture(scope="module")
def production_dir(spark, awkward_dir, tmp_path_factory) -> str:
    warehouse_dir = str(tmp_path_factory.mktemp("production"))
    WarehouseBuild(Club(spark, awkward_dir), warehouse_dir).run()
    return warehouse_dir


def test_partial_build_writes_only_required_tables(spark, awkward_dir, target_dir):
    counts_df = build_warehouse(spark, awkward_dir, target_dir, only=["fct_matches"])
    assert_rows_equal(
        counts_df.select("table_name"), [("dim_tournaments",), ("fct_matches",)]
    )
    report_tables = {
        f"{report_type}_report"
        for report_type in ("source", "quality", "warehouse", "build")
    }
    assert _list_tables(target_dir) == {
        "dim_tournaments",
        "fct_matches",
        *report_tables,
    }
    with pytest.raises(ValueError, match="fct_nothing"):
        build_warehouse(spark, awkward_dir, target_dir, only=["fct_nothing"])


def test_strict_mode_skips_only_tables_downstream_of_failures(
    spark, sources, target_dir
):
    source_dir = sources(
        court_usage=[make_booking("09:00", "10:00", "2021-06-15")],
        coaches=[{"coach_id": "C1"}, {"coach_id": "C1"}],
        invoices=[{"invoice_id": "I1", "member_id": "GHOST-1", "total_amount": 1}],
    )
    with pytest.raises(DataTestError) as exc_info:
        build_warehouse(spark, source_dir, target_dir, strict=True)
    expected_skipped = {
        "dim_coaches",
        "fct_lessons",
        "fct_daily_court_stats",
        "fct_hourly_weather_usage",
    }
    assert set(
        exc_info.value.skipped
    ) == expected_skipped and exc_info.value.rejected == ["fct_court_usage"]
    assert set(TABLE_CONTRACTS) - _list_tables(target_dir) == {
        *expected_skipped,
        "fct_court_usage",
    }
    assert_rows_equal(
        read_table(spark, f"{target_dir}/quality_report")
        .filter("failures > 0")
        .select("check_name", "status"),
        [
            ("check_unique_keys", "error"),
            ("check_day_totals", "error"),
            ("check_court_coverage", "error"),
            ("check_member_references", "warn"),
        ],
    )


def test_full_refresh_repairs_drift_and_preserves_snapshot_history(
    spark, sources, target_dir
):
    run = RefreshRun(DEFAULTS.as_of, only=[*INCREMENTAL, "snap_club_members"])
    initial_dir = sources(
        court_usage=[make_booking("09:00", "10:00", "2022-05-01")],
        club_members=[make_member(1)],
    )
    updated_dir = sources(court_usage=[make_booking("09:00", "10:00", "2022-06-01")])
    refresh_warehouse(spark, initial_dir, target_dir, runs=[run])
    drift_df = incremental_drift(spark, updated_dir, target_dir).filter(
        "table_name = 'fct_reservation_events'"
    )
    expected_rows = [
        (date(2022, 5, 1), 1, 0, 0, 0, 0, 1, True),
        (date(2022, 6, 1), 0, 1, 0, 0, 1, 0, True),
    ]
    assert_rows_equal(drift_df.drop("table_name"), expected_rows)

    refresh_warehouse(
        spark, updated_dir, target_dir, runs=[run._replace(full_refresh=True)]
    )
    events_df = read_table(spark, f"{target_dir}/fct_reservation_events")
    assert_rows_equal(events_df.select("reservation_date"), [(date(2022, 6, 1),)])
    assert_rows_equal(
        read_table(spark, f"{target_dir}/snap_club_members").select(
            "member_id", "valid_to"
        ),
        [(1, None)],
    )


def _get_changed_statuses(result_df) -> dict[str, str]:
    return {
        row.table_name: row.status
        for row in result_df.collect()
        if row.status != "unchanged"
    }


def test_no_tables_are_rebuilt_without_changes(spark, awkward_dir, production_dir):
    assert (
        _get_changed_statuses(validate_changes(spark, awkward_dir, production_dir))
        == {}
    )


def test_changed_model_rebuilds_downstream_tables_without_modifying_production(
    spark, awkward_dir, production_dir, target_dir
):
    files_before = set(Path(production_dir).rglob("*"))
    strict_result_df = validate_changes(
        spark, awkward_dir, production_dir, changed=["stg_coaches"]
    )
    assert _get_changed_statuses(strict_result_df) == {
        "dim_coaches": "passed",
        "fct_lessons": "failed",
    }
    result_df = validate_changes(
        spark, awkward_dir, production_dir, target_dir, DEFAULTS, ["stg_coaches"], True
    )
    assert _get_changed_statuses(result_df) == {
        "dim_coaches": "passed",
        "fct_lessons": "tolerated",
    }
    assert result_df.filter("table_name = 'fct_lessons'").first()[-3:] == (400, 0, 0)
    assert _list_tables(target_dir) == {
        "dim_coaches",
        "fct_lessons",
        "quality_report",
        "warehouse_report",
    }
    assert set(Path(production_dir).rglob("*")) == files_before


def test_config_change_is_detected_and_row_differences_are_counted(
    spark, awkward_dir, production_dir
):
    later_opening_config = replace(DEFAULTS, opening_time=time(8, 0, 1))
    result_df = validate_changes(
        spark,
        awkward_dir,
        production_dir,
        config=later_opening_config,
        tolerate_known_failures=True,
    )
    assert _get_changed_statuses(result_df).keys() == {
        "fct_court_usage",
        "fct_daily_court_stats",
        "fct_hourly_weather_usage",
    }
    assert (
        result_df.filter("table_name = 'fct_court_usage'").first().only_in_rebuild > 0
    )


def test_change_validation_stops_at_first_failure(spark, awkward_dir, production_dir):
    fewer_courts_config = replace(DEFAULTS, court_numbers=(2, 3))
    result_df = validate_changes(
        spark,
        awkward_dir,
        production_dir,
        config=fewer_courts_config,
        tolerate_known_failures=True,
    )
    assert _get_changed_statuses(result_df) == {
        "fct_court_usage": "failed",
        "fct_daily_court_stats": "skipped",
        "fct_hourly_weather_usage": "skipped",
    }
    assert (
        "check_day_totals" in result_df.filter("status = 'failed'").first().failed_tests
    )


@pytest.mark.parametrize(
    ("before", "after", "rebuilt", "spared"),
    [
        (
            'Field("city", "woonplaats"',
            'Field("city", "land"',
            {"dim_members", "fct_lessons"},
            "dim_calendar",
        ),
        (
            "IDEAL_MAX_WIND = ",
            "IDEAL_MAX_WIND = 1",
            {"fct_weather", "fct_hourly_weather_usage"},
            "dim_members",
        ),
        (
            'FREE_TYPE = "',
            'FREE_TYPE = "Vrij ',
            {"fct_court_usage", "fct_daily_court_stats"},
            "fct_invoices",
        ),
        (
            "F.year(until) - F.year(since)",
            "F.year(until)",
            {"dim_members", "dim_coaches", "fct_invoices"},
            None,
        ),
    ],
)
def test_shared_code_change_is_detected(
    spark, production_dir, monkeypatch, before, after, rebuilt, spared
):
    original_getsource = inspect.getsource
    monkeypatch.setattr(
        inspect, "getsource", lambda obj: original_getsource(obj).replace(before, after)
    )
    affected_tables = find_affected_tables(spark, production_dir, DEFAULTS)
    assert rebuilt <= set(affected_tables) and spared not in affected_tables


def test_duplicate_key_or_null_source_key_skips_downstream_tables(
    spark, sources, target_dir, monkeypatch
):
    model = MODELS["dim_coaches"]
    model_with_duplicates = model._replace(
        build=lambda staged_df: (
            df := model.build(staged_df, as_of=DEFAULTS.as_of)
        ).union(df)
    )
    monkeypatch.setitem(MODELS, "dim_coaches", model_with_duplicates)
    source_dir = sources(
        coaches=[{"coach_id": "C1"}], tournaments=[{"name": "without an id"}]
    )
    with pytest.raises(
        DataTestError,
        match="not_null on tournaments.tournament_id.*unique on dim_coaches",
    ) as exc_info:
        build_warehouse(
            spark,
            source_dir,
            target_dir,
            only=["fct_lessons", "fct_matches"],
            strict=True,
        )
    assert set(exc_info.value.skipped) == {
        "fct_lessons",
        "dim_tournaments",
        "fct_matches",
    }


def test_stored_warehouse_checks_run_against_persisted_data(spark, sources, target_dir):
    source_dir = sources(
        invoices=[{"invoice_id": "I1", "total_amount": 1}],
        coaches=[{"coach_id": "C1"}],
        lessons=[
            {"lesson_id": "L1", "coach_id": "C1", "lesson_date": date(2023, 6, 15)}
        ],
    )
    build_warehouse(
        spark,
        source_dir,
        target_dir,
        only=[name for name in TABLE_CONTRACTS if name != "dim_calendar"],
    )
    invoices_table = open_table(spark, target_dir, "fct_invoices")
    invoices_table.append(
        invoices_table.read().union(invoices_table.read().replace("I1", None))
    )
    for file in Path(target_dir, "dim_coaches").glob("*.parquet"):
        file.write_text("made unreadable for the test")
    report_df = check_stored_warehouse(spark, target_dir)
    assert report_df.count() == 64 and has_errors(report_df)
    assert not has_errors(read_table(spark, f"{target_dir}/quality_report"))
    expected_failures = [("fct_invoices", 1), ("fct_invoices.invoice_id", 1)]
    unchecked_targets = [
        "dim_calendar",
        "dim_calendar.date_key",
        "dim_coaches",
        "dim_coaches.coach_id",
        "fct_lessons.coach_id",
    ]
    failed_df = report_df.filter("status <> 'pass'").select("target", "failures")
    assert_rows_equal(
        failed_df, expected_failures + [(target, None) for target in unchecked_targets]
    )


def test_default_reload_preserves_rows_in_up_to_date_table(spark, sources, target_dir):
    late_booking = make_booking(
        "09:00", "10:00", "2023-04-01", loaded_at=datetime(2023, 11, 1)
    )
    source_dir = sources(court_usage=[late_booking, make_booking("09:00", "10:00")])
    for _ in range(2):
        assert reload_reservation_months(spark, source_dir, target_dir).count() == 2


@pytest.mark.parametrize(("hold_marks", "days_in_july"), [(False, 0), (True, 31)])
def test_capped_watermark_prevents_future_booking_from_blocking_venue_refresh(
    spark, sources, hold_marks, days_in_july
):
    source_dir = sources(court_usage=[make_booking("09:00", "10:00", "2023-12-01")])
    config = replace(
        DEFAULTS,
        hold_marks_at_as_of=hold_marks,
        court_numbers=(1,),
        start_date=date(2023, 6, 1),
    )
    stats_df = refresh_fact(
        "fct_daily_court_stats", spark, source_dir, config=config, runs=RUNS_OF_2023[:2]
    )
    assert stats_df.filter("month(reservation_date) = 7").count() == days_in_july


@pytest.mark.parametrize("name", list(INCREMENTAL)[:3])
def test_incremental_run_pushes_date_filter_down_to_source_scans(
    spark, sources, target_dir, monkeypatch, name
):
    second_load = {"loaded_at": datetime(2023, 7, 2)}
    source_dir = sources(
        court_usage=[
            make_booking("09:00", "10:00"),
            make_booking("09:00", "10:00", "2023-07-01", **second_load),
        ],
        weather_data=[
            make_weather_reading("2023-06-15T09:00:00"),
            make_weather_reading("2023-07-01T09:00:00", **second_load),
        ],
    )
    refresh_fact(name, spark, source_dir, target_dir, runs=RUNS_OF_2023[:1])
    plans = []
    original_stage = StoredTable.stage
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", "2000")

    def capture_plan(table, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stage(table, df)

    monkeypatch.setattr(StoredTable, "stage", capture_plan)
    refresh_fact(name, session, source_dir, target_dir)
    scans = [
        scan
        for scan in re.findall("FileScan parquet.*", "".join(plans))
        if source_dir in scan
    ]
    assert scans and all(
        re.search(r"GreaterThanOrEqual\((startdatum|datetime),2023-06-15\)", scan)
        for scan in scans
    )
    assert f"{target_dir}/{name}]" not in "".join(plans)


def test_build_from_exports_is_idempotent_and_quarantines_rows_without_date(
    spark, sources, target_dir
):
    csv_text = "Startdatum,Banen,Begintijd,Eindtijd\n2023-06-15,Baan 1,9:00,9:30\n2024-02-01,Baan 2,9:00,11:00\n,Baan 1,,\n"
    files = [make_export_file("a.csv", "court_usage", csv_text, venue_id=7)]
    source_dir = sources(
        court_usage=[make_booking("09:00", "10:00")], export_files=files
    )
    first_run, second_run = (
        to_multiset(build_from_exports(spark, source_dir, target_dir)) for _ in range(2)
    )
    reservation_stats = {row[1:] for row in first_run if row[0] == "fct_reservations"}
    assert first_run == second_run and reservation_stats == {
        (date(2023, 6, 1), 1, 2, 30),
        (date(2024, 2, 1), 1, 2, 120),
    }
    assert ("dim_calendar", date(2024, 3, 1), 31, 0, None) in first_run
    quarantine_df = read_table(
        spark, f"{target_dir}/landed/quarantine/court_usage_rows"
    )
    assert_rows_equal(
        quarantine_df.select("file_path", "reason"), [("a.csv", "no startdatum")]
    )
