"""Test the statuses, thresholds and parameters of data quality checks and audits."""

from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest

from slotflow import Club, read_table
from slotflow.operators.audits import Rule
from slotflow.operators.checks import compare_tables
from slotflow.operators.frames import create_local_df
from slotflow.quality import audits
from slotflow.quality.drift import check_schema_contract
from slotflow.quality.failures import check_weather_duplicates
from slotflow.quality.freshness import source_freshness
from slotflow.quality.report import DataTestError, has_errors, quality_report
from slotflow.quality.sources import check_raw_sources
from slotflow.sources.tables import SchemaDriftError
from tests.builders import make_booking, make_export_file, make_member
from tests.comparison import assert_rows_equal


def test_warnings_do_not_fail_a_run(spark, sources):
    source_dir = sources(
        invoices=[{"invoice_id": "I1", "member_id": "GHOST-1", "total_amount": 1}]
    )
    report_df = quality_report(spark, source_dir, strict=True)
    assert_rows_equal(report_df.groupBy("status").count(), [("pass", 36), ("warn", 1)])
    assert not has_errors(report_df)


def test_strict_run_writes_report_before_raising(spark, sources, target_dir):
    with pytest.raises(DataTestError, match="fct_invoices.total_amount: 1 rows"):
        quality_report(
            spark, sources(invoices=[{"invoice_id": "I1"}]), target_dir, strict=True
        )
    assert has_errors(read_table(spark, f"{target_dir}/quality_report"))


def test_freshness_thresholds_are_exclusive(spark, sources):
    now = datetime(2025, 7, 1)

    def make_rows_with_age(key_column: str, **age) -> list[dict]:
        return [{key_column: "1", "loaded_at": now - timedelta(**age)}]

    source_dir = sources(
        coaches=make_rows_with_age("coach_id", days=90),
        tournaments=make_rows_with_age("tournament_id", days=90, seconds=1),
        products=make_rows_with_age("product_id", days=365),
        lessons=make_rows_with_age("lesson_id", days=365, seconds=1),
    )
    status_by_source = dict(
        source_freshness(spark, source_dir, instant=now)
        .select("source_name", "status")
        .collect()
    )
    source_names = [
        "coaches",
        "tournaments",
        "products",
        "lessons",
        "invoices",
        "court_usage",
    ]
    assert [status_by_source[name] for name in source_names] == [
        "pass",
        "warn",
        "warn",
        "error",
        "error",
        "warn",
    ]


def test_weather_check_allows_only_one_dst_fallback_duplicate_pair(spark, awkward_dir):
    assert_rows_equal(
        check_weather_duplicates(spark, awkward_dir)
        .filter("venue_id = 7")
        .drop("venue_id"),
        [
            (datetime(2023, 10, 22, 2), 2, "unexpected duplicate timestamp shape"),
            (datetime(2022, 10, 30, 2), 3, "unexpected duplicate timestamp shape"),
            (
                datetime(2021, 10, 31, 2),
                4,
                "multiple DST fallback duplicate groups in one year",
            ),
        ],
    )


def test_raw_tables_violate_published_schema_contract(spark, sample_dir):
    violations_df = check_schema_contract(spark, sample_dir)
    assert violations_df.select("table_name").distinct().count() == 4
    assert_rows_equal(
        violations_df.filter("table_name = 'dim_products'").drop("table_name"),
        [
            ("product_name", "missing", "string", None),
            ("is_service", "missing", "boolean", None),
            ("is_in_stock", "missing", "boolean", None),
            ("name", "extra", None, "string"),
            ("loaded_at", "extra", None, "timestamp_ntz"),
            ("stock_quantity", "type", "int", "bigint"),
        ],
    )


def test_compare_tables_counts_duplicates_and_nulls(spark):
    left_df = create_local_df(spark, [(1,), (1,), (1,), (None,)], "value int")
    right_df = create_local_df(spark, [(1,), (None,), (2,)], "value int")
    assert_rows_equal(compare_tables(left_df, right_df), [(2, 2, 1)])


def test_audits_accept_custom_rules(spark, sources):
    source_dir = sources(
        club_members=[
            make_member(1, actieve_lidmaatschap_pen="Student"),
            make_member(2, actieve_lidmaatschap_pen="Gezin"),
        ],
        tournament_matches=[
            {"match_id": "M1", "player1_member_id": "2", "player2_member_id": "1"}
        ],
    )
    rules = [
        Rule("scoped", "city IS NULL", scope="member_id = 2"),
        Rule("any", "city IS NULL"),
    ]
    assert_rows_equal(
        audits.audit_member_rules(spark, source_dir, rules), [(1, "any"), (2, "scoped")]
    )
    assert_rows_equal(audits.audit_member_rules(spark, source_dir, []), [])
    pairings_df = audits.audit_match_pairings(
        spark, source_dir, [("mismatch", "Student", "Gezin")]
    )
    assert_rows_equal(pairings_df, [("M1", "Gezin", "Student", "mismatch")])


def test_detects_missing_columns_and_type_changes_in_source_files(spark, sources):
    source_dir = sources()
    bookings, products = (
        pq.read_table(f"{source_dir}/{name}.parquet")
        for name in ("court_usage", "products")
    )
    pq.write_table(
        bookings.rename_columns({"begintijd": "begin"}),
        f"{source_dir}/court_usage.parquet",
    )
    drifted_products = products.drop_columns("brand").append_column(
        "brand", products["stock_quantity"]
    )
    pq.write_table(drifted_products, f"{source_dir}/products.parquet")
    for name, error_pattern in (
        ("fct_reservations", r"begintijd \(missing"),
        ("dim_products", r"brand \(type"),
    ):
        with pytest.raises(SchemaDriftError, match=error_pattern):
            Club(spark, source_dir)[name]
    violations_df = check_schema_contract(spark, source_dir).filter(
        "column_name = 'brand'"
    )
    assert_rows_equal(
        violations_df, [("dim_products", "brand", "type", "string", "bigint")]
    )


def test_member_uniqueness_is_checked_per_load(spark, sources):
    roster = [
        make_member(1),
        make_member(1, datetime(2023, 9, 1)),
        make_member(2),
        make_member(2),
    ]
    report_df = quality_report(spark, sources(club_members=roster))
    assert_rows_equal(
        report_df.filter("failures > 0").select("target", "failures"),
        [("club_members.clublidnummer", 1)],
    )


def test_raw_source_checks_include_export_file_rows(spark, sources):
    export_files = [
        make_export_file(
            "a.csv", "court_usage", "Startdatum,Banen\nNA,Baan 1\nNA,Baan 1\nnever, \n"
        ),
        make_export_file(
            "b.csv",
            "equipment_rentals",
            "rental_id,member_id\nR1,1\nR1,2\nr1,3\n,4\n,5\n",
        ),
    ]
    report_df = check_raw_sources(
        spark,
        sources(court_usage=[make_booking(None, None)], export_files=export_files),
    )
    assert report_df.count() == 16 and has_errors(report_df)
    assert_rows_equal(
        report_df.filter("status <> 'pass'").drop("status"),
        [
            ("not_null", "court_usage.startdatum", 4, 2),
            ("not_null", "equipment_rentals.rental_id", 5, 2),
            ("unique", "equipment_rentals.rental_id", 5, 1),
        ],
    )
