"""Test streaming correctness with out-of-order data and micro-batch replay after a failure."""

import random
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from slotflow import read_table
from slotflow.sources.tables import StoredTable
from slotflow.streaming import bookings, finance, members, weather
from slotflow.streaming.inbox import Inbox
from tests.awkward import generate_edge_case_tables
from tests.builders import (
    make_booking,
    make_export_file,
    make_member,
    make_weather_reading,
    write_raw,
)
from tests.comparison import (
    assert_rows_equal,
    assert_matches_table,
    run_reference_query,
)


def _run_with_injected_failure(
    spark,
    tmp_path,
    monkeypatch,
    start_query,
    tables: dict[str, list[dict]],
    table_name: str,
) -> str:
    """Stream shuffled rows in three files, fail the second batch just after it commits ``table_name``, then restart."""
    inbox = Inbox(spark, str(tmp_path / "inbox"), max_files=1)
    target_dir = str(tmp_path / "target")
    shuffled_tables = {
        source: random.Random(4).sample(rows, len(rows))
        for source, rows in tables.items()
    }
    original_commit = StoredTable.commit

    def write_batch(batch_index: int) -> None:
        for source, rows in shuffled_tables.items():
            write_raw(
                tmp_path / "inbox" / source / f"{batch_index}.parquet",
                source,
                rows[batch_index::3],
            )

    def commit_and_crash(table, *args, **kwargs):
        original_commit(table, *args, **kwargs)
        if table.path == f"{target_dir}/{table_name}":
            raise OSError("lost the machine")

    write_batch(0)
    start_query(inbox, target_dir).awaitTermination()
    write_batch(1)
    write_batch(2)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="lost the machine"
    ):
        patch.setattr(StoredTable, "commit", commit_and_crash)
        start_query(inbox, target_dir).awaitTermination()
    start_query(inbox, target_dir).awaitTermination()
    return target_dir


def test_export_files_are_loaded_exactly_once_after_crash(spark, tmp_path, monkeypatch):
    paths = [f"{i}.csv" for i in range(6)]
    files = [
        make_export_file(path, "court_usage", "Banen,Uren\nBaan 1,1\nshort\n")
        for path in paths
    ]
    start_query = bookings.start_booking_exports
    target_dir = _run_with_injected_failure(
        spark,
        tmp_path,
        monkeypatch,
        start_query,
        {"export_files": files},
        "court_usage",
    )
    for table_name in (
        "court_usage",
        "ledger/court_usage",
        "quarantine/court_usage_records",
    ):
        assert_rows_equal(
            read_table(spark, f"{target_dir}/{table_name}").select("file_path"),
            [(path,) for path in paths],
        )


def test_late_conflicting_booking_can_remove_day_outside_date_spine(
    spark, tmp_path, target_dir
):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    for batch_index, (end_time, expected_days) in enumerate(
        [("10:00", [(date(2024, 5, 1),)]), ("08:00", [])]
    ):
        booking = make_booking("09:00", end_time, "2024-05-01")
        write_raw(
            tmp_path / "inbox/court_usage" / f"{batch_index}.parquet",
            "court_usage",
            [booking],
        )
        bookings.start_daily_court_stats(inbox, target_dir).awaitTermination()
        assert_rows_equal(
            read_table(spark, f"{target_dir}/fct_daily_court_stats").select(
                "reservation_date"
            ),
            expected_days,
        )


def test_duplicate_lower_priority_and_new_bookings_do_not_rewrite_files(
    spark, tmp_path, target_dir
):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    booking = make_booking("09:00", "10:00")
    files_by_batch = []
    for batch_index, rows in enumerate(
        [
            [booking],
            [booking, make_booking("09:00", "11:00"), make_booking("12:00", "13:00")],
        ]
    ):
        write_raw(
            tmp_path / "inbox/court_usage" / f"{batch_index}.parquet",
            "court_usage",
            rows,
        )
        bookings.start_reservations(inbox, target_dir).awaitTermination()
        reservations_df = read_table(spark, f"{target_dir}/fct_reservations")
        files_by_batch.append(set(reservations_df.inputFiles()))
    assert_rows_equal(
        reservations_df.select("end_time"), [("10:00:00",), ("13:00:00",)]
    )
    assert files_by_batch[0] < files_by_batch[1]


def test_backfill_adds_only_new_rows(spark, sources, awkward_dir, target_dir):
    billing_tables = {
        name: generate_edge_case_tables()[name]
        for name in ("invoices", "invoice_line_items")
    }
    early_tables = {
        name: [row for row in rows if row["loaded_at"].year < 2023]
        for name, rows in billing_tables.items()
    }
    for source_dir in (sources(), sources(**early_tables), awkward_dir, awkward_dir):
        lines_df = finance.stream_invoice_lines(spark, source_dir, target_dir)
    assert_matches_table(
        lines_df, run_reference_query(awkward_dir, "stream_invoice_lines")
    )


def test_second_backfill_includes_rows_with_earlier_load_timestamps(
    spark, sources, target_dir
):
    def make_sale(sale_id: str, load_day: int) -> dict:
        return {
            "transaction_id": sale_id,
            "transaction_date": date(2023, 6, 1),
            "loaded_at": datetime(2023, 6, load_day),
        }

    initial_rows = [make_sale("S1", 9)]
    for rows in (
        initial_rows,
        [*initial_rows, *initial_rows, make_sale("S2", 9), make_sale("S3", 2)],
    ):
        weekly_revenue_df = finance.stream_shop_revenue(
            spark, sources(sales_transactions=rows), target_dir
        )
        assert_rows_equal(weekly_revenue_df.select("sale_count"), [(len(rows),)])


def test_missing_required_column_fails_stream_and_reports_file(
    spark, tmp_path, target_dir
):
    inbox = Inbox(spark, str(tmp_path / "inbox"))
    file = tmp_path / "inbox/weather_data/renamed.parquet"
    write_raw(
        file, "weather_data", [make_weather_reading("2023-06-15T09:00:00", precip=5.0)]
    )
    valid_table = pq.read_table(file)
    pq.write_table(valid_table.rename_columns({"precip": "rain"}), file)
    with pytest.raises(
        StreamingQueryException, match=r"renamed.parquet differ: precip \(missing"
    ):
        weather.start_rain_spells(inbox, target_dir).awaitTermination()
    pq.write_table(valid_table.drop_columns("icon"), file)
    weather.start_rain_spells(inbox, target_dir).awaitTermination()
    assert read_table(spark, f"{target_dir}/rain_spells").count() == 1


def _make_line_item(day: int) -> dict:
    return {
        "line_item_id": f"L{day}",
        "invoice_id": f"I{day}",
        "loaded_at": datetime(2023, 6, day),
    }


_DAYS = range(1, 21)
_BASE_BOOKINGS = {
    "court_usage": [
        make_booking("09:00", "11:00", f"2023-06-{day:02}") for day in _DAYS
    ]
}
_CONFLICTING_BOOKINGS = {"court_usage": [make_booking("09:00", "10:00", "2023-06-19")]}


@pytest.mark.parametrize(
    ("start", "history", "late", "table", "effect"),
    [
        (
            bookings.start_reservations,
            _BASE_BOOKINGS,
            _CONFLICTING_BOOKINGS,
            "fct_reservations",
            "duration_in_mins = 60",
        ),
        (
            bookings.start_daily_court_stats,
            _BASE_BOOKINGS,
            _CONFLICTING_BOOKINGS,
            "fct_daily_court_stats",
            "booked_minutes = 60",
        ),
        (
            weather.start_rain_spells,
            {
                "weather_data": [
                    make_weather_reading(f"2023-06-{day:02}T09:00:00", precip=5.0)
                    for day in range(1, 31)
                ]
            },
            {"weather_data": [make_weather_reading("2023-06-19T08:00:00", precip=5.0)]},
            *("rain_spells", "wet_hours = 2"),
        ),
        (
            members.start_member_changes,
            {
                "club_members": [
                    make_member(
                        1, datetime(2023, 6, day), actieve_lidmaatschap_pen=f"T{day}"
                    )
                    for day in _DAYS
                ]
            },
            {
                "club_members": [
                    make_member(
                        1, datetime(2023, 6, 19), actieve_lidmaatschap_pen="Senior"
                    )
                ]
            },
            *("member_changes", "new_type = 'Senior'"),
        ),
        (
            finance.start_invoice_lines,
            {"invoice_line_items": [*map(_make_line_item, _DAYS)], "invoices": []},
            {"invoices": [{"invoice_id": "I19", "member_id": "5"}]},
            *("fct_invoice_line_items", "member_id = '5'"),
        ),
    ],
)
def test_late_row_does_not_touch_unrelated_partitions(
    spark, tmp_path, target_dir, start, history, late, table, effect
):
    def ingest(tables: dict[str, list[dict]], file_name: str) -> None:
        for source, rows in tables.items():
            write_raw(tmp_path / "inbox" / source / file_name, source, rows)
        start(Inbox(spark, str(tmp_path / "inbox")), target_dir).awaitTermination()

    ingest(history, "history.parquet")
    files = Path(target_dir).rglob("day=*/*.parquet")
    unrelated_files = [
        file
        for file in files
        if file.parent.name not in ("day=2023-06-19", "day=2023-06-20")
    ]
    for file in unrelated_files:
        file.write_text("made unreadable for the test")
    ingest(late, "late.parquet")
    assert len(unrelated_files) > 15 and all(file.exists() for file in unrelated_files)
    assert_rows_equal(
        spark.read.parquet(f"{target_dir}/{table}/day=2023-06-19").selectExpr(effect),
        [(True,)],
    )
