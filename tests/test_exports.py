"""Test export file ingestion. All people, addresses and corrupt files are synthetic."""

import csv
import io
import os
import re
import tracemalloc
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from slotflow import read_table
from slotflow.operators.frames import create_local_df
from slotflow.sources import workbook as workbooks
from slotflow.sources.exports import read_export_folder, split_csv
from slotflow.sources.folders import Folder
from slotflow.sources.listing import list_files
from slotflow.streaming.bookings import stream_booking_exports
from tests.builders import make_workbook
from tests.comparison import assert_rows_equal


def _parse_csv(text: str, separator: str) -> list[list[str]]:
    return [
        record
        for record in csv.reader(io.StringIO(text, newline=""), delimiter=separator)
        if record
    ]


def first_sheet(content: bytes) -> list[list[str]] | None:
    ((_, records),) = workbooks.read_first_sheet(content)
    return records


def _value(text: str | None, data_type: str):
    if text in (None, "", "NA"):
        return None
    try:
        return {"string": str, "double": float, "bigint": int}[data_type](text)
    except ValueError:
        return None


@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(
    st.lists(st.text('a é,;""\r\n\\', max_size=14), min_size=60, max_size=60),
    st.sampled_from(",;"),
)
def test_split_csv_matches_stdlib_parser(spark, texts, separator):
    files_df = create_local_df(spark, [(text,) for text in texts], "text string")
    for text, records in files_df.select(
        "text", split_csv(F.encode("text", "utf-8"), separator)
    ).collect():
        expected = _parse_csv(text, separator)
        if len(_parse_csv(f"{text}\nmore", separator)) == len(expected):
            expected[-1].append(None)
        assert records == expected, repr(text)


def test_long_quoted_field_is_preserved(spark):
    field = 'say "a,b"\n' * 100_000
    files_df = create_local_df(
        spark, [('x,"' + field.replace('"', '""') + '"',)], "text string"
    )
    assert files_df.select(split_csv(F.encode("text", "utf-8"), ",")).first()[0] == [
        ["x", field]
    ]


@pytest.mark.parametrize("shared", [True, False])
def test_reads_first_sheet_of_workbook(shared):
    rows = [
        ["A", None, "C"],
        [" <x> & é\n", 1.5],
        [],
        [None, None, "c", "beyond the header"],
    ]
    assert first_sheet(make_workbook(rows, shared)) == [
        ["A", "", "C"],
        [" <x> & é\n", "1.5", ""],
        ["", "", "c"],
    ]


def test_formats_excel_serial_dates_and_times_as_strings():
    cells = [
        (45092, "date"),
        (0.3958333333, "time"),
        (45092.375, "timestamp"),
        (1.5, "red days"),
        (1e9, "date"),
    ]
    assert first_sheet(make_workbook([cells])) == [
        ["2023-06-15", "09:30:00", "2023-06-15 09:00:00", "1.5", "1000000000.0"]
    ]


def test_corrupt_workbook_returns_rows_or_none_without_raising():
    content = make_workbook([["A"], ["b"]])
    assert all(first_sheet(content[:length]) is None for length in range(len(content)))
    for offset in range(len(content)):
        assert first_sheet(content[:offset] + b"\xff" + content[offset + 1 :]) in (
            None,
            [["A"], ["b"]],
        )


def test_nested_directories_are_listed_on_executors(spark, tmp_path, monkeypatch):
    names = [
        f"venue={venue}/{year}/a b/{part}.csv"
        for venue in range(40)
        for year in (2023, "_new")
        for part in "é1"
    ]
    for name in [*names, "top.csv"]:
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).touch()
    (tmp_path / "empty").mkdir()
    monkeypatch.delattr(Folder, "walk")
    expected = [
        (f"file:{tmp_path}/{name}", "_new" in name) for name in [*names, "top.csv"]
    ]
    assert_rows_equal(list_files(spark, str(tmp_path)), expected)
    assert (
        read_export_folder(spark, str(tmp_path))
        .filter("venue_id = 7 AND NOT is_skipped")
        .count()
        == 2
    )


def test_large_sheet_is_read_in_bounded_memory(monkeypatch):
    monkeypatch.setattr(workbooks, "_PART_WEIGHT", 1 << 16)

    def measure_peak_memory(num_rows: int) -> int:
        content = make_workbook(
            [["Banen", "Uren"], *([f"Baan {row}", row] for row in range(num_rows))],
            shared=False,
        )
        tracemalloc.start()
        assert (
            sum(len(chunk) - 1 for _, chunk in workbooks.read_first_sheet(content))
            == num_rows
        )
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return peak_bytes

    assert measure_peak_memory(30_000) < 1.3 * measure_peak_memory(3_000)
