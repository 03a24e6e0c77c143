"""Test that a delivery replaces its venue's raw rows atomically. All files and personal data are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from slotflow import read_table
from slotflow.sources.folders import Folder
from slotflow.sources.raw import scan_source
from slotflow.sources.reload import has_failed_deliveries, reload_raw_sources
from tests.builders import (
    make_export_file,
    make_member,
    make_weather_reading,
    write_raw,
)
from tests.comparison import assert_rows_equal

EXPORT_FILES = {
    "venue=1/a.csv": "datetime,temp\nnew,1\nnew,1\nshort\n",
    "venue=1/notes.txt": "no export",
    "venue=2/a.csv": "datetime\nnew\n",
    "venue=2/b.csv": "",
    "venue=3/a.csv": "temp\n1\n",
    "venue=4/a.csv": "datetime\n",
    "venue=6/a.csv": "datetime\nnew\n",
    "a.csv": "datetime\nnew\n",
}
EXISTING_ROWS = [(venue_id, "old") for venue_id in (1, 2, 3, 4, 5, None)]
EXPECTED_RELOADED_ROWS = [
    (1, "new"),
    (1, "new"),
    (2, "old"),
    (3, "old"),
    (5, "old"),
    (6, "new"),
    (None, "new"),
]


@pytest.fixture
def folders(spark, tmp_path) -> tuple[str, str]:
    for path, content in EXPORT_FILES.items():
        (file := tmp_path / "exports/weather_data" / path).parent.mkdir(
            parents=True, exist_ok=True
        )
        file.write_text(content)
    write_raw(
        tmp_path / "raw/weather_data/1.parquet",
        "weather_data",
        [
            make_weather_reading(timestamp, venue_id=venue_id)
            for venue_id, timestamp in EXISTING_ROWS
        ],
    )
    return str(tmp_path / "exports"), str(tmp_path / "raw")


def _read_stored_weather(spark, raw_dir: str):
    return scan_source(spark, raw_dir, "weather_data").select("venue_id", "datetime")


def test_invalid_file_blocks_reload_only_for_its_venue(spark, folders):
    report_df = reload_raw_sources(spark, *folders)
    assert_rows_equal(
        report_df.drop("source_name"),
        [
            (1, "replaced", 1, 0, 1, 2),
            (2, "kept", 2, 1, 1, 1),
            (3, "kept", 1, 1, 1, 1),
            (4, "replaced", 1, 0, 1, 0),
            (5, "no delivery", 0, 0, 1, 1),
            (6, "replaced", 1, 0, 0, 1),
            (None, "replaced", 1, 0, 1, 1),
        ],
    )
    assert has_failed_deliveries(report_df)
    assert_rows_equal(_read_stored_weather(spark, folders[1]), EXPECTED_RELOADED_ROWS)
    ledger_df = read_table(spark, f"{folders[1]}/ledger/weather_data").filter(
        "status <> 'loaded' OR rows_rejected > 0"
    )
    assert_rows_equal(
        ledger_df.selectExpr(
            "substring_index(file_path, '=', -1)", "status", "rows_loaded"
        ),
        [
            ("1/a.csv", "loaded", 2),
            ("1/notes.txt", "skipped", 0),
            ("2/a.csv", "held back", 0),
            ("2/b.csv", "unreadable", 0),
            ("3/a.csv", "header lacks a required column", 0),
        ],
    )


def test_strict_reload_leaves_table_unchanged_on_failure(spark, folders):
    assert (
        reload_raw_sources(spark, *folders, strict=True)
        .filter("outcome = 'replaced'")
        .isEmpty()
    )
    assert_rows_equal(_read_stored_weather(spark, folders[1]), EXISTING_ROWS)


def test_interrupted_reload_blocks_reads_until_rerun_completes(
    spark, folders, stopping
):
    with stopping(Folder, "write", "raw/_loads/weather_data", nth=2):
        reload_raw_sources(spark, *folders)
    with pytest.raises(OSError, match="not finished"):
        _read_stored_weather(spark, folders[1])
    reload_raw_sources(spark, *folders)
    assert_rows_equal(_read_stored_weather(spark, folders[1]), EXPECTED_RELOADED_ROWS)


def test_reloads_roster_as_one_delivery_without_pii_and_supports_single_file_tables(
    spark, sources
):
    roster_csv = "Clublidnummer;Voornaam\n2;Secret\n"
    export_files = [
        make_export_file(
            f"{venue_id}.csv", "club_members", roster_csv, venue_id=venue_id
        )
        for venue_id in (2, 3)
    ]
    export_files.append(
        make_export_file("w.csv", "weather_data", "datetime\nnew\n", venue_id=1)
    )
    raw_dir = sources(
        club_members=[make_member(1)],
        weather_data=[
            make_weather_reading("old"),
            make_weather_reading("old", venue_id=1),
        ],
    )
    report_df = reload_raw_sources(spark, sources(export_files=export_files), raw_dir)
    assert_rows_equal(
        report_df.filter("source_name = 'club_members'"),
        [("club_members", None, "replaced", 2, 0, 1, 2)],
    )
    assert_rows_equal(_read_stored_weather(spark, raw_dir), [(1, "new"), (7, "old")])
    assert not has_failed_deliveries(report_df)
    assert not any(
        b"Secret" in file.read_bytes()
        for file in Path(raw_dir).rglob("*")
        if file.is_file()
    )
