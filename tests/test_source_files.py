"""Test per-file detection of schema drift and corruption in source data."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from slotflow.quality.files import check_source_files
from slotflow.quality.report import has_errors
from slotflow.sources.schemas import RAW_TABLES
from tests.builders import make_booking, write_raw


def test_sample_files_pass_validation_with_correct_row_counts(spark, sample_dir):
    report_df = check_source_files(spark, sample_dir)
    expected_counts = {
        source: pq.read_table(f"{sample_dir}/{source}.parquet", columns=[]).num_rows
        for source in RAW_TABLES
    }
    assert (
        dict(report_df.groupBy("source_name").sum("row_count").collect())
        == expected_counts
    )
    assert not has_errors(report_df)


def test_reports_drifted_columns_per_file(spark, tmp_path):
    source_dir = tmp_path / "raw tables"
    for source in RAW_TABLES.keys() - {"court_usage"}:
        write_raw(source_dir / f"{source}.parquet", source, [])
    table_dir = source_dir / "court_usage"
    write_raw(
        table_dir / "sound.parquet", "court_usage", [make_booking("09:00", "10:00")] * 2
    )
    valid_table = pq.read_table(table_dir / "sound.parquet")
    without_venue = valid_table.drop_columns("venue_id")
    (table_dir / "venue_id=7").mkdir()
    pq.write_table(without_venue, table_dir / "venue_id=7" / "partitioned.parquet")
    pq.write_table(
        valid_table.append_column("more", pa.array([1, 2], pa.uint64())),
        table_dir / "wider.parquet",
    )
    pq.write_table(
        valid_table.rename_columns({"begintijd": "aanvang", "eindtijd": "einde"}),
        table_dir / "renamed.parquet",
    )
    pq.write_table(
        without_venue.append_column("venue_id", pa.array(["7", "7"])),
        table_dir / "retyped.parquet",
    )
    pq.write_table(
        valid_table, table_dir / "legacy.parquet", use_deprecated_int96_timestamps=True
    )
    # Truncate the footer to simulate a corrupt file.
    (table_dir / "cut.parquet").write_bytes(
        (table_dir / "sound.parquet").read_bytes()[:-20]
    )

    report = check_source_files(spark, str(source_dir)).collect()
    assert all(
        row.status == "pass" and row.row_count == 0
        for row in report
        if row.source_name != "court_usage"
    )
    assert {
        Path(row.file_path).stem: row[2:]
        for row in report
        if row.source_name == "court_usage"
    } == {
        "sound": (2, "", "", "pass"),
        "partitioned": (2, "", "", "pass"),
        "wider": (2, "", "", "pass"),
        "renamed": (2, "begintijd, eindtijd", "", "error"),
        "retyped": (2, "", "venue_id", "error"),
        "legacy": (2, "", "loaded_at", "error"),
        "cut": (None, None, None, "error"),
    }
