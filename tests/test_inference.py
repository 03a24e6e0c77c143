"""Test that schema inference uses every record of every file. All files and personal data are synthetic."""

import re
from pathlib import Path

from slotflow import read_table
from slotflow.sources.inference import infer_export_schemas
from tests.builders import make_export_file, make_workbook
from tests.comparison import assert_rows_equal


def _infer_reference_type(values: list[str], record_count: int) -> str:
    if (
        0
        < record_count
        == sum(bool(re.fullmatch("[+-]?[0-9]{1,18}", value)) for value in values)
    ):
        return "bigint"
    numeric_matches = [
        re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", value)
        for value in values
    ]
    return "double" if all(numeric_matches) else "string"


def test_single_value_in_any_file_widens_column_type(spark, sources, target_dir):
    header = "Whole,Long,Gap,Float,Comma,Padded,Word,Outcome,???,Uren"
    file_contents = {
        "a.csv": f'{header}\n+007,{"9" * 19},NA,1.,"1,5", 1,NaN,1,x,1\nshort\n',
        "b.xlsx": make_workbook(
            [header.split(","), [(45092, "date"), 1, 1, "-.5e999", 1, 1, 1, 2, "x", 2]]
        ),
        "header.csv": "Venue id\n",
        "open.csv": 'Never,"closed\n',
    }
    export_files = [
        make_export_file(path, "court_usage", content, venue_id=7)
        for path, content in file_contents.items()
    ]
    export_files.append(
        make_export_file(
            "r.csv", "club_members", "Voornaam;Bijnaam\nSecret;Ace\nSecret\n"
        )
    )
    profile_df = infer_export_schemas(
        spark, sources(export_files=export_files), target_dir
    )
    assert_rows_equal(
        profile_df.drop("source_name"),
        [
            *((name, 2, 2, "bigint", None) for name in ("whole", "outcome")),
            *((name, 2, 2, "double", None) for name in ("long", "float")),
            *((name, 2, 2, "string", None) for name in ("comma", "padded", "word")),
            ("gap", 2, 1, "double", None),
            ("venue_id", 2, 0, "double", None),
            ("uren", 2, 2, "bigint", "double"),
            ("bijnaam", 1, 1, "string", None),
        ],
    )
    bookings_df = read_table(spark, f"{target_dir}/inferred/court_usage").select(
        "_venue_id", "whole", "float", "outcome"
    )
    assert_rows_equal(bookings_df, [(7, 7, 1.0, 1), (7, 45092, float("-inf"), 2)])
    quarantine_df = read_table(
        spark, f"{target_dir}/inferred/quarantine/court_usage_records"
    )
    assert_rows_equal(
        quarantine_df.select("file_path", "record_number"),
        [("a.csv", 2), ("open.csv", None)],
    )
    assert read_table(spark, f"{target_dir}/inferred/weather_data").isEmpty()
    assert not any(
        b"Secret" in file.read_bytes() for file in Path(target_dir).rglob("*.parquet")
    )
