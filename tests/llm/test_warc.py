"""Test WARC round trips and rejection of false record boundaries. All pages and corrupt files are synthetic."""

import base64
import gzip
import hashlib
from pathlib import Path

from slotflow.llm.jobs import warc_round_trip
from slotflow.llm.warc import read_warc, write_warc
from slotflow.operators.frames import create_local_df
from tests.comparison import assert_rows_equal, assert_matches_table
from tests.llm.corpora import run_reference_sql

PAGES_SCHEMA = "page_id long, url string, html string"


def _make_warc_record(block: bytes, more: str = "") -> bytes:
    header = (
        f"WARC/1.0\r\nWARC-Type: resource\r\n{more}Content-Length: {len(block)}\r\n\r\n"
    )
    return header.encode() + block + b"\r\n\r\n"


def _payload_digest(html: str) -> str:
    return base64.b32encode(hashlib.sha1(html.encode()).digest()).decode()


def test_sample_round_trip_matches_reference_sql(spark, sample_dir):
    assert_matches_table(
        warc_round_trip(spark, sample_dir),
        run_reference_sql(sample_dir, "pages", "warc_round_trip"),
    )


def test_edge_case_round_trip_matches_reference_sql(spark, tmp_path):
    nested_warc = _make_warc_record(b"inner").decode() * 3
    rows = [
        (1, "a", "same"),
        (3, None, "same"),
        (3, None, "same"),
        (None, "n", "same"),
        (None, "n", "alone"),
    ]
    rows += [
        (4, "x\r\nContent-Length: 1", None),
        (5, "b", ""),
        (6, "é", nested_warc),
        (7, "c", "é\0\r\n\r\n" * 100_000),
    ]
    pages_df = create_local_df(spark, rows, PAGES_SCHEMA).selectExpr(
        "*", "1 AS payload", "2 AS sha1", "3 AS lane"
    )
    pages_df.write.parquet(str(tmp_path / "pages.parquet"))
    assert_matches_table(
        warc_round_trip(spark, str(tmp_path)),
        run_reference_sql(str(tmp_path), "pages", "warc_round_trip"),
    )


def test_revisit_deduplication_skips_small_payloads_and_preserves_content(
    spark, target_dir
):
    rows = [(1, "a", "é"), (2, "b", "é"), (3, "c", "long"), (4, "d", "long")]
    write_warc(
        create_local_df(spark, rows, PAGES_SCHEMA), target_dir, min_revisit_bytes=4
    )
    records = (
        read_warc(spark, target_dir)
        .selectExpr("headers['warc-target-uri'] AS url", "*")
        .orderBy("url")
        .collect()
    )
    assert [record.payload for record in records] == [
        "é".encode(),
        "é".encode(),
        None,
        b"long",
    ]
    assert [record.payload_digest for record in records] == [
        _payload_digest(html) for _, _, html in rows
    ]
    assert records[2].headers["warc-refers-to"] == records[3].headers["warc-record-id"]


def test_reading_nested_directories_matches_sequential_scan(
    spark, sample_dir, tmp_path
):
    pages_df = spark.read.parquet(f"{sample_dir}/pages.parquet")
    for folder, parity in (("crawl", 0), ("crawl/later/part=2", 1)):
        write_warc(pages_df.filter(f"page_id % 2 = {parity}"), str(tmp_path / folder))
    expected = []
    for file in (file for file in tmp_path.rglob("part-*") if file.is_file()):
        content, offset = file.read_bytes(), 0
        while offset < len(content):
            header = content[offset : content.index(b"\r\n\r\n", offset)].decode()
            fields = dict(line.split(": ", 1) for line in header.split("\r\n")[1:])
            length = len(header.encode()) + int(fields["Content-Length"]) + 8
            expected.append((file.name, offset, length, fields["WARC-Type"]))
            offset += length
    records_df = read_warc(spark, str(tmp_path / "crawl"), range_bytes=5000)
    assert_rows_equal(
        records_df.selectExpr(
            "substring_index(file, '/', -1)", "offset", "length", "record_type"
        ),
        expected,
    )
    assert len(expected) == pages_df.count()


def test_empty_input_produces_no_records(spark, target_dir):
    write_warc(create_local_df(spark, [], PAGES_SCHEMA), target_dir)
    assert read_warc(spark, target_dir).isEmpty()


def test_ignores_false_record_boundaries_across_byte_ranges(spark, tmp_path):
    # The last fake record ends exactly where its enclosing record does, so it is followed by a real record.
    blocks = [
        b"first",
        _make_warc_record(b"fake") * 9,
        b"WARC/1.0\r\n",
        b"x" * 900,
        _make_warc_record(b"fake")[:-4],
        b"",
        b"last",
    ]
    folder = tmp_path / "with space"
    folder.mkdir()
    (folder / "plain.warc").write_bytes(b"".join(map(_make_warc_record, blocks)))
    gzip_blocks = [*blocks, gzip.compress(_make_warc_record(b"fake")) * 3]
    (folder / "zipped.warc.gz").write_bytes(
        b"".join(gzip.compress(_make_warc_record(block), 0) for block in gzip_blocks)
    )
    records = (
        read_warc(spark, str(folder), range_bytes=97)
        .orderBy("file", "offset")
        .collect()
    )
    assert [record.payload for record in records] == blocks + gzip_blocks
    assert sum(record.length for record in records) == sum(
        file.stat().st_size for file in folder.iterdir()
    )


def test_reports_corrupt_records_and_parses_long_headers(spark, tmp_path):
    valid_record = _make_warc_record(b"whole", f"Note: {'n' * 9000}\r\n folded\r\n")
    files = {
        "cut": valid_record + _make_warc_record(b"cut off")[:-6],
        "junk": b"junk" + valid_record,
        "cut.gz": gzip.compress(valid_record)[:-3],
    }
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    records = read_warc(spark, str(tmp_path)).collect()
    actual = [
        (Path(record.file).name, record.offset, record.record_type)
        for record in records
    ]
    expected = [
        ("cut", 0, "resource"),
        ("cut", len(valid_record), "damaged"),
        ("junk", 0, "damaged"),
        ("cut.gz", 0, "damaged"),
    ]
    assert_rows_equal(
        create_local_df(spark, actual, "file string, offset long, type string"),
        expected,
    )
