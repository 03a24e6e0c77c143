"""Test data builders for small raw tables and export files. All names and values are synthetic."""

import io
import os
import zipfile
from datetime import datetime
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from slotflow.operators.frames import parse_schema
from slotflow.sources.schemas import RAW_TABLES

DEFAULT_LOADED_AT = datetime(2023, 6, 15, 23, 30)
_CELL_STYLES = ["general", "date", "time", "timestamp", "red days"]


def write_raw(path: Path, source: str, rows: list[dict]) -> None:
    """Write the rows of a raw source to a single Parquet file. Omitted columns are null, except ``loaded_at``."""
    schema = to_arrow_schema(parse_schema(RAW_TABLES[source]))
    assert all(row.keys() <= set(schema.names) for row in rows)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            [{"loaded_at": DEFAULT_LOADED_AT, **row} for row in rows], schema
        ),
        path,
    )


def write_sources(source_dir: Path, **tables: list[dict]) -> str:
    """Write the given rows to a source directory and return its path. Unspecified tables are written empty."""
    assert tables.keys() <= RAW_TABLES.keys()
    for source in RAW_TABLES:
        write_raw(source_dir / f"{source}.parquet", source, tables.get(source, []))
    return str(source_dir)


def list_data_files(table_dir: str | Path) -> set[Path]:
    """Return the paths of a stored table's Parquet files."""
    return set(Path(table_dir).rglob("*.parquet"))


def corrupt_parquet_file(path: Path, footer: bool = False) -> None:
    """Corrupt a Parquet file's data, and optionally its footer, preserving its size and modification time."""
    content = path.read_bytes()
    file_stat = path.stat()
    bytes_to_keep = 0 if footer else int.from_bytes(content[-8:-4], "little") + 8
    path.write_bytes(
        b"PAR1".ljust(len(content) - bytes_to_keep, b"\xff")
        + content[len(content) - bytes_to_keep :]
    )
    os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def make_booking(
    start_time: str | None, end_time: str | None, day: str = "2023-06-15", **overrides
) -> dict:
    defaults = {"venue_id": 7, "banen": "Baan 1", "type": "Gereserveerd"}
    return {
        **defaults,
        "startdatum": day,
        "begintijd": start_time,
        "eindtijd": end_time,
        **overrides,
    }


def make_member(
    number: int, loaded_at: datetime = DEFAULT_LOADED_AT, **overrides
) -> dict:
    return {"clublidnummer": number, "loaded_at": loaded_at, **overrides}


def make_weather_reading(timestamp: str, **overrides) -> dict:
    return {"venue_id": 7, "datetime": timestamp, **overrides}


def make_export_file(path: str, source: str, content: str | bytes, **overrides) -> dict:
    data = content.encode() if isinstance(content, str) else content
    return {"file_path": path, "source_name": source, "content": data, **overrides}


def make_workbook(rows: list[list], shared: bool = True) -> bytes:
    """Build an XLSX workbook with the rows in its first worksheet, which is stored as ``sheet2.xml``.

    A ``None`` value omits the cell. A ``(number, style)`` tuple writes a number with one of the ``_CELL_STYLES``.
    """
    main_xmlns = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
    rels_ns = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    shared_strings: list[str] = []

    def render_cell(address: str, value) -> str:
        if isinstance(value, tuple):
            return f'<c r="{address}" s="{_CELL_STYLES.index(value[1])}"><v>{value[0]}</v></c>'
        if not isinstance(value, str):
            return f'<c r="{address}"><v>{value}</v></c>'
        if not shared:
            return f'<c r="{address}" t="inlineStr"><is><t>{escape(value)}</t></is></c>'
        shared_strings.append(
            f"<si><r><t>{escape(value[:1])}</t></r><r><t>{escape(value[1:])}</t></r></si>"
        )
        return f'<c r="{address}" t="s"><v>{len(shared_strings) - 1}</v></c>'

    def render_row(number: int, values: list) -> str:
        return "".join(
            render_cell(f"{chr(65 + i)}{number}", value)
            for i, value in enumerate(values)
            if value is not None
        )

    sheet_data = "".join(
        f'<row r="{number}">{render_row(number, values)}</row>'
        for number, values in enumerate(rows, 1)
    )
    parts = {
        "xl/workbook.xml": f'<workbook {main_xmlns} xmlns:r="{rels_ns}"><sheets><sheet name="Data" r:id="b"/>'
        '<sheet name="Notes" r:id="a"/></sheets></workbook>',
        "xl/_rels/workbook.xml.rels": '<Relationships><Relationship Id="a" Target="worksheets/sheet1.xml"/>'
        '<Relationship Id="b" Target="/xl/worksheets/sheet2.xml"/></Relationships>',
        "xl/styles.xml": f'<styleSheet {main_xmlns}><numFmts><numFmt numFmtId="164" formatCode="dd\\-mm\\-yyyy hh:mm"/>'
        '<numFmt numFmtId="165" formatCode="[Red]0.0 &quot;days&quot;"/></numFmts><cellXfs>'
        + "".join(
            f'<xf numFmtId="{format_id}"/>' for format_id in (0, 14, 20, 164, 165)
        )
        + "</cellXfs></styleSheet>",
        "xl/worksheets/sheet1.xml": f"<worksheet {main_xmlns}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": f"<worksheet {main_xmlns}><sheetData>{sheet_data}</sheetData></worksheet>",
    }
    if shared:
        parts["xl/sharedStrings.xml"] = (
            f"<sst {main_xmlns}>{''.join(shared_strings)}</sst>"
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in parts.items():
            archive.writestr(name, text)
    return buffer.getvalue()
