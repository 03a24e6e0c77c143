"""Read the first sheet of a workbook as string cells, since Spark has no ``.xlsx`` reader.

Sheets are decompressed and parsed incrementally and yielded in chunks. Regardless of row count, a task holds only the
compressed file, its shared strings and one chunk in memory.

This module is shipped to the executors with the job, so it imports only the standard library.
"""

import io
import posixpath
import re
import zipfile
import zlib
from array import array
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, timedelta
from functools import partial
from itertools import islice
from string import ascii_uppercase
from xml.etree import ElementTree

# Built-in OOXML number format IDs for dates (14-17), times (18-21) and datetimes (22).
_BUILT_IN_FORMATS = {
    str(format_id): "d" if format_id < 18 else "h" if format_id < 22 else "d h"
    for format_id in range(14, 23)
}
_MAX_COLUMNS = 16_384
_CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    SyntaxError,
    LookupError,
    ValueError,
    EOFError,
    OSError,
    RuntimeError,
)
_CHUNK_BYTES = 1 << 16
_PART_WEIGHT = 1 << 22
_CELL_OVERHEAD = 32

Records = list[list[str]]


def read_workbook_batches(
    workbooks: Iterable[bytes], spells_out_dates: bool
) -> Iterator[list[tuple[int, int, Records | None]]]:
    """Yield batches of ``read_first_sheet`` chunks, each prefixed with its workbook index. Small workbooks share a batch."""
    batch, batch_size = [], 0
    for workbook_index, content in enumerate(workbooks):
        for row_offset, records in read_first_sheet(content, spells_out_dates):
            batch.append((workbook_index, row_offset, records))
            if (
                batch_size := batch_size
                + sum(map(_estimate_record_size, records or ()))
            ) >= _PART_WEIGHT:
                yield batch
                batch, batch_size = [], 0
    if batch:
        yield batch


def read_first_sheet(
    content: bytes, spells_out_dates: bool = True
) -> Iterator[tuple[int, Records | None]]:
    """Return non-empty rows, padded or truncated to the header width, in chunks that each start with the header.

    Each chunk is paired with the number of preceding data rows. An unreadable workbook yields only ``(0, None)``, even
    if the corruption is near the end, so a multi-chunk sheet is validated in a full pass before any chunk is returned.
    """
    chunks = _iter_sheet_chunks(content, spells_out_dates)
    try:
        head = list(islice(chunks, 1))
        has_more = sum(1 for _ in chunks)
    except _CORRUPT_FILE_ERRORS:
        return iter([(0, None)])
    return _iter_sheet_chunks(content, spells_out_dates) if has_more else iter(head)


def _iter_sheet_chunks(
    content: bytes, spells_out_dates: bool
) -> Iterator[tuple[int, Records]]:
    row_offset, chunk, chunk_size = 0, [], 0
    for cells in _rows(content, spells_out_dates):
        if chunk_size >= _PART_WEIGHT:
            yield row_offset, chunk
            row_offset, chunk, chunk_size = row_offset + len(chunk) - 1, chunk[:1], 0
        chunk.append(
            [
                cells.get(column, "")
                for column in range(len(chunk[0]) if chunk else max(cells) + 1)
            ]
        )
        chunk_size += _estimate_record_size(chunk[-1])
    yield row_offset, chunk


def _estimate_record_size(record: list[str]) -> int:
    return _CELL_OVERHEAD * len(record) + sum(map(len, record))


def _rows(content: bytes, spells_out_dates: bool) -> Iterator[dict[int, str]]:
    with zipfile.ZipFile(io.BytesIO(content)) as archive:
        shared = _SharedStrings(archive)
        date_formatters = _read_date_formatters(archive) if spells_out_dates else {}
        for row in _children(archive, _find_first_sheet_path(archive), "{*}sheetData"):
            if cells := _parse_cells(
                row, row.tag.removesuffix("row"), shared, date_formatters
            ):
                yield cells


def _children(
    archive: zipfile.ZipFile, xml_path: str, parent_xpath: str
) -> Iterator[ElementTree.Element]:
    """Stream the children of an element in an XML file, removing each from the tree once its next sibling starts."""
    parser = ElementTree.XMLPullParser(["start"])
    root = None
    with archive.open(xml_path) as stream:
        while True:
            if chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
            else:
                parser.close()
            start_events = deque(parser.read_events())
            root = start_events[0][1] if root is None and start_events else root
            if root is not None and (parent := root.find(parent_xpath)) is not None:
                parsed_children = parent[:-1] if chunk else parent[:]
                del parent[: len(parsed_children)]
                yield from parsed_children
            if not chunk:
                return


def _find_first_sheet_path(archive: zipfile.ZipFile) -> str:
    """Return the archive path of the first sheet. Sheets can be reordered, so it may not be ``sheet1.xml``."""
    sheet = ElementTree.fromstring(archive.read("xl/workbook.xml")).findall(
        "{*}sheets/{*}sheet"
    )[0]
    (relationship_id,) = (
        value for name, value in sheet.items() if name.endswith("}id")
    )
    relationships = ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    target = {entry.get("Id"): entry.attrib["Target"] for entry in relationships}[
        relationship_id
    ]
    return posixpath.normpath(posixpath.join("/xl", target)).lstrip("/")


class _SharedStrings:
    """The shared string table that cells reference by index, stored in one contiguous UTF-8 buffer."""

    def __init__(self, archive: zipfile.ZipFile) -> None:
        self._bytes = bytearray()
        self._offsets = array("Q", [0])
        if "xl/sharedStrings.xml" in archive.namelist():
            for item in _children(archive, "xl/sharedStrings.xml", "."):
                self._bytes += _extract_text(item, item.tag.removesuffix("si")).encode()
                self._offsets.append(len(self._bytes))

    def __getitem__(self, number: int) -> str:
        return self._bytes[self._offsets[number] : self._offsets[number + 1]].decode()


def _read_date_formatters(archive: zipfile.ZipFile) -> dict[str, Callable[[str], str]]:
    """Map each date or time style index to a formatter for Excel serial dates (days since the workbook's epoch)."""
    if "xl/styles.xml" not in archive.namelist():
        return {}
    styles = ElementTree.fromstring(archive.read("xl/styles.xml"))
    format_codes = _BUILT_IN_FORMATS | {
        f.get("numFmtId"): f.attrib["formatCode"]
        for f in styles.iterfind("{*}numFmts/*")
    }
    uses_1904_epoch = re.search(
        rb'date1904="(1|true)"', archive.read("xl/workbook.xml")
    )
    epoch = datetime(1904, 1, 1) if uses_1904_epoch else datetime(1899, 12, 30)

    def format_serial_date(pattern: str, days: str) -> str:
        try:
            return (epoch + timedelta(seconds=round(float(days) * 86_400))).strftime(
                pattern
            )
        except (ValueError, OverflowError):
            return days

    formatters = {}
    for index, style in enumerate(styles.iterfind("{*}cellXfs/*")):
        format_chars = set(
            re.sub(
                r'".*?"|\[.*?\]|\\.',
                "",
                format_codes.get(style.get("numFmtId"), "").lower(),
            )
        )
        if patterns := [
            fmt
            for tokens, fmt in (("dy", "%Y-%m-%d"), ("hs", "%H:%M:%S"))
            if format_chars.intersection(tokens)
        ]:
            formatters[str(index)] = partial(format_serial_date, " ".join(patterns))
    return formatters


def _extract_text(item: ElementTree.Element, namespace: str) -> str:
    """Return the item's plain text or its concatenated rich text runs."""
    return "".join(
        run.findtext(f"{namespace}t", "")
        for run in item.findall(f"{namespace}r") or [item]
    )


def _parse_cells(
    row: ElementTree.Element,
    namespace: str,
    shared: _SharedStrings,
    date_formatters: dict[str, Callable],
) -> dict[int, str]:
    """Return cell values by column index. Sheets omit empty cells, so the index comes from the cell address."""
    cells, column = {}, -1
    for cell in row.iter(f"{namespace}c"):
        address, cell_type = cell.get("r"), cell.get("t")
        column = _column_index(address.rstrip("0123456789")) if address else column + 1
        if cell_type == "inlineStr":
            cells[column] = "".join(
                _extract_text(item, namespace) for item in cell.iter(f"{namespace}is")
            )
        elif value := cell.findtext(f"{namespace}v"):
            format_date = (
                date_formatters.get(cell.get("s")) if cell_type in (None, "n") else None
            )
            cells[column] = (
                shared[int(value)]
                if cell_type == "s"
                else format_date(value) if format_date else value
            )
    return cells


def _column_index(letters: str) -> int:
    index = 0
    for letter in letters:
        index = index * 26 + ascii_uppercase.index(letter) + 1
    if not 0 < index <= _MAX_COLUMNS:
        raise ValueError(f"not a column: {letters}")
    return index - 1
