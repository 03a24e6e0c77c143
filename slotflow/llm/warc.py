"""Write WARC archives with revisit records, and read any WARC archive in parallel byte ranges.

Within a byte range, a real record is indistinguishable from a payload that looks like one, such as a nested archive.
Tasks therefore first emit every candidate record with the offset of its successor. Only candidates reachable from the
start of the file are real records, and pointer jumping finds them in a logarithmic number of iterations.
"""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from slotflow.llm.frames import lane
from slotflow.operators.frames import parse_schema, repartition_for_fanout
from slotflow.sources.folders import materialize

RECORD_SCHEMA = """file string, offset long, length long, record_type string, headers map<string, string>,
    payload binary, payload_bytes long, payload_digest string"""
DAMAGED_RECORD_TYPE = "damaged"

_MAGIC = b"WARC/1."
_GZIP_MAGIC = b"\x1f\x8b\x08"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_FIELD_PATTERN = re.compile(
    r"^([\w-]+):[ \t]*(.*(?:\n[ \t].*)*)\r$", re.MULTILINE
)
_HEADER_START_PATTERN = re.compile(
    rb"WARC/1\.[01]\r\n(?:(?:[\w-]+:|[ \t])[^\r\n]*\r\n)*+"
)
_READ_BYTES = 4096
_BATCH_BYTES = 1 << 23


def write_warc(
    pages: DataFrame,
    target_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime = datetime(1970, 1, 1),
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new directory of uncompressed WARC files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is stored as a
    response and the rest as revisits of it. Rows tied for that id are all responses, and a null id sorts lowest. Null
    html is written as empty and a null url as ``about:blank``; other columns are ignored. ``captured_at`` is in UTC.
    Records go through Spark's text writer, so a retried task leaves no partial archive.
    """
    captures = pages.select(
        "page_id", "url", F.coalesce("html", F.lit("")).alias("payload")
    ).withColumns({"sha1": F.sha1("payload"), "lane": lane(pages, "page_id", "url")})
    digest_window = Window.partitionBy("sha1")
    originals = (
        captures.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1", "lane")
        .agg(F.max("page_id").alias("largest"), F.count("*").alias("pages"))
        .withColumns(
            {
                "original": F.max("largest").over(digest_window),
                "pages": F.sum("pages").over(digest_window),
            }
        )
        .where("pages > 1")
        .select("sha1", "lane", "original")
    )
    records = captures.join(materialize(originals), ["sha1", "lane"], "left").select(
        _format_record(captured_at)
    )
    records.write.text(target_dir, lineSep=_BLANK_LINE.decode())


def _format_record(captured_at: datetime) -> Column:
    original_id = F.nullif(F.col("original"), F.col("page_id"))
    is_revisit = original_id.isNotNull()
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.octet_length("payload"),
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    url = F.replace(
        F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(F.col("page_id")),
        "WARC-Date": F.lit(f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": F.coalesce(url, F.lit("about:blank")),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original_id)),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": original_id,
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header) + F.octet_length(body),
    }
    return F.concat(_format_header("WARC/1.1", warc_fields), http_header, body)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _record_id(page_id: Column) -> Column:
    digest = F.md5(F.concat_ws(":", page_id, "sha1"))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to base32, mapping each chunk of ten hex digits to eight base32 digits."""
    chunks = (
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    )
    return F.translate(
        F.concat(*chunks),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )


def read_warc(spark: SparkSession, path: str, range_bytes: int = 1 << 24) -> DataFrame:
    """Recursively read the archives under ``path`` as ``RECORD_SCHEMA`` rows; ``.gz`` files yield one per gzip member.

    Keys in ``headers`` are lowercased. The payload of an HTTP record is its body as stored, and its digest is the
    base32 SHA-1 of the bytes read. A revisit has no payload and reports its declared size and digest. If a file is
    truncated or corrupt, the remainder becomes one row of type ``damaged``. Executors open the files with pyarrow.
    """
    listing = spark.read.load(path, "binaryFile", recursiveFileLookup=True).where(
        "length > 0"
    )
    files = listing.selectExpr("_metadata.file_path AS file", "length AS size")
    ranges = files.withColumn(
        "start", F.explode(F.sequence(F.lit(0), F.col("size") - 1, F.lit(range_bytes)))
    )
    ranges = ranges.withColumn("end", F.col("start") + range_bytes)
    candidates = materialize(
        _scan_ranges(
            ranges, _link_candidate_offsets, "file string, offset long, successor long"
        )
    )
    range_end = (F.floor(F.col("offset") / range_bytes) + 1) * range_bytes
    splits = _find_reachable_offsets(candidates).select(
        "file", F.col("offset").alias("start"), range_end.alias("end")
    )
    return _scan_ranges(splits, _read_records, RECORD_SCHEMA)


def _find_reachable_offsets(candidates: DataFrame) -> DataFrame:
    """Find the offsets reachable from offset 0 by pointer jumping. Each iteration doubles the hops per link."""
    join_keys = ["file", "offset"]
    reachable = candidates.where("offset = 0").select(*join_keys)
    targets = reachable.union(candidates.select("file", "successor")).distinct()
    links = materialize(
        candidates.where("successor IS NOT NULL").join(targets, join_keys, "left_semi")
    )
    while not links.where("offset = 0").isEmpty():
        reachable = materialize(
            reachable.union(
                links.join(reachable, join_keys, "left_semi").select(
                    "file", "successor"
                )
            )
        )
        next_links = links.toDF("file", "successor", "beyond")
        two_hop_links = links.join(next_links, ["file", "successor"]).select(
            *join_keys, F.col("beyond").alias("successor")
        )
        links = materialize(two_hop_links)
    return reachable


@dataclass
class _BufferedRange:
    """A buffered byte range of an open archive. Reads past the buffer fall back to the file."""

    file: str
    start: int
    data: bytes
    source: pa.NativeFile
    size: int

    @property
    def end(self) -> int:
        return self.start + len(self.data)

    @property
    def is_gzip(self) -> bool:
        return self.file.lower().endswith(".gz")

    def read(self, offset: int, num_bytes: int) -> bytes:
        if offset + num_bytes <= self.end:
            return self.data[offset - self.start : offset - self.start + num_bytes]
        return (
            self.source.read_at(min(num_bytes, self.size - offset), offset)
            if offset < self.size
            else b""
        )

    def successor(self, offset: int) -> int | None:
        """Return the next record's offset, or ``None`` if the bytes at ``offset`` lack valid record framing."""
        if self.is_gzip:
            return self._inflate(offset, lambda _: None)
        buffer = self.read(offset, _READ_BYTES)
        while (
            header_match := _HEADER_START_PATTERN.match(buffer)
        ) and b"\n" not in buffer[header_match.end() :]:
            if offset + len(buffer) == self.size:
                return None
            buffer = self.read(offset, 4 * len(buffer))
        if not header_match or not buffer.startswith(b"\r\n", header_match.end()):
            return None
        if (
            length := _parse_int(
                _parse_header_fields(header_match[0]).get("content-length")
            )
        ) is None:
            return None
        block_end = offset + header_match.end() + 2 + length
        return block_end + 4 if self.read(block_end, 4) == _BLANK_LINE else None

    def record(self, offset: int) -> tuple[bytes, int | None]:
        """Return the bytes of the record at ``offset`` and the offset of the next record."""
        if self.is_gzip:
            chunks: list[bytes] = []
            successor = self._inflate(offset, chunks.append)
            return b"".join(chunks), successor
        successor = self.successor(offset)
        return self.read(offset, successor - offset) if successor else b"", successor

    def _inflate(self, offset: int, on_chunk: Callable[[bytes], None]) -> int | None:
        decompressor, prefix = zlib.decompressobj(31), b""
        while (
            not decompressor.eof
            and _MAGIC.startswith(prefix)
            and (chunk := self.read(offset, _READ_BYTES))
        ):
            try:
                decompressed = decompressor.decompress(chunk)
            except zlib.error:
                return None
            on_chunk(decompressed)
            prefix = (prefix + decompressed)[: len(_MAGIC)]
            offset = offset + len(chunk)
        return (
            offset - len(decompressor.unused_data)
            if decompressor.eof and prefix == _MAGIC
            else None
        )


def _scan_ranges(
    ranges: DataFrame,
    parse_range: Callable[[_BufferedRange], Iterator[dict]],
    schema: str,
) -> DataFrame:
    arrow_schema = to_arrow_schema(parse_schema(schema))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file, start, end in (
            split.values() for batch in batches for split in batch.to_pylist()
        ):
            file_system, path = FileSystem.from_uri(file)
            with file_system.open_input_file(path) as source:
                rows, buffered_bytes, size = [], 0, source.size()
                for row in parse_range(
                    _BufferedRange(
                        file,
                        start,
                        source.read_at(min(end, size) - start, start),
                        source,
                        size,
                    )
                ):
                    rows.append(row)
                    buffered_bytes += _READ_BYTES + len(row.get("payload") or b"")
                    if buffered_bytes > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return repartition_for_fanout(
        ranges.select("file", "start", "end"), ["file", "end"]
    ).mapInArrow(scan_partition, schema)


def _link_candidate_offsets(span: _BufferedRange) -> Iterator[dict]:
    """Link each candidate to the first offset in its successor chain past the range, or to null if there is none.

    Candidates are visited in reverse and reuse their successor's link, so distributed pointer jumping is only needed
    between ranges.
    """
    magic = re.escape(_GZIP_MAGIC if span.is_gzip else _MAGIC)
    candidates = (
        span.start + match.start()
        for match in re.finditer(magic, span.data + span.read(span.end, len(_MAGIC)))
    )
    links: dict[int, int | None] = {0: None} if span.start == 0 else {}
    for offset in sorted(
        (offset for offset in candidates if offset < span.end), reverse=True
    ):
        if successor := span.successor(offset):
            links[offset] = (
                successor if span.end <= successor < span.size else links.get(successor)
            )
    return (
        {"file": span.file, "offset": offset, "successor": successor}
        for offset, successor in links.items()
    )


def _read_records(span: _BufferedRange) -> Iterator[dict]:
    """Yield the records that start in a range. The range must begin at a record boundary."""
    offset = span.start
    while offset < span.end:
        record, successor = span.record(offset)
        content = (
            _parse_record(record) if successor else {"record_type": DAMAGED_RECORD_TYPE}
        )
        yield {
            "file": unquote(span.file),
            "offset": offset,
            "length": (successor or span.size) - offset,
            **content,
        }
        offset = successor or span.size


def _parse_record(record: bytes) -> dict:
    warc_header, _, payload = record.removesuffix(_BLANK_LINE).partition(_BLANK_LINE)
    headers = _parse_header_fields(warc_header)
    http_header = b""
    if headers.get("content-type", "").startswith("application/http"):
        http_header, _, payload = payload.partition(_BLANK_LINE)
    if headers.get("warc-type") == "revisit":
        size = _parse_int(_parse_header_fields(http_header).get("content-length"))
        payload = None
        digest = headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
    else:
        size = len(payload)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    content = {"payload": payload, "payload_bytes": size, "payload_digest": digest}
    return {"record_type": headers.get("warc-type"), "headers": headers, **content}


def _parse_header_fields(header: bytes) -> dict[str, str]:
    return {
        name.lower(): value
        for name, value in _HEADER_FIELD_PATTERN.findall(
            header.decode(errors="replace") + "\r\n"
        )
    }


def _parse_int(text: str | None) -> int | None:
    return int(text) if text and re.fullmatch(r"[0-9]{1,18}\s*", text) else None
