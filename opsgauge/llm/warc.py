"""Write pages to WARC 1.1 archives, and read archives that may be corrupt.

The reader validates each record's gzip checksum, headers, length, terminator and digests. After a failure it
resynchronizes at the next gzip member or version line, so only the corrupt record is lost. Every byte of a file
belongs to either a record or a reported gap (a corrupt byte range). Each task streams whole files through PyArrow's
file systems and decompresses one gzip member into memory at a time.
"""

import base64
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from opsgauge.llm.documents import document_key, text_or_empty
from opsgauge.operators.groups import join_group_aggregates
from opsgauge.session import materialize
from opsgauge.sources.filesystem import Folder

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

SCAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "damage": pa.string(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "url": pa.string(),
        "date": pa.string(),
        "http_headers": pa.string(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_FORMAT = 31
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_BLANK_LINE = b"\r\n\r\n"
_REQUIRED_HEADERS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_URL_PUNCTUATION = "!#$%&'()*+,/:;=?@[]~"
_MAX_HEADER_BYTES = 2**20
_READ_BYTES = 2**13
_BATCH_BYTES = 8 * 2**20


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The message identifies the failed check."""


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    compression_level: int = 1,
) -> DataFrame:
    """Write one record per row (``page_id``, ``url``, ``html``) to a new folder, and return each ``file`` written.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a response record
    and the others get revisit records. Null html is treated as empty, a null url becomes ``about:blank``, and null ids
    sort first. Duplicate rows each get a record. Other columns are ignored, and empty input writes no files. Each task
    writes one temporary file and renames it on completion, so task retries are idempotent.
    """
    output_folder = Folder(pages.sparkSession, folder)
    if output_folder.names():
        raise FileExistsError(f"{folder} already holds files")
    payload = text_or_empty("html").cast("binary").alias("payload")
    pages = pages.select(
        document_key("page_id", ["html"]).alias("page"), "url", payload
    )
    large_pages = pages.where(F.length("payload") >= min_revisit_bytes)
    large_pages = materialize(
        large_pages.select("page", F.sha2("payload", 256).alias("content"))
    )
    responses = large_pages.groupBy("content").agg(F.max("page.id").alias("response"))
    revisits = join_group_aggregates(large_pages, responses, "content").where(
        "NOT page.id <=> response"
    )
    records = pages.join(
        materialize(revisits.select("page", "response").distinct()), "page", "left"
    )

    date = captured_at.astimezone(UTC) if captured_at.tzinfo else captured_at
    write_partition = partial(
        _write_file,
        folder=output_folder.uri(),
        date=f"{date:%Y-%m-%dT%H:%M:%SZ}",
        level=compression_level,
    )
    files = records.select("page.id", "url", "payload", "response").mapInArrow(
        write_partition, "file string, records long"
    )
    return materialize(files)


def scan_archives(
    spark: SparkSession, path: str, max_member_bytes: int = 2**28
) -> DataFrame:
    """Read the plain or gzip archives at ``path``, and return their records and gaps as ``SCAN_SCHEMA`` rows.

    Each row covers ``length`` bytes from ``offset`` in its ``file``. Gap rows set only those columns and ``damage``,
    the first validation error in the range. ``payload_digest`` is the declared SHA-1 in hex. A member or record that
    needs more than ``max_member_bytes`` of memory is reported as a gap. Empty files produce no rows.
    """
    files = (
        spark.read.format("binaryFile")
        .load(path)
        .select(F.col("_metadata.file_path").alias("file"))
    )
    return scan_files(files, max_member_bytes)


def scan_files(files: DataFrame, max_member_bytes: int = 2**28) -> DataFrame:
    """Scan the URIs in the ``file`` column as ``scan_archives`` does. Accepts the output of ``write_archives``."""
    repartitioned_files = files.select("file").repartition(
        int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    return repartitioned_files.mapInArrow(
        partial(_scan, limit=max_member_bytes), from_arrow_schema(SCAN_SCHEMA)
    )


def salvage_archives(
    spark: SparkSession, path: str, output_path: str
) -> tuple[DataFrame, DataFrame]:
    """Scan archives once into a new Parquet table, and return the valid records and the quarantined gaps."""
    scan_df = scan_archives(spark, path).withColumn(
        "quarantined", F.col("damage").isNotNull()
    )
    scan_df.write.partitionBy("quarantined").parquet(output_path)
    stored_df = spark.read.schema(scan_df.schema).parquet(output_path)
    gaps = stored_df.where("quarantined").select("file", "offset", "length", "damage")
    return stored_df.where("NOT quarantined").drop("damage", "quarantined"), gaps


def extract_page_id(record_id: Column | str) -> Column:
    """Extract the page id from a record id generated by ``write_archives``."""
    return F.regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _resolve_uri(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), _URL_PUNCTUATION))


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, level: int
) -> Iterator[pa.RecordBatch]:
    first_batch = next(batches, None)
    if first_batch is None:
        return
    filename = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
    record_count = 0
    filesystem, path = _resolve_uri(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        for batch in chain([first_batch], batches):
            for page in zip(*batch.columns, strict=True):
                stream.write(
                    zlib.compress(
                        _record(*(value.as_py() for value in page), date),
                        level,
                        _GZIP_FORMAT,
                    )
                )
            record_count += len(batch)
    filesystem.move(temp_path, f"{path}/{filename}")
    yield pa.record_batch({"file": [f"{folder}/{filename}"], "records": [record_count]})


def _record(
    page_id: int | None,
    url: str | None,
    payload: bytes,
    response_page_id: int | None,
    date: str,
) -> bytes:
    """Serialize a response record, or a revisit record (HTTP headers, no payload) if ``response_page_id`` is set."""
    digest = _sha1_label(payload)
    http_headers = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    block = http_headers + payload if response_page_id is None else http_headers
    headers = {
        "WARC-Type": "response" if response_page_id is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'unknown' if page_id is None else page_id}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _sha1_label(block),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if response_page_id is not None:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{response_page_id}:{digest}>",
        }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in headers.items())]
    )
    return header_text.encode() + _BLANK_LINE + block + _BLANK_LINE


def _sha1_label(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _scan(batches: Iterator[pa.RecordBatch], limit: int) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for file in chain.from_iterable(batch["file"].to_pylist() for batch in batches):
        filesystem, path = _resolve_uri(file)
        with io.BufferedReader(filesystem.open_input_file(path), 2**20) as stream:
            for row in _scan_records(stream, limit):
                rows.append(row | {"file": file})
                buffered_bytes += len(row.get("payload", b"")) + _READ_BYTES // 8
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, SCAN_SCHEMA)
                    rows, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, SCAN_SCHEMA)


def _scan_records(
    stream: BinaryIO, limit: int, in_member: bool = False
) -> Iterator[dict[str, Any]]:
    """Yield records and gaps in file order. Rows from a gzip member use the member's offset and length."""
    size, offset, gap = stream.seek(0, io.SEEK_END), 0, None
    while offset < size:
        try:
            stream.seek(offset)
            is_compressed = (
                stream.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC and not in_member
            )
            stream.seek(offset)
            rows = (
                _scan_records(_decompress_member(stream, limit), limit, in_member=True)
                if is_compressed
                else [_parse_record(stream, limit)]
            )
        except CorruptRecordError as error:
            gap = gap or {"offset": offset, "damage": str(error)}
            offset = _find_next_record_start(stream, offset + 1)
            continue
        if gap:
            yield gap | {"length": offset - gap["offset"]}
        end, gap = stream.tell(), None
        yield from (row | {"offset": offset, "length": end - offset} for row in rows)
        offset = end
    if gap:
        yield gap | {"length": size - gap["offset"]}


def _find_next_record_start(stream: BinaryIO, offset: int) -> int:
    """Return the offset of the next candidate gzip member or version line, or the end of the file if there is none."""
    while True:
        stream.seek(offset)
        data = stream.read(_READ_BYTES)
        if match := _RECORD_START.search(data):
            return offset + match.start()
        if len(data) < _READ_BYTES:
            return offset + len(data)
        offset += len(data) - len(b"WARC/1.1\r\n")


def _decompress_member(stream: BinaryIO, limit: int) -> BinaryIO:
    """Decompress the gzip member at the current position, leaving the stream at the end of the member."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    content = io.BytesIO()
    while not decompressor.eof:
        data = stream.read(_READ_BYTES)
        if not data:
            raise CorruptRecordError("truncated gzip member")
        try:
            content.write(decompressor.decompress(data))
        except zlib.error as error:
            raise CorruptRecordError("corrupt gzip member") from error
        if content.tell() > limit:
            raise CorruptRecordError("oversized gzip member")
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return content


def _parse_record(stream: BinaryIO, limit: int) -> dict[str, Any]:
    """Parse the uncompressed record at the current position, leaving the stream at the end of the record."""
    headers = _parse_headers(stream)
    if (
        not re.fullmatch("[0-9]{1,18}", headers["content-length"])
        or int(headers["content-length"]) > limit
    ):
        raise CorruptRecordError("bad content length")
    block = stream.read(int(headers["content-length"]))
    if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("wrong length or truncated record")
    _check_digest(headers.get("warc-block-digest"), block, "block")

    http_headers, payload = None, block
    if headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = block.partition(_BLANK_LINE)
    declared_digest = headers.get("warc-payload-digest")
    # For revisit records and truncated or chunked payloads, the declared digest does not describe the stored bytes.
    if (
        "warc-block-digest" not in headers
        and headers["warc-type"] != "revisit"
        and "warc-truncated" not in headers
    ):
        _check_digest(
            None if b"chunked" in (http_headers or b"").lower() else declared_digest,
            payload,
            "payload",
        )
    algorithm, value = _decode_digest(declared_digest)
    return {
        "record_type": headers["warc-type"],
        "record_id": headers["warc-record-id"],
        "refers_to": headers.get("warc-refers-to"),
        "url": headers.get("warc-target-uri"),
        "date": headers["warc-date"],
        "http_headers": (
            None if http_headers is None else http_headers.decode("latin-1")
        ),
        "payload_digest": value.hex() if algorithm == "sha1" else None,
        "payload": payload,
    }


def _parse_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse the headers after the version line, lowercasing names and unfolding indented continuation lines."""
    if not _VERSION_LINE.fullmatch(stream.readline(len(b"WARC/1.1\r\n"))):
        raise CorruptRecordError("no version line")
    fields, remaining_bytes = [], _MAX_HEADER_BYTES
    while (line := stream.readline(remaining_bytes)) != b"\r\n":
        remaining_bytes -= len(line)
        if line.startswith((b" ", b"\t")) and fields:
            line = fields.pop().rstrip() + b" " + line.lstrip(b" \t")
        if not line.endswith(b"\r\n") or b":" not in line:
            raise CorruptRecordError("malformed header")
        fields.append(line)
    pairs = [field.decode(errors="replace").split(":", 1) for field in fields]
    names = [name.lower() for name, _ in pairs]
    # Truncated headers run into the next record's headers, which shows up as duplicate fields.
    if any(names.count(name) > 1 for name in _REQUIRED_HEADERS):
        raise CorruptRecordError("malformed header")
    if any(name not in names for name in _REQUIRED_HEADERS):
        raise CorruptRecordError("missing header")
    return {name.lower(): value.strip() for name, value in pairs}


def _decode_digest(label: str | None) -> tuple[str | None, bytes]:
    """Decode a base32 or hex digest such as ``sha1:...`` to (algorithm, bytes). The algorithm is None if unknown."""
    algorithm, _, value = (label or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256"):
        return None, b""
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise CorruptRecordError("malformed digest") from error


def _check_digest(label: str | None, data: bytes, part_name: str) -> None:
    algorithm, expected_digest = _decode_digest(label)
    if algorithm and hashlib.new(algorithm, data).digest() != expected_digest:
        raise CorruptRecordError(f"wrong {part_name} digest")
