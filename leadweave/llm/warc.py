"""Write web pages to WARC 1.1 files and read records back with their byte offsets."""

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime
from functools import partial
from itertools import chain, count

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadweave.llm.storage import qualify_path, new_file, open_file
from leadweave.sources.files import HadoopPath

_GZIP = 16 + zlib.MAX_WBITS
_GZIP_MAGIC = b"\x1f\x8b\x08"
_VERSION = re.compile(rb"WARC/1\.[01]\r\n")
_BLANK_LINE = b"\r\n\r\n"
_PEEK_BYTES = 1_024
_HEADER_BYTES = 1 << 16
_BLOCK_BYTES = 1 << 22
_RECORD = pa.schema(
    {
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "digest": pa.binary(),
        "is_intact": pa.bool_(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "content": pa.binary(),
    }
)


def write_warc(
    pages: DataFrame, folder: str, archived_at: datetime, file_bytes: int = 1 << 30
) -> DataFrame:
    """Write pages (``page_id``, ``url``, ``html``) to WARC files.

    Returns ``file``, ``records`` and ``bytes`` for each file. Files are written lazily, when the
    result is computed. Each partition writes its own files, with one gzip member per record, and
    task retries are idempotent. ``archived_at`` is in UTC. Raises ``FileExistsError`` if
    ``folder`` already contains WARC files.

    Every row becomes a record, including duplicates and pages of any length. Null HTML is written
    as empty content, a null URL is omitted from the header, and other columns are ignored. Empty
    input produces no files.
    """
    spark = pages.sparkSession
    folder = qualify_path(spark, folder)
    if HadoopPath(spark, folder).exists() and _list_files(spark, folder).inputFiles():
        raise FileExistsError(f"{folder} holds WARC files already.")
    date = f"{archived_at:%Y-%m-%dT%H:%M:%SZ}"
    write = partial(_write_partition, folder=folder, date=date, file_bytes=file_bytes)
    columns = ["page_id", "url", "html"]
    sorted_pages = pages.select(*columns).sortWithinPartitions(*columns)
    binary_pages = sorted_pages.withColumn("html", F.col("html").cast("binary"))
    return binary_pages.mapInArrow(write, "file string, records bigint, bytes bigint")


def read_warc(
    spark: SparkSession,
    folder: str,
    *,
    with_content: bool = True,
    split_bytes: int = 1 << 27,
) -> DataFrame:
    """Read the ``*.warc`` and per-record gzipped ``*.warc.gz`` files under ``folder``.

    The output covers every byte exactly once. Each row has ``file``, ``offset``, ``length``, the
    SHA-256 ``digest`` of the stored bytes, ``is_intact``, ``record_id``, ``target_uri`` and
    ``content``. Corrupt data between record starts produces a row with null content instead of
    failing the read. Record starts are detected without context, so each task can read its own
    ``split_bytes`` of a file. As a result, an uncompressed archive nested in a record is split
    across several rows.
    """
    root = qualify_path(spark, folder)
    starts = F.sequence(
        F.lit(0), F.greatest(F.col("length") - 1, F.lit(0)), F.lit(split_bytes)
    )
    splits = _list_files(spark, root).select("path", F.explode(starts).alias("start"))
    read = partial(
        _read_splits, root=root, split_bytes=split_bytes, with_content=with_content
    )
    partitioned_splits = splits.repartitionByRange(
        max(splits.count(), 1), "path", "start"
    )
    return partitioned_splits.mapInArrow(read, from_arrow_schema(_RECORD))


def _list_files(spark: SparkSession, folder: str) -> DataFrame:
    reader = spark.read.format("binaryFile")
    return reader.load(
        folder, pathGlobFilter="*.{warc,warc.gz}", recursiveFileLookup=True
    )


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, date: str, file_bytes: int
) -> Iterator[pa.RecordBatch]:
    pages = (page for batch in batches for page in zip(*batch.columns))
    members = (_record(*(value.as_py() for value in page), date) for page in pages)
    for file_index, first_member in zip(count(), members):
        name = f"pages-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.gz"
        record_count = size = 0
        with new_file(f"{folder}/{name}") as stream:
            for member in chain([first_member], members):
                record_count, size = record_count + 1, size + stream.write(member)
                if size >= file_bytes:
                    break
        yield pa.record_batch(
            {"file": [name], "records": [record_count], "bytes": [size]}
        )


def _record(
    page_id: int | None, url: str | None, html: bytes | None, date: str
) -> bytes:
    content = html or b""
    fields = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {url} {date}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url
        and re.sub(r"[\x00- ]", lambda m: f"%{ord(m[0]):02X}", url),
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": str(len(content)),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value),
    ]
    record = "\r\n".join(lines).encode() + _BLANK_LINE + content + _BLANK_LINE
    return zlib.compress(record, wbits=_GZIP)


def _read_splits(
    batches: Iterator[pa.RecordBatch], root: str, split_bytes: int, with_content: bool
) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        path, start = split["path"], split["start"]
        is_gzipped, rows, buffered_bytes = path.endswith(".gz"), [], 0
        with open_file(path) as stream:
            for offset, span in _iter_record_spans(
                stream, start, start + split_bytes, is_gzipped
            ):
                file_info = {"file": path.removeprefix(f"{root}/")}
                rows += [
                    file_info | row
                    for row in _parse_record_span(
                        offset, span, is_gzipped, with_content
                    )
                ]
                buffered_bytes += len(span)
                if buffered_bytes >= _BLOCK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _RECORD)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, _RECORD)


def _iter_record_spans(
    stream: pa.NativeFile, start: int, end: int, is_gzipped: bool
) -> Iterator[tuple[int, bytes]]:
    """Yield the offset and bytes of each record span that starts in ``start:end``.

    A span runs to the next record start or the end of the file, even if that is past ``end``.
    """
    magic = _GZIP_MAGIC if is_gzipped else b"WARC/1."
    stream.seek(start)
    buffer = bytearray()
    scan_pos = 0
    is_last_block = False
    span_start = 0 if start == 0 else None
    while not is_last_block and (span_start is not None or start + scan_pos < end):
        block = stream.read(_BLOCK_BYTES)
        buffer += block
        is_last_block = len(block) < _BLOCK_BYTES
        limit = len(buffer) if is_last_block else len(buffer) - _PEEK_BYTES
        while 0 <= (pos := buffer.find(magic, scan_pos)) < limit:
            scan_pos = pos + 1
            if pos != span_start and _is_record_start(
                buffer[pos : pos + _PEEK_BYTES], is_gzipped
            ):
                if span_start is not None:
                    yield start + span_start, bytes(buffer[span_start:pos])
                if start + pos >= end:
                    return
                span_start = pos
        scan_pos = max(scan_pos, limit)
        consumed = scan_pos if span_start is None else span_start
        del buffer[:consumed]
        start = start + consumed
        scan_pos = scan_pos - consumed
        span_start = None if span_start is None else 0
    if span_start is not None and buffer:
        yield start + span_start, bytes(buffer[span_start:])


def _is_record_start(prefix: bytearray, is_gzipped: bool) -> bool:
    try:
        first_line = (
            zlib.decompressobj(_GZIP).decompress(prefix, 10) if is_gzipped else prefix
        )
    except zlib.error:
        return False
    return _VERSION.match(first_line) is not None


def _parse_record_span(
    offset: int, span: bytes, is_gzipped: bool, with_content: bool
) -> Iterator[dict]:
    """Yield a row for the record at the start of a span, and another for any trailing bytes."""
    record, end = _inflate(span, with_content) if is_gzipped else (span, None)
    header, _, body = record.partition(_BLANK_LINE)
    lines = (
        header.decode(errors="replace").split("\r\n") if _VERSION.match(header) else []
    )
    pairs = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in pairs}
    size = re.fullmatch("[0-9]{1,18}", fields.get("content-length", ""))
    size = int(size[0]) if size else None
    if not is_gzipped and size is not None and body.startswith(_BLANK_LINE, size):
        end = len(header) + size + 2 * len(_BLANK_LINE)

    def describe_byte_range(start: int, stop: int) -> dict:
        digest = hashlib.sha256(span[start:stop]).digest()
        return {"offset": offset + start, "length": stop - start, "digest": digest}

    is_intact = end is not None and size is not None
    end = end if is_intact else len(span)
    yield describe_byte_range(0, end) | {
        "is_intact": is_intact,
        "record_id": fields.get("warc-record-id"),
        "target_uri": fields.get("warc-target-uri"),
        "content": body[:size] if is_intact and with_content else None,
    }
    if end < len(span):
        yield describe_byte_range(end, len(span)) | {"is_intact": False}


def _inflate(compressed: bytes, keep_all: bool) -> tuple[bytes, int | None]:
    """Decompress a gzip member and return its content and compressed length.

    Only a prefix of the content is returned unless ``keep_all`` is set. The length is ``None`` if
    the member is corrupt or truncated.
    """
    inflater = zlib.decompressobj(_GZIP)
    chunks = []
    pending = compressed
    try:
        while not inflater.eof and (
            chunk := inflater.decompress(pending, _BLOCK_BYTES)
        ):
            pending = inflater.unconsumed_tail
            if keep_all or not chunks:
                chunks.append(chunk if keep_all else chunk[:_HEADER_BYTES])
    except zlib.error:
        return b"".join(chunks), None
    return b"".join(chunks), (
        len(compressed) - len(inflater.unused_data) if inflater.eof else None
    )
