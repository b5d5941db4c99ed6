"""Write pages as WARC 1.1 records and read archives of any size in parallel.

A task that starts mid-file cannot distinguish a record's first line from the same bytes inside a payload, which may
itself contain a whole archive. Reading therefore takes three steps:

1. Each task scans its byte range for candidate records and computes the offset where each one's successor must start.
2. Only candidates reachable from the start of the file are real records. Pointer jumping finds them in logarithmic
   time: locally within each range, and across ranges by joining on the few offsets where chains enter a range.
3. Each task reads the records that start in its range. Payloads are never shuffled.

In ``*.gz`` files each record is a separate gzip member, as written by crawlers. The candidates are then the members
that decompress to exactly one record; a compressed archive nested in a payload can still produce false positives.

Ranges are read with ``pyarrow.fs``, so archives must be stored on a shared mount, HDFS, S3 or GCS.
"""

import re
import zlib
from collections.abc import Iterable, Iterator, Sequence
from datetime import UTC, datetime
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    inline,
    least,
    lit,
    lower,
    md5,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    sha2,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from cartcast.operators.joins import fits_broadcast, lookup_join
from cartcast.sources.layout import task_count
from cartcast.sources.store import materialize

PAGE_ID_FIELD = "WARC-Page-ID"
RANGE_BYTES = 8 * 2**20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DOUBLE_CRLF = b"\r\n\r\n"
_MAGIC = re.compile(rb"WARC/1\.[01]\r\n")
_CONTENT_LENGTH = re.compile(rb"\r\n(?i:content-length):[ \t]*(\d{1,18})[ \t]*\r\n")
_READ_AHEAD = 2**14

_GZIP_SUFFIX = ".gz"
_GZIP_MAGIC = re.compile(rb"\x1f\x8b\x08")
_GZIP_FORMAT = 16 + zlib.MAX_WBITS
_GZIP_READ_AHEAD = 2**20

_OFFSETS_TYPE = pa.list_(pa.int64())
_RANGE_FIELDS = [
    ("file", pa.string()),
    ("size", pa.int64()),
    ("start", pa.int64()),
    ("end", pa.int64()),
]
_CANDIDATE_SCHEMA = pa.schema(
    [
        *_RANGE_FIELDS,
        ("offsets", _OFFSETS_TYPE),
        ("successors", _OFFSETS_TYPE),
        ("exits", _OFFSETS_TYPE),
    ]
)
_NAMED_FIELDS = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "target_uri": "warc-target-uri",
    "refers_to": "warc-refers-to",
}
_RECORD_SCHEMA = pa.schema(
    [
        ("file", pa.string()),
        ("offset", pa.int64()),
        *((name, pa.string()) for name in _NAMED_FIELDS),
        ("headers", pa.map_(pa.string(), pa.string())),
        ("payload", pa.binary()),
    ]
)


def _record_id(page_id: Column) -> Column:
    """Build a name-based UUID from the page id and payload digest, so a revisit can derive its original's id."""
    name_hash = md5(concat_ws(":", page_id.cast("string"), F.hex("digest")))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _serialize_record(fetched_at: datetime, content_type: str) -> Column:
    """Serialize a WARC record without its two trailing CRLFs. Header fields with null values are omitted."""
    is_revisit = coalesce(col("id") > col("first_id"), lit(False))
    http_prefix = lit(
        f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: "
    )
    body = when(is_revisit, "").otherwise(col("payload").cast("string"))
    block = concat(
        http_prefix, octet_length("payload").cast("string"), lit("\r\n\r\n"), body
    )
    escaped_url = replace(replace("url", lit("\r"), lit("%0D")), lit("\n"), lit("%0A"))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(col("id")),
        "WARC-Date": lit(fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": coalesce(escaped_url, lit("about:blank")),
        PAGE_ID_FIELD: col("id"),
        "WARC-Payload-Digest": concat(lit("sha256:"), lower(F.hex("digest"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("first_id"))),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(block),
    }
    header_lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), block)


def write_warc(
    pages: DataFrame,
    folder: str,
    fetched_at: datetime | None = None,
    min_revisit_bytes: int = 100,
    content_type: str = "text/html; charset=utf-8",
    id_column: str = "page_id",
    url_column: str = "url",
    payload_column: str = "html",
) -> None:
    """Write one WARC record per row to a new ``folder``, storing the row's integer id in ``PAGE_ID_FIELD``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is written as a response,
    and the others as revisit records that refer to it and have no payload. Spark's text writer commits the files, so a
    failed task leaves no partial archive; the files are named ``part-*.txt``. ``fetched_at`` defaults to now.

    Payloads may be strings (written as UTF-8) or binary, of any length; null is written as empty. A null URL becomes
    ``about:blank``, and line breaks in URLs are percent-encoded. Rows with a null id, and all rows tied for the
    smallest id, are responses. Other columns are ignored, and empty input writes no records.
    """
    payload = coalesce(col(payload_column).cast("binary"), lit(b""))
    page_id = col(id_column).cast("long").alias("id")
    url = col(url_column).alias("url")
    hashed_pages = pages.select(page_id, url, payload.alias("payload")).withColumn(
        "digest", unhex(sha2("payload", 256))
    )
    by_digest = hashed_pages.where(
        octet_length("payload") >= min_revisit_bytes
    ).groupBy("digest")
    duplicates = by_digest.agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    ).where("first_id < last_id")
    duplicates = materialize(duplicates.drop("last_id"))
    with_first_id = lookup_join(
        hashed_pages, duplicates, ["digest"], "left", small=fits_broadcast(duplicates)
    )
    records = with_first_id.select(
        _serialize_record(fetched_at or datetime.now(UTC), content_type)
    )
    records.write.text(folder, compression="none", lineSep=_DOUBLE_CRLF.decode())


def _read_byte_range(file: str, start: int, end: int) -> bytes:
    filesystem, path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", file), safe=":/@")
    )
    with filesystem.open_input_file(path) as stream:
        return stream.read_at(end - start, start)


def _find_plain_candidates(
    file: str, size: int, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield the offset and successor offset of each candidate record header in an uncompressed byte range."""
    data = _read_byte_range(file, start, min(end + _READ_AHEAD, size))
    header_end, length_match = -1, None
    for pos in [
        match.start() for match in _MAGIC.finditer(data) if match.start() < end - start
    ]:
        # False positives may share a header terminator and Content-Length; reuse them to avoid rescanning bytes.
        if pos > header_end:
            while (header_end := data.find(_DOUBLE_CRLF, pos)) < 0:
                if start + len(data) >= size:
                    return
                data += _read_byte_range(
                    file, start + len(data), min(start + 2 * len(data), size)
                )
            length_match = _CONTENT_LENGTH.search(data, pos, header_end + 2)
        elif length_match and length_match.start() < pos:
            length_match = _CONTENT_LENGTH.search(data, pos, header_end + 2)
        if length_match:
            yield start + pos, start + header_end + int(length_match[1]) + 2 * len(
                _DOUBLE_CRLF
            )


def _parse_record_size(record: bytearray) -> int | None:
    """Return the record size declared by the header, 0 if the header is invalid, or None if more bytes are needed."""
    if len(record) >= len(b"WARC/1.1\r\n") and not _MAGIC.match(record):
        return 0
    if (header_end := record.find(_DOUBLE_CRLF)) < 0:
        return None
    length_match = _CONTENT_LENGTH.search(record, 0, header_end + 2)
    return (
        header_end + int(length_match[1]) + 2 * len(_DOUBLE_CRLF) if length_match else 0
    )


def _gzip_member_size(blocks: Iterable[bytes]) -> int | None:
    """Return the compressed size of the leading gzip member, or None unless it is complete and holds one record."""
    decompressor = zlib.decompressobj(_GZIP_FORMAT)
    record = bytearray()
    bytes_read = 0
    declared_size = None
    for block in blocks:
        try:
            record += decompressor.decompress(block)
        except zlib.error:
            return None
        bytes_read = bytes_read + len(block)
        declared_size = declared_size or _parse_record_size(record)
        if decompressor.eof or (
            declared_size is not None and len(record) > declared_size
        ):
            break
    return (
        bytes_read - len(decompressor.unused_data)
        if decompressor.eof and len(record) == declared_size
        else None
    )


def _find_gzip_candidates(
    file: str, size: int, start: int, end: int
) -> Iterator[tuple[int, int]]:
    """Yield the offset and successor offset of each gzip member in the range that decompresses to a record."""
    data = _read_byte_range(file, start, min(end + _READ_AHEAD, size))

    def iter_blocks(pos: int) -> Iterator[bytes]:
        for block_start in range(pos, len(data), _READ_AHEAD):
            yield data[block_start : block_start + _READ_AHEAD]
        for block_start in range(start + len(data), size, _GZIP_READ_AHEAD):
            yield _read_byte_range(
                file, block_start, min(block_start + _GZIP_READ_AHEAD, size)
            )

    for match in _GZIP_MAGIC.finditer(data):
        if (offset := start + match.start()) < end and (
            member_size := _gzip_member_size(iter_blocks(match.start()))
        ):
            yield offset, offset + member_size


def _resolve_offset_chains(
    offsets: np.ndarray, successors: np.ndarray, entry: int = -1
) -> tuple[np.ndarray, np.ndarray]:
    """Use pointer jumping in one range to find each candidate's exit offset and its reachability from ``entry``."""
    match_indices = np.minimum(np.searchsorted(offsets, successors), len(offsets) - 1)
    next_indices = np.where(
        offsets[match_indices] == successors, match_indices, np.arange(len(offsets))
    )
    reachable = offsets == entry
    for _ in range(len(offsets).bit_length()):
        reachable[next_indices[reachable]] = True
        next_indices = next_indices[next_indices]
    return successors[next_indices], reachable


def _scan_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for byte_range in batch.to_pylist():
            find_candidates = (
                _find_gzip_candidates
                if byte_range["file"].endswith(_GZIP_SUFFIX)
                else _find_plain_candidates
            )
            offsets, successors = (
                np.array(list(find_candidates(**byte_range)), np.int64).reshape(-1, 2).T
            )
            chains = {
                "offsets": offsets,
                "successors": successors,
                "exits": _resolve_offset_chains(offsets, successors)[0],
            }
            yield pa.RecordBatch.from_pylist([byte_range | chains], _CANDIDATE_SCHEMA)


def _find_entry_offsets(candidates: DataFrame, max_ranges_per_file: int) -> DataFrame:
    """Return ``file, entry``: the first offset in each range that is reachable from the start of the file."""
    edges = candidates.select(
        "file",
        "size",
        "end",
        inline(arrays_zip("offsets", "exits")).alias("entry", "ahead"),
    )
    edges = edges.where("ahead >= end AND ahead < size").select(
        "file", "entry", "ahead"
    )
    file_starts = candidates.where("start = 0").selectExpr("file", "start AS entry")
    entries = file_starts.union(edges.select("file", "ahead")).distinct()
    chain = entries.join(edges, ["file", "entry"], "left").withColumn(
        "reached", col("entry") == 0
    )
    for _ in range((max_ranges_per_file - 1).bit_length()):
        chain = materialize(chain)
        next_hops = chain.selectExpr("file", "entry AS ahead", "ahead AS further")
        reachable = chain.where("reached").selectExpr(
            "file", "ahead AS entry", "true AS hit"
        )
        chain = lookup_join(
            chain.join(reachable, ["file", "entry"], "left"),
            next_hops,
            ["file", "ahead"],
            "left",
        )
        chain = chain.selectExpr(
            "file", "entry", "further AS ahead", "reached OR hit IS NOT NULL AS reached"
        )
    return chain.where("reached").select("file", "entry")


def _parse_record(record: bytes) -> dict:
    header, _, block = record.removesuffix(_DOUBLE_CRLF).partition(_DOUBLE_CRLF)
    header_lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    headers = {
        name.lower(): value.strip(" \t")
        for name, _, value in (line.partition(":") for line in header_lines)
    }
    is_http = headers.get("content-type", "").lower().startswith("application/http")
    named_fields = {
        column: headers.get(field) for column, field in _NAMED_FIELDS.items()
    }
    return named_fields | {
        "headers": headers,
        "payload": block.partition(_DOUBLE_CRLF)[2] if is_http else block,
    }


def _iter_records(
    file: str,
    size: int,
    end: int,
    entry: int,
    offsets: list[int],
    successors: list[int],
) -> Iterator[dict]:
    starts = np.array(offsets, np.int64)
    ends = np.array(successors, np.int64)
    reachable = _resolve_offset_chains(starts, ends, entry)[1] & (ends <= size)
    data = _read_byte_range(file, entry, int(ends[reachable].max(initial=entry)))
    position = entry
    for offset, successor in zip(starts[reachable].tolist(), ends[reachable].tolist()):
        raw_bytes = data[offset - entry : successor - entry]
        record = (
            zlib.decompress(raw_bytes, _GZIP_FORMAT)
            if file.endswith(_GZIP_SUFFIX)
            else raw_bytes
        )
        if not record.endswith(_DOUBLE_CRLF):
            break
        position = successor
        yield {"file": file, "offset": offset} | _parse_record(record)
    if position < end:
        raise ValueError(f"{file} has no whole WARC record at offset {position}")


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_index in range(len(batch)):
            yield pa.RecordBatch.from_pylist(
                list(_iter_records(**batch.slice(row_index, 1).to_pylist()[0])),
                _RECORD_SCHEMA,
            )


def read_warc(
    spark: SparkSession, path: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Read all WARC records under ``path``.

    Returns ``file, offset, record_id, record_type, target_uri, refers_to, headers, payload``. Keys in ``headers`` are
    lowercase. The payload of an HTTP message is its raw body. Offsets are byte positions in the file as stored.

    Each task holds one range and one record at a time. Empty files yield no records. A corrupt or truncated file fails
    the job and reports the offset, rather than silently dropping the remaining records. A file compressed as a single
    stream also fails, because it is not splittable.
    """
    files = (
        spark.read.load(path, "binaryFile")
        .selectExpr("path AS file", "length AS size")
        .where("size > 0")
    )
    ranges_per_file = ceil(col("size") / range_bytes)
    total_ranges, max_ranges_per_file = files.agg(
        F.sum(ranges_per_file), F.max(ranges_per_file)
    ).first()
    num_partitions = task_count(spark, total_ranges or 0)
    ranges = files.withColumn(
        "start", explode(sequence(lit(0), col("size") - 1, lit(range_bytes)))
    )
    ranges = ranges.withColumn(
        "end", least(col("start") + range_bytes, "size")
    ).repartition(num_partitions)
    candidates = materialize(
        ranges.mapInArrow(_scan_ranges, from_arrow_schema(_CANDIDATE_SCHEMA))
    )

    entries = _find_entry_offsets(candidates, max_ranges_per_file or 1).withColumn(
        "start", col("entry") - col("entry") % range_bytes
    )
    ranges_to_read = candidates.join(entries, ["file", "start"]).drop("start", "exits")
    return ranges_to_read.repartition(num_partitions).mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(
    records: DataFrame, columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Fill each revisit's ``columns`` from the record it refers to, or with nulls if that record is missing.

    ``records`` is scanned more than once, so if payloads are not needed, prune the columns and materialize it first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    originals = records.where(~is_revisit).select(
        col("record_id").alias("refers_to"), *columns
    )
    originals = originals.dropDuplicates(["refers_to"])
    revisits = lookup_join(
        records.where(is_revisit).drop(*columns), originals, ["refers_to"], "left"
    )
    return records.where(~is_revisit).unionByName(revisits)
