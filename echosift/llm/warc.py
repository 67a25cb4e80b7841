"""Read and write indexed WARC 1.1 archives.

Each record is a separate gzip member whose location is stored in a Parquet index. To read a subset of records, filter
the index. Only the selected byte ranges are requested, after sorting them and coalescing nearby ranges.

Tasks open archives through PyArrow, so the folder can be on any file system that PyArrow supports. Each task attempt
writes uniquely named files, and Spark commits the index rows of only one attempt. A lost executor therefore leaves at
most an orphan file that the index does not reference.
"""

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from typing import Any, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    conv,
    count,
    expr,
    lit,
    lpad,
    octet_length,
    sha1,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from echosift.llm.batches import Batches, bounded_slices, map_batches
from echosift.operators.skew import group_join
from echosift.session import materialize_as_table, get_shuffle_partitions
from echosift.sources.files import list_names, qualify_path

FILE_BYTES = 1 << 30
MAX_GAP_BYTES = 64 << 10
MAX_REQUEST_BYTES = 8 << 20
COMPRESSION_LEVEL = 1

_INDEX_ROWS_PER_BATCH = 10_000
_INDEX_SCHEMA = """page_id long, url string, payload_digest string, payload_bytes long, record_type string, refers_to long,
    file string, offset long, length long"""
_RECORD_SCHEMA = "page_id long, url string, record_type string, refers_to long, date string, payload binary"
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
# The base32 alphabets used by Spark's conv and by RFC 4648.
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


class ByteRange(NamedTuple):
    """The location of a record in an archive file."""

    file: str
    offset: int
    length: int


class Record(NamedTuple):
    """A record's WARC header fields and HTTP response body."""

    fields: dict[str, str]
    payload: bytes


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to a new ``folder`` and return the index.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a ``response`` and the
    others are ``revisit`` records that refer to it. The index contains ``page_id``, ``url``, ``payload_digest``,
    ``payload_bytes``, ``record_type``, ``refers_to`` and the record's location (``file``, ``offset``, ``length``).
    For revisits, ``original`` holds the location of the response.

    Null HTML is written as an empty payload, and a null URL as ``about:blank``. Whitespace and control characters in
    URLs are percent-encoded. Pages are not truncated. Duplicate rows each get a record, so rows tied for the largest id
    are all responses; null ids sort first. Other columns are ignored, and empty input returns an empty index.
    Raises ``FileExistsError`` if the folder is not empty.
    """
    spark = pages.sparkSession
    if list_names(spark, folder):
        raise FileExistsError(f"{folder} is not empty.")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads = pages.select(
        col("page_id").cast("long"), col("url").cast("string"), payload.alias("payload")
    )
    payloads = payloads.withColumn("payload_digest", base32_sha1("payload"))
    duplicates = materialize_as_table(
        payloads.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("payload_digest")
        .agg(F.max(struct("page_id", "url")).alias("latest"), count("*").alias("count"))
        .where("count > 1")
    )
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    write = partial(
        _write,
        folder=qualify_path(spark, folder),
        date=date,
        file_bytes=file_bytes,
        schema=_ddl_to_arrow_schema(_INDEX_SCHEMA),
    )
    entries = materialize_as_table(
        map_batches(
            group_join(payloads, duplicates, ["payload_digest"]), write, _INDEX_SCHEMA
        )
    )
    originals = materialize_as_table(
        entries.groupBy("payload_digest")
        .agg(
            F.max("refers_to").alias("refers_to"),
            F.min(when(entries.refers_to.isNull(), struct(*ByteRange._fields))).alias(
                "original"
            ),
        )
        .where("refers_to IS NOT NULL")
    )
    index = group_join(entries, originals, ["payload_digest", "refers_to"])
    index.select(*entries.columns, "original").write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read the index that `write_archives` wrote to ``folder``."""
    return spark.read.parquet(f"{folder}/index")


def read_records(
    index_rows: DataFrame,
    folder: str,
    max_gap: int = MAX_GAP_BYTES,
    max_request: int = MAX_REQUEST_BYTES,
) -> DataFrame:
    """Read the records referenced by the given index rows.

    ``page_id``, ``url``, ``record_type``, ``refers_to``, ``date`` and ``payload`` all come from the archives; revisits
    resolve to the original payload. Raises ``ValueError`` if a payload does not match the record's digest.
    """
    spark = index_rows.sparkSession
    # Set the partition count explicitly: index rows are far smaller than their records, so Spark must not size tasks by them.
    ranges = (
        index_rows.select(*ByteRange._fields, "original", "payload_bytes")
        .repartition(
            get_shuffle_partitions(spark), "file", expr(f"offset div {max_request}")
        )
        .sortWithinPartitions("file", "offset")
    )
    folder = qualify_path(spark, folder)
    read = partial(
        _read_batches,
        folder=folder,
        max_gap=max_gap,
        max_request=max_request,
        schema=_ddl_to_arrow_schema(_RECORD_SCHEMA),
    )
    return map_batches(ranges, read, _RECORD_SCHEMA)


def base32_sha1(column: str) -> Column:
    """Return the SHA-1 digest of a binary column as uppercase base32."""

    def hex_to_base32(hex_digest: Column) -> Column:
        chunks = (
            lpad(conv(hex_digest.substr(start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
        return translate(concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)

    # Transforming a single-element array binds the hash to a lambda variable, so it is computed only once.
    return transform(array(sha1(column)), hex_to_base32)[0]


def coalesce_ranges(
    ranges: Iterable[ByteRange], max_gap: int, max_request: int
) -> Iterator[list[ByteRange]]:
    """Deduplicate, sort and group byte ranges into read requests with no gap larger than ``max_gap`` bytes."""
    request = []
    for byte_range in sorted(set(ranges)):
        if request and (
            byte_range.file != request[0].file
            or byte_range.offset - request[-1].offset - request[-1].length > max_gap
            or byte_range.offset + byte_range.length - request[0].offset > max_request
        ):
            yield request
            request = []
        request.append(byte_range)
    if request:
        yield request


def _ddl_to_arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def _resolve_filesystem(folder: str) -> tuple[FileSystem, str]:
    # Hadoop paths are not percent-encoded and use the s3a or s3n scheme for S3.
    return FileSystem.from_uri(quote(re.sub("^s3[an]:", "s3:", folder), safe="/:@"))


def _encode_target_uri(url: str | None) -> str:
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url or "about:blank"
    )


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}:{digest}').urn}>"


def _encode_record(page: dict[str, Any], date: str) -> tuple[dict[str, Any], bytes]:
    """Return a page's index entry (without its byte range) and its gzipped WARC record."""
    digest = page["payload_digest"]
    latest = page["latest"]
    payload = page.pop("payload")
    is_revisit = latest is not None and latest["page_id"] != page["page_id"]
    block = _HTTP_HEADER_TEMPLATE.format(len(payload)).encode() + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page["page_id"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(latest["page_id"], digest),
            "WARC-Refers-To-Target-URI": _encode_target_uri(latest["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": latest["page_id"],
        }
    header = "\r\n".join(
        [
            "WARC/1.1",
            *(
                f"{name}: {value}"
                for name, value in fields.items()
                if value is not None
            ),
        ]
    )
    refers_to = fields.get("Refers-To-Page-ID")
    entry = {
        "payload_bytes": len(payload),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to,
    }
    return page | entry, gzip.compress(
        header.encode() + _BLANK_LINE + block + _BLANK_LINE, COMPRESSION_LEVEL, mtime=0
    )


def _decode_record(gzip_member: bytes) -> Record:
    header, _, body = gzip.decompress(gzip_member).partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    if not version.startswith("WARC/"):
        raise ValueError("The index points at something that is not a WARC record.")
    fields = dict(line.split(": ", 1) for line in lines)
    return Record(
        fields, body[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    )


def _write(
    batches: Batches, folder: str, date: str, file_bytes: int, schema: pa.Schema
) -> Batches:
    fs, path = _resolve_filesystem(folder)
    records = (
        _encode_record(page.as_py(), date)
        for batch in batches
        for page in batch.to_struct_array()
    )
    for first_record in records:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        offset = 0
        entries = []
        fs.create_dir(path)
        with fs.open_output_stream(
            f"{path}/{filename}", compression=None, buffer_size=1 << 20
        ) as archive:
            for entry, gzip_member in chain([first_record], records):
                archive.write(gzip_member)
                entries.append(
                    entry | ByteRange(filename, offset, len(gzip_member))._asdict()
                )
                offset += len(gzip_member)
                if offset >= file_bytes:
                    break
                if len(entries) == _INDEX_ROWS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(entries, schema)
                    entries = []
        yield pa.RecordBatch.from_pylist(entries, schema)


def _fetch_records(
    folder: str, requests: Iterable[list[ByteRange]]
) -> Iterator[tuple[ByteRange, Record]]:
    fs, path = _resolve_filesystem(folder)
    for filename, file_requests in groupby(requests, lambda request: request[0].file):
        with fs.open_input_file(f"{path}/{filename}") as archive:
            for request in file_requests:
                start = request[0].offset
                data = archive.read_at(
                    request[-1].offset + request[-1].length - start, start
                )
                for byte_range in request:
                    yield byte_range, _decode_record(
                        data[
                            byte_range.offset
                            - start : byte_range.offset
                            - start
                            + byte_range.length
                        ]
                    )


def _record_to_row(record: Record, payload: bytes) -> dict[str, Any]:
    fields = record.fields
    if (
        fields["WARC-Payload-Digest"]
        != f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"
    ):
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest."
        )
    ids = {
        "page_id": fields.get("Page-ID"),
        "refers_to": fields.get("Refers-To-Page-ID"),
    }
    return {name: value and int(value) for name, value in ids.items()} | {
        "url": fields["WARC-Target-URI"],
        "record_type": fields["WARC-Type"],
        "date": fields["WARC-Date"],
        "payload": payload,
    }


def _read_batches(
    batches: Batches, folder: str, max_gap: int, max_request: int, schema: pa.Schema
) -> Batches:
    for batch in batches:
        for chunk in bounded_slices(
            batch["payload_bytes"].to_numpy(), 2 * MAX_REQUEST_BYTES
        ):
            entries = batch[chunk].to_pylist()
            record_ranges = [
                ByteRange(entry["file"], entry["offset"], entry["length"])
                for entry in entries
            ]
            payload_ranges = [
                ByteRange(**entry["original"]) if entry["original"] else location
                for entry, location in zip(entries, record_ranges)
            ]
            records = dict(
                _fetch_records(
                    folder,
                    coalesce_ranges(
                        record_ranges + payload_ranges, max_gap, max_request
                    ),
                )
            )
            pages = [
                _record_to_row(records[location], records[source].payload)
                for location, source in zip(record_ranges, payload_ranges)
            ]
            yield pa.RecordBatch.from_pylist(pages, schema)
