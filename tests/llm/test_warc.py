import base64
import gzip
import hashlib
import re
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import struct

from echosift.llm.warc import (
    ByteRange,
    coalesce_ranges,
    read_index,
    read_records,
    write_archives,
)
from tests.llm.corpus import frame, prose, with_clashing_columns

SCHEMA = "page_id long, url string, html string"
PAGES = [
    *(
        (page_id, f"https://example.org/{page_id}", f"<p>{prose(page_id)}</p>")
        for page_id in range(100, 160)
    ),
    *(
        (page_id, "https://example.org/404", "<p>Not found</p>")
        for page_id in range(200, 240)
    ),
    (1, None, None),
    (2, "", ""),
    (
        3,
        "https://example.org/a b\r\nWARC-Type: x",
        "é\x00\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ),
    (4, "https://example.org/long", "long " * 1_000_000),
    (5, "https://example.org/twice", "twice"),
    (5, "https://example.org/twice", "twice"),
    (None, "https://example.org/none", "twice"),
    (0, "https://example.org/zero", "zero"),
    (-1, "https://example.org/zero", "zero"),
]
REFERS_TO = {**dict.fromkeys(range(200, 239), 239), 1: 2, None: 5, -1: 0}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("warc") / "a crawl"
    write_archives(
        with_clashing_columns(frame(spark, PAGES, SCHEMA)),
        str(archive_dir),
        file_bytes=4000,
    )
    return archive_dir


@pytest.mark.parametrize("max_gap, max_request", [(0, 1), (1 << 16, 1 << 20)])
def test_all_pages_round_trip(spark, folder, max_gap, max_request):
    records = read_records(
        read_index(spark, str(folder)), str(folder), max_gap, max_request
    ).collect()

    assert Counter(
        (row.page_id, bytes(row.payload), row.refers_to, row.record_type)
        for row in records
    ) == Counter(
        (
            page_id,
            (html or "").encode(),
            REFERS_TO.get(page_id),
            "revisit" if page_id in REFERS_TO else "response",
        )
        for page_id, _, html in PAGES
    )


def test_index_covers_files_with_contiguous_well_formed_records(spark, folder):
    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    offsets = Counter()
    for entry in read_index(spark, str(folder)).orderBy("file", "offset").collect():
        member = (folder / entry.file).read_bytes()[
            entry.offset : entry.offset + entry.length
        ]
        header, _, body = gzip.decompress(member).partition(b"\r\n\r\n")
        payload = payloads[entry.page_id]

        assert (
            entry.offset == offsets[entry.file]
            and header.startswith(b"WARC/1.1\r\n")
            and header.count(b"\nWARC-Type") == 1
        )
        assert len(body) == int(re.search(rb"Content-Length: (\d+)", header)[1]) + 4
        assert body.endswith(
            b"\r\n\r\n"
            + (payload if entry.record_type == "response" else b"")
            + b"\r\n\r\n"
        )
        assert (
            entry.payload_digest
            == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        )
        offsets[entry.file] += entry.length
    assert (
        offsets == {path.name: path.stat().st_size for path in folder.glob("*.warc.gz")}
        and len(offsets) > 8
    )


def test_reads_revisit_record_without_selecting_original(spark, folder):
    (record,) = read_records(
        read_index(spark, str(folder)).filter("page_id = 200"), str(folder)
    ).collect()

    assert (record.url, record.payload) == (
        "https://example.org/404",
        b"<p>Not found</p>",
    )


def test_payload_digest_mismatch_raises(spark, folder):
    index = read_index(spark, str(folder))
    wrong_range = (
        index.filter("page_id = 100").select(struct(*ByteRange._fields)).scalar()
    )

    with pytest.raises(PythonException, match="does not match"):
        read_records(
            index.filter("page_id = 200").withColumn("original", wrong_range),
            str(folder),
        ).collect()


def test_coalesces_nearby_ranges_up_to_max_request_size():
    ranges = [ByteRange("a", offset, 10) for offset in (100, 0, 10, 25, 10, 35, 45)] + [
        ByteRange("b", 110, 10)
    ]

    requests = [
        [byte_range.offset for byte_range in request]
        for request in coalesce_ranges(ranges, 5, 50)
    ]

    assert requests == [[0, 10, 25, 35], [45], [100], [110]]


def test_empty_input_writes_empty_index_and_overwrite_raises(spark, tmp_path):
    empty_df = frame(spark, [], SCHEMA)

    assert (
        read_records(write_archives(empty_df, str(tmp_path)), str(tmp_path)).collect()
        == []
    )
    with pytest.raises(FileExistsError):
        write_archives(empty_df, str(tmp_path))
