import base64
import gzip
import hashlib
import random
import re
import zlib
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests.llm.corpus import collect_multiset, pages, with_conflicting_columns
from webstrata.llm.warc import (
    RECORDS_SCHEMA,
    Archive,
    index_records,
    read_warc,
    write_warc,
)

LONG_HTML = "<p>é</p>" * 300_000
# A synthetic payload that mimics a WARC record boundary.
WARC_LIKE_PAYLOAD = "a\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\nb\r\n\r\n\r\n"
PAGES = [
    (1, "https://a.test/", "same"),
    (9, "https://b.test/", "same"),
    (9, "https://b.test/", "same"),
    (None, "https://c.test/", "same"),
    (2, None, None),
    (3, "https://d.test/a b\r\nWARC-Type: revisit", ""),
    (4, "https://e.test/", WARC_LIKE_PAYLOAD),
    (5, "https://f.test/ü", LONG_HTML),
]


def record(block: bytes, kind: bytes = b"resource") -> bytes:
    return b"WARC/1.0\r\nwarc-type:  %s\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n" % (
        kind,
        len(block),
        block,
    )


def read_raw_records(warc_dir) -> list[bytes]:
    """The records of a folder's files, cut only by their declared lengths."""
    data = b"".join(
        gzip.decompress(file.read_bytes()) for file in warc_dir.glob("*.gz")
    )
    records = []
    while data:
        end = (
            data.index(b"\r\n\r\n")
            + 4
            + int(re.search(rb"(?i)content-length: (\d+)", data)[1])
            + 4
        )
        assert data.startswith(b"WARC/1.") and data[end - 4 : end] == b"\r\n\r\n"
        records.append(data[:end])
        data = data[end:]
    return sorted(records)


def length_and_digest(html: str) -> tuple:
    return (
        len(html.encode()),
        base64.b32encode(hashlib.sha1(html.encode()).digest()).decode(),
    )


def test_pages_round_trip_with_revisits_resolved(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write_pages(
        with_conflicting_columns(pages(spark, PAGES)), datetime(2025, 1, 6, tzinfo=UTC)
    )
    write_warc(archive.records(), str(tmp_path / "files"))
    index = index_records(read_warc(spark, str(tmp_path / "files")))
    assert collect_multiset(
        index, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    ) == Counter(
        [
            (page_id, *length_and_digest("same"), "revisit", 9)
            for page_id in (1, 9, None)
        ]
        + [
            (page_id, *length_and_digest(html), "response", None)
            for page_id, html in [(9, "same"), (4, WARC_LIKE_PAYLOAD), (5, LONG_HTML)]
        ]
        + [
            (2, *length_and_digest(""), "revisit", 3),
            (3, *length_and_digest(""), "response", None),
        ]
    )
    assert {
        ("about:blank",),
        ("https://d.test/a%20b%0D%0AWARC-Type:%20revisit",),
    } < set(collect_multiset(index, "url"))
    payload_rows = pq.read_table(tmp_path / "payloads").to_pylist()
    assert sorted(row["payload"].decode() for row in payload_rows) == sorted(
        ["same", WARC_LIKE_PAYLOAD, LONG_HTML]
    )
    assert all(
        row["sha256"] == hashlib.sha256(row["payload"]).digest() for row in payload_rows
    )
    raw_records = read_raw_records(tmp_path / "files")
    assert len(raw_records) == len(PAGES) and all(
        b"\r\nWARC-Date: 2025-01-06T00:00:00Z\r\n" in raw_record
        for raw_record in raw_records
    )
    assert len(
        {
            re.search(rb"WARC-Record-ID: (\S+)", raw_record)[1]
            for raw_record in raw_records
        }
    ) == len(PAGES)


def test_small_payloads_are_deduplicated_without_revisit_records(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write_pages(
        pages(
            spark,
            [(1, "", "four"), (2, "", "four"), (3, "", "five!"), (4, "", "five!")],
        ),
        None,
        5,
    )
    index = index_records(archive.records())
    assert set(collect_multiset(index, "page_id", "refers_to")) == {
        (1, None),
        (2, None),
        (3, 4),
        (4, None),
    }
    assert pq.read_table(tmp_path / "payloads").num_rows == 2


def test_external_records_round_trip_byte_for_byte(spark, tmp_path):
    rng = random.Random(0)
    input_records = [
        record(bytes(rng.choices(b"\r\n\r\n\xff\0", k=rng.randint(0, 14))))
        for _ in range(3_000)
    ]
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, input_records)))
    archive = Archive(spark, str(tmp_path / "archive"))
    archive.write_records(read_warc(spark, str(tmp_path / "in.warc.gz")))
    write_warc(archive.records(), str(tmp_path / "out"))
    assert read_raw_records(tmp_path / "out") == sorted(input_records)


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    blocks = [b"", b"\0", b"\xff\r\n", b"x" * (1 << 24), b"after a huge one"]
    input_rows = [(record(block)[: -len(block) - 4], block or None) for block in blocks]
    write_warc(
        spark.createDataFrame(
            [*input_rows, (None, b"no head")], RECORDS_SCHEMA
        ).coalesce(1),
        str(tmp_path / "out"),
    )
    (file,) = (tmp_path / "out").glob("part-*")
    data, members = file.read_bytes(), []
    while data:
        decompressor = zlib.decompressobj(zlib.MAX_WBITS + 16)
        members.append(decompressor.decompress(data))
        assert decompressor.eof
        data = decompressor.unused_data
    assert file.name.endswith(".warc.gz") and list(filter(None, members)) == list(
        map(record, blocks)
    )
    assert [
        row.payload for row in read_warc(spark, str(file.parent)).collect()
    ] == blocks


def test_corrupt_data_raises_error(spark, tmp_path):
    # The truncated file and the altered payload are both synthetic test data.
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(record(b"0123456789")[:-6]))
    with pytest.raises(PySparkException, match="declared length"):
        read_warc(spark, str(tmp_path / "cut.warc.gz")).collect()

    archive = Archive(spark, str(tmp_path))
    archive.write_pages(pages(spark, [(1, "", "original")]))
    altered = {
        "sha256": [hashlib.sha256(b"original").digest()],
        "payload": [b"altered"],
    }
    pq.write_table(pa.table(altered), tmp_path / "payloads" / "altered.parquet")
    with pytest.raises(PySparkException, match="damaged payload"):
        archive.records().collect()


def test_empty_input(spark, tmp_path):
    archive = Archive(spark, str(tmp_path))
    archive.write_pages(pages(spark, []))
    write_warc(archive.records(), str(tmp_path / "files"))
    assert index_records(read_warc(spark, str(tmp_path / "files"))).count() == 0
