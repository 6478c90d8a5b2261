"""Read and write WARC 1.1 records, and store them in a content-addressed archive that deduplicates payloads.

A *record* is a row of two binary columns. ``head`` is the WARC header and any HTTP header, byte for byte, and
``payload`` is the rest of the record's block.
"""

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.functions.arrays import bind
from webstrata.llm.batches import SLICE_BYTES, sliced_udf
from webstrata.sources import files
from webstrata.sources.tables import write_table
from webstrata.sources.workspace import releasing_shuffles, stage, temporary_tables

RECORDS_SCHEMA = "head binary, payload binary"
PAGE_ID_FIELD = "Page-ID"

_HEADS_SCHEMA = "head binary, sha256 binary"
_PAYLOADS_SCHEMA = "sha256 binary, payload binary"
_BLANK_LINE = b"\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class Archive:
    """A directory with two Parquet tables: the ``heads`` of all records, and their ``payloads`` keyed by SHA-256."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._heads = f"{path}/heads"
        self._payloads = f"{path}/payloads"

    def write_records(self, records: DataFrame) -> None:
        """Write records, such as the output of ``read_warc``, to a new archive. Null payloads are treated as empty."""
        payload = F.coalesce("payload", F.lit(b""))
        self._write(
            records.select("head", _payload_key(payload).alias("sha256")),
            records.select(payload.alias("payload")),
        )

    def write_pages(
        self, pages: DataFrame, date: datetime | None = None, min_revisit_bytes: int = 0
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html`` to a new archive. ``date`` defaults to now.

        The payload is the full HTML in UTF-8, or empty if the HTML is null. Among pages with identical payloads of at
        least ``min_revisit_bytes``, the one with the largest id becomes the response record and the rest become
        revisit records. Null ids sort lowest and are omitted from the header. If several rows share the largest id,
        only one becomes the response. A null URL is written as about:blank, and whitespace in URLs is percent-encoded.
        Other columns are ignored, and empty input produces an empty archive.
        """
        payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
        metadata = pages.select(
            "page_id",
            _target_uri(F.col("url")).alias("uri"),
            _payload_key(payload).alias("sha256"),
            sha1_base32(payload).alias("sha1"),
            F.length(payload).alias("size"),
            _record_id(F.lit(uuid.uuid4().hex), F.monotonically_increasing_id()).alias(
                "record_id"
            ),
        )
        with temporary_tables(self._spark) as write_temp_table:
            metadata = write_temp_table(metadata)
            originals = write_temp_table(
                metadata.filter(F.col("size") >= min_revisit_bytes)
                .groupBy(F.col("sha256").alias("repeated"))
                .agg(
                    F.max(F.struct("page_id", "uri", "record_id")).alias("original"),
                    F.count("*").alias("n_pages"),
                )
                .filter(F.col("n_pages") > 1)
            )
            joined = metadata.join(
                originals, F.col("sha256").eqNullSafe(F.col("repeated")), "left"
            )
            self._write(
                _build_page_heads(joined, date or datetime.now(UTC)),
                pages.select(payload.alias("payload")),
            )

    def records(self) -> DataFrame:
        """Return the records exactly as written. Reading fails if a payload is missing or does not match its digest."""
        heads = self._spark.read.schema(_HEADS_SCHEMA).parquet(self._heads)
        payloads = self._spark.read.schema(_PAYLOADS_SCHEMA).parquet(self._payloads)
        integrity_error = F.raise_error(
            F.concat(F.lit("missing or damaged payload "), F.hex("sha256"))
        )
        verified = F.when(
            _payload_key(F.col("payload")) == F.col("sha256"), F.col("payload")
        ).otherwise(integrity_error)
        joined = heads.filter(F.col("sha256").isNotNull()).join(
            payloads, "sha256", "left"
        )
        header_only = heads.filter(F.col("sha256").isNull()).select("head", F.lit(b""))
        return joined.select("head", verified.alias("payload")).union(header_only)

    def _write(self, heads: DataFrame, payloads: DataFrame) -> None:
        """Write both tables, deduplicating payloads by content and never by digest alone.

        The heads table is written last and marks the archive as complete.
        """
        deduplicated = payloads.filter(F.length("payload") > 0).distinct()
        with releasing_shuffles(self._spark):
            stored = write_table(
                deduplicated.select(
                    _payload_key(F.col("payload")).alias("sha256"), "payload"
                ),
                self._payloads,
            )
            if (
                not stored.groupBy("sha256")
                .count()
                .filter(F.col("count") > 1)
                .isEmpty()
            ):
                raise ValueError("different payloads have the same SHA-256 digest")
            write_table(heads, self._heads)


def write_warc(records: DataFrame, output_dir: str) -> None:
    """Write records to a new directory of ``*.warc.gz`` files, one per task. Rows with a null head are skipped.

    Each record is a separate gzip member, so other tools can index the files and seek to any record. Spark's text
    writer passes the bytes through unchanged, and its commit protocol discards partial output from failed tasks.
    """

    def compress(contents: pa.Array) -> pa.Array:
        return pa.array(
            map(_gzip_line, contents.to_numpy(zero_copy_only=False)),
            pa.binary(),
            size=len(contents),
        )

    spark = records.sparkSession
    content = F.concat("head", F.coalesce("payload", F.lit(b"")), F.lit(_BLANK_LINE))
    lines = records.dropna(subset="head").select(
        sliced_udf(compress, "binary", content).cast("string")
    )
    with releasing_shuffles(spark):
        lines.write.text(output_dir, compression="none", lineSep="\0")
    for name in files.list_names(spark, output_dir):
        if name.endswith(".txt"):
            files.move(
                spark,
                f"{output_dir}/{name}",
                f"{output_dir}/{name.removesuffix('.txt')}.warc.gz",
            )


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read records from the gzipped WARC files (``*.gz``) under a path. Fails on malformed or truncated records.

    Each file is streamed through one task, so memory usage depends on record size rather than file size.
    """

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in batch[0].to_numpy(zero_copy_only=False)
        )
        buffer, n_bytes = [], 0
        for record in _parse_records(chunks):
            buffer.append(record)
            n_bytes += len(record["head"]) + len(record["payload"])
            if n_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer)

    chunks = spark.read.text(path, lineSep=_BLANK_LINE.decode(), pathGlobFilter="*.gz")
    return chunks.select(F.col("value").cast("binary")).mapInArrow(
        parse_batches, RECORDS_SCHEMA
    )


def index_records(records: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit record.

    The columns are page_id, payload_bytes, payload_digest, record_type, refers_to and url. Size and SHA-1 are computed
    from the payload. A revisit takes both from the response it references, and ``refers_to`` is that response's page
    id. All three are null if the referenced response is missing from the input.
    """
    head = F.col("head")
    metadata = stage(
        records.select(
            header_field(head, PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            F.length("payload").cast("long").alias("payload_bytes"),
            sha1_base32(F.col("payload")).alias("payload_digest"),
            header_field(head, "WARC-Type").alias("record_type"),
            header_field(head, "WARC-Target-URI").alias("url"),
            F.coalesce(
                header_field(head, "WARC-Refers-To"),
                header_field(head, "WARC-Record-ID"),
            ).alias("response"),
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    responses = metadata.filter(F.col("record_type") == "response")
    targets = responses.select(
        "response", *payload_cols, F.col("page_id").alias("refers_to")
    )
    revisits = (
        metadata.filter(F.col("record_type") == "revisit")
        .drop(*payload_cols)
        .join(targets, "response", "left")
    )
    combined = responses.unionByName(revisits, allowMissingColumns=True)
    return combined.select("page_id", *payload_cols, "record_type", "refers_to", "url")


def header_field(head: Column, name: str) -> Column:
    """Extract the value of a WARC header field, or null if the field is absent."""
    warc_header = F.substring_index(head.cast("string"), _BLANK_LINE.decode(), 1)
    return F.get(
        F.regexp_extract_all(
            warc_header, F.lit(rf"\n(?i:{re.escape(name)}):[ \t]*+([^\r]*+)")
        ),
        0,
    )


def sha1_base32(payload: Column) -> Column:
    """Compute a payload's SHA-1 in uppercase Base32, the encoding used for WARC digests."""

    def hex_to_base32(digest: Column) -> Column:
        groups = (
            F.lpad(F.conv(F.substring(digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 40, 10)
        )
        return F.translate(
            F.concat(*groups),
            "0123456789ABCDEFGHIJKLMNOPQRSTUV",
            "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
        )

    return bind(F.sha1(payload), hex_to_base32)


def _gzip_line(content: bytes) -> bytes:
    """Compress to a gzip member, omitting the trailing zero byte that the text writer adds as the line separator.

    That byte is the most significant byte of the uncompressed size. If it is nonzero (16 MiB and up), an empty member
    is appended and its trailing zero is omitted instead.
    """
    member = zlib.compress(content, wbits=zlib.MAX_WBITS + 16)
    return member + _gzip_line(b"") if member[-1] else member[:-1]


def _payload_key(payload: Column) -> Column:
    """Return a payload's SHA-256 storage key, or null for empty payloads, which are not stored."""
    return F.when(F.length(payload) > 0, F.unhex(F.sha2(payload, 256)))


def _target_uri(url: Column) -> Column:
    for char in " \t\r\n":
        url = F.replace(url, F.lit(char), F.lit(f"%{ord(char):02X}"))
    return F.coalesce(url, F.lit("about:blank"))


def _record_id(*parts: Column) -> Column:
    """Build a name-based UUID URN from the given parts."""
    digest = F.md5(F.concat_ws("/", *parts))
    return F.regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _build_page_heads(pages: DataFrame, date: datetime) -> DataFrame:
    """Build each page's head and payload key from its metadata. Duplicates become revisits of their ``original``."""

    def format_header(first_line: str, fields: dict[str, Column]) -> Column:
        lines = (
            F.concat(F.lit(f"{name}: "), value.cast("string"))
            for name, value in fields.items()
        )
        return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))

    is_revisit = F.coalesce(
        F.col("original.record_id") != F.col("record_id"), F.lit(False)
    )
    timestamp = F.lit(f"{date.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("size"),
    }
    http_header = format_header("HTTP/1.1 200 OK", http_fields)
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": timestamp,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "sha1"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.uri")),
        "WARC-Refers-To-Date": F.when(is_revisit, timestamp),
        PAGE_ID_FIELD: F.col("page_id"),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    head = F.concat(format_header("WARC/1.1", warc_fields), http_header).cast("binary")
    return pages.select(
        head.alias("head"), F.when(~is_revisit, F.col("sha256")).alias("sha256")
    )


def _parse_records(chunks: Iterator[bytes]) -> Iterator[dict[str, bytes]]:
    """Reassemble records from a stream split on blank lines, using Content-Length to find record boundaries.

    If a block ends with a line break, the split occurs two bytes early and leaves a line break before the next header.
    """
    chunk = next(chunks, None)
    while chunk is not None:
        header = chunk.lstrip(b"\r\n")
        chunk = next(chunks, None)
        if not header:
            continue
        length_match = re.search(rb"\n(?i:content-length):[ \t]*(\d+)", header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"not a WARC header: {header[:80]!r}")
        length, block = int(length_match[1]), bytearray()
        while len(block) <= length and chunk is not None:
            block += chunk + _BLANK_LINE
            chunk = next(chunks, None)
        if (
            block[length:] != _BLANK_LINE
            and block[length:] + (chunk or b"")[:2] != _BLANK_LINE
        ):
            raise ValueError(
                f"a record does not have its declared length: {header[:200]!r}"
            )
        is_http = re.search(rb"\n(?i:content-type:[ \t]*application/http)", header)
        payload_start = (
            min(block.find(_BLANK_LINE) + len(_BLANK_LINE), length) if is_http else 0
        )
        yield {
            "head": header + _BLANK_LINE + block[:payload_start],
            "payload": bytes(block[payload_start:length]),
        }
