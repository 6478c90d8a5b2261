"""Deduplicate substrings across documents, using suffix arrays built by bucket-pointer refinement.

A *window* is a substring of the minimum match length. A single suffix array over the corpus would shuffle every window,
so the work is partitioned by content such that identical windows are co-located:

1. A window's *anchor* is its minimizer: the minimum hash among its substrings of about half its length. Consecutive
   windows usually share an anchor and form a *segment*. Anchors are counted across the corpus, and segments with a
   unique anchor are skipped because they cannot have duplicates.
2. The remaining segments are shuffled to shards by anchor. Identical segments are deduplicated before and after the
   shuffle, and segments with a hot anchor are split into individual windows to avoid skew.
3. Each shard sorts the suffixes of its segments. Identical windows are then adjacent, and all but those in the
   earliest document are removed.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions.arrays import or_empty
from webstrata.llm.batches import (
    rebatch_by_size,
    concat_ranges,
    raw_bytes,
    run_offsets,
    mix64,
)
from webstrata.llm.documents import (
    DOCUMENT_KEY,
    total_span_length,
    keyed,
    merge_spans,
    parts_outside_spans,
    join_document_results,
)
from webstrata.llm.key_counts import BLOCK_BYTES, CountLookup, map_with_counts
from webstrata.sources.workspace import stage, temporary_tables

# Suffixes are first bucketed by this many bytes, one machine word.
QGRAM_BYTES = 8
# An anchor in more texts than this would overload a shard.
HOT_ANCHOR_THRESHOLD = 2_000

# Shards are processed in waves, and each wave frees its shuffle files before the next begins.
_TASK_WAVES = 2
_WINDOWS_PER_CHUNK = 1 << 14
_CACHED_WINDOWS = 1 << 15
_SORT_BATCH_SIZE = 1 << 14
_SPAN_COLUMNS = [*DOCUMENT_KEY, "start", "end"]
_SPANS_SCHEMA = "doc_id long, text_hash long, start int, end int"


def dedup_substrings(
    docs: DataFrame,
    min_bytes: int = 50,
    block_bytes: int = BLOCK_BYTES,
    hot_threshold: int = HOT_ANCHOR_THRESHOLD,
) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_bytes`` that also occurs in a document with a smaller id.

    Texts are read as UTF-8. Matches never cross document boundaries and are found in the original input. Adds
    ``spans`` (the maximal byte ranges removed), ``n_bytes``, ``n_removed`` and ``kept``, the remaining bytes. ``text``
    is set to those bytes minus any partial characters at span boundaries. The other options only affect performance.

    Every row is returned, and long texts are not truncated. Null and empty texts are unchanged, with empty ``kept``.
    Duplicates within a document or between rows with the same id are retained. Rows with a null id are excluded from
    matching. Other columns are preserved unless they share a name with an output column.
    """
    if min_bytes < QGRAM_BYTES:
        raise ValueError(f"min_bytes must be at least {QGRAM_BYTES}")

    def extract_anchors(texts: pa.Array) -> np.ndarray:
        rows, _, _, anchors = _find_segments(*raw_bytes(texts), min_bytes)
        return anchors[~pd.Index(anchors + rows.astype(np.uint64)).duplicated()]

    def dedup_block(block: pa.Table, lookup_counts: CountLookup) -> pa.Table:
        originals, duplicates = _split_duplicates(
            _find_candidate_segments(block, lookup_counts, min_bytes, hot_threshold)
        )
        return pa.concat_tables(
            [originals, _merge_adjacent_spans(duplicates)], promote_options="default"
        )

    def find_shard_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffered = []
        for table in rebatch_by_size(batches, 2 * block_bytes):
            originals, duplicates = _split_duplicates(
                pa.concat_tables([*buffered, table])
            )
            buffered = [originals]
            yield from duplicates.to_batches()
        yield from _find_duplicate_spans(
            _filter_shared_anchors(buffered[0]), min_bytes
        ).to_batches()

    with temporary_tables(docs.sparkSession) as materialize:
        schema = f"{_SPANS_SCHEMA}, anchor long, content binary"
        segments = map_with_counts(
            _split_into_chunks(docs, min_bytes),
            extract_anchors,
            dedup_block,
            schema,
            materialize,
            block_bytes,
        )
        candidates = segments.where(F.col("anchor").isNotNull())
        n_bytes = candidates.agg(F.sum(F.col("end") - F.col("start"))).first()[0] or 0
        shard = F.pmod("anchor", F.lit(4 * n_bytes // block_bytes + 1))
        sharded, spans = candidates.withColumn("shard", shard), segments.where(
            "anchor IS NULL"
        ).select(_SPAN_COLUMNS)
        for wave in range(_TASK_WAVES):
            shards = sharded.where(F.col("shard") % _TASK_WAVES == wave).groupBy(
                "shard"
            )
            spans = spans.union(
                materialize(shards.applyInArrow(find_shard_duplicates, _SPANS_SCHEMA))
            )
        spans_by_doc = spans.groupBy(DOCUMENT_KEY).agg(
            F.collect_set(F.struct("start", "end")).alias("spans")
        )
        merged_spans = stage(
            spans_by_doc.withColumn(
                "spans", merge_spans(F.col("spans.start"), F.col("spans.end"))
            )
        )
    return join_document_results(docs, merged_spans, _result_columns)


def _result_columns(found: Column) -> dict[str, Column]:
    def trim_partial_chars(part: Column) -> Column:
        return F.when(F.is_valid_utf8(part), part).otherwise(
            F.btrim(F.make_valid_utf8(part), F.lit("�"))
        )

    text = F.col("text")
    spans = or_empty(found["spans"])
    parts = parts_outside_spans(F.coalesce(text, F.lit("")), spans)
    return {
        "text": F.when(
            F.size(spans) > 0, F.array_join(F.transform(parts, trim_partial_chars), "")
        ).otherwise(text),
        "spans": spans,
        "n_bytes": F.coalesce(F.octet_length(text), F.lit(0)).cast("long"),
        "n_removed": total_span_length(spans),
        "kept": F.array_join(parts, "").cast("binary"),
    }


def _split_into_chunks(docs: DataFrame, width: int) -> DataFrame:
    """Split texts into overlapping chunks so that each window is contained in exactly one chunk."""
    texts = keyed(docs, F.col("text").cast("binary")).where(
        F.col("doc_id").isNotNull() & (F.length("text") >= width)
    )
    offsets = F.sequence(F.lit(0), F.length("text") - width, F.lit(_WINDOWS_PER_CHUNK))
    chunk = F.substring("text", F.col("offset") + 1, _WINDOWS_PER_CHUNK + width - 1)
    return texts.withColumn("offset", F.explode(offsets)).withColumn("text", chunk)


def _encode_qgrams(data: bytes, byte_order: str) -> np.ndarray:
    """Encode the ``QGRAM_BYTES`` bytes at each position as an integer, zero-padding the end of the data."""
    return np.ndarray(
        len(data), f"{byte_order}u8", data + bytes(QGRAM_BYTES), strides=(1,)
    )


def _hash_substrings(data: bytes, length: int) -> np.ndarray:
    """Hash each substring of the given length."""
    qgrams = mix64(_encode_qgrams(data, "<").copy())
    n = len(data) - length + 1
    hashes = np.zeros(n, np.uint64)
    for shift in [*range(0, length - QGRAM_BYTES, QGRAM_BYTES), length - QGRAM_BYTES]:
        hashes += qgrams[shift : shift + n]
        hashes *= np.uint64(0x9E3779B97F4A7C15)
    return hashes


def _compute_minimizers(data: bytes, width: int) -> np.ndarray:
    """Return each window's minimum hash over its substrings of about half its width."""
    substring_length = max(QGRAM_BYTES, width // 2 - 1)
    min_hashes = _hash_substrings(data, substring_length)
    n_covered = 1
    n_substrings = width - substring_length + 1
    while step := min(n_covered, n_substrings - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return min_hashes


def _find_segments(
    data: bytes, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's row, start, window count and anchor. Every text must have at least ``width`` bytes."""
    chunks = (
        data[start : start + _CACHED_WINDOWS + width - 1]
        for start in range(0, len(data) - width + 1, _CACHED_WINDOWS)
    )
    minimizers = np.concatenate([_compute_minimizers(chunk, width) for chunk in chunks])
    is_start = np.append(True, minimizers[1:] != minimizers[:-1])
    is_start[offsets[1:-1]] = is_start[offsets[1:-1] - width + 1] = True
    starts = np.flatnonzero(is_start)
    rows = np.searchsorted(offsets, starts, "right") - 1
    n_windows = np.diff(starts, append=len(minimizers))
    in_bounds = starts + width <= offsets[rows + 1]
    return (
        rows[in_bounds],
        starts[in_bounds],
        n_windows[in_bounds],
        mix64(minimizers[starts[in_bounds]]),
    )


def _find_candidate_segments(
    block: pa.Table, lookup_counts: CountLookup, width: int, hot_threshold: int
) -> pa.Table:
    """Return segments whose anchor also occurs in other texts, splitting those with a hot anchor into windows."""
    data, offsets = raw_bytes(block["text"].combine_chunks())
    _, starts, n_windows, anchors = _find_segments(data, offsets, width)
    counts = lookup_counts(anchors)
    is_regular = (counts > 1) & (counts <= hot_threshold)
    is_hot = counts > max(hot_threshold, 1)
    hot_starts = concat_ranges(starts[is_hot], n_windows[is_hot])
    qgrams = _encode_qgrams(data, "<")
    window_hashes = np.zeros(len(hot_starts), np.uint64)
    for shift in [*range(0, width - QGRAM_BYTES, QGRAM_BYTES), width - QGRAM_BYTES]:
        window_hashes = mix64(window_hashes + qgrams[hot_starts + shift])

    starts = np.concatenate([starts[is_regular], hot_starts])
    lengths = (
        np.concatenate([n_windows[is_regular], np.ones_like(hot_starts)]) + width - 1
    )
    rows = np.searchsorted(offsets, starts, "right") - 1
    starts_in_doc = starts - offsets[rows] + block["offset"].to_numpy()[rows]
    contents = (
        data[start:end]
        for start, end in zip(starts.tolist(), (starts + lengths).tolist())
    )
    return pa.table(
        {
            **{name: block[name].take(rows) for name in DOCUMENT_KEY},
            "start": starts_in_doc.astype(np.int32),
            "end": (starts_in_doc + lengths).astype(np.int32),
            "anchor": np.concatenate([anchors[is_regular], window_hashes]).view(
                np.int64
            ),
            "content": pa.array(contents, pa.binary(), size=len(starts)),
        }
    )


def _min_per_group(groups: np.ndarray, values: np.ndarray) -> np.ndarray:
    minimums = np.full(groups.max(initial=-1) + 1, np.iinfo(np.int64).max)
    np.minimum.at(minimums, groups, values)
    return minimums


def _split_duplicates(segments: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Return the segments whose content is in no earlier document in this table, and the spans of the duplicates.

    If an input row is repeated in the corpus, each of its segments is emitted only once.
    """
    doc_ids, hashes, starts = (
        segments[name].to_numpy() for name in (*DOCUMENT_KEY, "start")
    )
    position_keys = mix64(
        mix64(doc_ids.astype(np.uint64)) ^ hashes.astype(np.uint64)
    ) + starts.astype(np.uint64)
    codes = segments["content"].combine_chunks().dictionary_encode().indices.to_numpy()
    is_new = ~pd.Index(position_keys).duplicated()
    is_earliest = doc_ids == _min_per_group(codes, doc_ids)[codes]
    return segments.filter(is_new & is_earliest), segments.select(_SPAN_COLUMNS).filter(
        is_new & ~is_earliest
    )


def _filter_shared_anchors(segments: pa.Table) -> pa.Table:
    """Keep segments that share an anchor. Once exact duplicates are removed, the rest cannot match anything."""
    return segments.filter(
        pd.Index(segments["anchor"].to_numpy()).duplicated(keep=False)
    )


def _merge_adjacent_spans(spans: pa.Table) -> pa.Table:
    """Merge each span into the previous row's span if it extends it, covering the same bytes with fewer rows."""
    doc_ids, hashes, starts, ends = (spans[name].to_numpy() for name in _SPAN_COLUMNS)
    is_boundary = np.ones(len(spans) + 1, bool)
    is_boundary[1:-1] = (doc_ids[1:] != doc_ids[:-1]) | (hashes[1:] != hashes[:-1])
    is_boundary[1:-1] |= (
        (starts[1:] < starts[:-1]) | (starts[1:] > ends[:-1]) | (ends[1:] < ends[:-1])
    )
    return (
        spans.drop_columns("end")
        .filter(is_boundary[:-1])
        .append_column("end", pa.array(ends[is_boundary[1:]]))
    )


def _find_duplicate_spans(segments: pa.Table, width: int) -> pa.Table:
    """Return the spans of the segments' windows that also occur in an earlier document."""
    encoded = segments["content"].combine_chunks().dictionary_encode()
    doc_ids = segments["doc_id"].to_numpy()
    codes, (data, offsets) = encoded.indices.to_numpy(), raw_bytes(encoded.dictionary)
    n_windows = (np.diff(offsets) - width + 1)[codes]
    positions = concat_ranges(offsets[codes], n_windows)
    rows = np.repeat(np.arange(len(codes)), n_windows)

    window_ids = _assign_window_ids(data, positions, width)
    is_duplicate = doc_ids[rows] > _min_per_group(window_ids, doc_ids[rows])[window_ids]
    rows = rows[is_duplicate]
    starts = (
        positions[is_duplicate]
        - offsets[codes[rows]]
        + segments["start"].to_numpy()[rows]
    ).astype(np.int32)
    return _merge_adjacent_spans(
        pa.table(
            [*segments.select(DOCUMENT_KEY).take(rows).columns, starts, starts + width],
            _SPAN_COLUMNS,
        )
    )


def _assign_window_ids(data: bytes, positions: np.ndarray, width: int) -> np.ndarray:
    """Assign an id to the window at each position. Two windows share an id if and only if they are identical."""
    is_window = np.zeros(len(data), bool)
    is_window[positions] = True
    suffixes = build_suffix_array(data, width)
    suffixes = suffixes[is_window[suffixes]]
    windows = sliding_window_view(np.frombuffer(data + bytes(width), np.uint8), width)[
        suffixes
    ]
    window_ids = np.zeros(len(data), np.int64)
    window_ids[suffixes[1:]] = np.cumsum((windows[1:] != windows[:-1]).any(axis=1))
    return window_ids[positions]


def build_suffix_array(data: bytes, depth: int) -> np.ndarray:
    """Build a suffix array sorted by at least the first ``depth`` bytes, using bucket-pointer refinement.

    Suffixes are initially bucketed by their first ``QGRAM_BYTES`` bytes, and a suffix's *pointer* marks the start of
    its bucket. If the suffixes in every bucket share ``offset`` bytes, sorting by the pointers ``offset`` bytes ahead
    doubles the sorted prefix length. Pointers are updated in place, so later buckets in a pass use the refined values.
    """
    qgrams = _encode_qgrams(data, ">").astype(np.uint64)
    suffixes = np.argsort(qgrams)
    pointers = np.zeros(len(data) + depth, np.int64)

    def rebucket(slots: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
        """Create a bucket for each run of equal keys, and return the slots of buckets with multiple suffixes."""
        bounds = run_offsets(sorted_keys)
        sizes = np.diff(bounds)
        pointers[suffixes[slots]] = np.repeat(slots[bounds[:-1]] + 1, sizes)
        return slots[np.repeat(sizes > 1, sizes)]

    def refine(slots: np.ndarray, offset: int) -> np.ndarray:
        batch_suffixes = suffixes[slots]
        keys = (pointers[batch_suffixes] << 32) | pointers[batch_suffixes + offset]
        order = np.argsort(keys)
        suffixes[slots] = batch_suffixes[order]
        return rebucket(slots, keys[order])

    unsorted, offset = rebucket(np.arange(len(data)), qgrams[suffixes]), QGRAM_BYTES
    while len(unsorted) and offset < depth:
        bounds = run_offsets(pointers[suffixes[unsorted]])
        batch_bounds = np.union1d(
            bounds[
                np.searchsorted(bounds, np.arange(0, len(unsorted), _SORT_BATCH_SIZE))
            ],
            bounds[-1:],
        )
        unsorted = np.concatenate(
            [
                refine(unsorted[start:end], offset)
                for start, end in pairwise(batch_bounds)
            ]
        )
        offset *= 2
    return suffixes
