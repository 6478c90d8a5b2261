"""Count hashed keys across a corpus and join the counts back to their source texts.

There are about as many keys as words, too many to shuffle one row per key. Instead, texts are grouped into *blocks* of
a few megabytes, and keys into hash *buckets* whose number grows with the corpus. Each block emits one row per bucket
with the partial counts of its distinct keys, and receives totals only for keys that occur more than once. A key that
appears in a third of all texts therefore costs one entry per block.

A key is encoded as a *slot*: its bucket and a 32-bit *tag*. Keys that collide on both are counted together, so fewer
than one key in a thousand is overcounted and none is undercounted. A key has the same count wherever it is looked up.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.llm.batches import (
    rebatch_by_size,
    to_list_array,
    lengths_to_offsets,
    run_offsets,
    flatten_list_column,
)
from webstrata.sources.workspace import Stage, temporary_tables

CountLookup = Callable[[np.ndarray], np.ndarray]

# Counts saturate at this value.
MAX_COUNT = np.iinfo(np.int16).max
BLOCK_BYTES = 4 << 20

_BLOCKS_PER_BUCKET = 2
_ROW_BYTES = 64
_ENTRIES_SCHEMA = "block long, bucket long, tags array<int>, counts array<short>"


def map_with_counts(
    df: DataFrame,
    extract_keys: Callable[[pa.Array], np.ndarray],
    map_block: Callable[[pa.Table, CountLookup], pa.Table],
    schema: str,
    stage_output: Stage,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Count the unsigned 64-bit keys that ``extract_keys`` finds in ``text``, then apply ``map_block`` to each block.

    ``map_block`` receives a block of rows and a count lookup for its keys, and returns rows matching ``schema``. The
    output is materialized with ``stage_output``; all intermediate tables are deleted.
    """
    with temporary_tables(df.sparkSession) as stage_temp:
        blocks = stage_temp(_assign_blocks(df, block_bytes))
        n_bytes = blocks.agg(F.sum("size")).first()[0] or 0
        n_buckets = n_bytes // (_BLOCKS_PER_BUCKET * block_bytes) + 1

        def to_slots(keys: np.ndarray) -> np.ndarray:
            return _encode_slots((keys >> 32) % n_buckets, keys)

        def count_block_keys(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                block_ids = batch["block"].to_numpy()
                for start, end in pairwise(run_offsets(block_ids)):
                    slots, counts = np.unique(
                        to_slots(extract_keys(batch["text"][start:end])),
                        return_counts=True,
                    )
                    yield _pack(
                        np.full(len(slots), block_ids[start]),
                        slots,
                        counts,
                        slots >> 32,
                    )

        def merge_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _aggregate_bucket_counts(rebatch_by_size(batches, 4 * block_bytes))

        def process_block(block: pa.Table, totals: pa.Table) -> pa.Table:
            _, repeated_slots, counts = _unpack(totals)
            unique_slots, first_indices = np.unique(repeated_slots, return_index=True)
            slot_index, counts = pd.Index(unique_slots), np.append(
                counts[first_indices], 1
            )
            return map_block(
                block, lambda keys: counts[slot_index.get_indexer(to_slots(keys))]
            )

        partial_counts = blocks.select("block", "text").mapInArrow(
            count_block_keys, _ENTRIES_SCHEMA
        )
        totals = stage_temp(
            partial_counts.groupBy("bucket").applyInArrow(merge_counts, _ENTRIES_SCHEMA)
        )
        return stage_output(
            blocks.groupBy("block")
            .cogroup(totals.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


def _assign_blocks(df: DataFrame, block_bytes: int) -> DataFrame:
    """Add ``size`` and ``block`` columns. Block ids depend on row order, so the result must be materialized."""

    @F.arrow_udf("long")
    def assign_block_ids(sizes: Iterator[pa.Array]) -> Iterator[pa.Array]:
        first_block = TaskContext.get().partitionId() << 32
        n_bytes = 0
        for batch in sizes:
            offsets = n_bytes + lengths_to_offsets(batch.to_numpy())
            n_bytes = offsets[-1]
            yield pa.array(first_block + offsets[:-1] // block_bytes)

    sized_df = df.withColumn(
        "size", F.coalesce(F.octet_length("text"), F.lit(0)) + _ROW_BYTES
    )
    return sized_df.withColumn("block", assign_block_ids.asNondeterministic()("size"))


def _aggregate_bucket_counts(
    partial_counts: Iterator[pa.Table],
) -> Iterator[pa.RecordBatch]:
    """Sum one bucket's partial counts. Saturated keys are emitted early so hot keys do not accumulate in memory."""
    pending = [np.empty(0, np.int64)] * 3
    saturated_slots = np.empty(0, np.int64)
    for table in partial_counts:
        blocks, slots, counts = map(np.concatenate, zip(pending, _unpack(table)))
        codes, unique_slots = pd.factorize(slots)
        totals = np.where(
            np.isin(unique_slots, saturated_slots),
            MAX_COUNT,
            np.bincount(codes, counts),
        )
        saturated_slots = np.union1d(saturated_slots, unique_slots[totals >= MAX_COUNT])
        totals = totals[codes]
        is_saturated = totals >= MAX_COUNT
        yield _pack(
            blocks[is_saturated],
            slots[is_saturated],
            totals[is_saturated],
            blocks[is_saturated],
        )
        pending = [blocks[~is_saturated], slots[~is_saturated], counts[~is_saturated]]
    is_repeated = (totals > 1) & ~is_saturated
    yield _pack(
        blocks[is_repeated],
        slots[is_repeated],
        totals[is_repeated],
        blocks[is_repeated],
    )


def _encode_slots(buckets: np.ndarray, tags: np.ndarray) -> np.ndarray:
    return (buckets.astype(np.int64) << 32) | tags.astype(np.uint32)


def _pack(
    blocks: np.ndarray, slots: np.ndarray, counts: np.ndarray, shuffle_keys: np.ndarray
) -> pa.RecordBatch:
    """Pack consecutive entries with the same shuffle key into one row."""
    offsets = run_offsets(shuffle_keys)
    return pa.record_batch(
        {
            "block": blocks[offsets[:-1]],
            "bucket": slots[offsets[:-1]] >> 32,
            "tags": to_list_array(offsets, slots.astype(np.int32)),
            "counts": to_list_array(
                offsets, np.minimum(counts, MAX_COUNT).astype(np.int16)
            ),
        }
    )


def _unpack(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    tags, rows = flatten_list_column(table["tags"])
    return (
        table["block"].to_numpy()[rows],
        _encode_slots(table["bucket"].to_numpy()[rows], tags),
        flatten_list_column(table["counts"])[0],
    )
