"""Executor-side helpers shared by the operators: size-bounded Arrow batching and word tokenization with NumPy."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20


def sliced_udf(
    func: Callable[..., pa.Array],
    return_type: str,
    *columns: Column,
    size: int = SLICE_BYTES
) -> Column:
    """Apply ``func`` to the columns in slices of about ``size`` bytes, measured on the first (text) column.

    Texts are never split, so a task's memory usage depends on ``size`` and on its longest text.
    """

    @F.arrow_udf(return_type)
    def apply_in_slices(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            lengths, *arrays = batch.flatten()
            starts = lengths_to_offsets(lengths.fill_null(0).to_numpy())[:-1]
            for start, end in pairwise(run_offsets(starts // size).tolist()):
                yield func(*(array[start:end] for array in arrays))

    # asNondeterministic stops the optimizer from copying the UDF into filters and running it twice. Referencing the
    # text column twice stops it from inlining that expression, which Spark cannot plan if it contains nested lambdas.
    return apply_in_slices.asNondeterministic()(
        F.struct(F.octet_length(columns[0]), *columns)
    )


def rebatch_by_size(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Combine record batches into tables of about ``size`` bytes."""
    buffered, n_bytes = [], 0
    for batch in batches:
        buffered.append(batch)
        n_bytes += batch.nbytes
        if n_bytes >= size:
            yield pa.Table.from_batches(buffered)
            buffered, n_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to cumulative start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent list for each flattened element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_column(
    column: pa.ListArray | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list column and the row index of each value."""
    return pc.list_flatten(column).to_numpy(), pc.list_parent_indices(column).to_numpy()


def to_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    """Build a struct array from the named fields."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def raw_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        bytes(memoryview(data or b"")[offsets[0] : offsets[-1]]),
        offsets - offsets[0],
    )


def cut(data: bytes, offsets: np.ndarray) -> pa.BinaryArray:
    """Split ``data`` at the offsets into a binary array, without copying it."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def byte_mask(data: bytes, byte_set: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that belong to ``byte_set``."""
    return np.frombuffer(
        data.translate(bytes(byte in byte_set for byte in range(256))), bool
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix unsigned 64-bit values with the SplitMix64 finalizer, a bijection that distributes them evenly."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in order. Text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    distinct: pa.BinaryArray
    codes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each distinct word."""
        vocabulary = self.distinct.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )


def split_words(texts: pa.Array, separators: bytes) -> Words:
    """Split texts on ASCII separators and lowercase A-Z. ``starts`` are byte offsets relative to each word's text."""
    data, byte_offsets = raw_bytes(texts)
    in_word = ~byte_mask(data, separators)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[byte_offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1

    words_and_gaps = cut(
        data.lower(), np.append(np.column_stack([starts, ends]), len(data))
    )
    encoded = words_and_gaps.take(2 * np.arange(len(starts))).dictionary_encode()
    offsets = np.searchsorted(starts, byte_offsets)
    text_starts = np.repeat(byte_offsets[:-1], np.diff(offsets))
    return Words(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        offsets,
        starts - text_starts,
        ends - starts,
    )
