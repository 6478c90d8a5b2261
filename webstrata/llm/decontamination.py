"""Find and remove benchmark passages in training documents using a generalised suffix automaton.

The automaton accepts every word n-gram of every benchmark item. A single scan of a document gives, for each word, the
longest n-gram that ends there and occurs in some item. Matches that are long enough, or cover enough of their item,
are removed. The automaton is shipped to the executors to avoid shuffling the documents.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions.arrays import or_empty
from webstrata.llm.batches import (
    to_list_array,
    parent_indices,
    concat_ranges,
    run_offsets,
    sliced_udf,
    split_words,
    to_struct_array,
)
from webstrata.llm.documents import (
    DOCUMENT_KEY,
    total_span_length,
    keyed,
    merge_spans,
    parts_outside_spans,
    unused_column_name,
    join_document_results,
    with_derived_columns,
)
from webstrata.sources.workspace import stage

# Bytes of item text per automaton. An automaton of this size takes about 100 MB in each worker.
AUTOMATON_BYTES = 4 << 20

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_LANE_WORDS = 256
_MATCHES_SCHEMA = "n_words long, hits array<struct<first_word int, end_word int, start int, end int>>, items array<string>"


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    coverage: float = 1.0,
    automaton_bytes: int = AUTOMATON_BYTES,
) -> DataFrame:
    """Remove from ``text`` every n-gram that matches ``window`` words, or a ``coverage`` fraction, of a benchmark item.

    ``items`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z
    lowercased. Matching uses the input text and is not repeated after removal. Adds ``n_words``, ``n_hit`` (the number
    of words removed), ``items`` (the sorted ids of the matched items, as strings) and ``spans`` (the byte ranges
    removed). A benchmark larger than ``automaton_bytes`` is applied in several passes, with the same result.

    Every row is returned and matched on its own full text, regardless of id, so duplicate rows get equal results.
    Null and empty texts have no words and are unchanged. Items without words match nothing, items sharing an id count
    as one, and matches of an item with a null id are removed but not listed. Other columns are preserved unless they
    have the name of an output column.
    """
    if window < 1 or not 0 < coverage <= 1:
        raise ValueError("window must be positive, and coverage above 0 and at most 1")

    def find_matches(block: DataFrame) -> Column:
        automaton = _SuffixAutomaton(block.toArrow(), window, coverage)
        return sliced_udf(
            automaton.match, _MATCHES_SCHEMA, F.col("text").cast("binary")
        )

    first_block, *other_blocks = _partition_items(items, automaton_bytes)
    temp_name = unused_column_name(docs)
    matches = F.col(temp_name)
    matched = docs.withColumn(temp_name, find_matches(first_block))
    if other_blocks:
        passes = (
            keyed(docs, find_matches(block).alias("found")).where(
                F.size("found.hits") > 0
            )
            for block in other_blocks
        )
        fields = ("hits", "items")
        agg_exprs = (
            F.flatten(F.collect_set(f"found.{field}")).alias(field) for field in fields
        )

        def merge_matches(extra_matches: Column) -> dict[str, Column]:
            merged = (
                F.concat(matches[field], or_empty(extra_matches[field])).alias(field)
                for field in fields
            )
            return {temp_name: F.struct(matches["n_words"].alias("n_words"), *merged)}

        pass_results = (
            reduce(DataFrame.union, map(stage, passes))
            .groupBy(DOCUMENT_KEY)
            .agg(*agg_exprs)
        )
        matched = join_document_results(matched, pass_results, merge_matches)

    def derive_columns(spans: Column) -> dict[str, Column]:
        text = F.col("text")
        return {
            "text": F.when(
                F.size(spans) > 0, F.array_join(parts_outside_spans(text, spans), "")
            ).otherwise(text),
            "n_words": matches["n_words"],
            "n_hit": total_span_length(
                merge_spans(matches["hits"]["first_word"], matches["hits"]["end_word"])
            ),
            "items": F.sort_array(F.array_distinct(F.array_compact(matches["items"]))),
            "spans": spans,
        }

    return with_derived_columns(
        matched,
        merge_spans(matches["hits"]["start"], matches["hits"]["end"]),
        derive_columns,
    ).drop(temp_name)


def _partition_items(items: DataFrame, max_bytes: int) -> list[DataFrame]:
    """Hash-partition the items into blocks whose measured size, excluding the longest item, is within ``max_bytes``."""
    items = (
        items.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
        .dropna(subset="text")
        .distinct()
    )
    size = F.length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0)) + 1
    n_blocks = 1
    while True:
        block_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
        largest = (
            items.groupBy(block_id)
            .agg((F.sum(size) - F.max(size)).alias("n"))
            .agg(F.max("n"))
            .first()[0]
            or 0
        )
        if largest <= max_bytes:
            return [items.where(block_id == i) for i in range(n_blocks)]
        n_blocks = math.ceil(1.1 * n_blocks * largest / max_bytes)


class _SuffixAutomatonBuilder:
    """Builds a suffix automaton over multiple word sequences, one word at a time.

    A state represents the n-grams that share the same end positions in the sequences. ``longest`` is the length of
    its longest n-gram, ``link`` is its suffix link, and ``moves`` holds its transitions. State 0 is the initial state.
    """

    def __init__(self, sequences: list[list[int]]):
        self.moves = [{}]
        self.link = [-1]
        self.longest = [0]
        for sequence in sequences:
            reduce(self._extend, sequence, 0)

    def window_states(self, sequence: list[int], length: int) -> Iterator[int]:
        """Yield the state of each window of ``length`` words in one of the indexed sequences."""
        state = 0
        for n_read, word in enumerate(sequence, 1):
            state = self.moves[state][word]
            while self.longest[self.link[state]] >= length:
                state = self.link[state]
            if n_read >= length:
                yield state

    def _new_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self.moves.append(transitions)
        self.link.append(suffix_link)
        self.longest.append(max_length)
        return len(self.link) - 1

    def _extend(self, state: int, word: int) -> int:
        """Extend the prefix that ends at ``state`` with ``word`` and return the resulting state."""
        if word in self.moves[state]:
            return self._split(state, word)
        new_state = self._new_state({}, 0, self.longest[state] + 1)
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._split(state, word)
        return new_state

    def _split(self, state: int, word: int) -> int:
        """Return a transition's target, cloning it if it also represents n-grams longer than the transition yields."""
        target = self.moves[state][word]
        if self.longest[target] == self.longest[state] + 1:
            return target
        clone = self._new_state(
            dict(self.moves[target]), self.link[target], self.longest[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone


class _SuffixAutomaton:
    """A suffix automaton over benchmark items, stored as flat arrays for fast loading and matching in tasks.

    A *window* is an n-gram of an item with the minimum length required for removal. Windows are sorted by state, each
    with its length and items. ``nearest`` is the first state with windows along the suffix links, or 0.
    """

    def __init__(self, items: pa.Table, window: int, coverage: float):
        words = split_words(items["text"].combine_chunks(), _SEPARATORS)
        self.vocabulary = pd.Index(
            words.distinct.to_numpy(zero_copy_only=False), dtype=object
        )
        self.item_ids = items["item_id"].combine_chunks()
        self.window = window
        sequences = [
            codes.tolist() for codes in np.split(words.codes, words.offsets[1:-1])
        ]
        builder = _SuffixAutomatonBuilder(sequences)
        self.moves = pd.Index(
            [
                state << 32 | word
                for state, edges in enumerate(builder.moves)
                for word in edges
            ],
            np.int64,
        )
        self.targets = np.array(
            [target for edges in builder.moves for target in edges.values()], np.int32
        )
        self.link = np.array(builder.link, np.int32)
        self.longest = np.array(builder.longest, np.int32)

        lengths = [
            min(window, math.ceil(round(coverage * len(sequence), 9)))
            for sequence in sequences
        ]
        entries = (
            (state, length, item)
            for item, length in enumerate(lengths)
            for state in builder.window_states(sequences[item], length)
        )
        states, lengths, self.window_items = np.unique(
            np.fromiter(entries, (np.int64, 3)), axis=0
        ).T.copy()
        self.item_offsets = run_offsets(states * (window + 1) + lengths)
        self.window_lengths = lengths[self.item_offsets[:-1]]
        self.window_offsets = np.searchsorted(
            states[self.item_offsets[:-1]], np.arange(len(self.link) + 1)
        )
        self.nearest = np.where(
            np.diff(self.window_offsets), np.arange(len(self.link)), self.link.clip(0)
        )
        while (self.nearest != (ancestors := self.nearest[self.nearest])).any():
            self.nearest = ancestors

    def match(self, texts: pa.Array) -> pa.StructArray:
        """Return each text's word count, merged spans of overlapping matched windows, and matched item ids."""
        words = split_words(texts, _SEPARATORS)
        codes = self.vocabulary.get_indexer(
            words.distinct.to_numpy(zero_copy_only=False)
        )[words.codes]
        word_rows = parent_indices(words.offsets)
        row_range = np.arange(len(texts) + 1)
        ends, windows = self._windows(
            *self._stream(codes, *self._lanes(np.where(codes >= 0, word_rows, -1)))
        )

        starts = np.sort(ends - self.window_lengths[windows])
        stops = np.sort(ends)
        is_boundary = np.ones(len(ends) + 1, bool)
        is_boundary[1:-1] = starts[1:] >= stops[:-1]
        starts = starts[is_boundary[:-1]]
        last_words = stops[is_boundary[1:]] - 1
        text_starts = words.offsets[word_rows[starts]]
        hit_fields = {
            "first_word": starts - text_starts,
            "end_word": last_words + 1 - text_starts,
        }
        hit_fields |= {
            "start": words.starts[starts],
            "end": words.starts[last_words] + words.lengths[last_words],
        }
        hits = to_struct_array(
            **{name: values.astype(np.int32) for name, values in hit_fields.items()}
        )

        rows, windows = np.divmod(
            np.unique(word_rows[ends - 1] << 32 | windows), 1 << 32
        )
        entries, window_idx = _expand_groups(self.item_offsets, windows)
        rows, items = np.divmod(
            np.unique(rows[window_idx] << 32 | self.window_items[entries]), 1 << 32
        )
        return to_struct_array(
            n_words=np.diff(words.offsets),
            hits=to_list_array(np.searchsorted(word_rows[starts], row_range), hits),
            items=to_list_array(
                np.searchsorted(rows, row_range), self.item_ids.take(items)
            ),
        )

    def _lanes(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the starts and ends of lanes: short word ranges that overlap so every possible window fits in one.

        ``rows`` has each word's row index, or -1 for an out-of-vocabulary word, which would reset the automaton anyway.
        """
        offsets = run_offsets(rows)
        can_match = (rows[offsets[:-1]] >= 0) & (
            np.diff(offsets) >= self.window_lengths.min(initial=self.window)
        )
        starts = offsets[:-1][can_match]
        ends = offsets[1:][can_match]
        n_lanes = -((starts - ends) // _LANE_WORDS)
        starts = np.repeat(starts, n_lanes) + _LANE_WORDS * concat_ranges(
            np.zeros_like(n_lanes), n_lanes
        )
        return starts, np.minimum(
            starts + _LANE_WORDS + self.window - 1, np.repeat(ends, n_lanes)
        )

    def _stream(
        self, codes: np.ndarray, positions: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Scan lanes in lockstep. Return the end, state and length of each longest match that may contain a window."""
        states = np.zeros_like(positions)
        lengths = np.zeros_like(positions)
        results = [np.empty((3, 0), np.int64)]
        while len(positions):
            transitions = np.empty_like(positions)
            pending = np.arange(len(positions))
            while len(pending):
                transitions[pending] = self.moves.get_indexer(
                    states[pending] << 32 | codes[positions[pending]]
                )
                pending = pending[transitions[pending] < 0]
                states[pending] = self.link[states[pending]]
                lengths[pending] = self.longest[states[pending]]
            lanes = np.array(
                [positions + 1, self.targets[transitions], lengths + 1, ends]
            )
            results.append(lanes[:3, self.nearest[lanes[1]] > 0])
            positions, states, lengths, ends = lanes[:, positions + 1 < ends]
        return np.hstack(results)

    def _windows(
        self, ends: np.ndarray, states: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the end position and index of every window that is a suffix of one of the given matches."""
        results = [np.empty((2, 0), np.int64)]
        while len(ends):
            windows, match_idx = _expand_groups(
                self.window_offsets, self.nearest[states]
            )
            results.append(
                np.array([ends[match_idx], windows])[
                    :, self.window_lengths[windows] <= lengths[match_idx]
                ]
            )
            states = self.link[self.nearest[states]]
            ends, states, lengths = (
                values[self.nearest[states] > 0] for values in (ends, states, lengths)
            )
        return np.hstack(results)


def _expand_groups(
    offsets: np.ndarray, groups: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the element positions of the selected groups and, for each position, its index into ``groups``."""
    sizes = offsets[groups + 1] - offsets[groups]
    return concat_ranges(offsets[groups], sizes), np.repeat(
        np.arange(len(groups)), sizes
    )
