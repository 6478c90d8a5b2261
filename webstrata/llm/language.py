"""Identify languages with unigram models over a fixed vocabulary, marginalising over all segmentations.

Each language has its own probability for every subword piece in a public vocabulary. A word's likelihood is the sum
over all its segmentations, computed with the forward algorithm, and a text's likelihood is the product over its words.
The probabilities are fitted by expectation-maximisation (EM), with one Spark aggregation per iteration.

A word is a lowercased run of letters with a leading space. Every single byte is a piece (byte fallback), so any word
can be segmented. Words longer than ``WORD_BYTES`` are split into chunks that are treated as separate words.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.llm.batches import (
    to_list_array,
    parent_indices,
    concat_ranges,
    raw_bytes,
    run_offsets,
    sliced_udf,
    split_words,
    to_struct_array,
)
from webstrata.llm.documents import with_derived_columns
from webstrata.llm.vocabulary import WORD_BOUNDARY_MARKER, Vocabulary
from webstrata.operators.frames import top_n_per_group
from webstrata.sources.workspace import temporary_tables

UNDETERMINED = "und"
MAX_LANGUAGES = 256
WORD_BYTES = 64

_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_SLICE_BYTES = 4 << 20
_DOCS_PER_SHARD = 1_000
_LANGUAGE_BATCH_SIZE = 4
_WORD_BATCH_SIZE = 8_192
# Interpolation weights for the per-language, pooled and uniform distributions.
_OWN, _POOLED, _EVEN = 0.98, 0.019, 0.001
# Per-byte scaling factor that keeps any word's probability within the range of a double.
_SCALE = 1e4


class _Trie:
    """Byte-level trie of vocabulary pieces. Node 0 is the root, and transition ``steps[i]`` leads to node ``i + 1``."""

    def __init__(self, vocabulary: Vocabulary):
        encoded_pieces = {
            piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            for piece in vocabulary.ids
        } | {bytes([i]) for i in range(256)}
        self.pieces = sorted(
            piece for piece in encoded_pieces if len(piece) <= WORD_BYTES
        )
        self.lengths = np.array([len(piece) for piece in self.pieces])
        prefixes = sorted(
            {piece[:end] for piece in self.pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: node_id for node_id, prefix in enumerate(prefixes)}
        self.steps = pd.Index(
            [256 * node_ids[prefix[:-1]] + prefix[-1] for prefix in prefixes[1:]]
        )
        self.piece_at = np.full(len(node_ids), -1)
        self.piece_at[[node_ids[piece] for piece in self.pieces]] = np.arange(
            len(self.pieces)
        )


class _Lattice:
    """Segmentation lattice for a batch of words, with one state per byte boundary and one arc per matching piece.

    ``arcs`` holds (sources, targets, pieces) groups in topological order. No state repeats within a group.
    """

    def __init__(self, trie: _Trie, data: bytes, offsets: np.ndarray):
        word_indices = parent_indices(offsets)
        symbols = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        self.firsts, self.lasts = (
            bounds + np.arange(len(bounds)) for bounds in (offsets[:-1], offsets[1:])
        )
        self.n_states = len(symbols) + len(self.firsts)
        byte_depths = (np.arange(len(symbols)) - offsets[word_indices]).astype(np.uint8)
        has_next_byte = np.append(byte_depths[1:] > 0, False)

        groups, length = [], 0
        positions = np.argsort(byte_depths, kind="stable")
        nodes = np.zeros_like(positions)
        while len(positions):
            nodes = trie.steps.get_indexer(256 * nodes + symbols[positions]) + 1
            length = length + 1
            pieces = trie.piece_at[nodes]
            ends = positions[pieces >= 0]
            pieces = pieces[pieces >= 0]
            targets = ends + word_indices[ends] + 1
            depths = byte_depths[ends]
            for start, stop in pairwise(run_offsets(depths)):
                groups.append(
                    (
                        depths[start],
                        targets[start:stop] - length,
                        targets[start:stop],
                        pieces[start:stop],
                    )
                )
            can_extend = (nodes > 0) & has_next_byte[positions]
            positions = positions[can_extend] + 1
            nodes = nodes[can_extend]
        self.arcs = [group[1:] for group in sorted(groups, key=lambda group: group[0])]

    def forward(self, weights: np.ndarray) -> np.ndarray:
        """Return the total weight of all paths to each state, given one weight or row of weights per piece."""
        alpha = np.zeros((self.n_states, *weights.shape[1:]))
        alpha[self.firsts] = 1
        for sources, targets, pieces in self.arcs:
            alpha[targets] = alpha.take(targets, 0) + alpha.take(
                sources, 0
            ) * weights.take(pieces, 0)
        return alpha

    def expected_counts(
        self, weights: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count, distributing each word's count over its paths by weight."""
        alpha = self.forward(weights)
        state_counts = np.zeros(self.n_states)
        counts = np.zeros(len(weights))
        state_counts[self.lasts] = word_counts
        for sources, targets, pieces in reversed(self.arcs):
            arc_counts = state_counts[targets] * (
                alpha[sources] * weights[pieces] / alpha[targets]
            )
            state_counts[sources] += arc_counts
            np.add.at(counts, pieces, arc_counts)
        return counts


def _build_lattices(
    trie: _Trie, words: pa.Array
) -> Iterator[tuple[np.ndarray, _Lattice]]:
    """Split words into chunks and yield bounded batches as (word index of each chunk, lattice) pairs."""
    data, offsets = raw_bytes(words)
    n_chunks = -(-np.diff(offsets) // WORD_BYTES)
    word_indices = np.repeat(np.arange(len(words)), n_chunks)
    bounds = np.append(
        offsets[word_indices]
        + WORD_BYTES * concat_ranges(np.zeros_like(n_chunks), n_chunks),
        len(data),
    )
    for i in range(0, len(word_indices), _WORD_BATCH_SIZE):
        yield word_indices[i : i + _WORD_BATCH_SIZE], _Lattice(
            trie, data, bounds[i : i + _WORD_BATCH_SIZE + 1]
        )


def _normalize_words(tokens: pa.BinaryArray) -> pa.StringArray:
    """Lowercase tokens, collapse non-letters to spaces, trim and prepend a space. Letterless tokens become empty."""
    letters = pc.utf8_lower(tokens.cast(pa.string()))
    has_non_alpha = pc.invert(pc.utf8_is_alpha(letters))
    cleaned = pc.utf8_trim(
        pc.replace_substring_regex(letters.filter(has_non_alpha), r"[^\pL\pM]+", " "),
        " ",
    )
    letters = pc.replace_with_mask(letters, has_non_alpha, cleaned)
    return pc.if_else(
        pc.equal(letters, ""), letters, pc.binary_join_element_wise(" ", letters, "")
    )


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model: sorted language labels, priors from document counts, and per-language piece probabilities."""

    languages: list[str]
    priors: np.ndarray
    probabilities: np.ndarray
    trie: _Trie

    def log_likelihoods(self, texts: pa.Array) -> np.ndarray:
        """Return a log-likelihood matrix with one row per text and one column per language."""
        words = split_words(texts, _SEPARATORS)
        normalized = _normalize_words(words.distinct)
        row_indices = parent_indices(words.offsets)
        scale = _SCALE ** self.trie.lengths[:, None]
        word_scores = np.tile(
            -np.log(_SCALE) * pc.binary_length(normalized).to_numpy(),
            (len(self.languages), 1),
        )
        for word_indices, lattice in _build_lattices(self.trie, normalized):
            for start in range(0, len(self.languages), _LANGUAGE_BATCH_SIZE):
                alpha = lattice.forward(
                    self.probabilities[:, start : start + _LANGUAGE_BATCH_SIZE] * scale
                )
                for language, scores in enumerate(
                    np.log(alpha[lattice.lasts]).T, start
                ):
                    np.add.at(word_scores[language], word_indices, scores)
        return np.column_stack(
            [
                np.bincount(row_indices, scores[words.codes], len(texts))
                for scores in word_scores
            ]
        )


def fit_languages(
    docs: DataFrame,
    vocabulary: Vocabulary,
    max_docs_per_language: int = 2_000,
    iterations: int = 3,
) -> LanguageModel:
    """Fit a model on the ``lang`` labels, sampling at most ``max_docs_per_language`` full texts per language.

    Documents are sampled by a hash of ``doc_id``, with one text per id. Rows with a null id or language are ignored,
    and empty input gives a model with no languages. Raises ``ValueError`` for more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select("doc_id", "lang", "text").dropna(subset=["doc_id", "lang"])
    ids = labelled.select("doc_id", "lang").distinct()
    doc_counts = dict(
        sorted(ids.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect())
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"there are more than {MAX_LANGUAGES} languages")
    languages = list(doc_counts)
    trie = _Trie(vocabulary)
    probabilities = np.full(
        (len(trie.pieces), len(languages)), 1 / len(trie.pieces), np.float32
    )

    def tokenize(texts: pa.Array) -> pa.ListArray:
        words = split_words(texts, _SEPARATORS)
        return to_list_array(
            words.offsets, _normalize_words(words.distinct).take(words.codes)
        )

    # Shard each language so the top-N limit is small enough for Spark to apply in each task, before the shuffle.
    n_shards = math.ceil(max_docs_per_language / _DOCS_PER_SHARD)
    sharded_ids = ids.withColumn("lane", F.pmod(F.hash("doc_id"), F.lit(n_shards)))
    sampled_ids = top_n_per_group(
        sharded_ids,
        max_docs_per_language // n_shards,
        ["lang", "lane"],
        [F.xxhash64("doc_id")],
    )
    sampled_ids = sampled_ids.select("doc_id", "lang")
    sample = (
        labelled.join(F.broadcast(sampled_ids), sampled_ids.columns)
        .groupBy(sampled_ids.columns)
        .agg(F.min("text").alias("text"))
    )
    language = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    word = F.explode(sliced_udf(tokenize, "array<string>", F.make_valid_utf8("text")))
    with temporary_tables(docs.sparkSession) as materialize:
        word_counts = materialize(
            sample.select(language.alias("language"), word.alias("word"))
            .groupBy("language", "word")
            .count()
        )
        for _ in range(iterations if languages else 0):
            probabilities = _reestimate(word_counts, trie, probabilities)
    return LanguageModel(
        languages,
        np.array(list(doc_counts.values())) / max(sum(doc_counts.values()), 1),
        probabilities,
        trie,
    )


def _reestimate(
    word_counts: DataFrame, trie: _Trie, probabilities: np.ndarray
) -> np.ndarray:
    """Run one EM iteration over the per-language word counts and return smoothed piece probabilities."""

    def run_e_step(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(probabilities.shape)
        scale = _SCALE**trie.lengths
        for batch in batches:
            for language in pc.unique(batch["language"]).to_pylist():
                language_rows = batch.filter(pc.equal(batch["language"], language))
                weights = probabilities[:, language] * scale
                frequencies = language_rows["count"].to_numpy()
                for word_indices, lattice in _build_lattices(
                    trie, language_rows["word"]
                ):
                    counts[:, language] += lattice.expected_counts(
                        weights, frequencies[word_indices]
                    )
        flat_indices = np.flatnonzero(counts)
        yield pa.record_batch({"cell": flat_indices, "uses": counts.flat[flat_indices]})

    totals = (
        word_counts.mapInArrow(run_e_step, "cell long, uses double")
        .groupBy("cell")
        .agg(F.sum("uses").alias("uses"))
        .toArrow()
    )
    counts = np.zeros(probabilities.shape)
    counts.flat[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    unsmoothed = counts / np.maximum(counts.sum(axis=0), 1)
    return (
        _OWN * unsmoothed
        + _POOLED * unsmoothed.mean(axis=1, keepdims=True)
        + _EVEN / len(unsmoothed)
    ).astype(np.float32)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its posterior probability.

    Null texts and texts without letters get ``und`` and 0, as do all texts if the model has no languages. Ties go to
    the language that sorts first. Predictions depend only on the text, so duplicate rows get identical results. Other
    columns are preserved unless they share a name with an output column.
    """
    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)})

    def predict(texts: pa.Array) -> pa.StructArray:
        log_joint = model.log_likelihoods(texts) + np.log(model.priors)
        has_letter = (
            pc.match_substring_regex(texts, r"\pL")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        label_indices = np.where(
            has_letter, log_joint.argmax(axis=1), len(model.languages)
        )
        score = has_letter / np.exp(
            log_joint - log_joint.max(axis=1, keepdims=True)
        ).sum(axis=1)
        return to_struct_array(
            lang=pa.array([*model.languages, UNDETERMINED]).take(label_indices),
            score=score,
        )

    prediction = sliced_udf(
        predict,
        "lang string, score double",
        F.make_valid_utf8("text"),
        size=_SLICE_BYTES,
    )
    return with_derived_columns(
        docs,
        prediction,
        lambda pred: {"lang_pred": pred["lang"], "score": pred["score"]},
    )
