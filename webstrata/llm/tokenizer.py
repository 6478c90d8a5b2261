"""Encode and decode SentencePiece token ids, using a Viterbi search that reuses work across common word prefixes.

Each task splits its texts at word boundary markers and sorts the distinct words, which yields a depth-first traversal
of their trie. The search keeps one forward state per character of the current word. Moving to the next word discards
only the states beyond their common prefix, so each trie node is computed once.

In a unigram model, a path's score is the sum of its piece scores. BPE scores are merge ranks, so summing them would not
reproduce the model's ids. For BPE, the search checks transitions instead: a pair of adjacent pieces is valid only if
merging their characters yields that same pair. Exactly one path has no invalid transition, and it is the BPE result.
"""

import math
from collections.abc import Callable
from functools import cache, cached_property, lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.llm.batches import (
    cut,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    raw_bytes,
    sliced_udf,
    to_struct_array,
)
from webstrata.llm.documents import with_derived_columns
from webstrata.llm.vocabulary import WORD_BOUNDARY_MARKER, Vocabulary

_SLICE_BYTES = 8 << 20
_WORDS_PER_BATCH = 1 << 15
_CACHED_STEPS = 1 << 18
# The first code points that take one, two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = [0, 0x80, 0x800, 0x10000]


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and ``round_trip``, a flag for whether the ids decode back to ``text``.

    The ids match the SentencePiece library's output, without BOS and EOS tokens. As in the library, a literal ▁
    decodes to a space and therefore does not round-trip. Unknown characters fall back to byte tokens.

    Each row is encoded from its full text regardless of its id, so duplicate rows get identical results. Null text
    yields null ids and empty text an empty array; both have 0 tokens and round-trip. Other columns are preserved unless
    they share a name with an output column.
    """
    tokenizer = _Tokenizer(vocabulary)

    def encode_and_check(texts: pa.Array) -> pa.StructArray:
        ids = tokenizer.encode(texts)
        return to_struct_array(
            ids=ids,
            round_trip=pc.equal(
                tokenizer.decode(ids), texts.fill_null("").cast(pa.binary())
            ),
        )

    text = F.make_valid_utf8("text")
    return with_derived_columns(
        docs,
        sliced_udf(
            encode_and_check,
            "ids array<int>, round_trip boolean",
            text,
            size=_SLICE_BYTES,
        ),
        lambda encoded: {
            "token_ids": F.when(F.col("text").isNotNull(), encoded["ids"]),
            "n_tokens": F.size(encoded["ids"]).cast("long"),
            "round_trip": encoded["round_trip"],
        },
    )


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``text`` column, replacing any existing one.

    A null array yields null text. Control tokens decode to an empty string. Null or out-of-range ids in the array are
    treated as the unknown token, and byte tokens that form invalid UTF-8 become U+FFFD.
    """
    tokenizer = _Tokenizer(vocabulary)
    decoded = F.arrow_udf(lambda ids: tokenizer.decode(ids), "binary")(
        F.col("token_ids")
    )
    return df.withColumn(
        "text",
        F.when(
            F.col("token_ids").isNotNull(), F.make_valid_utf8(decoded.cast("string"))
        ),
    )


class _Tokenizer:
    """Executor-side encoder and decoder for Arrow arrays."""

    def __init__(self, vocabulary: Vocabulary):
        if vocabulary.model_type not in ("unigram", "bpe") or any(
            WORD_BOUNDARY_MARKER in p.lstrip(WORD_BOUNDARY_MARKER)
            for p in vocabulary.ids
        ):
            raise ValueError(
                "only unigram and BPE models whose pieces stay within a word are supported"
            )
        if vocabulary.has_user_symbols or not vocabulary.byte_ids:
            raise ValueError(
                "the model must have byte fallback and no user-defined symbols"
            )
        self.vocabulary = vocabulary
        processor = vocabulary.processor
        self.search = _ViterbiSearch(vocabulary)
        self.adds_space = processor.normalize("a").startswith(WORD_BOUNDARY_MARKER)

        bytes_by_id = dict.fromkeys(range(len(vocabulary.pieces)), b"")
        bytes_by_id |= {
            i: piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            for piece, i in vocabulary.ids.items()
        }
        bytes_by_id |= {i: bytes([byte]) for byte, i in enumerate(vocabulary.byte_ids)}
        bytes_by_id[processor.unk_id()] = processor.decode(
            [processor.unk_id()]
        ).encode()
        self.spellings = pa.array(bytes_by_id.values(), pa.binary())

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        normalize = self.vocabulary.processor.normalize
        normalized = [
            normalize(text or b"")
            for text in texts.cast(pa.binary()).to_numpy(zero_copy_only=False)
        ]
        data, text_offsets = raw_bytes(pa.array(normalized, pa.binary()))
        byte_trigrams = (
            np.ndarray(len(data), "<u4", data + bytes(4), strides=(1,)) & 0xFFFFFF
        )
        marker_offsets = np.flatnonzero(
            byte_trigrams == int.from_bytes(WORD_BOUNDARY_MARKER.encode(), "little")
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = is_boundary[
            marker_offsets[np.diff(marker_offsets, prepend=-4) > 3]
        ] = True
        word_offsets = np.flatnonzero(is_boundary)

        words = cut(data, word_offsets).dictionary_encode()
        order = pc.sort_indices(words.dictionary).to_numpy()
        sorted_words = words.dictionary.take(order).cast(pa.string())
        batches = (
            sorted_words[i : i + _WORDS_PER_BATCH]
            for i in range(0, len(sorted_words) + 1, _WORDS_PER_BATCH)
        )
        segmented = pa.concat_arrays([self.search.segment(batch) for batch in batches])
        ids_per_word = segmented.take(np.argsort(order)[words.indices.to_numpy()])
        return to_list_array(
            ids_per_word.offsets.to_numpy()[
                np.searchsorted(word_offsets, text_offsets)
            ],
            ids_per_word.values,
        )

    def decode(self, ids: pa.Array) -> pa.Array:
        """Decode each list of token ids to bytes."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(self.spellings)),
            flat_ids,
            self.vocabulary.processor.unk_id(),
        )
        pieces = to_list_array(
            lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy()),
            self.spellings.take(flat_ids),
        )
        decoded = pc.binary_join(pieces, b"")
        if not self.adds_space:
            return decoded
        return pc.if_else(
            pc.starts_with(decoded, " "),
            pc.binary_replace_slice(decoded, 0, 1, b""),
            decoded,
        )


class _ViterbiSearch:
    """Viterbi word segmentation over piece ids. The unknown id represents a single out-of-vocabulary character."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.unknown = vocabulary.processor.unk_id()
        ids = vocabulary.ids
        self.pieces = [piece if piece in ids else "" for piece in vocabulary.pieces]
        # For each piece, the (id, length) of every suffix that is in the vocabulary, longest first.
        self.endings = [
            [
                (ids[piece[i:]], len(piece) - i)
                for i in range(len(piece))
                if piece[i:] in ids
            ]
            or [(self.unknown, 1)]
            for piece in self.pieces
        ]
        # Build a trie of the reversed pieces, where edge steps[i] leads to node i + 1.
        suffixes = sorted({piece[i:] for piece in ids for i in range(len(piece) + 1)})
        node_by_suffix = {suffix: node for node, suffix in enumerate(suffixes)}
        self.steps = pd.Index(
            [
                node_by_suffix[suffix[1:]] << 32 | ord(suffix[0])
                for suffix in suffixes[1:]
            ]
        )
        self.piece_at = np.array([ids.get(suffix, -1) for suffix in suffixes])

    def segment(self, sorted_words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of each word in a sorted array of distinct words."""
        code_points = np.frombuffer(
            raw_bytes(sorted_words)[0].decode().encode("utf-32-le"), "<i4"
        )
        offsets = lengths_to_offsets(pc.utf8_length(sorted_words).to_numpy())
        positions, depths = _trie_nodes(code_points, offsets)
        pieces, backpointers = self._forward(
            depths.tolist(),
            self._longest_pieces(code_points, positions, depths).tolist(),
        )
        word_indices, nodes = _backtrack(
            backpointers, np.searchsorted(positions, offsets[1:] - 1)
        )

        is_unknown = pieces[nodes] == self.unknown
        last_code_points = code_points[positions[nodes]]
        n_ids = np.where(
            is_unknown,
            np.searchsorted(_UTF8_LENGTH_BOUNDARIES, last_code_points, "right"),
            1,
        )
        ids = np.repeat(pieces[nodes], n_ids)
        unknown_bytes = (
            last_code_points[is_unknown].tobytes().decode("utf-32-le").encode()
        )
        ids[ids == self.unknown] = np.take(
            self.vocabulary.byte_ids, np.frombuffer(unknown_bytes, np.uint8)
        )
        return to_list_array(
            lengths_to_offsets(n_ids)[
                np.searchsorted(word_indices, np.arange(len(offsets)))
            ],
            ids,
        )

    def _longest_pieces(
        self, code_points: np.ndarray, positions: np.ndarray, depths: np.ndarray
    ) -> np.ndarray:
        """Find the longest piece ending at each position without crossing a word boundary."""
        longest = np.full(len(positions), self.unknown)
        active = np.arange(len(positions))
        length = 0
        suffix_nodes = np.zeros_like(active)
        while len(active):
            suffix_nodes = (
                self.steps.get_indexer(
                    suffix_nodes << 32 | code_points[positions[active] - length]
                )
                + 1
            )
            pieces = self.piece_at[suffix_nodes]
            length = length + 1
            longest[active[pieces >= 0]] = pieces[pieces >= 0]
            can_extend = (suffix_nodes > 0) & (depths[active] > length)
            active = active[can_extend]
            suffix_nodes = suffix_nodes[can_extend]
        return longest

    def _forward(
        self, depths: list[int], longest_pieces: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the forward pass depth first, returning the last piece and backpointer of each trie node's best path.

        ``path`` holds the node, last piece and score at each depth down to the current node. The root is node -1.
        """
        choose_piece = self._choose
        suffix_pieces = self.endings
        path = [(-1, self.unknown, 0.0)] * (max(depths, default=0) + 1)
        pieces = []
        backpointers = []
        for node, depth in enumerate(depths):
            piece, length, score = choose_piece(
                path, depth, suffix_pieces[longest_pieces[node]]
            )
            pieces.append(piece)
            backpointers.append(path[depth - length][0])
            path[depth] = node, piece, score
        return np.array(pieces, np.int32), np.array(backpointers, np.int64)

    @cached_property
    def _choose(self) -> Callable[[list[tuple], int, list[tuple]], tuple]:
        """The function that selects a node's last piece and returns it with its length and the path score.

        Built lazily on the executor because it holds a cache.
        """
        scores = [self.vocabulary.scores.get(piece, 0.0) for piece in self.pieces]
        is_valid_pair = _build_bpe_pair_validator(self.pieces, self.vocabulary.scores)

        def choose_unigram_piece(
            path: list[tuple], depth: int, candidates: list[tuple]
        ) -> tuple:
            scored = (
                (piece, length, path[depth - length][2] + scores[piece])
                for piece, length in candidates
            )
            return max(scored, key=lambda candidate: candidate[2])

        def choose_bpe_piece(
            path: list[tuple], depth: int, candidates: list[tuple]
        ) -> tuple:
            for piece, length in candidates:
                if length == 1 or is_valid_pair(path[depth - length][1], piece):
                    return piece, length, 0.0
            raise ValueError(
                "the model has a piece with a character that is no piece itself"
            )

        return (
            choose_unigram_piece
            if self.vocabulary.model_type == "unigram"
            else choose_bpe_piece
        )


def _trie_nodes(
    code_points: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and depth of each character past its word's common prefix with the previous word."""
    positions = np.arange(len(code_points))
    word_indices = parent_indices(offsets)
    depths = positions - offsets[word_indices] + 1
    prev_lengths = np.diff(offsets, prepend=0)[word_indices]
    differs = (depths > prev_lengths) | (
        code_points != code_points[positions - prev_lengths]
    )
    is_node = np.maximum.accumulate(np.where(differs, word_indices, -1)) == word_indices
    return positions[is_node], depths[is_node]


def _backtrack(
    backpointers: np.ndarray, nodes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backtrack from each word's last node and return the word index and node of every piece, in text order."""
    word_indices = np.arange(len(nodes))
    packed_keys = [np.empty(0, np.int64)]
    while len(nodes):
        packed_keys.append(word_indices << 32 | nodes)
        nodes = backpointers[nodes]
        word_indices = word_indices[nodes >= 0]
        nodes = nodes[nodes >= 0]
    return np.divmod(np.sort(np.concatenate(packed_keys)), 1 << 32)


def _build_bpe_pair_validator(
    pieces: list[str], scores: dict[str, float]
) -> Callable[[int, int], bool]:
    """Build a predicate that checks whether applying BPE to two concatenated pieces yields the same two pieces.

    The highest-scoring merge is applied first, with ties going to the leftmost.
    """

    @cache
    def trace_merges(piece_id: int) -> list[tuple[str, str, float]]:
        """Return the first symbol, last symbol and next merge score at each step of merging a piece in isolation."""
        symbols = list(pieces[piece_id]) or [""]
        states = []
        while True:
            pair_scores = [
                scores.get(left + right, -math.inf) for left, right in pairwise(symbols)
            ]
            states.append(
                (
                    symbols[0],
                    symbols[-1],
                    best_score := max(pair_scores, default=-math.inf),
                )
            )
            if best_score == -math.inf:
                return states
            pos = pair_scores.index(best_score)
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]

    @lru_cache(_CACHED_STEPS)
    def is_valid_pair(left_id: int, right_id: int) -> bool:
        left_states = trace_merges(left_id)
        right_states = trace_merges(right_id)
        i = 0
        j = 0
        while pieces[left_id] and i < len(left_states):
            (_, last, left_score), (first, _, right_score) = (
                left_states[i],
                right_states[j],
            )
            if left_score < scores.get(last + first, -math.inf) >= right_score:
                return False
            i, j = (i + 1, j) if left_score >= right_score else (i, j + 1)
        return right_states[-1][0] == pieces[right_id]

    return is_valid_pair
