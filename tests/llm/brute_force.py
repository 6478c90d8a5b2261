"""Brute-force reference implementations that compute the operators' expected results."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations
from os.path import commonprefix


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def windows(sequence, width: int) -> list[tuple]:
    return [
        tuple(sequence[start : start + width])
        for start in range(len(sequence) - width + 1)
    ]


def within_edits(left: str, right: str, max_edits: int) -> bool:
    if left == right or max_edits == 0 or abs(len(left) - len(right)) > max_edits:
        return left == right
    prefix_len = len(commonprefix([left, right]))
    return any(
        within_edits(left[prefix_len + i :], right[prefix_len + j :], max_edits - 1)
        for i, j in [(1, 1), (0, 1), (1, 0)]
    )


def contamination(text: str | None, items: list[tuple], width: int = 10) -> tuple:
    """Return the word count, contaminated word count and sorted ids of the matched benchmark items."""

    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(raw_text))

    item_ids_by_ngram = defaultdict(set)
    for item_id, item_text in items:
        if item_words := tokenize(item_text):
            for ngram in windows(item_words, min(width, len(item_words))):
                item_ids_by_ngram[ngram].add(item_id)
    doc_words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for length in {len(ngram) for ngram in item_ids_by_ngram}:
        for start, ngram in enumerate(windows(doc_words, length)):
            if ngram in item_ids_by_ngram:
                matched_positions.update(range(start, start + length))
                matched_ids |= item_ids_by_ngram[ngram]
    return (
        len(doc_words),
        len(matched_positions),
        tuple(sorted(map(str, matched_ids - {None}))),
    )


def substring_cuts(records: list[tuple], width: int = 50) -> list[tuple]:
    """Deduplicate substrings. Return (id, byte count, removed byte count, removed span count, kept bytes) per row."""
    encoded = [(doc_id, (text or "").encode()) for doc_id, text, *_ in records]
    min_id_by_substring = {}
    for doc_id, data in sorted(row for row in encoded if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_id_by_substring.setdefault(data[start : start + width], doc_id)
    results = []
    for doc_id, data in encoded:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1):
            if (
                doc_id is not None
                and min_id_by_substring[data[start : start + width]] < doc_id
            ):
                removal_mask[start : start + width] = b"\1" * width
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                len(re.findall(b"\1+", removal_mask)),
                kept_bytes,
            )
        )
    return results


def jaccard_groups(records: list[tuple], width: int, threshold: str) -> list[tuple]:
    """Return (id, shingle count, minimum id in the connected component, link count) per row."""
    tokenized_docs = [words(ascii_lower(text)) for _, text, *_ in records]
    shingle_sets = [
        set(windows(tokens, min(width, len(tokens)))) if tokens else set()
        for tokens in tokenized_docs
    ]
    components = [{i} for i in range(len(records))]
    n_links = Counter()
    for left, right in combinations(range(len(records)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and overlap >= Fraction(threshold) * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            n_links.update([left, right])
            merged = components[left] | components[right]
            for i in merged:
                components[i] = merged
    doc_ids = [record[0] for record in records]
    component_ids = [
        min({doc_ids[i] for i in component} - {None}, default=None)
        for component in components
    ]
    return [
        (doc_ids[i], len(shingle_sets[i]), component_ids[i], n_links[i])
        for i in range(len(records))
    ]


def text_statistics(text: str | None) -> tuple:
    doc_words = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_counts = Counter(windows(doc_words, 5))
    repeated_positions = {
        start + i
        for start, ngram in enumerate(windows(doc_words, 5))
        if ngram_counts[ngram] > 1
        for i in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(doc_words),
        sum(map(len, doc_words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
