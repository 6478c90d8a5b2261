import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.helpers import physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    documents,
    prose,
    with_conflicting_columns,
)
from webstrata.llm.line_dedup import dedup_lines, within_edits


def expected_texts(records, max_edits, min_chars):
    seen, results = set(), Counter()
    for doc_id, text in sorted(records):
        retained_lines = []
        for line in text.split("\n"):
            stripped = line.strip()
            candidates = (
                (other, max_edits * (min(len(stripped), len(other)) >= min_chars))
                for other in seen
            )
            if not any(
                brute_force.within_edits(stripped, *candidate)
                for candidate in candidates
            ):
                retained_lines.append(line)
            seen |= {stripped} - {""}
        results[doc_id, "\n".join(retained_lines)] += 1
    return results


@pytest.mark.parametrize(("max_edits", "longest"), [(0, 6), (1, 11), (2, 16)])
def test_random_lines_match_brute_force(spark, max_edits, longest):
    rng = random.Random(max_edits)
    lines = [
        "".join(rng.choices("aé😀 ", k=rng.randint(0, longest))) for _ in range(600)
    ]
    records = [(doc_id, "\n".join(lines[doc_id::100])) for doc_id in range(100)]
    result = dedup_lines(documents(spark, records), max_edits, min_chars=3)
    assert collect_multiset(result, "doc_id", "text") == expected_texts(
        records, max_edits, min_chars=3
    )


def test_matches_one_edit_but_not_two_at_every_position(spark):
    lines = [prose(seed, 20)[:41].replace(" ", "_") for seed in range(4 * 42)]
    edits = [
        lambda line, pos: line[:pos] + "Ä" + line[pos + 1 :],
        lambda line, pos: line[:pos] + "Ä" + line[pos:],
        lambda line, pos: line[: pos % 41] + line[pos % 41 + 1 :],
        lambda line, pos: line[:pos] + "ÄÖ" + line[pos + 1 :],
    ]
    edited = [edits[i // 42](line, i % 42) for i, line in enumerate(lines)]
    result = dedup_lines(
        documents(spark, [(1, "\n".join(lines)), (2, "\n".join(edited))])
    )
    assert collect_multiset(
        result, "text", "n_lines", "n_removed", "n_near"
    ) == Counter(
        [("\n".join(lines), 168, 0, 0), ("\n".join(edited[126:]), 168, 126, 126)]
    )


def test_large_near_duplicate_cluster_keeps_only_first_line(spark):
    records = [
        (doc_id, f"This is page {chr(0x4E00 + doc_id % 1500)} of the list.")
        for doc_id in range(4_000)
    ]
    assert collect_multiset(
        dedup_lines(documents(spark, records)).filter("text != ''"), "doc_id"
    ) == {(0,): 1}


def test_edge_case_rows(spark):
    line = "the very same line"
    long_text = prose(1, 40_000)
    records = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (None, f"{line}\nonly here"),
        (5, f"{line}\n\n {line}\r"),
    ]
    records += [
        records[-1],
        (5, "another text"),
        (6, long_text),
        (7, f"{long_text[:99_999]}#{long_text[100_000:]}\nend"),
    ]
    result = dedup_lines(with_conflicting_columns(documents(spark, records)))
    assert collect_multiset(
        result, "doc_id", "text", "n_lines", "n_removed"
    ) == Counter(
        [
            (1, None, 0, 0),
            (2, "", 0, 0),
            (3, " \n\n", 0, 0),
            (None, "only here", 2, 1),
            (5, "another text", 1, 0),
        ]
        + [
            (5, f"{line}\n", 2, 1),
            (5, f"{line}\n", 2, 1),
            (6, long_text, 1, 0),
            (7, "end", 2, 1),
        ]
    )
    assert_conflicting_columns_preserved(result, "n_lines", "n_removed")
    assert not any(node in physical_plan(result) for node in ("Python", "Arrow"))


def test_empty_input(spark):
    assert dedup_lines(documents(spark, [])).count() == 0


def test_within_edits_matches_brute_force(spark):
    rng = random.Random(3)
    pairs = [
        tuple("".join(rng.choices("aß", k=rng.randint(0, 6))) for _ in "12")
        for _ in range(400)
    ]
    is_near_duplicate = within_edits(F.col("a"), F.col("b"), 2)
    result = spark.createDataFrame(pairs, "a string, b string").withColumn(
        "near", is_near_duplicate
    )
    assert collect_multiset(result, "a", "b", "near") == Counter(
        (a, b, brute_force.within_edits(a, b, 2)) for a, b in pairs
    )
