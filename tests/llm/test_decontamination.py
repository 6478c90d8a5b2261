import random
from collections import Counter

import pytest

from tests.helpers import physical_plan
from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    documents,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from webstrata.llm.decontamination import decontaminate


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def assert_matches_brute_force(result_df, records, items, width=10):
    expected = Counter(
        (doc_id, *brute_force.contamination(text, items, width))
        for doc_id, text in records
    )
    assert (
        collect_multiset(result_df, "doc_id", "n_words", "n_hit", "items") == expected
    )


@pytest.mark.parametrize("automaton_bytes", [1 << 20, 400])
def test_single_and_multi_pass_match_brute_force_on_random_text(spark, automaton_bytes):
    rng = random.Random(1)

    def make_text(min_words, max_words, vocabulary):
        return "".join(
            rng.choice(vocabulary) + rng.choice(" ,\n_")
            for _ in range(rng.randint(min_words, max_words))
        )

    items = [(i % 25, make_text(3, 20, "aAbé")) for i in range(30)]
    records = [(i, make_text(0, 50, "aabBééÉ")) for i in range(300)] + [
        (300, make_text(3_000, 3_000, "abé"))
    ]
    result_df = decontaminate(
        documents(spark, records),
        benchmark(spark, items),
        7,
        automaton_bytes=automaton_bytes,
    )
    assert_matches_brute_force(result_df, records, items, 7)


def test_removes_spans_by_length_and_coverage(spark):
    # Synthetic benchmark items.
    benchmark_df = benchmark(
        spark, [(10, "one two three four five six seven eight"), (9, "Wie heißt du?")]
    )
    docs = documents(
        spark,
        [
            (1, "Über ONE, two three four. Wie heißt du!"),
            (2, "two three four; wie heißt"),
        ],
    )
    assert set(
        collect_multiset(
            decontaminate(docs, benchmark_df, window=4), "text", "n_hit", "items"
        )
    ) == {
        ("Über . !", 7, ("10", "9")),
        ("two three four; wie heißt", 0, ()),
    }
    assert ("two three four; ",) in collect_multiset(
        decontaminate(docs, benchmark_df, window=4, coverage=0.5), "text"
    )


def test_handles_edge_case_rows(spark):
    records = edge_case_documents()
    long_text_suffix = " ".join(records[-2][1].split()[-12:])
    items = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (None, prose("unnamed", 11)),
        (4, prose("shared", 20)),
    ]
    items += [(5, long_text_suffix)] * 2
    result_df = decontaminate(
        with_conflicting_columns(documents(spark, records)),
        with_conflicting_columns(benchmark(spark, items)),
    )
    assert_matches_brute_force(result_df, records, items)
    assert {(1001, None), (1002, "")} < set(
        collect_multiset(result_df, "doc_id", "text")
    )
    assert_conflicting_columns_preserved(result_df, "n_words", "items", "spans")


def test_handles_empty_corpus_or_benchmark(spark):
    assert (
        decontaminate(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )
    result_df = decontaminate(
        spark.createDataFrame([(1, "a b")], "doc_id long, text string"),
        benchmark(spark, []),
    )
    assert collect_multiset(result_df, "text", "n_words", "n_hit") == {("a b", 2, 0): 1}
    assert "Exchange" not in physical_plan(result_df)
