import random
from collections import Counter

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
from webstrata.llm.quality_rules import QualityThresholds, apply_quality_rules

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def test_statistics_match_brute_force_on_random_and_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = ["a ", "a ", "b ", "b\n", "é😀\t", "#<", "\n", " ", " ", "\r"]
    records = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 90)))) for n in range(500)
    ] + edge_case_documents()
    result = apply_quality_rules(with_conflicting_columns(documents(spark, records)))
    expected_stats = [
        (doc_id, *brute_force.text_statistics(text)) for doc_id, text in records
    ]
    expected = Counter(
        (*row, row[1] < 10 or 100 * row[5] > 20 * row[1]) for row in expected_stats
    )
    assert collect_multiset(result, "doc_id", *STATISTICS, "base_failed") == expected
    assert {(1001, None, False), (1002, "", False)} < set(
        collect_multiset(result, "doc_id", "text", "kept")
    )
    assert_conflicting_columns_preserved(result, "n_words", "kept")
    assert not any(node in physical_plan(result) for node in ("Python", "Arrow"))


def test_boilerplate_uses_document_frequency_per_host(spark):
    def make_record(doc_id, host, *lines):
        return doc_id, "\n".join(lines), None, host

    unique_lines = [prose(seed, 30) for seed in range(9)]
    footer = "Page {} of our shop, where every single thing is always on sale"
    records = [
        make_record(1, "a", unique_lines[1], footer.format(1)),
        make_record(2, "a", f"  {footer.format(22).upper()}\r", "", unique_lines[2]),
        make_record(3, "a", footer.format(3).replace(" ", " \t"), "Little else."),
        make_record(1, "b", unique_lines[1], footer.format(1)),
        *[make_record(4, "b", footer.format(4), prose(4, 200), footer.format(5))] * 3,
        *(
            make_record(doc_id, None, "No host", unique_lines[doc_id])
            for doc_id in (5, 6, 7)
        ),
    ]
    result = apply_quality_rules(
        documents(spark, records), limits=QualityThresholds(max_line_docs=2)
    )
    assert collect_multiset(
        result, "source", "text", "n_boilerplate_lines", "depleted", "kept"
    ) == Counter(
        [
            ("a", unique_lines[1], 1, False, True),
            ("a", f"\n{unique_lines[2]}", 1, False, True),
            ("a", "Little else.", 1, True, False),
        ]
        + [("b", text, 0, False, True) for _, text, _, host in records if host == "b"]
        + [(None, unique_lines[doc_id], 1, False, True) for doc_id in (5, 6, 7)]
    )


def test_boilerplate_uses_document_fraction_for_small_hosts(spark):
    records = [
        (doc_id, prose(doc_id, 30) + "\nWelcome" * (doc_id < 5), None, host)
        for host, n_docs in [("small", 16), ("larger", 17)]
        for doc_id in range(n_docs)
    ]
    result = apply_quality_rules(documents(spark, records))
    assert collect_multiset(result.filter("n_boilerplate_lines > 0"), "source") == {
        ("small",): 5
    }


def test_empty_input(spark):
    assert apply_quality_rules(documents(spark, [])).count() == 0
