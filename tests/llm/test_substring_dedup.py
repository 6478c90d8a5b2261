import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    documents,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from webstrata.llm.substring_dedup import dedup_substrings, build_suffix_array


def assert_matches_brute_force(result, records, width=50):
    actual_df = result.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "kept"
    )
    assert collect_multiset(actual_df, "*") == Counter(
        brute_force.substring_cuts(records, width)
    )


def assert_sorted(data: bytes, depth: int):
    suffixes = build_suffix_array(data, depth).tolist()
    prefixes = [
        data[start : start + depth] for start in suffixes if start + depth <= len(data)
    ]
    assert sorted(suffixes) == list(range(len(data))) and prefixes == sorted(prefixes)


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from([b"a", b"\0", b"\xff", b"abababababab", b"\0" * 20]), min_size=1
    ),
    st.integers(8, 70),
)
def test_suffix_array_is_sorted_to_requested_depth(parts, depth):
    assert_sorted(b"".join(parts), depth)


def test_suffix_array_stays_sorted_when_refined_pointers_are_reused():
    assert_sorted(
        b"".join(
            random.Random(0).choices([b"aaaaaaaaab", b"aaaa", b"abababab"], k=30_000)
        ),
        50,
    )


@pytest.mark.parametrize(
    ("width", "block_bytes", "crowded"),
    [(50, 1 << 22, 2_000), (50, 8_000, 3), (9, 20_000, 10)],
)
def test_repeated_fragments_match_brute_force_regardless_of_partitioning(
    spark, width, block_bytes, crowded
):
    rng = random.Random(width)
    fragments = [prose(n, 40, "abcdeé語")[: rng.randint(5, 90)] for n in range(60)] + [
        "ab" * 40,
        "-" * 70,
    ]
    records = [
        (rng.randrange(10**6), "".join(rng.choices(fragments, k=rng.randint(0, 9))))
        for _ in range(250)
    ]
    assert_matches_brute_force(
        dedup_substrings(documents(spark, records), width, block_bytes, crowded),
        records,
        width,
    )


def test_length_threshold_is_exact_and_text_respects_utf8_boundaries(spark):
    passage = prose(1, 30)
    records = [
        (1, f"<{passage[:50]}é"),
        (2, f"[{passage[:49]}]"),
        (3, f"({passage[:50]}è)"),
    ]
    assert set(
        collect_multiset(
            dedup_substrings(documents(spark, records)).filter("doc_id > 1"),
            "text",
            "kept",
        )
    ) == {
        (records[1][1], records[1][1].encode()),
        ("()", b"(\xa8)"),
    }


def test_edge_case_rows(spark):
    records = [*edge_case_documents(), (1009, "z" * 60)]
    result = dedup_substrings(with_conflicting_columns(documents(spark, records)))
    assert_matches_brute_force(result, records)
    assert {(1001, None), (1002, "")} < set(collect_multiset(result, "doc_id", "text"))
    assert_conflicting_columns_preserved(result, "spans", "n_removed", "kept")


@pytest.mark.parametrize("records", [[], [(1, "short")], [(1, prose(1, 50))]])
def test_empty_input_or_no_duplicates(spark, records):
    assert_matches_brute_force(dedup_substrings(documents(spark, records)), records)
