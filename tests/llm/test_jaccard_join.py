import random
from collections import Counter
from fractions import Fraction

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
from webstrata.llm.jaccard_join import (
    drop_near_duplicates,
    signatures,
    similarity_groups,
)

COLUMNS = ["doc_id", "n_shingles", "component_id", "n_links"]


def generate_near_duplicates(seed: int) -> list[tuple]:
    """Generate texts by applying small edits to earlier ones, so many pairs fall near any similarity threshold."""
    rng = random.Random(seed)
    vocabulary = prose(seed, 12).split()
    texts = [
        rng.choices(vocabulary, k=length)
        for length in (1, 2, 4, 9, 17, 33, 40, 66, 70, 130)
    ]
    while len(texts) < 400:
        variant = list(rng.choice(texts))
        for _ in range(rng.randint(0, 2)):
            pos = rng.randint(0, len(variant))
            variant[pos : pos + rng.randint(0, 2)] = rng.choices(
                vocabulary, k=rng.randint(0, 2)
            )
        texts.append(variant)
    return list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))


@settings(deadline=None)
@given(
    st.integers(1, 300),
    st.sampled_from(["0.3", "0.5", "0.8", "0.9", "1"]),
    st.integers(),
)
def test_sets_at_threshold_share_a_signature(n_common, threshold, seed):
    rng = random.Random(seed)
    min_similarity = Fraction(threshold)
    n_unshared = int(n_common / min_similarity) - n_common
    weights = [rng.random() ** 3 for _ in range(3)]
    classes = sorted(rng.choices([1, 2, 3], weights, k=n_unshared + n_common))
    ordered_tokens = [(rng.getrandbits(64) - 2**63, k) for k in classes]
    # Worst case: all unshared tokens sort before the shared ones.
    left_only_indices = set(rng.sample(range(n_unshared), rng.randint(0, n_unshared)))
    left = [
        entry
        for i, entry in enumerate(ordered_tokens)
        if i >= n_unshared or i in left_only_indices
    ]
    right = [
        entry for i, entry in enumerate(ordered_tokens) if i not in left_only_indices
    ]
    assert signatures(*zip(*left), min_similarity) & signatures(
        *zip(*right), min_similarity
    )


def test_single_shared_frequent_token_yields_no_shared_signature():
    rng = random.Random(0)
    left, right = ([5] + [rng.getrandbits(62) for _ in range(99)] for _ in "12")
    assert signatures(left, [1] * 100, Fraction("0.8")) & signatures(
        right, [1] * 100, Fraction("0.8")
    ) == {5}
    assert not signatures(left, [2] * 100, Fraction("0.8")) & signatures(
        right, [2] * 100, Fraction("0.8")
    )


@pytest.mark.parametrize(
    ("width", "threshold", "sizes"),
    [
        (3, "0.9", {}),
        (
            2,
            "0.7",
            {"class_limits": (3, 30), "block_bytes": 10_000, "tile_tokens": 4_000},
        ),
    ],
)
def test_groups_and_link_counts_match_brute_force(spark, width, threshold, sizes):
    records = generate_near_duplicates(width)
    result_df = similarity_groups(
        documents(spark, records), width, float(threshold), count_links=True, **sizes
    )
    assert collect_multiset(result_df, *COLUMNS) == Counter(
        brute_force.jaccard_groups(records, width, threshold)
    )


def test_keeps_earliest_document_per_group(spark):
    records = generate_near_duplicates(5)
    expected = {
        (component_id,): 1
        for _, _, component_id, _ in brute_force.jaccard_groups(records, 5, "0.8")
    }
    assert (
        collect_multiset(drop_near_duplicates(documents(spark, records)), "doc_id")
        == expected
    )


def test_handles_edge_case_rows(spark):
    records = edge_case_documents()
    docs = with_conflicting_columns(documents(spark, records))
    groups_df = similarity_groups(docs, count_links=True)
    assert collect_multiset(groups_df, *COLUMNS) == Counter(
        brute_force.jaccard_groups(records, 5, "0.8")
    )
    deduped_df = drop_near_duplicates(docs.union(docs))
    assert collect_multiset(deduped_df, "doc_id") == Counter(
        (doc_id,) for doc_id in (1001, 1002, 1003, None, None, 1004, -7, 1006, 1008)
    )
    assert deduped_df.columns == docs.columns
    assert_conflicting_columns_preserved(deduped_df)


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0
