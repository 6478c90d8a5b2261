import random
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    documents,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from webstrata.llm.quality_classifier import (
    Features,
    fit_quality,
    logits,
    score_quality,
)

LABEL_SCHEMA = "doc_id long, label int"


def example(number: int) -> tuple:
    """Return a synthetic (doc_id, text) record: clean for even numbers, deliberately corrupted for odd ones."""
    words = prose(number, 30 + number % 50).split()
    corrupted_text = [
        " ".join(words[:2] * 20),
        "### ".join(words),
        "!! ".join(words).upper(),
    ][number % 3]
    return number, corrupted_text if number % 2 else " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    labels = [(n, 1 - n % 2) for n in range(120)] + [
        (0, 1),
        (None, 1),
        (1001, 0),
        (1004, None),
        (5000, 1),
    ]
    docs = with_conflicting_columns(
        documents(spark, [*map(example, range(120)), *edge_case_documents()])
    )
    return fit_quality(docs, spark.createDataFrame(labels, LABEL_SCHEMA))


def test_linear_time_logits_match_pairwise_sum():
    rng = np.random.default_rng(0)
    parameters = rng.normal(size=(4, 9))
    matrix = rng.normal(size=(5, 9)) * (rng.random((5, 9)) < 0.6)
    weights, factors = parameters[0], parameters[1:].T
    pairs = list(combinations(range(9), 2))
    expected = [
        weights @ x + sum(factors[i] @ factors[j] * x[i] * x[j] for i, j in pairs)
        for x in matrix
    ]
    np.testing.assert_allclose(
        logits(parameters, Features(5, *matrix.nonzero(), matrix[matrix != 0]))[0],
        expected,
    )


def test_scores_unseen_documents_on_full_text(spark, model):
    mostly_corrupted = (
        301,
        f"{example(0)[1]} " + "!! ".join(prose(1, 600).upper().split()),
    )
    result = score_quality(
        documents(spark, [*map(example, range(200, 300)), mostly_corrupted]), model
    ).collect()
    assert all(
        row.predicted == 1 - row.doc_id % 2 == (row.score >= 0.5) for row in result
    )


def test_learns_single_discriminative_word(spark):
    vocabulary = prose(0, 200).split()
    texts = [
        " ".join([*random.Random(n).sample(vocabulary, 30), ["fine", "spam"][n % 2]])
        for n in range(300)
    ]
    docs = documents(spark, enumerate(texts))
    fitted_model = fit_quality(
        docs, spark.createDataFrame([(n, 1 - n % 2) for n in range(200)], LABEL_SCHEMA)
    )
    assert all(
        row.predicted == 1 - row.doc_id % 2
        for row in score_quality(docs, fitted_model).collect()
    )


def test_stem_features_generalize_to_unseen_word_forms(spark):
    vocabulary = prose(0, 200).split()
    word_forms = [f"{['fined', 'spamm'][n % 2]}{prose(n, 1)}" for n in range(300)]
    docs = documents(
        spark,
        [
            (n, " ".join([*random.Random(n).sample(vocabulary, 30), word_forms[n]]))
            for n in range(300)
        ],
    )
    labels = spark.createDataFrame([(n, 1 - n % 2) for n in range(200)], LABEL_SCHEMA)
    fitted_model = fit_quality(docs, labels, rate=4.0, stem_bytes=5)
    assert all(
        row.predicted == 1 - row.doc_id % 2
        for row in score_quality(docs, fitted_model).collect()
    )
    for records in (edge_case_documents(), [(1, None)]):
        scores = [
            row.score
            for row in score_quality(documents(spark, records), fitted_model).collect()
        ]
        assert len(scores) == len(records) and all(0 <= score <= 1 for score in scores)
    with pytest.raises(ValueError, match="positive"):
        fit_quality(docs, labels, stem_bytes=0)


def test_learns_word_metadata_interaction(spark):
    docs = documents(
        spark,
        [(n, ["north", "south"][n % 2], None, str(n // 2 % 2)) for n in range(80)],
    )
    labels = spark.createDataFrame(
        [(n, n % 2 ^ n // 2 % 2) for n in range(80)], LABEL_SCHEMA
    )
    scored_df = score_quality(docs, fit_quality(docs, labels, ["source"]), ["source"])
    assert collect_multiset(scored_df, "doc_id", "predicted") == collect_multiset(
        labels, "doc_id", "label"
    )


def test_edge_case_rows(spark, model):
    records = edge_case_documents()
    result = score_quality(with_conflicting_columns(documents(spark, records)), model)
    scores = collect_multiset(result.fillna("", "text"), "text", "score")
    assert scores.total() == len(records) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert len(scores) == len({text or "" for _, text in records})
    assert_conflicting_columns_preserved(result, "score", "predicted")
    assert (
        score_quality(documents(spark, [(1, None)]), model).first().score
        == dict(scores.keys())[""]
    )


def test_empty_input(spark, model):
    assert score_quality(documents(spark, []), model).collect() == []
    untrained_model = fit_quality(
        documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert collect_multiset(
        score_quality(documents(spark, [example(1)]), untrained_model),
        "score",
        "predicted",
    ) == {(0.5, 1): 1}
