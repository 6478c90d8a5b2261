import math
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    documents,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from webstrata.llm.language import MAX_LANGUAGES, fit_languages, identify_languages
from webstrata.llm.vocabulary import Vocabulary

# Synthetic languages, each with its own alphabet.
ALPHABETS = {
    "first": "aeiklmn",
    "second": "aeoprst",
    "cyrillic": "абвгдеж",
    "han": "日本語中文字",
}


@pytest.fixture(scope="module")
def model(spark):
    records = [
        (4 * n + i, prose(n, 60, ALPHABETS[lang]), lang)
        for n in range(20)
        for i, lang in enumerate(ALPHABETS)
    ]
    records += [
        (100, None, "first"),
        (101, "", "first"),
        (None, "zzz", "ignored"),
        (102, "zzz", None),
        records[0],
    ]
    return fit_languages(
        with_conflicting_columns(documents(spark, records)), Vocabulary()
    )


def test_word_likelihood_sums_over_all_segmentations(model):
    probabilities = dict(zip(model.trie.pieces, model.probabilities.astype(float)))

    @cache
    def compute_likelihood(suffix: bytes):
        prefixes = [
            suffix[:end]
            for end in range(1, len(suffix) + 1)
            if suffix[:end] in probabilities
        ]
        return (
            sum(
                probabilities[prefix] * compute_likelihood(suffix[len(prefix) :])
                for prefix in prefixes
            )
            if suffix
            else 1
        )

    words = ["a", "international", "mainlike", "абвгде", "日本語", "ǆǆ"]
    actual = model.log_likelihoods(pa.array([*words, "A, 12 MAINLIKE... “a”"]))
    expected = [np.log(compute_likelihood(f" {word}".encode())) for word in words]
    np.testing.assert_allclose(
        actual, [*expected, 2 * expected[0] + expected[2]], rtol=1e-9
    )


def test_probabilities_sum_to_one_and_likelihood_increases_each_iteration(spark, model):
    assert model.languages == sorted(ALPHABETS)
    np.testing.assert_allclose(
        model.probabilities.sum(axis=0, dtype=float), 1, rtol=1e-4
    )
    text = prose(1, 500, "aeiklmn")
    docs = documents(spark, [(1, text, "first")])
    log_likelihoods = [
        fit_languages(docs, Vocabulary(), iterations=n).log_likelihoods(
            pa.array([text])
        )[0, 0]
        for n in range(3)
    ]
    assert log_likelihoods[0] < log_likelihoods[1] < log_likelihoods[2]


def test_classifies_unseen_documents_using_full_text(spark, model):
    records = [
        (n, prose(f"new {n}", 8, ALPHABETS[lang]).upper(), lang)
        for n in range(25)
        for lang in ALPHABETS
    ]
    records.append(
        (
            0,
            f"{prose(1, 20_000, ALPHABETS['first'])} {prose(2, 60_000, ALPHABETS['second'])}",
            "second",
        )
    )
    records.append((0, "日本語" * 50_000, "han"))
    predictions = identify_languages(documents(spark, records), model).collect()
    assert all(
        row.lang_pred == row.lang and 0.9 < row.score <= 1 for row in predictions
    )


def test_handles_edge_case_rows(spark, model):
    records = [*edge_case_documents(), (1, "12 + 3 … 😀")]
    result_df = identify_languages(
        with_conflicting_columns(documents(spark, records)), model
    )
    assert collect_multiset(
        result_df.filter("lang_pred = 'und'"), "doc_id", "score"
    ) == {(doc_id, 0): 1 for doc_id in (1, 1001, 1002, 1003, None)}
    assert result_df.filter("score BETWEEN 0.25 AND 1").count() == len(records) - 5
    assert_conflicting_columns_preserved(result_df, "lang_pred", "score")


def test_breaks_ties_by_language_sort_order(spark):
    docs = documents(spark, [(1, "same words", "b"), (2, "same words", "a")])
    row = identify_languages(
        docs, fit_languages(docs, Vocabulary(), iterations=1)
    ).first()
    assert row.lang_pred == "a" and math.isclose(row.score, 0.5)


def test_handles_empty_input_and_rejects_too_many_languages(spark, model):
    assert identify_languages(documents(spark, []), model).collect() == []
    untrained_model = fit_languages(documents(spark, []), Vocabulary())
    assert collect_multiset(
        identify_languages(documents(spark, [(1, "text")]), untrained_model),
        "lang_pred",
    ) == Counter([("und",)])
    with pytest.raises(ValueError, match="languages"):
        fit_languages(
            documents(spark, [(n, "a", str(n)) for n in range(MAX_LANGUAGES + 1)]),
            Vocabulary(),
        )
