"""Evaluate the models on held-out sites and check that they handle little or no training data."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256
from statistics import mean

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.helpers import rows, run_sql
from webstrata.dataset import Dataset
from webstrata.learning.classifiers import (
    predict_platforms,
    predict_render_need,
    with_probabilities,
)
from webstrata.learning.segments import segment_stacks
from webstrata.learning.suggestions import suggest_missing
from webstrata.operators.detect import detect_site_stacks
from webstrata.plans.sql import build_statement
from webstrata.rules import BUILT_IN_TECHNOLOGIES


def is_held_out(site: str) -> bool:
    return sha256(site.encode()).hexdigest()[0] in "0123"


def stated(data, query_name, key, value):
    return dict(rows(run_sql(data.folder, build_statement(query_name)), key, value))


@pytest.fixture(scope="module")
def fitted(spark, folders):
    """Provide results by model name and dataset. Models are fitted concurrently because each leaves most cores idle."""
    models = {
        "platform": lambda data: predict_platforms(
            data.pages, data.catalog, data.known_stacks, data.categories
        ),
        "render need": lambda data: predict_render_need(
            data.pages, data.renders, data.catalog
        ),
        "suggestions": lambda data: suggest_missing(
            data.pages, data.catalog, data.known_stacks
        ),
        "segments": lambda data: segment_stacks(detect_site_stacks(data.pages)),
        "segments again": lambda data: segment_stacks(
            detect_site_stacks(data.pages).repartition(5)
        ),
    }
    cases = [
        ("suggestions", "awkward"),
        *((model, tables) for model in models for tables in ("sample", "large")),
    ]
    pool = ThreadPoolExecutor(4)
    futures = {
        (model, tables): pool.submit(models[model], Dataset(spark, folders[tables]))
        for model, tables in cases
    }
    yield lambda model, tables: futures[model, tables].result()
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "least"), [("sample", 0.6), ("large", 0.8)])
def test_platform_accuracy(spark, folders, fitted, tables, least):
    data = Dataset(spark, folders[tables])
    predictions = fitted("platform", tables)
    actual = predictions.rows.collect()
    platforms = {name for name, category in rows(data.categories) if category == "cms"}
    known_stacks = stated(data, "audited", "site", "known")
    labels = {
        site: min(platforms & set(stack), default="none")
        for site, stack in known_stacks.items()
    }
    training_labels = {label for site, label in labels.items() if not is_held_out(site)}

    assert sorted(row.site for row in actual) == sorted(
        stated(data, "latest_pages", "site", "response_id")
    )
    assert all(
        (row.held_out, row.label) == (is_held_out(row.site), labels.get(row.site))
        for row in actual
    )
    assert all(
        row.predicted in training_labels and 0 <= row.probability <= 1 for row in actual
    )
    accuracy = mean(
        row.predicted == row.label for row in actual if row.held_out and row.label
    )
    assert predictions.held_out_quality == pytest.approx(accuracy) and accuracy >= least


@pytest.mark.parametrize("tables", ["sample", "large"])
def test_render_need_roc_auc(spark, folders, fitted, tables):
    data = Dataset(spark, folders[tables])
    predictions = fitted("render need", tables)
    actual = predictions.rows.collect()
    stacks = {
        (kind, key): set(names)
        for kind, key, names in rows(
            run_sql(data.folder, build_statement("catalog_profiles"))
        )
    }
    render_ids = stated(data, "latest_renders", "response_id", "render_id")

    assert sorted(row.response_id for row in actual) == sorted(
        key for kind, key in stacks if kind == "page"
    )
    for row in actual:
        rendered_stack = stacks.get(("render", render_ids.get(row.response_id)))
        assert row.label == (
            None
            if rendered_stack is None
            else bool(rendered_stack - stacks["page", row.response_id])
        )
        assert 0 <= row.score <= 1
    test_rows = [row for row in actual if row.held_out]
    pos_scores, neg_scores = (
        np.array([row.score for row in test_rows if row.label is label])
        for label in (True, False)
    )
    auc = np.mean((np.sign(pos_scores[:, None] - neg_scores) + 1) / 2)
    assert predictions.held_out_quality == pytest.approx(auc, abs=0.01) and auc >= 0.7


def test_binary_classification_works_after_session_observes_metric(spark):
    observation = Observation()
    spark.range(3).observe(observation, F.count("*").alias("n")).collect()
    assert observation.get == {"n": 3}

    examples = [
        (["shell"], False, True),
        (["prose"], False, False),
        (["shell"], True, None),
        (["prose"], True, None),
    ]
    scored = with_probabilities(
        spark.createDataFrame(examples, ["traits", "held_out", "label"]), 0.01
    )
    probabilities = {
        row.traits[0]: row.chances["true"]
        for row in scored.filter("held_out").collect()
    }
    assert probabilities["prose"] < 0.1 and probabilities["shell"] > 0.9


@pytest.mark.parametrize(
    ("tables", "least"), [("awkward", 0), ("sample", 0.55), ("large", 0.7)]
)
def test_suggestion_hit_rate_on_undetected_technologies(
    spark, folders, fitted, tables, least
):
    data = Dataset(spark, folders[tables])
    predictions = fitted("suggestions", tables)
    stacks = stated(data, "catalog_stacks", "site", "names")
    known_stacks = stated(data, "audited", "site", "known")
    training_technologies = {
        name
        for site, names in known_stacks.items()
        if not is_held_out(site)
        for name in names
    }
    suggestions = defaultdict(dict)
    for site, rank, held_out, technology, score in rows(predictions.rows):
        assert rank == len(suggestions[site]) + 1 and held_out == is_held_out(site)
        assert all(
            score <= previous_score for previous_score in suggestions[site].values()
        )
        suggestions[site][technology] = score

    for site, stack in stacks.items():
        candidates = training_technologies - set(stack)
        assert suggestions[site].keys() <= candidates and len(suggestions[site]) == min(
            3, len(candidates)
        )
    eval_sites = [
        site
        for site in known_stacks
        if is_held_out(site) and set(known_stacks[site]) - set(stacks[site])
    ]
    hit_rate = mean(
        bool(suggestions[site].keys() & known_stacks[site]) for site in eval_sites
    )
    assert predictions.held_out_quality == pytest.approx(hit_rate) and hit_rate >= least


def test_held_out_labels_do_not_leak_into_training(spark, folders):
    data = Dataset(spark, folders["awkward"])
    held_out = F.sha2(F.lower("domain"), 256) < "4"
    held_out_stacks = data.known_stacks.filter(held_out)
    assert not held_out_stacks.isEmpty()
    assert suggest_missing(data.pages, data.catalog, held_out_stacks).rows.isEmpty()
    untrained = predict_platforms(
        data.pages, data.catalog, held_out_stacks, data.categories
    )
    assert set(rows(untrained.rows, "predicted", "probability")) == {(None, None)}

    single_class_stacks = data.known_stacks.withColumn(
        "technology", F.when(held_out, "Hugo").otherwise("WordPress")
    )
    trained = predict_platforms(
        data.pages, data.catalog, single_class_stacks, data.categories
    )
    assert set(rows(trained.rows, "predicted", "probability")) == {("WordPress", 1.0)}
    assert trained.held_out_quality == 0


@pytest.mark.parametrize("tables", ["sample", "large"])
def test_segments_are_compact_and_deterministic(fitted, tables):
    segmentation = fitted("segments", tables)
    sites = rows(segmentation.sites)
    vectors = np.array(
        [
            [name in row[1].split(",") for name in BUILT_IN_TECHNOLOGIES]
            for row in sites
        ],
        float,
    )
    segments = np.array([row[2] for row in sites])
    distances = np.array([row[3] for row in sites])

    assert set(segments) == set(range(8)) and len({row[1:3] for row in sites}) == len(
        {row[1] for row in sites}
    )
    for segment, n_sites, shares in segmentation.segments.collect():
        members = vectors[segments == segment]
        assert n_sites == len(members)
        assert [shares[name] for name in BUILT_IN_TECHNOLOGIES] == pytest.approx(
            members.mean(0)
        )
        assert distances[segments == segment] == pytest.approx(
            ((members - members.mean(0)) ** 2).sum(1)
        )
    assert distances.sum() <= 0.75 * ((vectors - vectors.mean(0)) ** 2).sum()
    assert rows(fitted("segments again", tables).sites) == sites


def test_fewer_stacks_than_segments(spark):
    stacks = spark.createDataFrame(
        [("a", ["PHP"]), ("b", ["PHP"]), ("c", [])], ["site", "technologies"]
    )
    assert rows(segment_stacks(stacks).sites, "distance") == [(0.0,)] * 3
