"""Tests for strict catalogs, selectors, learned rules, and detection from stored features."""

import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests import html_model
from tests.helpers import (
    at,
    make_attempt,
    make_df,
    pages_from_attempts,
    physical_plan,
    rows,
    run_sql,
)
from webstrata.dataset import Dataset
from webstrata.jobs.catalog import detect_with_selector_file
from webstrata.learning.new_rules import learn_rules
from webstrata.learning.traits import held_out, with_model_features
from webstrata.operators.catalog import Catalog, explode_matches, match_site_rules
from webstrata.operators.detect import (
    BUILT_IN_DETECTOR,
    STRICT_DETECTOR,
    profiles,
    detect_site_stacks,
)
from webstrata.operators.edits import apply_edits, validate_edits
from webstrata.operators.features import build_feature_table
from webstrata.operators.validation import audits
from webstrata.plans import catalog, market
from webstrata.plans.sql import build_statement
from webstrata.rules import BUILT_IN_RULES
from webstrata.sources.workspace import stage


@pytest.fixture(scope="module")
def data(spark, folders):
    return Dataset(spark, folders["awkward"])


def test_strict_catalog_of_built_in_rules_matches_strict_detector(spark, data):
    rules = [
        (str(n), rule.technology, rule.vector, rule.field, rule.needle)
        for n, rule in enumerate(BUILT_IN_RULES)
    ]
    actual_df = profiles(
        data.pages, Catalog(make_df(spark, "signatures", rules), strict=True)
    )
    assert (
        rows(actual_df)
        == rows(profiles(data.pages, STRICT_DETECTOR))
        != rows(profiles(data.pages))
    )


def test_stored_features_give_same_detections_without_reading_body(data):
    stored_df = stage(build_feature_table(data.pages))
    for detector in (BUILT_IN_DETECTOR, STRICT_DETECTOR, data.catalog):
        assert rows(profiles(stored_df, detector)) == rows(
            profiles(data.pages, detector)
        )
        assert "body" not in physical_plan(detect_site_stacks(stored_df, detector))
    features = [
        rows(with_model_features(df, data.catalog), "response_id", "traits")
        for df in (stored_df, data.pages)
    ]
    assert features[0] == features[1]


def test_selectors_match_per_tag_and_unsupported_selectors_are_reported(
    spark, tmp_path
):
    body = (
        "<My-Card DATA-Kind=' Big&amp;Red ' id=a id=b><my-card data-kind=big><p id=a hidden>"
        '<!-- <p hidden> --><script>"<p hidden>"</script><textarea><p hidden></textarea></p hidden><p hidden'
    )
    tag_counts = {
        "[hidden]": 1,
        '[id="A"]': 2,
        '[id="b"]': 0,
        'MY-CARD[data-kind*="big"]': 2,
        '[data-kind="big&red"]': 1,
        '[data-kind^="big"]': 1,
        '[data-kind$="red "][id]': 1,
        "[data-kind][hidden]": 0,
        "p[data-kind]": 0,
        '[id*="]"]': 0,
    }
    unsupported = [None, "", "p", "p > [id]", "[id=a]", '[id~="a"]', "[id] "]
    rules = [
        {"rule_no": n, "selector": text, "technology": "T"}
        for n, text in enumerate([*tag_counts, *unsupported])
    ]
    (tmp_path / "rules.json").write_text("\n".join(map(json.dumps, rules)))
    pages_df = pages_from_attempts(
        spark, [make_attempt(1, body=body)] * 2 + [make_attempt(2, body=None)]
    )
    actual_df = detect_with_selector_file(
        pages_df, str(tmp_path / "rules.json"), str(tmp_path)
    )
    assert rows(actual_df, "rule_no", "n_tags") == [
        (n, count) for n, count in enumerate(tag_counts.values()) if count
    ]
    assert {
        text
        for (text,) in rows(
            spark.read.parquet(str(tmp_path / "dead_rules")), "selector"
        )
    } == set(unsupported)


def test_built_in_selectors_match_reference_tokenizer(spark, folders):
    predicates = {
        1: lambda tag, attrs: tag == "script" and "jquery" in attrs["src"],
        2: lambda tag, attrs: tag == "script" and "react" in attrs["src"],
        3: lambda tag, attrs: "data-react-slot" in attrs,
        4: lambda tag, attrs: tag == "script"
        and attrs["type"].strip() == "application/ld+json",
        5: lambda tag, attrs: (
            tag == "meta"
            and attrs["name"].strip() == "generator"
            and attrs["content"].startswith("wordpress")
        ),
        6: lambda tag, attrs: tag == "form" and attrs["action"].endswith(".cfm"),
        7: lambda tag, attrs: tag == "link"
        and attrs["href"].startswith("/")
        and attrs["href"].endswith(".php"),
        8: lambda tag, attrs: attrs["id"].strip() == "yui3-css-stamp",
    }
    expected = Counter()
    for response_id, body in set(
        rows(Dataset(spark, folders["sample"]).pages, "response_id", "body")
    ):
        for tag in html_model.parse(body or "").tags:
            attrs = defaultdict(
                str, {name: value.lower() for name, value in tag.attributes.items()}
            )
            expected.update(
                (response_id, rule_no)
                for rule_no, pred in predicates.items()
                if pred(tag.name, attrs)
            )
    actual = rows(
        catalog.selector_detect(spark, folders["sample"]),
        "response_id",
        "rule_no",
        "n_tags",
    )
    assert actual == sorted((*key, n_tags) for key, n_tags in expected.items())


def test_only_duplicate_top_level_edit_fields_are_bad_json(spark):
    expected = {
        '{"op":"delete","sig_id":"a","m":{"k":1,"k":1,"op":1,"op":2}}': "ok",
        '{"m":1,"m":"\\"op\\":","op" :"delete","sig\\u005fid":"a:"}': "ok",
        '{"op":"delete","sig_id":"a","sig_id":"b"}': "bad_json",
    }
    edits_df = make_df(
        spark, "signature_edits", [(n, at(), line) for n, line in enumerate(expected)]
    )
    assert dict(rows(validate_edits(edits_df), "line", "verdict")) == expected


@pytest.mark.parametrize(
    ("tables", "min_precision", "min_recall"),
    [("sample", 0.65, 0.15), ("large", 0.8, 0.4)],
)
def test_learned_rules_generalize_and_produce_valid_edits(
    spark, folders, tables, min_precision, min_recall
):
    data = Dataset(spark, folders[tables])
    learned = learn_rules(data.pages, data.catalog, data.known_stacks)
    assert learned.precision >= min_precision and learned.recall >= min_recall

    edits_df = validate_edits(stage(learned.as_edits(data.signatures)))
    edited_df = stage(apply_edits(data.signatures, edits_df))
    assert edited_df.count() == data.signatures.count() + learned.rules.count()
    new_rules_df = edited_df.filter("edit_id IS NOT NULL")
    matches_df = explode_matches(
        match_site_rules(data.pages, Catalog(new_rules_df)), "site"
    ).filter(~held_out())
    match_counts_df = (
        matches_df.join(audits(data.known_stacks), "site")
        .groupBy("sig_id")
        .agg(
            F.count("*").alias("n_matched"),
            F.expr("count_if(array_contains(known, technology)) AS n_correct"),
        )
    )
    columns = ("technology", "vector", "field", "needle", "n_matched", "n_correct")
    assert rows(match_counts_df.join(new_rules_df, "sig_id"), *columns) == rows(
        learned.rules, *columns
    )
    assert learned.rules.filter(
        "n_new < 3 OR n_new > n_correct OR 10 * n_correct < 9 * n_matched"
    ).isEmpty()


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_category_shares_match_python_reference(spark, folders, tables):
    categories = dict(rows(Dataset(spark, folders[tables]).categories))
    usage = defaultdict(lambda: defaultdict(set))
    for site, names in rows(
        run_sql(folders[tables], build_statement("catalog_stacks")), "site", "names"
    ):
        for name in names:
            usage[categories.get(name) or "unknown"][name].add(site)
    expected = []
    for category, sites_by_technology in usage.items():
        n_category_sites = len(set().union(*sites_by_technology.values()))
        for name, sites in sites_by_technology.items():
            rank = 1 + sum(
                len(other_sites) > len(sites)
                for other_sites in sites_by_technology.values()
            )
            expected.append(
                (
                    name,
                    category,
                    len(sites),
                    n_category_sites,
                    len(sites) / n_category_sites,
                    rank,
                )
            )
    assert rows(market.category_share(spark, folders[tables])) == sorted(expected)
