"""Example-based and property-based tests for the technology detectors."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.awkward import HTML_FRAGMENTS
from tests.helpers import (
    make_attempt,
    make_df,
    pages_from_attempts,
    pages_from_bodies,
    rows,
    run_sql,
    scripts,
)
from webstrata.dataset import Dataset
from webstrata.operators import implications
from webstrata.operators.catalog import (
    Catalog,
    extract_evidence,
    explode_matches,
    match_page_rules,
    scores,
)
from webstrata.operators.detect import (
    BUILT_IN_DETECTOR,
    STRICT_DETECTOR,
    RuleSet,
    profiles,
)
from webstrata.plans.sql import build_statement
from webstrata.rules import BUILT_IN_RULES, BUILT_IN_TECHNOLOGIES

HEADER_CASES = {
    "case is folded": ([("SERVER", "NGINX/1.24")], "Nginx"),
    "the last header of a name wins": (
        [("Server", "Apache"), ("server", "nginx")],
        "Nginx",
    ),
    "rules are independent": ([("Server", "nginx + Apache")], "Apache,Nginx"),
    "only the named header counts": ([("Server", "PHP/8"), ("Via", "cloudflare")], ""),
}
# Case name -> (body served from shop.test, expected in lenient mode, expected in strict mode).
BODY_CASES = {
    "an empty page is kept": ("", "", ""),
    "a name counts once": ('<a href="/a.php"><a href="/b.php">', "PHP", "PHP"),
    "needles overlap": ('<a href="./a.aspx">', "ASP.NET,Classic ASP", "ASP.NET"),
    "bare relative links": ('<a href="a.php"><a href="../b.jsp">', "", "JSP,PHP"),
    "scheme-relative links": ('<a href="//other.test/a.jsp">', "JSP", ""),
    "the domain in a query": (
        '<a href="https://other.test/s.php?u=shop.test">',
        "PHP",
        "",
    ),
    "one URL must pass both tests": (
        '<a href="https://other.test/a.php"><a href="/b">',
        "",
        "",
    ),
    "subdomain, user and port": (
        '<a href="https://me@www.shop.test:81/a.cgi#x">',
        "Perl/CGI",
        "Perl/CGI",
    ),
    "a lookalike host": ('<a href="https://myshop.test/a.php">', "PHP", ""),
    "other schemes": ('<a href="mailto:me@shop.test.php">', "PHP", ""),
    "case and quoting": (
        "<FORM ACTION=/GO.CFM><a href='/b.cgi'>",
        "ColdFusion,Perl/CGI",
        "ColdFusion,Perl/CGI",
    ),
    "exact tag and attribute": (
        '<link href="/a.php"><a data-href="/b.php"><area href="/c.php">',
        "",
        "",
    ),
    "a padded URL": ('<a href=" /a.php">', "", "PHP"),
    "markup inside a value": (
        """<a title="a>b href='/x.jsp'" href="/a.php">""",
        "PHP",
        "PHP",
    ),
    "part of a div id": ('<div id="x-YUI3-CSS-stamp">', "YUI3", "YUI3"),
    "only divs": ('<span id="yui3-css-stamp">', "", ""),
    "only the minified Bootstrap": (scripts("/bootstrap.bundle.js"), "", ""),
    "the minified Bootstrap": (scripts("/bootstrap.min.js"), "Bootstrap", "Bootstrap"),
    "no word boundaries": (
        '<script>reaction("revue","Nakamura")</script>',
        "Akamai Bot Manager,React,Vue",
        "",
    ),
    "attribute names": ('<script data-vue="1"></script>', "Vue", ""),
    "the first of a repeated attribute": (
        '<script src="a.js" src="vue.js"></script>',
        "",
        "",
    ),
    "no match across values": ('<script a="jqu" ery="vu">e</script>', "", ""),
    "nothing is implied": (
        '<script class="yoast-graph"></script>',
        "Yoast SEO",
        "Yoast SEO",
    ),
    "prose and comments": (f"<p>jquery</p><!-- {scripts('vue.js')} -->", "", ""),
    "script text is not markup": (
        """<script>w('<a href="/a.php">')</script>""",
        "",
        "",
    ),
    "nor is a text area's": ("<textarea><script>jquery</script></textarea>", "", ""),
    "an unclosed script": ('<script>var t="</p>";jQuery(t)', "jQuery", ""),
    "entities in attributes": (
        '<script type="application/ld&#x2B;json"></script>',
        "Json-LD",
        "Json-LD",
    ),
    "entities in script text": ('<script>"j&#113;uery"</script>', "", ""),
    "the first generator": (
        '<meta name=generator content="Hugo"><meta name=generator content="WordPress">',
        "",
        "",
    ),
    "that has content": (
        '<meta name=generator><meta content="WordPress 6" name=Generator>',
        "WordPress",
        "WordPress",
    ),
    "spaces count": (
        '<meta name="generator" content="GoDaddy Website Builder">',
        "",
        "",
    ),
}


@pytest.fixture(scope="module")
def found(spark):
    attempts = [
        make_attempt(0, error=case, headers=headers)
        for case, (headers, _) in HEADER_CASES.items()
    ]
    attempts += [
        make_attempt(0, error=case, body=body)
        for case, (body, *_) in BODY_CASES.items()
    ]
    pages = pages_from_attempts(spark, attempts)
    return {
        (case, detector): ",".join(names)
        for detector in (BUILT_IN_DETECTOR, STRICT_DETECTOR)
        for case, names in rows(detector.detect(pages), "error", "technologies")
    }


@pytest.fixture(scope="module")
def built_in_catalog(spark):
    signatures = [
        {"sig_id": str(i), **rule._asdict()} for i, rule in enumerate(BUILT_IN_RULES)
    ]
    return Catalog(make_df(spark, "signatures", signatures))


@pytest.mark.parametrize("case", HEADER_CASES)
def test_detects_technologies_in_headers(found, case):
    assert (
        found[case, BUILT_IN_DETECTOR]
        == found[case, STRICT_DETECTOR]
        == HEADER_CASES[case][1]
    )


@pytest.mark.parametrize("case", BODY_CASES)
def test_detects_technologies_in_bodies(found, case):
    assert (found[case, BUILT_IN_DETECTOR], found[case, STRICT_DETECTOR]) == BODY_CASES[
        case
    ][1:]


def test_sample_crawls_cover_all_built_in_technologies(spark, folders):
    detected_df = (
        BUILT_IN_DETECTOR.detect(Dataset(spark, folders["sample"]).pages)
        .select("technologies")
        .distinct()
    )
    assert {name for (names,) in rows(detected_df) for name in names} == set(
        BUILT_IN_TECHNOLOGIES
    )
    assert (len(BUILT_IN_RULES), len(BUILT_IN_TECHNOLOGIES)) == (31, 28)


@settings(max_examples=4, deadline=None, database=None)
@given(
    bodies=st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=5).map("".join),
        min_size=20,
        max_size=40,
    ),
    shuffled=st.permutations(BUILT_IN_RULES),
)
def test_detection_is_invariant_to_case_rule_order_and_matching_method(
    spark, built_in_catalog, bodies, shuffled
):
    def collect_profiles(detector, transform=str):
        return rows(
            profiles(pages_from_bodies(spark, map(transform, bodies)), detector)
        )

    expected = collect_profiles(BUILT_IN_DETECTOR)
    assert collect_profiles(BUILT_IN_DETECTOR, str.upper) == expected
    assert collect_profiles(RuleSet(tuple(shuffled))) == expected
    assert collect_profiles(built_in_catalog) == expected
    assert all(
        row[-1] == 0
        for row in collect_profiles(
            BUILT_IN_DETECTOR, lambda body: f"<!--{body.replace('-->', '')}-->"
        )
    )


def test_multi_pass_catalog_matches_single_pass(spark, folders):
    dataset = Dataset(spark, folders["awkward"])
    single_pass, multi_pass = (
        rows(explode_matches(match_page_rules(dataset.pages, catalog), "response_id"))
        for catalog in (dataset.catalog, Catalog(dataset.signatures, rules_per_pass=15))
    )
    assert single_pass and multi_pass == single_pass


def test_scores_count_each_rule_once_and_are_capped_at_100(spark):
    rules = [
        ("a", "A", "script", "", "one", 30),
        ("b", "A", "div", "", "one", 30),
        ("c", "B", "script", "", "one", 30),
    ]
    rules += [
        ("d", "C", "script", "", "one", None),
        ("e", "C", "script", "", "ONE", 70),
    ]
    rules += [("f", "C", "div", "", "one", -9)]
    pages = pages_from_attempts(
        spark, [make_attempt(1, body=scripts("one", "one") + '<div id="one">')] * 2
    )
    scored_df = scores(
        match_page_rules(pages, Catalog(make_df(spark, "signatures", rules))),
        "response_id",
    )
    assert rows(scored_df) == [(1, "A", 60, 2, 2), (1, "C", 100, 3, 2)]


def test_evidence_counts_values_and_truncates_snippets_by_code_points(spark):
    rules = [
        ("s", "S", "script", "", "Needle", 1),
        ("h", "H", "header", "SERVER", "gin", 1),
    ]
    body = f"<script>{'🌿' * 40}NEEDLE{'é' * 40}needle</script>" * 2
    pages = pages_from_attempts(
        spark,
        [
            make_attempt(1, body="<script>needle"),
            make_attempt(2, body=body, headers=[("Server", "NGINX")]),
        ],
    )
    assert rows(
        extract_evidence(pages, Catalog(make_df(spark, "signatures", rules)))
    ) == [
        ("shop.test", "h", "H", 1, "nginx"),
        ("shop.test", "s", "S", 2, f"{'🌿' * 30}needle{'é' * 30}"),
    ]


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_evidence_covers_all_matches_on_latest_pages(spark, folders, tables):
    dataset = Dataset(spark, folders[tables])
    site_by_response_id = dict(
        rows(
            run_sql(dataset.folder, build_statement("latest_pages")),
            "response_id",
            "site",
        )
    )
    hits = rows(
        run_sql(dataset.folder, build_statement("catalog_hits")),
        "kind",
        "id",
        "sig_id",
        "technology",
        "n_values",
    )
    needles = dict(rows(dataset.signatures, "sig_id", "needle"))
    evidence = rows(extract_evidence(dataset.pages, dataset.catalog))
    expected = sorted(
        (site_by_response_id[response_id], *hit)
        for kind, response_id, *hit in hits
        if kind == "page" and response_id in site_by_response_id
    )
    assert [row[:4] for row in evidence] == expected
    assert all(
        needles[sig_id].lower() in snippet for _, sig_id, _, _, snippet in evidence
    )


def test_transitive_closure_finds_shortest_paths_and_terminates_on_cycles(
    spark, folders
):
    closure_df = implications.transitive_closure(
        Dataset(spark, folders["sample"]).implications
    )
    actual = sorted(
        (row.technology, *implication)
        for row in closure_df.collect()
        for implication in row.implied
    )
    assert actual == rows(run_sql(folders["sample"], build_statement("implied_depths")))
