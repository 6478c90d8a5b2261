"""Boundary-value tests with hand-computed expected results."""

from tests.helpers import (
    at,
    make_attempt,
    make_df,
    pages_from_attempts,
    pages_from_bodies,
    rows,
)
from webstrata.operators import domains, market, rendering


def test_site_is_stale_only_after_fourteen_full_days(spark):
    attempts = [
        make_attempt(1, "stale.test", fetched_at=at(microseconds=-1)),
        make_attempt(2, "fresh.test"),
        make_attempt(3, "TIED.test", status=500),
        make_attempt(4, "tied.test"),
        *[make_attempt(5, "tied.test", status=None)] * 2,
        make_attempt(6, None, fetched_at=at(days=14)),
    ]
    domain_rows = [
        ("stale.test",),
        ("fresh.test",),
        (" Tied.test ",),
        ("new.test",),
        ("no_good.test",),
    ]
    assert rows(
        domains.select_sites_to_crawl(
            make_df(spark, "domains", domain_rows),
            make_df(spark, "responses", attempts),
        )
    ) == [
        ("new.test", "new", 0, None, None),
        ("stale.test", "stale", 0, at(microseconds=-1), at(microseconds=-1)),
        ("tied.test", "failing", 1, at(), at()),
    ]


def test_host_lengths_count_code_points(spark):
    letter = "\N{DESERET SMALL LETTER LONG I}"
    expected_verdicts = {
        f"{letter * 63}.test": "ok",
        f"{letter * 64}.test": "malformed",
        f"{letter}." * 126 + "a": "ok",
        f"{letter}." * 126 + "ab": "too_long",
        **dict.fromkeys(
            ["test", "a.test.", "a-.test", "a..test", "a.test\n"], "malformed"
        ),
    }
    validated_df = domains.validate_hosts(
        make_df(spark, "domains", [(host,) for host in expected_verdicts])
    )
    assert dict(rows(validated_df, "host", "verdict")) == expected_verdicts


def test_script_shell_is_flagged_only_below_fifty_visible_characters(spark):
    shell = "<!DOCTYPE html><title>Not visible</title><script></script> &amp; <noscript>🌿</noscript>"
    bodies = [
        shell + "x" * 43 + "<a href='cut off",
        shell + "x" * 44,
        "no script",
        " \t\n",
        "\N{NO-BREAK SPACE}",
    ]
    flagged_df = rendering.triage(pages_from_bodies(spark, bodies)).drop("domain")
    assert rows(flagged_df) == [(0, "script_shell", 49, 1), (3, "empty_body", 0, 0)]


def test_versions_compare_numerically(spark):
    huge_version = "9" * 50
    banners = [
        "nginx/1.9",
        "nginx/1.09.0.5",
        "nginx/x nginx/1.10",
        f"nginx/{huge_version}",
        "nginx/1.",
        "nginx",
    ]
    pages = pages_from_attempts(
        spark,
        [
            make_attempt(n, f"s{n}.test", headers=[("Server", banner)])
            for n, banner in enumerate(banners)
        ],
    )
    n_newer_by_version = dict(
        rows(market.compute_version_usage(pages), "version", "n_newer")
    )
    assert n_newer_by_version == {
        huge_version: 0,
        "1.10": 1,
        "1.9": 2,
        "1.09.0": 2,
        "1": 4,
    }


def test_itemset_with_exactly_one_percent_support_is_frequent(spark):
    stacks = spark.range(700).selectExpr(
        "CASE WHEN id < 7 THEN array('A', 'B') WHEN id < 13 THEN array('C', 'D') ELSE array() END AS technologies"
    )
    assert rows(market.mine_frequent_itemsets(stacks)) == [("A,B", 2, 7, 7, 0.01)]
