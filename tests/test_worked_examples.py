"""Check reports against hand-calculated results for three small crawls.

    site      January          February              March
    a         Apache, Vue      Nginx, Vue            Nginx, Vue, jQuery
    b         Apache, Vue      blocked by Cloudflare Nginx, jQuery
    c         Nginx            Apache, Vue           -
    d         timeout          jQuery, via proxy     no detections

A second dataset has one crawl of seven sites, for reports that require a minimum of five sites. A third has
four sites with audits, renders, redirects and shared accounts.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.awkward import write_tables
from tests.helpers import at, make_attempt, rows, scripts
from webstrata.plans import named_queries

JAN, FEB, MAR = (date(2025, month, 6) for month in (1, 2, 3))


def make_site_attempt(response_id, site, crawl, server=None, *sources, **overrides):
    defaults = {
        "crawl_date": crawl,
        "fetched_at": at(days=(crawl - JAN).days),
        "via_proxy": False,
        "elapsed_ms": 100,
    }
    return make_attempt(
        response_id,
        site,
        scripts(*sources),
        headers=[("Server", server)],
        **defaults | overrides,
    )


THREE_CRAWLS = {
    "responses": [
        *[make_site_attempt(1, "a.co.test", JAN, "Apache", "vue.js", elapsed_ms=400)]
        * 2,
        make_site_attempt(2, "b.test", JAN, "Apache", "vue.js"),
        make_site_attempt(3, "c.test", JAN, "nginx"),
        make_site_attempt(
            4, "d.other", JAN, status=None, error="timeout", elapsed_ms=None
        ),
        make_site_attempt(5, "A.co.test", FEB, "nginx", "vue.js"),
        make_site_attempt(6, "b.test", FEB, "cloudflare", status=403),
        make_site_attempt(7, "b.test", FEB, "cloudflare", status=403, via_proxy=True),
        make_site_attempt(8, "c.test", FEB, "Apache")
        | {"body": "<script>revue()</script>"},
        make_site_attempt(9, "d.other", FEB, "cloudflare", status=500),
        make_site_attempt(
            10, "d.other", FEB, None, "jquery.js", via_proxy=True, elapsed_ms=700
        ),
        make_site_attempt(11, "a.co.test", MAR, "nginx", "vue.js", "jquery.min.js"),
        make_site_attempt(12, "b.test", MAR, "nginx", "jquery.js"),
        make_site_attempt(13, "d.other", MAR),
    ],
    "domains": [(" A.co.test", "x"), ("d.other", "x"), ("new.test", "y"), (None, "y")],
    "signatures": [
        ("ap", "Apache", "header", "server", "apache", 100),
        ("ng", "Nginx", "header", "server", "nginx", 100),
        ("vu", "Vue", "script", "", "vue", 100),
        ("jq", "jQuery", "script", "", "jquery", 100),
        ("jm", "jQuery", "script", "", "jquery.min", 100),
        ("no", "Never", "div", "", "never", 100),
    ],
    "implications": [("Vue", "JS")],
    "tech_categories": [
        ("Apache", "server"),
        ("Nginx", "server"),
        ("Vue", None),
        ("JS", "language"),
    ],
    "suffixes": [("test", "generic"), ("co.test", "country")],
}
EXPECTED_THREE_CRAWLS = {
    "fetch_yield": [
        (JAN, "ok", 3, 3, 3 / 4, 600),
        (JAN, "timeout", 1, 1, 1 / 4, 0),
        (FEB, "http_403", 2, 1, 2 / 6, 200),
        (FEB, "http_500", 1, 1, 1 / 6, 100),
        (FEB, "ok", 3, 3, 3 / 6, 900),
        (MAR, "ok", 3, 3, 1.0, 300),
    ],
    "proxy_effect": [
        (JAN, 1, 0, 0, 200.0, None),
        (FEB, 2, 2, 1, 100.0, 700.0),
        (MAR, 0, 0, 0, 100.0, None),
    ],
    "coverage_bias": [
        (JAN, "Apache", 2, 0, 0, 0.0),
        (JAN, "Nginx", 1, 0, 0, 0.0),
        (FEB, "Apache", 1, 0, 0, 0.0),
        (FEB, "Cloudflare", 2, 1, 1, 0.5),
        (FEB, "Nginx", 1, 0, 0, 0.0),
        (MAR, "Nginx", 2, 0, 0, 0.0),
    ],
    "run_fluctuation": [(FEB, JAN, 5, 5, 1, 2, 3, 2), (MAR, FEB, 5, 5, 2, 2, 1, 1)],
    "tech_migrations": [
        ("Apache", "Nginx", "server", 2, 2, 1),
        ("Nginx", "Apache", "server", 1, 1, 2),
    ],
    "tech_retention": [
        ("Apache", JAN, JAN, 2, 2, 1.0),
        ("Apache", JAN, FEB, 1, 0, 0.0),
        ("Apache", JAN, MAR, 2, 0, 0.0),
        ("Apache", FEB, FEB, 1, 1, 1.0),
        ("Nginx", JAN, JAN, 1, 1, 1.0),
        ("Nginx", JAN, FEB, 1, 0, 0.0),
        ("Nginx", FEB, FEB, 1, 1, 1.0),
        ("Nginx", FEB, MAR, 1, 1, 1.0),
        ("Nginx", MAR, MAR, 1, 1, 1.0),
        ("Vue", JAN, JAN, 2, 2, 1.0),
        ("Vue", JAN, FEB, 1, 1, 1.0),
        ("Vue", JAN, MAR, 2, 1, 0.5),
        ("Vue", FEB, FEB, 1, 1, 1.0),
        ("jQuery", FEB, FEB, 1, 1, 1.0),
        ("jQuery", FEB, MAR, 1, 0, 0.0),
        ("jQuery", MAR, MAR, 2, 2, 1.0),
    ],
    "adoption_trend": [
        (JAN, "Apache", 2, 2 / 3, None, 2),
        (JAN, "Nginx", 1, 1 / 3, None, 1),
        (JAN, "Vue", 2, 2 / 3, None, 2),
        (JAN, "jQuery", 0, 0.0, None, 0),
        (FEB, "Apache", 1, 1 / 3, 2 / 3, 1),
        (FEB, "Nginx", 1, 1 / 3, 1 / 3, 1),
        (FEB, "Vue", 2, 2 / 3, 2 / 3, 1),
        (FEB, "jQuery", 1, 1 / 3, 0.0, 1),
        (MAR, "Apache", 0, 0.0, 1 / 3, 0),
        (MAR, "Nginx", 2, 2 / 3, 1 / 3, 1),
        (MAR, "Vue", 1, 1 / 3, 2 / 3, 0),
        (MAR, "jQuery", 2, 2 / 3, 1 / 3, 2),
    ],
    "crawl_diff": [
        ("a.co.test", "Apache", "removed", JAN, MAR, 1, 11),
        ("a.co.test", "Nginx", "added", JAN, MAR, 1, 11),
        ("a.co.test", "jQuery", "added", JAN, MAR, 1, 11),
        ("b.test", "Apache", "removed", JAN, MAR, 2, 12),
        ("b.test", "Nginx", "added", JAN, MAR, 2, 12),
        ("b.test", "Vue", "removed", JAN, MAR, 2, 12),
        ("b.test", "jQuery", "added", JAN, MAR, 2, 12),
    ],
    "tech_market_share": [
        ("Apache", 1, 0.25, 4),
        ("Nginx", 2, 0.5, 1),
        ("Vue", 2, 0.5, 1),
        ("jQuery", 2, 0.5, 1),
    ],
    "category_share": [
        ("Apache", "server", 1, 3, 1 / 3, 2),
        ("Nginx", "server", 2, 3, 2 / 3, 1),
        ("Vue", "unknown", 2, 3, 2 / 3, 1),
        ("jQuery", "unknown", 2, 3, 2 / 3, 1),
    ],
    "tech_by_suffix": [
        ("co.test", "Nginx", "country", 1, 1, 1.0, 2.0),
        ("co.test", "Vue", "country", 1, 1, 1.0, 2.0),
        ("co.test", "jQuery", "country", 1, 1, 1.0, 2.0),
        ("test", "Apache", "generic", 1, 2, 0.5, 2.0),
        ("test", "Nginx", "generic", 1, 2, 0.5, 1.0),
        ("test", "Vue", "generic", 1, 2, 0.5, 1.0),
        ("test", "jQuery", "generic", 1, 2, 0.5, 1.0),
    ],
    "tech_cooccurrence": [("Nginx", "jQuery", 2, 1.0, 2.0)],
    "strict_mode_impact": [
        ("Apache", 1, 0, 0, None),
        ("Nginx", 2, 0, 0, None),
        ("Vue", 1, 1, 0, "c.test"),
        ("jQuery", 2, 0, 0, None),
    ],
    "vector_contribution": [
        ("div", 0, 0, 0, 0),
        ("generator", 0, 0, 0, 0),
        ("header", 3, 3, 3, 2),
        ("link", 0, 0, 0, 0),
        ("script", 4, 4, 3, 2),
    ],
    "rule_coverage": [
        ("ap", "Apache", 3, 3, 3, at(days=31)),
        ("jm", "jQuery", 1, 1, 0, at(days=59)),
        ("jq", "jQuery", 3, 3, 2, at(days=59)),
        ("ng", "Nginx", 4, 3, 4, at(days=59)),
        ("no", "Never", 0, 0, 0, None),
        ("vu", "Vue", 5, 3, 5, at(days=59)),
    ],
    "domain_list_enrich": [
        (None, "y", "", "invalid", *[None] * 9),
        (
            " A.co.test",
            "x",
            "a.co.test",
            "profiled",
            at(days=59),
            4,
            "",
            "Nginx",
            "",
            "JS",
            "",
            "",
            "Vue,jQuery",
        ),
        ("d.other", "x", "d.other", "profiled", at(days=59), 0, *[""] * 7),
        ("new.test", "y", "new.test", "not_crawled", *[None] * 9),
    ],
}

SEVEN_SITES = {
    "responses": [
        *(
            make_site_attempt(
                n, f"s{n}.test", JAN, None, "cart/lib.min.js", *["extra"] * (n < 3)
            )
            for n in range(5)
        ),
        make_site_attempt(5, "s5.test", JAN, None, "lib.js", "extra"),
        make_site_attempt(6, "s6.test", JAN),
    ],
    "signatures": [
        ("small", "Small", "script", "", "LIB.min", 100),
        ("any", "Lib", "script", "", "lib", 100),
    ],
    "known_stacks": [
        *((f"s{n}.test", "Shop") for n in (0, 1, 2, 3, 6)),
        ("s5.test", None),
    ],
    "implications": [("Small", "Lib")],
}
EXPECTED_SEVEN_SITES = {
    "rule_overlap": [("small", "any", 5, 5, False, True)],
    "implication_mining": [
        ("Lib", "Small", 6, 5, 7 / 6, False),
        ("Small", "Lib", 5, 5, 7 / 6, True),
    ],
    "signature_mining": [("Shop", "cart", 1, 4, 4, 4 / 5)],
}

AD_SCRIPT_URL = "https://ads.example/t.js"
FOUR_NEIGHBOURS = {
    "responses": [
        make_site_attempt(1, "p.test", JAN, None, f"{AD_SCRIPT_URL}?id=9"),
        make_site_attempt(2, "q.test", JAN),
        make_site_attempt(
            3, "p.test", FEB, "nginx", f"{AD_SCRIPT_URL}?id=1", "wordpress/jquery.js"
        ),
        make_site_attempt(
            4, "q.test", FEB, "Caddy/2.7", "//ADS.example/t.js?id=1&id=2"
        ),
        make_site_attempt(5, "r.test", FEB, "nginx")
        | {"body": scripts(f"{AD_SCRIPT_URL}?id=2#x") + "<script>reaction()</script>"},
        make_site_attempt(
            6,
            "s.test",
            FEB,
            None,
            f"{AD_SCRIPT_URL}?id=9",
            "https://cdn.s.test/jquery.js",
        ),
    ],
    "signatures": [
        ("ng", "Nginx", "header", "server", "nginx", 100),
        ("wp", "WordPress", "script", "", "wordpress", None),
        ("jq", "jQuery", "script", "", "jquery", 40),
    ],
    "implications": [("WordPress", "PHP"), ("PHP", "MySQL"), ("Nginx", "Linux")],
    "known_stacks": [
        *(("P.test", name) for name in ("Nginx", "WordPress", "PHP", "jQuery")),
        *(("r.test", name) for name in ("Nginx", "Vue")),
        ("never-crawled.test", "Vue"),
    ],
    "renders": [
        (1, 6, at(days=32), None, scripts("wordpress.js")),
        (2, 5, at(days=32), None, "<p>text"),
    ],
    "redirects": [
        (f"{source}.test", f"{target}.test", 301, at())
        for source, target in ("pS", "qr", "rq")
    ],
    "domains": [("p.test", "y"), *((f"{name}.test", "x") for name in "pqrs")],
    "pages": [
        (
            1,
            "https://user@A.test:80/x",
            '<a href="/a.php"><a href="https://b.test/b.jsp"><script>vue</script>',
        ),
        (2, "http://a.test", None),
        (3, "ftp://a.test", ""),
    ],
}
EXPECTED_FOUR_NEIGHBOURS = {
    "script_discovery": [("//ads.example/t.js", 1, 2), (AD_SCRIPT_URL, 3, 1)],
    "banner_discovery": [("server", "caddy", 1, "caddy/2.7")],
    "emerging_script_hosts": [("ads.example", JAN, 1, 4, 0.5, 1.0)],
    "tech_total": [
        ("2025-01-06", 2, 2, 0, 0, 0, 0.0),
        ("2025-02-06", 4, 1, 6, 4, 3, 1.5),
        ("all", 6, 3, 6, 4, 3, 1.0),
    ],
    "implied_tech": [
        *zip(
            [3] * 6,
            ["Linux", "MySQL", "Nginx", "PHP", "WordPress", "jQuery"],
            [1, 2, 0, 1, 0, 0],
        ),
        *zip([5] * 3, ["Linux", "Nginx", "React"], [1, 0, 0]),
        (6, "jQuery", 0),
    ],
    "catalog_detect": [
        *(
            ("p.test", name, name in ("Nginx", "WordPress"), 100)
            for name in "Linux MySQL Nginx PHP WordPress".split()
        ),
        ("r.test", "Linux", False, 100),
        ("r.test", "Nginx", True, 100),
    ],
    "dependency_reach": [
        ("Linux", 0, 2, 1),
        ("MySQL", 0, 1, 2),
        ("Nginx", 2, 0, 0),
        ("PHP", 0, 1, 1),
        ("WordPress", 1, 0, 0),
        ("jQuery", 2, 0, 0),
    ],
    "detect_validate": [
        ("Nginx", 2, 0, 0, 1.0, 1.0),
        ("PHP", 0, 0, 1, None, 0.0),
        ("React", 0, 1, 0, 0.0, None),
        ("Vue", 0, 0, 1, None, 0.0),
        ("WordPress", 1, 0, 0, 1.0, 1.0),
        ("jQuery", 1, 0, 0, 1.0, 1.0),
    ],
    "detector_comparison": [
        ("builtin", 4, 1, 2, 4 / 5, 4 / 6, 8 / 11),
        ("catalog", 4, 0, 2, 1.0, 4 / 6, 8 / 10),
        ("configured", 4, 3, 2, 4 / 7, 4 / 6, 8 / 13),
        ("strict", 4, 0, 2, 1.0, 4 / 6, 8 / 10),
    ],
    "audit_sample": [("jQuery", "s.test", 1, 6)],
    "rule_calibration": [
        ("jq", "jQuery", 1, 1, 40, 60),
        ("ng", "Nginx", 2, 2, 100, 100),
        ("wp", "WordPress", 1, 1, 100, 100),
    ],
    "render_gain": [
        ("Nginx", 1, 0, 0, 0.0),
        ("WordPress", 0, 0, 1, 1.0),
        ("jQuery", 0, 1, 0, 0.0),
    ],
    "redirect_resolve": [
        ("p.test", True, "s.test", 1),
        ("q.test", False, None, None),
        ("r.test", False, None, None),
        ("s.test", True, "s.test", 0),
    ],
    "alias_adjusted_share": [
        ("Nginx", 2, 1, 1 / 3),
        ("React", 1, 1, 1 / 3),
        ("WordPress", 1, 0, 0.0),
        ("jQuery", 2, 1, 1 / 3),
    ],
    "shared_account_groups": [
        ("p.test", "p.test", 3, 1),
        ("q.test", "p.test", 3, 2),
        ("r.test", "p.test", 3, 1),
        ("s.test", "s.test", 1, 1),
    ],
    "stack_search": [("p.test", "Nginx,WordPress,jQuery", at(days=31), "x,y")],
    "page_archive_scan": [("a.test", 2, 2, 1, 1, "PHP,Vue")],
}
EXPECTED = EXPECTED_THREE_CRAWLS | EXPECTED_SEVEN_SITES | EXPECTED_FOUR_NEIGHBOURS


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(name, folder):
        return rows(named_queries()[name](spark, folder))

    cases = [
        (THREE_CRAWLS, EXPECTED_THREE_CRAWLS),
        (SEVEN_SITES, EXPECTED_SEVEN_SITES),
        (FOUR_NEIGHBOURS, EXPECTED_FOUR_NEIGHBOURS),
    ]
    folders = [
        (write_tables(tmp_path_factory.mktemp("worked"), tables), names)
        for tables, names in cases
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_query, name, folder)
            for folder, names in folders
            for name in names
        }


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_worked_example(results, name):
    expected = [
        tuple(
            pytest.approx(value) if isinstance(value, float) else value for value in row
        )
        for row in EXPECTED[name]
    ]
    assert results[name].result() == expected
