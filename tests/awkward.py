"""Small edge-case tables covering ties, nulls, duplicates, boundary values and malformed markup.

All data is synthetic, including the deliberately corrupted HTML and JSON.
"""

import json
from datetime import timedelta
from pathlib import Path
from random import Random

from tests.helpers import COLUMNS, at, make_attempt, write_file
from webstrata.rules import BUILT_IN_RULES

HOT_SITE = "hub.example"
SITES = [
    f"s{i}.{suffix}"
    for i in range(9)
    for suffix in ("test", "xa.test", "co.xa.test", "invalid")
]
EDGE_CASE_DOMAINS = [
    None,
    "",
    " s1.test",
    "S2.TEST",
    "étoile.test",
    'q"uote.test',
    "back\\slash.test",
    "xa.test",
    "-x.test",
]
CRAWL_DAYS = (0, 28, 56, 84, 119)
CRAWL_WITHOUT_PAGES = 56

HEADERS = [
    None,
    (None, "nginx"),
    ("Server", None),
    ("Server", "Apache/2.4.9"),
    ("SERVER", "apache/x Apache/2.10"),
    ("server", "NGINX/1.09.0.7 + Apache/2.4.09"),
    ("Server", "nginx/1.9"),
    ("Server", "cloudflare"),
    ("Server", " Caddy/2 "),
    ("Server", "/odd"),
    ("X-Powered-By", "PHP/8.2"),
    ("x-powered-by", "Express"),
    ("Via", "LiteSpeed/6"),
    ("Set-Cookie", "Shop_SID=1"),
    ("", "nameless"),
]
HTML_FRAGMENTS = [
    '<script src="/js/jQuery.min.js?ver=3"></script>',
    '<script src="/js/jquery.js"></script><meta name=generator content="WordPress 6.4.1">',
    "<script>reaction('revue', 'tracker_init')</script>",
    "<SCRIPT data-vue-app type='application/ld&#x2B;json'>{}</SCRIPT >",
    '<script src="/a.js" SRC="/uikit.js" async></script>',
    '<script src=" https://user@CDN.Vendor.example:8443/w.js?v=1&amp;id=AC-{account}#id=no "></script>',
    '<script src="//stats.example/t.js?id={account}&id="></script><script src="/own.js?id=1"></script>',
    '<script src="https://static.{site}/app.js"></script><script src="?x"></script><script src></script>',
    '<script src="https://new{day}.example/n.js"></script>',
    "<script>yoast('100%.*(')</script>",
    '<!-- <script src="swiper-bundle.js"></script> -->',
    "<textarea><script>squarespace</script></textarea>",
    '<meta name=" Generator "><meta content="Hugo 0.1" name="GENERATOR">',
    '<meta name="generator" content="Starfield Technologies; Go Daddy Website Builder 8">',
    '<meta name="generator" content="">',
    '<div id="X-YUI3-css-stamp"></div><div id></div><div data-id="no">',
    '<div id="caf&eacute;-box"><span id="yui3-css-stamp">',
    '<a href="./a.aspx">a</a><form action=/GO.CFM></form><a href="">e</a>',
    '<a href="a.php?x=1#y">b</a><a href=" /b.cgi ">c</a><a href="mailto:a@{site}.jsp">m</a>',
    '<a href="//other.test/a.jsp">d</a><a href="https://other.test/s.php?u={site}">e</a>',
    '<a href="https://www.{site}:81/in.asp">f</a><a href="https://{site}">self</a>',
    '<a href="https://{other}/">g</a><a href="//{other}/again">g</a><form action="https://s0.test/">',
    f'<a title="a>b" href="HTTP://{HOT_SITE}?from=me">h</a>',
    "<p>" + "Plain words to read. " * 4 + "</p>",
    "<p>" + "x" * 49 + "</p>",
    "1 < 2 &amp; 🌿",
]
HTML_ENDINGS = [
    "",
    "",
    "",
    "",
    '<a href="/cut.php',
    "<script>var t='</p>'; akamai()",
    "<!-- open",
    "<title><div id=t>",
]

EXTRA_RULES = [
    ("X1", "Shop", "header", "SET-Cookie", "shop_sid", 30),
    ("X2", "Shop", "div", None, "CAFÉ-", 20),
    ("X3", "Shop", "script", "ignored", "Vendor.Example", -5),
    ("X4", 'Tracker "Lite"', "script", "", "tracker_init", None),
    ("X5", 'Tracker "Lite"', "script", "", "tracker_init", 0),
    ("X6", "Pattern", "script", "", "%.*(", 50),
    ("X7", "jQuery", "script", "", "jquery.min", 70),
    ("X8", "Nothing", "script", "", "", 100),
    ("X9", "Nothing", "cookie", "", "sid", 100),
    ("Y1", "Nothing", "header", "", "nameless", 100),
    ("Y2", "Nothing", "header", None, "nginx", 100),
    ("Y3", "Nothing", "Script", "", "jquery", 100),
    ("Y4", "Nothing", "script", "", "srcx/a.js", 100),
    ("Y5", "Hugo", "generator", "", "hugo ", 49),
]
IMPLICATIONS = [
    ("Yoast SEO", "WordPress"),
    ("WordPress", "PHP"),
    ("WordPress", "PHP"),
    ("PHP", "C"),
    ("C", "Yoast SEO"),
    ("Yoast SEO", "C"),
    ("Vue", "Vue"),
    ("Vue", None),
    (None, "Vue"),
    ("vue", "Wrong case"),
    ("Shop", "jQuery"),
]
SUFFIXES = [
    ("test", "generic"),
    ("xa.test", "country"),
    ("co.xa.test", "country"),
    ("", "generic"),
    ("Invalid", "x"),
]
CATEGORIES = {
    "server": ["Apache", "Nginx", "Cloudflare"],
    "cms": ["WordPress", "GoDaddy Website Builder", "Hugo"],
    "library": ["jQuery", "React", "Vue"],
    "unknown": ["Shop"],
    None: ["PHP", "JSP"],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    responses = _generate_responses(rng)
    rules = [
        {"sig_id": f"B{i}", "confidence": 20 * (i % 6), **rule._asdict()}
        for i, rule in enumerate(BUILT_IN_RULES)
    ]
    domains = [
        *SITES,
        *EDGE_CASE_DOMAINS,
        *[HOT_SITE] * 20,
        "x" * 250 + ".test",
        "a" * 64 + ".test",
        "new.test",
        "loop0.test",
    ]
    domains += [f"hop{i}.test" for i in (0, 3, 4, 5, 7, 8, 9, 40)]
    labels = [
        "WordPress",
        "jQuery",
        "jQuery",
        "PHP",
        "Apache",
        "Hugo",
        "Hidden DB",
        'Tracker "Lite"',
        "a\nb",
        None,
    ]
    urls = [
        "https://S1.test/a",
        "http://u:p@s1.test:80?x",
        "https://s2.test#f",
        "https://s2.test ",
    ]
    urls += ["//s3.test/", "https:///x", "ftp://a", None]
    return {
        "responses": responses,
        "renders": _generate_renders(rng, responses),
        "domains": [
            (
                domain,
                rng.choice(["top", "shops", None]),
                rng.choice([None, at(), at(), at(days=119)]),
            )
            for domain in domains + domains[::5]
        ],
        "redirects": _generate_redirects(rng),
        "known_stacks": [
            (domain, label, None)
            for domain in [*SITES[::2], *EDGE_CASE_DOMAINS, "never.test"]
            for label in rng.sample(labels, rng.randint(1, 6))
        ],
        "signatures": rules + EXTRA_RULES,
        "signature_edits": _generate_edits(),
        "implications": IMPLICATIONS,
        "tech_categories": [
            (name, category) for category, names in CATEGORIES.items() for name in names
        ],
        "suffixes": SUFFIXES,
        "pages": [
            (page_id, url, _generate_body(rng, "s1.test", 0))
            for page_id, url in enumerate(urls * 4)
        ],
    }


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every input table to ``output_dir``. Tables missing from ``tables`` are written empty."""
    for table_name in COLUMNS:
        write_file(
            output_dir / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(output_dir)


def _generate_body(rng: Random, domain: str | None, day: int) -> str | None:
    if rng.random() < 0.08:
        return rng.choice([None, "", " \t\r\n"])
    body = "".join(rng.choices(HTML_FRAGMENTS, k=rng.randint(1, 9))) + rng.choice(
        HTML_ENDINGS
    )
    substitutions = {
        "site": domain or "",
        "other": rng.choice(SITES),
        "account": rng.randint(1, 6),
        "day": day,
    }
    for name, value in substitutions.items():
        body = body.replace(f"{{{name}}}", str(value).replace('"', "&quot;"))
    return body


def _generate_responses(rng: Random) -> list[dict]:
    response_ids = iter(rng.sample(range(-5_000, 5_000), 2_000))
    attempts = []
    for day in CRAWL_DAYS:
        domains = rng.choices(SITES + EDGE_CASE_DOMAINS, k=70) + [HOT_SITE] * 35
        for domain in domains:
            statuses = [None, 199, 300, 403, 429, 500] + (
                [] if day == CRAWL_WITHOUT_PAGES else [200] * 12 + [204, 299]
            )
            status = rng.choice(statuses)
            # 30-minute steps produce ties and gaps exactly at the thresholds; 5% of fetches overrun into later crawls.
            fetched_at = at(
                days=day + rng.choice([0] * 19 + [40]), minutes=30 * rng.randint(0, 50)
            )
            fetched_at += timedelta(microseconds=rng.choice([0, 0, 0, 1]))
            row = make_attempt(
                next(response_ids),
                domain,
                _generate_body(rng, domain, day),
                crawl_date=at(days=day).date(),
                fetched_at=fetched_at,
                stored_at=fetched_at
                + timedelta(hours=rng.choice([0, 0, 0, 24, 25, 2_000])),
                via_proxy=rng.choice([None, True, False, False]),
                elapsed_ms=rng.choice(
                    [None, 2**31 - 1, rng.randint(0, 10_000), rng.randint(0, 500)]
                ),
                status=status,
                error=None if status else rng.choice([None, "timeout", "dns"]),
                headers=rng.choice(
                    [None, *(rng.choices(HEADERS, k=size) for size in range(6))]
                ),
            )
            attempts += [row] * rng.choice([1] * 9 + [3])
    for site, body in (
        ("s0.test", HTML_FRAGMENTS[1]),
        ("s1.test", HTML_FRAGMENTS[1] + "<script>yoast"),
    ):
        attempts.append(
            make_attempt(
                next(response_ids),
                site.upper(),
                body,
                fetched_at=at(days=161),
                headers=[("Server", "nginx")],
            )
        )
    rng.shuffle(attempts)
    return attempts


def _generate_renders(rng: Random, responses: list[dict]) -> list[tuple]:
    delays = [
        timedelta(microseconds=-1),
        timedelta(),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
    ]
    renders = [(0, 999_999, at(), None, "<script>vue</script>")]
    for render_id, response in enumerate(rng.choices(responses, k=450), start=1):
        error = rng.choice([None] * 5 + ["crash"])
        dom = _generate_body(rng, response["domain"], 0)
        row = (
            render_id,
            response["response_id"],
            response["fetched_at"] + rng.choice(delays),
            error,
            dom,
        )
        renders += [row] * rng.choice([1] * 9 + [2])
    return renders


def _generate_redirects(rng: Random) -> list[tuple]:
    hops = [(f"hop{i}.test", f"HOP{i + 1}.test") for i in range(40)]
    hops += [(f"loop{i}.test", f"loop{(i + 1) % 3}.test") for i in range(3)]
    targets = [
        None,
        "parking.example",
        "parking.example",
        "loop1.test",
        "hop9.test",
        *SITES[:4],
    ]
    hops += [
        (site.upper(), rng.choice([site, *targets]))
        for site in rng.choices(SITES, k=45)
    ]
    return [
        (source, target, 301, at(days=rng.randint(0, 1))) for source, target in hops
    ]


def _generate_edits() -> list[tuple]:
    valid_put = {
        "op": "put",
        "sig_id": "N1",
        "technology": "Stats",
        "vector": "script",
        "needle": "Stats.Example",
    }
    invalid_overrides = [
        {"op": "PUT"},
        {"op": None},
        {"sig_id": 7},
        {"sig_id": ""},
        {"technology": ["Stats"]},
        {"vector": "cookie"},
        {"field": 1},
        {"vector": "header"},
        {"needle": ""},
        *({"confidence": value} for value in (-1, 101, 50.0, "50", True, 10**30)),
    ]
    lines = [
        json.dumps(valid_put | {"confidence": 0, "comment": "é"}),
        json.dumps(valid_put | {"field": None, "confidence": None}),
        json.dumps(
            valid_put
            | {"sig_id": "X6", "vector": "header", "field": "Server", "needle": "caddy"}
        ),
        *(
            json.dumps({"op": "delete", "sig_id": sig_id, "confidence": "x"})
            for sig_id in ("X4", "B1", "B17", "none")
        ),
        *(json.dumps(valid_put | override) for override in invalid_overrides),
        json.dumps(valid_put)[:-1] + ', "confidence": 5e1}',
        *(
            json.dumps(valid_put) + suffix
            for suffix in (" ", " x", "]", "}", ", 1", "{}")
        ),
        *(
            None,
            "",
            "null",
            "[]",
            '"put"',
            "{}",
            "{'op': 'put'}",
            '{"op": "put",}',
            '{"a": NaN}',
            '{"op": "pu',
        ),
    ]
    edits = [(100 - i, at(days=i % 2), line) for i, line in enumerate(lines)]
    return edits + edits[:3]
