"""Test feature extraction against a reference tokenizer, on generated tag soup and on adversarial input."""

import time
from html.entities import html5
from random import Random

import pytest
from pyspark.sql import functions as F

from tests import html_model
from tests.helpers import make_attempt, pages_from_attempts, pages_from_bodies, rows
from webstrata.functions import html
from webstrata.operators import features
from webstrata.operators.detect import BUILT_IN_DETECTOR, STRICT_DETECTOR

ALL_FEATURES = [
    "div_ids",
    "links",
    "resources",
    "script_sources",
    "script_parts",
    "scripts",
    "generator",
]
# Pipe-delimited fragments of synthetic, deliberately malformed markup.
TAG_OPENINGS = (
    "<a|<A|<form|<div|<meta|<script|<SCRIPT|<link|<p|</a|<title|<xmp|<script-x".split(
        "|"
    )
)
ATTRIBUTES = (
    " href|\nHREF|/action| id| src| SRC| name| content| data-id| data-vue| =|x".split(
        "|"
    )
)
VALUES = (
    """|=| = |=""|=/a.php|="/b.ASPX"|='./c>.jsp'|="generator"|=' Generator\t'|="WordPress"|="x-yui3-css-stamp"|"""
    """="/plain"|="jquery"|="ui\N{KELVIN SIGN}it"|="/d&period;cgi"|=a"b'c|="|='|="&#x2F;&#46;cfm"|="ÉΣ İ"|"""
    '="&amp;amp;&copy=1&copy &notit; &#0;&#150;&#xD800;&#99999999999;&#x1F33F&#;"'
).split("|")
OTHER_FRAGMENTS = (
    """>|/>|<|</|</>|<!|<?|<!--|-->|--!>|-|<!DOCTYPE html>|"|'| |\r\n|é🌿|"""
    "</script>|</script>|</Script |</scripts>|</title>|</xmp/>|react|&amp;|<noscript>|\0"
).split("|")
SCRIPT_ESCAPES = "<!--|<!--|-->|<script>|<SCRIPT |<scripts|</script>|</script>|-|>|<|<!|<a href=/x.php>".split(
    "|"
)


def tag_soup(rng: Random) -> str:
    def generate_fragment() -> str:
        if rng.random() < 0.4:
            return rng.choice(OTHER_FRAGMENTS)
        attributes = "".join(
            rng.choice(ATTRIBUTES) + rng.choice(VALUES)
            for _ in range(rng.randint(0, 3))
        )
        return (
            rng.choice(TAG_OPENINGS)
            + attributes
            + rng.choice([">", ">", ">", " />", "></script>", ""])
        )

    return "".join(generate_fragment() for _ in range(rng.randint(0, 8)))


def expected_features(body: str) -> dict:
    document = html_model.parse(body)
    scripts = [tag for tag in document.tags if tag.name == "script"]
    generators = [
        tag.attributes["content"]
        for tag in document.tags
        if tag.name == "meta" and "content" in tag.attributes
        if tag.attributes.get("name", "").strip(html_model.SPACE).lower() == "generator"
    ]

    def get_lowercase_values(tag_name, attribute):
        return [value.lower() for value in document.values(tag_name, attribute)]

    return {
        "div_ids": get_lowercase_values("div", "id"),
        "links": {
            "anchors": [url for url in get_lowercase_values("a", "href") if url],
            "forms": [url for url in get_lowercase_values("form", "action") if url],
        },
        "resources": get_lowercase_values("link", "href"),
        "script_sources": [
            src.strip(" ") for src in get_lowercase_values("script", "src")
        ],
        "script_values": sorted(
            value.lower()
            for tag in scripts
            for value in (*tag.attributes, *tag.attributes.values(), tag.text)
        ),
        "scripts": [
            {
                "start_tag": tag.source,
                "inline_text": tag.text,
                "attributes": tag.attributes,
            }
            for tag in scripts
        ],
        "generator": generators[0].lower() if generators else "",
        "visible_chars": document.visible_chars,
        "shows_three": document.visible_chars >= 3,
    }


@pytest.fixture(scope="module")
def soup(spark):
    rng = Random(1)
    script_bodies = [
        "<script>" + "".join(rng.choices(SCRIPT_ESCAPES, k=rng.randint(1, 12)))
        for _ in range(5_000)
    ]
    return pages_from_bodies(
        spark, [tag_soup(rng) for _ in range(30_000)] + script_bodies
    )


def test_features_match_reference_tokenizer(soup):
    features_df = features.with_features(soup, ALL_FEATURES).withColumns(
        {
            "script_values": F.sort_array(features.script_values()),
            "visible_chars": html.visible_chars(F.col("body")),
            "shows_three": html.has_min_visible_chars(F.col("body"), 3),
        }
    )
    for row in (
        features_df.select("body", *expected_features(""))
        .toArrow()
        .to_pylist(maps_as_pydicts="strict")
    ):
        assert row == {"body": row["body"], **expected_features(row["body"])}


@pytest.mark.parametrize(
    "detector", [BUILT_IN_DETECTOR, STRICT_DETECTOR], ids=["lenient", "strict"]
)
def test_skipping_irrelevant_tags_does_not_change_detections(soup, detector):
    from_all_tags = rows(
        detector.match(features.with_features(soup)).select(
            "response_id", "technologies"
        )
    )
    assert (
        rows(detector.detect(soup).select("response_id", "technologies"))
        == from_all_tags
    )
    assert len({name for _, names in from_all_tags for name in names}) > 8


def test_nested_script_in_comment_does_not_close_outer_script(spark):
    inline_js = """document.write('<script src="a.js"></script><a href="/x.php">');"""
    page = pages_from_bodies(
        spark, [f"<script><!-- {inline_js} jQuery(1) //--></script>"]
    )
    assert rows(BUILT_IN_DETECTOR.detect(page), "technologies") == [(["jQuery"],)]
    assert features.build_link_table(page).isEmpty()


def test_lowercasing_is_locale_independent(spark):
    locale_class = spark._jvm.java.util.Locale
    original_locale = locale_class.getDefault()
    locale_class.setDefault(locale_class.forLanguageTag("tr-TR"))
    try:
        page = pages_from_attempts(
            spark, [make_attempt(1, "ÉI.test", headers=[("VIA-É", "NGINX é")])]
        )
        assert [tuple(row) for row in features.build_header_table(page).collect()] == [
            (1, "via-é", "nginx é")
        ]
        assert page.first().site == "éi.test"
    finally:
        locale_class.setDefault(original_locale)


def test_every_named_entity_is_decoded(spark):
    values = [f"<&{name}>" for name in html5]
    page = pages_from_bodies(
        spark, ["".join(f'<script src="{value}"></script>' for value in values)]
    )
    decoded = [src for _, src in rows(features.build_script_table(page), "pos", "src")]
    assert decoded == [f"<{text}>" for text in html5.values()]


def test_adversarial_pages_are_fully_parsed_in_linear_time(spark):
    n = 100_000
    sentinel = '<div id="last">'
    closed = [
        "<" * n + " ",
        "<p>text</p>" * n,
        "<!--" + "- -- <" * n + "-->",
        "<script>" + "</scrip <" * n + "</script>",
        "<script>" + "<!-- <script> - </script> --" * n + "--></script>",
        "<script>" + "<!--<script -->" * n + "</script>",
        "<script " + " ".join(f"a{i % (n // 2)}=1" for i in range(n)) + "></script>",
        '<a href="' + "&#46;&x" * (n // 10) + '">',
        "<a " + 'b="c" ' * n + "d>",
        "<a " + "/" * n + " " * n + ">",
        "<a>" * n,
    ]
    unclosed = [
        "<a b='" * n,
        "<a " * n,
        "<!--" * n,
        "<textarea>" * n,
        "<script " * n,
        "<script><!--" * n,
    ]
    pages = pages_from_bodies(
        spark,
        [body + sentinel for body in closed] + [sentinel + body for body in unclosed],
    )
    start_time = time.monotonic()
    actual = (
        features.with_features(BUILT_IN_DETECTOR.detect(pages), ALL_FEATURES)
        .drop("body")
        .toArrow()
    )
    pages.select(
        html.visible_chars(F.col("body")), html.has_min_visible_chars(F.col("body"), 50)
    ).collect()
    assert actual["div_ids"].to_pylist() == [["last"]] * (len(closed) + len(unclosed))
    assert time.monotonic() - start_time < 60


def test_duplicate_headers_keep_last_value(spark):
    headers = [
        ("Server", "Apache"),
        None,
        (None, "x"),
        ("SERVER", None),
        ("Via", " ÉDGE "),
        ("via ", "other"),
    ]
    pages = pages_from_attempts(
        spark,
        [
            make_attempt(1, headers=headers),
            make_attempt(2),
            make_attempt(3, headers=[]),
        ],
    )
    assert rows(features.build_header_table(pages)) == [
        (1, "server", ""),
        (1, "via", " édge "),
        (1, "via ", "other"),
    ]


def test_rejects_tag_names_with_same_first_letter(spark):
    with pytest.raises(ValueError, match="initial"):
        html.tokens(F.col("body"), {"script": (), "span": ()})
