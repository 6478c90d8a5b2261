import math
import time
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    pages,
    prose,
    with_conflicting_columns,
)
from tests.llm.layouts import random_page
from webstrata.llm.main_text import composite_density, extract_main_text, main_text

BLOCKS = ["The title", prose(1, 90), "Short.", prose(2, 40), prose(3, 60)]
TITLE, FIRST, SHORT, SECOND, THIRD = (
    f"<h1>{BLOCKS[0]}</h1>",
    *(f"<p>{block}</p>" for block in BLOCKS[1:]),
)
BODY = FIRST + SHORT + SECOND + THIRD
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{prose(n, 2)}</a>' for n in range(12))
    + "</ul>"
)
NOTICE = f"<p>{prose('notice', 22)}</p>"
# Synthetic reader comments.
COMMENTS = "".join(
    f'<div><a href="/u">user</a><p>{prose(n, 25)}</p><a href="/r">Reply</a></div>'
    for n in range(4)
)

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><main><article><header>{TITLE}</header>{BODY}"
    f"<footer>Tags</footer></article><section>{COMMENTS}</section></main><aside>{NOTICE}</aside><footer>c</footer>",
    "named": f'<div id="header"><h1>Site</h1></div><div class="cookieBanner">{NOTICE}</div><div class="has-sidebar">'
    f'<div class=post>{TITLE}{FIRST}<div class="ad-slot">{NOTICE}</div>{SHORT}{SECOND}{THIRD}</div>'
    f'<div id="comments">{NOTICE * 40}</div></div>',
    "unnamed": f"<div>{MENU}</div><div>{NOTICE}</div><div><div>{TITLE}{BODY}</div><div>{COMMENTS}</div>"
    f"<div><h3>More</h3>{MENU}</div></div><div>{NOTICE}</div>",
    "title apart": f"<div>{MENU}</div><div>{TITLE}<div>{BODY}</div><div>{MENU}</div></div><div>{NOTICE}</div>",
    "split": f"<div>{MENU}</div><div>{TITLE}<div class=x>{FIRST}</div><div class=y>{MENU}</div>"
    f"<div class=x>{SHORT}</div><div class=x>{SECOND}{THIRD}</div></div><div>{NOTICE}</div>",
    "sections": f"<article>{TITLE}<section>{FIRST}{SHORT}</section><section>{SECOND}</section>{THIRD}{MENU}</article>",
    "long replies": f"<article>{TITLE}{BODY}<article>{NOTICE}</article></article><div>{NOTICE * 40}</div>",
    "lead paragraph": f"<main>{TITLE}{FIRST}<div><div>{SHORT}{SECOND}{THIRD}</div></div></main><div>{NOTICE}</div>",
    "table": f"<table><tr><td>{MENU}<td>{TITLE}{BODY}<tr><td>{NOTICE}</table>",
    "line breaks": f"<div>{MENU}</div><div>{'<br> <br>'.join(BLOCKS)}</div><div>{NOTICE}</div>",
    "flat": f"{MENU}{TITLE}{BODY}<form><p>Sign up</p><input></form>",
    "inside a form": f"<form><div>{MENU}</div><div>{TITLE}{BODY}</div></form>",
    "inside a misnamed wrapper": f'<div class="sidebar-right"><div>{TITLE}{BODY}</div><div>{MENU}</div></div>',
    "unclosed": f"<nav>{MENU}</nav><div>{TITLE}<p><b>{BLOCKS[1]}<br><p>{BLOCKS[2]}<P>{BLOCKS[3]}<p>{BLOCKS[4]}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    page = f"<!doctype html><html><head><title>T</title></head><body>{LAYOUTS[layout]}"
    assert main_text(page).split("\n\n") == BLOCKS


@pytest.mark.parametrize(
    ("style", "min_exact"),
    [("elements", 200), ("named", 200), ("opaque", 190), ("bare", 190)],
)
def test_extraction_accuracy_on_random_pages(style, min_exact):
    cases = (random_page(seed, style) for seed in range(1_000, 1_200))
    assert (
        sum(main_text(page).split("\n\n") == blocks for page, blocks in cases)
        >= min_exact
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<p>a&amp;b &lt;p&gt; &#233;&#xE9; &amp;amp; &copy</p>", "a&b <p> éé &amp; ©"),
        ("<p> a\n\t b<b>c</b><br>d&nbsp;e </p>", "a bc d e"),
        (
            '<p title="a>b">x < y</p><script>"<p>no</p>"</script><style>p{}</style><!-- <p>no -->',
            "x < y",
        ),
        (
            '<p>a<span hidden>no</span><i style="display: none">no</i> b<button>no</button></p>',
            "a b",
        ),
        (
            '<p>see <a href="/a">this</a> and <a href="/b">that</a></p>',
            "see this and that",
        ),
        (
            "<div>intro<ul><li>one<li>two</ul>outro<table><tr><td>a<td>b</table></div>",
            "intro one two outro a b",
        ),
        (f"<nav>{MENU}</nav><footer>c</footer>", ""),
        (MENU, ""),
        ("just text", "just text"),
    ],
)
def test_text_extraction_rules(html, text):
    assert main_text(html) == (text.replace(" ", "\n\n") if "<li>one" in html else text)


def test_links_reduce_composite_density():
    base = math.log(200 / 150 * 50 + 0.25 * 200 + math.e)
    assert composite_density(200, 50, 4, 2, 0.25) == pytest.approx(
        50 * math.log(8) / math.log(base)
    )
    assert (
        composite_density(200, 0, 4, 0, 0.25)
        > composite_density(200, 50, 4, 2, 0.25)
        > 0
    )
    assert composite_density(200, 200, 4, 4, 0.25) == 0


@pytest.mark.parametrize(
    "piece",
    ["<div>x", "<b>", "<a ", "<!--", "</p>", "<br>", "&#1", "1", "<p a='", "<script>"],
)
def test_pathological_html_parses_in_linear_time(piece):
    start_time = time.process_time()
    main_text("&#" + piece * 50_000)
    assert time.process_time() - start_time < 10


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            "<p>,</p>,<div>,</div>,<li>,<td>,<tr>,<h1>,<a href>,</a>,<nav>,<br>,x,<,&".split(
                ","
            )
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = main_text("".join(fragments))
    assert not text or all(
        block and block == " ".join(block.split()) for block in text.split("\n\n")
    )


def test_edge_case_rows(spark):
    long_text = prose(1, 200_000)
    records = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<p>😀"),
        (None, "u", "<p>😀"),
        (3, "u", f"<p>{long_text}"),
    ]
    result = extract_main_text(with_conflicting_columns(pages(spark, records)))
    assert collect_multiset(result, "page_id", "text", "n_chars") == Counter(
        [
            (1, "", 0),
            (2, "", 0),
            (None, "😀", 1),
            (None, "😀", 1),
            (3, long_text, len(long_text)),
        ]
    )
    assert_conflicting_columns_preserved(result, "n_chars")


def test_empty_input(spark):
    assert extract_main_text(pages(spark, [])).collect() == []
