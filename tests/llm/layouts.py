"""Generate random page layouts around a known article. All articles, notices and reader comments are synthetic."""

import random

from tests.llm.corpus import prose

_ELEMENTS = {
    "header": "header",
    "menu": "nav",
    "sidebar": "aside",
    "footer": "footer",
    "post": "article",
}


def random_page(seed: int, style: str) -> tuple[str, list[str]]:
    """Return a page's HTML and its article text blocks. ``style`` controls how sections are labeled, if at all."""
    rng = random.Random(seed)

    def make_text(min_words: int, max_words: int) -> str:
        return prose(rng.random(), rng.randint(min_words, max_words))

    def make_section(role: str, *contents: str) -> str:
        tag = _ELEMENTS.get(role, "div") if style == "elements" else "div"
        class_attr = {"opaque": f' class="{prose(role, 1)}7"', "bare": ""}.get(
            style, f' class="{role}"'
        )
        return f"<{tag}{class_attr}>{''.join(contents)}</{tag}>"

    def maybe_include(html: str) -> str:
        return html * rng.randint(0, 1)

    def make_links(max_words: int) -> str:
        entries = (
            f"<li><a href=/>{make_text(1, max_words)}</a>"
            for _ in range(rng.randint(3, 9))
        )
        return f"<ul>{''.join(entries)}</ul>"

    def make_block(content: str) -> str:
        first_word, _, rest = content.partition(" ")
        templates = ["<p>{} {}</p>"] * 6 + [
            "<p><a href=/>{}</a> {}</p>",
            "<blockquote><p>{} {}</blockquote>",
        ]
        return rng.choice(
            [*templates, "<ul><li><b>{}</b> {}</ul>", "<div>{} {}</div>"]
        ).format(first_word, rest)

    title = make_text(2, 8)
    paragraphs = [
        make_text(30, 120),
        *(make_text(2, 90) for _ in range(rng.choice([0, 1, 2, 4, 9, 20]))),
    ]
    blocks = list(map(make_block, paragraphs))
    split_body = [make_section("text", *blocks[:2]), make_section("text", *blocks[2:])]
    body = rng.choice([blocks, blocks, [make_section("text", *blocks)], split_body])
    comments = (
        make_section(
            "comment", f"<a href=/>{make_text(1, 2)}</a>:<p>{make_text(5, 60)}"
        )
        for _ in range(rng.randint(1, 9))
    )
    comment_section = make_section(
        "comments",
        "<h3>Comments</h3>",
        *comments,
        "<form><p>Your turn<textarea></textarea></form>",
    )
    main_content = make_section(
        "post",
        f"<h1>{title}</h1>",
        *body,
        maybe_include(make_section("related", make_links(6))),
    ) + maybe_include(comment_section)
    sections = [
        maybe_include(
            make_section(
                "cookie-notice",
                f"<p>{make_text(15, 35)} <a href=/>More</a></p><button>OK</button>",
            )
        ),
        make_section(
            "header",
            "<a href=/>Home</a>",
            maybe_include(f"<p>{make_text(3, 8)}</p>"),
            make_section("menu", make_links(2)),
        ),
        maybe_include(make_section("ad", make_text(4, 20))),
        rng.choice([main_content, make_section("content", main_content)]),
        maybe_include(
            make_section(
                "sidebar",
                f"<h3>{make_text(1, 2)}</h3>",
                maybe_include(f"<p>{make_text(10, 40)}</p>"),
                make_links(6),
            )
        ),
        make_section(
            "footer", f"<p>{make_text(5, 30)}</p>", maybe_include(make_links(2))
        ),
    ]
    return "".join(sections), [title, *paragraphs]
