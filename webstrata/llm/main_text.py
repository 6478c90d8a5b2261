"""Extract the main content of a web page by composite text density (Sun, Song and Liao, SIGIR 2011).

A page is parsed into a tree of block elements with text runs as leaves. Elements whose markup indicates boilerplate
are removed. Each remaining node gets a density: its characters per tag, penalised for links. The node with the highest
sum of child densities holds the main content; if the page has a title with accompanying text, the search is limited to
that subtree. The minimum density on the path from that node to the body is the threshold for including additional
regions and excluding link lists.
"""

import html
import math
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.llm.batches import sliced_udf
from webstrata.llm.documents import with_derived_columns

# HTML elements grouped by role. All others are inline and do not interrupt a text run.
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_PARAGRAPHS = _HEADINGS | {
    "p",
    "pre",
    "blockquote",
    "address",
    "figcaption",
    "caption",
    "summary",
    "#text",
}
_LISTS = {
    "ul",
    "ol",
    "li",
    "dl",
    "dt",
    "dd",
    "table",
    "thead",
    "tbody",
    "tfoot",
    "tr",
    "figure",
    "details",
    "hgroup",
}
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "menu", "dialog"}
_CONTAINERS = {
    "article",
    "main",
    "section",
    "div",
    "center",
    "td",
    "th",
    "header",
    "form",
    "fieldset",
}
_BLOCKS = _PARAGRAPHS | _LISTS | _BOILERPLATE_TAGS | _CONTAINERS | {"hr"}
_SKIPPED_CONTENT_TAGS = {
    "noscript",
    "template",
    "svg",
    "canvas",
    "object",
    "audio",
    "video",
    "button",
    "select",
    "label",
}
_VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_IGNORED = {"html", "head", "body"}
# Open elements that each start tag implicitly closes, in addition to paragraphs and headings.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
_IMPLICITLY_CLOSED_BY |= {"tr": {"td", "th", "tr"}}

# Keywords in a class, id or role that indicate adverts and other boilerplate.
_ADVERT_WORDS = "ad|ads|adsense|adsbygoogle|advert|adverts|advertisement|advertising|sponsor|sponsored|promo"
_BOILERPLATE_WORDS = (
    "nav|navbar|navigation|menu|menubar|breadcrumb|breadcrumbs|pagination|pager|toolbar|topbar|masthead|banner|footer|"
    "contentinfo|copyright|sidebar|aside|complementary|widget|related|recommended|share|sharing|social|cookie|cookies|"
    "consent|gdpr|notice|alert|dialog|popup|modal|newsletter|subscribe|signup|login|search|comment|comments|"
    "commentlist|reply|replies|respond|discussion|disqus"
)
_ADVERT, _NAMED_FURNITURE, _NAMED_HEADER, _NAMED_ARTICLE = (
    re.compile(
        rf"(?<!has-)(?<!with-)(?<!no-)(?<!tag-)(?<!category-)(?<![a-z0-9])(?:{words})(?![a-z]|\d+[a-z])"
    )
    for words in (
        _ADVERT_WORDS,
        f"{_ADVERT_WORDS}|{_BOILERPLATE_WORDS}",
        "header",
        "article|entry|post|story",
    )
)

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?)*+"""
_MARKUP = re.compile(
    r"<(?:!--(?:-?>|.*?(?:--!?>|\Z))"
    rf"|(script|style|title|textarea|iframe|noembed|noframes)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)"
    rf"|(?P<slash>/?)(?P<tag>[a-z][^\s/>]*+)(?P<attributes>{_ATTRIBUTES})>?"
    r"|[!?/][^>]*+>?)",
    re.IGNORECASE | re.DOTALL | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s/=]++)(?:\s*+=\s*+("[^"]*+|'[^']*+|\S*+)["']?)?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_CAMEL_CASE = re.compile("(?<=[a-z])(?=[A-Z][a-z])")
_OVERLONG_REFERENCE = re.compile(r"&#0*+(\d{0,8})\d*+(?<=\d{9})")

# Minimums for including an additional region: fraction of the best region's density sum, and characters per link.
_MIN_REGION_SHARE, _CHARS_PER_LINK = 0.5, 500
# Shorter text under a title may be just a tagline or byline.
_MIN_CHARS = 150


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add ``text``, the main content of each row's full ``html``, and ``n_chars``, its length in code points.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles and reader comments are removed.
    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by a blank line.
    A single ``<br>`` counts as whitespace; two in a row end a block.

    Null or empty HTML and pages without main content give an empty string. Runtime is linear even for malformed, deeply
    nested or very long pages. Density ties go to the first region. Rows are processed independently, so duplicate rows
    get identical results. Other columns are preserved unless they share a name with an output column.
    """

    def extract(sources: pa.Array) -> pa.Array:
        return pa.array(
            [
                main_text(source or "")
                for source in sources.to_numpy(zero_copy_only=False)
            ],
            pa.string(),
        )

    texts = sliced_udf(extract, "string", F.make_valid_utf8("html"))
    return with_derived_columns(
        pages,
        texts,
        lambda text: {"text": text, "n_chars": F.length(text).cast("long")},
    )


class _Node:
    """A block element or text run. Counts are aggregated over its subtree.

    ``names`` holds its class, id and role, and ``landmark`` is the nearest enclosing article or main element.
    """

    chars = link_chars = title_chars = tags = links = 0
    density = density_sum = best_sum = 0.0

    def __init__(
        self, tag: str, parent: "_Node | None", names: str = "", text: str = ""
    ):
        self.tag = tag
        self.parent = parent
        self.names = names
        self.text = text
        self.landmark = (
            self if tag in ("article", "main") else parent and parent.landmark
        )

    def is_links(self, link_ratio: float) -> bool:
        """Check whether this is a non-paragraph node with multiple links covering over ``link_ratio`` of its text."""
        return (
            self.tag not in _PARAGRAPHS
            and self.links > 1
            and self.link_chars > link_ratio * self.chars
        )


class _TreeBuilder:
    """Parses HTML into ``nodes`` in document order, starting with the body. Hidden text is skipped."""

    def __init__(self, source: str):
        self.nodes = [_Node("body", None)]
        # Stack of open elements as (tag, block node, is_skipped, is_link) tuples.
        self.stack = [("body", self.nodes[0], False, False)]
        self.depths = defaultdict(list)
        self.run, self.link_texts = [], []
        offset = 0
        for markup in _MARKUP.finditer(source):
            self._text(source[offset : markup.start()])
            offset = markup.end()
            tag = (markup["tag"] or "").lower()
            if tag and tag not in _IGNORED:
                if markup["slash"]:
                    self._end(tag)
                else:
                    self._start(tag, markup["attributes"])
        self._text(source[offset:])
        self._end_run()

    def _text(self, text: str) -> None:
        _, _, is_skipped, is_link = self.stack[-1]
        if text and not is_skipped:
            self.run.append(
                html.unescape(_OVERLONG_REFERENCE.sub(r"&#0\1", text))
                if "&" in text
                else text
            )
            if is_link and not text.isspace():
                self.link_texts.append(self.run[-1])

    def _end_run(self) -> None:
        if text := " ".join("".join(part or " " for part in self.run).split()):
            leaf = _Node("#text", self.stack[-1][1], text=text)
            leaf.links, leaf.link_chars = len(self.link_texts), len(
                " ".join("".join(self.link_texts).split())
            )
            leaf.chars, leaf.tags = len(text), leaf.links
            self.nodes.append(leaf)
        self.run, self.link_texts = [], []

    def _start(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCKS:
            self._end_run()
            while (
                (block := self.stack[-1][1].tag) == "p"
                or block in _HEADINGS
                or block in _IMPLICITLY_CLOSED_BY.get(tag, ())
            ):
                self._end(block)
        elif tag == "br":
            if (
                next(
                    (
                        part
                        for part in reversed(self.run)
                        if not (part and part.isspace())
                    ),
                    "",
                )
                is None
            ):
                self._end_run()
            self.run.append(None)
        elif tag == "a":
            self._end(tag)
        if tag in _VOID_TAGS or (tag == "svg" and attribute_text.endswith("/")):
            return

        attributes = {
            name.lower(): value.strip("\"'")
            for name, value in reversed(_ATTRIBUTE.findall(attribute_text))
        }
        # Ignore heading ids, which only repeat the heading text.
        name_attributes = (
            ("class", "role") if tag in _HEADINGS else ("class", "id", "role")
        )
        names = _CAMEL_CASE.sub(
            "-", " ".join(attributes.get(name, "") for name in name_attributes)
        ).lower()
        _, block, is_skipped, is_link = self.stack[-1]
        is_skipped |= (
            tag in _SKIPPED_CONTENT_TAGS
            or tag in _BOILERPLATE_TAGS
            or "hidden" in attributes
        )
        is_skipped |= attributes.get("aria-hidden") == "true" or bool(
            _HIDING_STYLE.search(attributes.get("style", ""))
        )
        if tag in _BLOCKS:
            self.nodes.append(block := _Node(tag, block, names.strip()))
        else:
            is_skipped |= bool(_ADVERT.search(names))
        self.depths[tag].append(len(self.stack))
        self.stack.append(
            (tag, block, is_skipped, is_link or (tag == "a" and "href" in attributes))
        )

    def _end(self, tag: str) -> None:
        """Close the innermost ``tag`` and its open descendants. Formatting tags that span blocks close with them."""
        if tag in _BLOCKS:
            self._end_run()
        if depths := self.depths[tag]:
            depth = depths[-1]
            _, block, is_skipped, is_link = self.stack[depth]
            if tag in _BLOCKS or is_skipped or is_link or block is self.stack[-1][1]:
                if block is not self.stack[-1][1]:
                    self._end_run()
                while len(self.stack) > depth:
                    self.depths[self.stack.pop()[0]].pop()


def composite_density(
    chars: int, link_chars: int, tags: int, links: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that grows with the fraction of non-link text and tags."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / max(chars - link_chars, 1) * link_chars
        + page_link_ratio * chars
        + math.e
    )
    return (
        chars / tags * math.log(chars / max(link_chars, 1) * tags / max(links, 1), base)
    )


def main_text(source: str) -> str:
    """Extract the main text from a single HTML page."""
    nodes = _remove_boilerplate(_TreeBuilder(source).nodes)
    _compute_densities(nodes)
    best = max(_find_title_subtree(nodes), key=lambda node: node.density_sum)
    root = best.landmark if best.landmark and best.landmark.tag == "article" else best
    while root.tag in _PARAGRAPHS or root.tag in _LISTS:
        root = root.parent
    path = [root]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(node.density for node in path)

    regions = _select_content_regions(nodes, path, threshold)
    content_nodes = set()
    for node in nodes:
        in_region = node in regions or (
            node.parent in content_nodes and not node.tag == root.tag == "article"
        )
        if in_region and not node.is_links(0.9 if node.density >= threshold else 0.5):
            content_nodes.add(node)
    return "\n\n".join(
        node.text for node in nodes if node.text and node in content_nodes
    )


def _find_title_subtree(nodes: list[_Node]) -> list[_Node]:
    """Return the innermost subtree containing all titles and enough body text, falling back to the whole page."""

    def contains_article(node: _Node) -> bool:
        n_chars = node.chars - node.link_chars - node.title_chars
        return node.title_chars == nodes[0].title_chars > 0 and n_chars >= (
            1 if node is node.landmark else _MIN_CHARS
        )

    subtree = {next(filter(contains_article, reversed(nodes)), nodes[0])}
    for node in nodes:
        if node.parent in subtree:
            subtree.add(node)
    return [node for node in nodes if node in subtree]


def _select_content_regions(
    nodes: list[_Node], path: list[_Node], threshold: float
) -> set[_Node]:
    """Return the roots of the best subtree, ``path[0]``, and of related subtrees that branch off the path.

    Related subtrees are a sibling containing the missing title and, unless the best subtree is an article element,
    siblings with the same tag and names, regions that reach the density threshold, and any nodes between selected
    siblings. Outside the title's container, a region must either match in tag and names or be large with few links.
    """
    root, path_nodes = path[0], set(path)
    wrapper = [node for node in path if node.chars == root.chars][-1]
    title_container = next((node for node in path[:-1] if node.title_chars), None)

    def is_content(node: _Node) -> bool:
        is_sibling = node.parent is wrapper.parent
        if (
            is_sibling
            and node.title_chars
            and not root.title_chars
            and (node.tag == "h1" or node.parent is title_container)
        ):
            return True
        is_similar = is_sibling and (node.tag, node.names) == (
            wrapper.tag,
            wrapper.names,
        )
        if node.parent is title_container:
            return root.tag != "article" and (is_similar or node.density >= threshold)
        is_large = (
            node.best_sum >= _MIN_REGION_SHARE * root.best_sum
            and node.density >= threshold
        )
        is_prose = node.tags > 2 and node.chars >= _CHARS_PER_LINK * node.links
        is_continuation = is_similar and bool(node.names or node.tag == "section")
        return root.tag != "article" and (is_continuation or (is_large and is_prose))

    regions = {
        wrapper,
        *(
            node
            for node in nodes
            if node.parent in path_nodes and node not in path_nodes and is_content(node)
        ),
    }
    siblings = [node for node in nodes if node.parent is wrapper.parent]
    selected_indices = [i for i, node in enumerate(siblings) if node in regions]
    return {root, *regions, *siblings[selected_indices[0] : selected_indices[-1]]}


def _remove_boilerplate(nodes: list[_Node]) -> list[_Node]:
    """Drop forms, page headers and elements with boilerplate names, unless they wrap the title and most of the text."""
    non_link_chars = defaultdict(int)
    title_containers = set()
    for node in reversed(nodes):
        non_link_chars[node.parent] += (
            non_link_chars[node] + node.chars - node.link_chars
        )
        if node in title_containers or node.tag in ("h1", "main"):
            title_containers |= {node, node.parent}

    dropped = set()
    for node in nodes[1:]:
        is_header = node.tag == "header" or _NAMED_HEADER.search(node.names)
        in_article = node.landmark or _NAMED_ARTICLE.search(
            f"{node.names} {node.parent.names}"
        )
        is_boilerplate = (
            node.tag == "form"
            or _NAMED_FURNITURE.search(node.names)
            or (is_header and not in_article)
        )
        may_wrap_content = node.tag == "form" or (
            node in title_containers and not is_header
        )
        if node.parent in dropped or (
            is_boilerplate
            and not (
                may_wrap_content and non_link_chars[node] > 0.8 * non_link_chars[None]
            )
        ):
            dropped.add(node)
    return [node for node in nodes if node not in dropped]


def _compute_densities(nodes: list[_Node]) -> None:
    """Aggregate counts bottom-up, then compute each node's density and the sum of its children's densities."""
    for node in reversed(nodes[1:]):
        parent = node.parent
        node.title_chars = node.chars if node.tag == "h1" else node.title_chars
        parent.title_chars += node.title_chars
        # A text run that shares its parent with other text is a separate block, so it counts as a tag.
        parent.tags += node.tags + (not node.text or parent.chars > 0)
        parent.chars += node.chars
        parent.link_chars += node.link_chars
        parent.links += node.links
    # Clamp the ratio to avoid division by zero on pages without links, which are common after boilerplate removal.
    page_link_ratio = max(nodes[0].link_chars / max(nodes[0].chars, 1), 0.05)
    for node in reversed(nodes):
        node.density = composite_density(
            node.chars, node.link_chars, node.tags, node.links, page_link_ratio
        )
        node.best_sum = max(node.best_sum, node.density_sum)
        if parent := node.parent:
            parent.density_sum, parent.best_sum = (
                parent.density_sum + node.density,
                max(parent.best_sum, node.best_sum),
            )
