"""Parse raw HTML into the feature columns shared by all detectors."""

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions import html, urls
from webstrata.functions.arrays import bind
from webstrata.functions.entities import decode_entities
from webstrata.functions.headers import normalized_headers
from webstrata.functions.text import lower
from webstrata.operators.frames import unnest

_WILDCARD = "*"


def _start_tags(tag_name: str) -> Column:
    """Return the matching start tags in ``tokens``, skipping bare script tags and meta tags missing name or content."""
    tags = html.named("tokens", tag_name)
    if tag_name == "script":
        return F.array_remove(F.transform(tags, html.start_tag), "<script>")
    if tag_name == "meta":
        return F.filter(
            tags,
            lambda tag: html.has_attribute(tag, "name")
            & html.has_attribute(tag, "content"),
        )
    return tags


@cache
def _script_attributes() -> Column:
    return F.flatten(F.transform(_start_tags("script"), html.attributes))


@cache
def _decoded_values(reads: tuple[tuple[str, str], ...]) -> Column:
    """Map each (tag, attribute) pair to its decoded, lowercased values.

    The decoder is a large expression that is slow to plan, so all features share one copy of it.
    """
    raw_values = (
        (
            F.col("script_attributes.value")
            if attribute == _WILDCARD
            else html.attribute_values(_start_tags(tag), attribute)
        )
        for tag, attribute in reads
    )
    decoded = F.transform(
        F.array(*raw_values),
        lambda texts: F.transform(texts, lambda text: lower(decode_entities(text))),
    )
    return F.map_from_arrays(F.lit([" ".join(pair) for pair in reads]), decoded)


def _values(tag: str, attribute: str) -> Column:
    return F.col("decoded")[f"{tag} {attribute}"]


def _div_ids() -> Column:
    """Extract the lowercased id of every div that has one."""
    return _values("div", "id")


def _links() -> Column:
    """Extract non-empty, lowercased anchor hrefs as ``anchors`` and form actions as ``forms``."""
    return F.struct(
        F.array_remove(_values("a", "href"), "").alias("anchors"),
        F.array_remove(_values("form", "action"), "").alias("forms"),
    )


def _resources() -> Column:
    """Extract the lowercased hrefs of link elements, such as stylesheets and icons."""
    return _values("link", "href")


def _script_sources() -> Column:
    """Extract the lowercased, trimmed ``src`` of every script that has one."""
    return F.transform(_values("script", "src"), lambda src: F.trim(src))


def _script_parts() -> Column:
    """Extract the lowercased attribute ``names``, attribute ``values`` and inline ``texts`` across all scripts."""
    return F.struct(
        F.col("script_attributes.name").alias("names"),
        _values("script", _WILDCARD).alias("values"),
        F.transform(
            html.named("tokens", "script"),
            lambda script: lower(html.inline_text(script)),
        ).alias("texts"),
    )


def _scripts() -> Column:
    """Extract each script's raw ``start_tag`` and ``inline_text``, and a map of its decoded ``attributes``."""

    def parse_attributes(tag: Column) -> Column:
        raw_attributes = F.map_from_entries(html.attributes(tag))
        return F.transform_values(
            raw_attributes, lambda _, value: decode_entities(value)
        )

    return F.transform(
        html.named("tokens", "script"),
        lambda script: F.struct(
            html.start_tag(script).alias("start_tag"),
            html.inline_text(script).alias("inline_text"),
            bind(html.start_tag(script), parse_attributes).alias("attributes"),
        ),
    )


@cache
def _derive_script_features() -> dict[str, Column]:
    """Return the features that are derived from ``scripts`` rather than stored in the feature table."""

    def lowercase_all(texts: Column | str) -> Column:
        return F.transform(texts, lambda text: lower(text))

    def transform_attributes(func: Callable[[Column], Column]) -> Column:
        return F.transform("scripts.attributes", lambda attributes: func(attributes))

    return {
        "script_sources": lowercase_all(
            F.array_compact(
                transform_attributes(lambda attributes: F.trim(attributes["src"]))
            )
        ),
        "script_parts": F.struct(
            F.flatten(transform_attributes(F.map_keys)).alias("names"),
            lowercase_all(F.flatten(transform_attributes(F.map_values))).alias(
                "values"
            ),
            lowercase_all("scripts.inline_text").alias("texts"),
        ),
    }


def _generator() -> Column:
    """The lower-cased content of the first generator meta tag that has one, else the empty string."""
    name_pattern = rf"^[{html.SPACE}]*+generator[{html.SPACE}]*+\z"
    contents = F.filter(
        _values("meta", "content"),
        lambda _, index: _values("meta", "name")[index].rlike(name_pattern),
    )
    return F.coalesce(F.get(contents, 0), F.lit(""))


class _Feature(NamedTuple):
    column: Callable[[], Column]
    reads: Mapping[str, Sequence[str]]
    """The required tags, each mapped to the attributes read through ``_values``."""


# Building an expression takes many calls into the JVM, so each is built once.
_FEATURES = {
    "div_ids": _Feature(cache(_div_ids), {"div": ["id"]}),
    "links": _Feature(cache(_links), {"a": ["href"], "form": ["action"]}),
    "resources": _Feature(cache(_resources), {"link": ["href"]}),
    "script_sources": _Feature(cache(_script_sources), {"script": ["src"]}),
    "script_parts": _Feature(cache(_script_parts), {"script": [_WILDCARD]}),
    "scripts": _Feature(cache(_scripts), {"script": []}),
    "generator": _Feature(cache(_generator), {"meta": ["name", "content"]}),
}
FEATURE_OF_VECTOR = {
    "link": "links",
    "div": "div_ids",
    "script": "script_parts",
    "generator": "generator",
}
DETECTION_FEATURES = tuple(FEATURE_OF_VECTOR.values())


def with_features(
    pages: DataFrame,
    names: Sequence[str] = DETECTION_FEATURES,
    needles: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """Add the named feature columns from ``body``. The HTML is parsed once, in the JVM, with no shuffle.

    A feature listed in ``needles`` may omit values that contain none of its needles. The stored output of
    ``build_feature_table`` can be passed as ``pages``; it has no body, so nothing is parsed again.
    """
    if "body" not in pages.columns:
        return pages.withColumns(
            {
                name: column
                for name, column in _derive_script_features().items()
                if name in names
            }
        )
    if not names:
        return pages
    needles_by_tag, tag_attributes = {}, []
    for name in names:
        for tag, attributes in _FEATURES[name].reads.items():
            # The first generator tag takes precedence, even if its content matches no needle.
            needles_by_tag[tag] = (
                ["generator"] if tag == "meta" else (needles or {}).get(name, ())
            )
            tag_attributes += [(tag, attribute) for attribute in attributes]

    parsed = pages.withColumn("tokens", html.tokens(F.col("body"), needles_by_tag))
    if "script_parts" in names:
        parsed = parsed.withColumn("script_attributes", _script_attributes())
    if tag_attributes:
        parsed = parsed.withColumn("decoded", _decoded_values(tuple(tag_attributes)))
    features = {name: _FEATURES[name].column() for name in names}
    return parsed.withColumns(features).drop("tokens", "script_attributes", "decoded")


def link_urls() -> Column:
    """Return the URLs in ``links``, anchors before forms."""
    return F.concat("links.anchors", "links.forms")


def internal_urls() -> Column:
    """Return the URLs in ``links`` that are internal to the site."""
    return F.filter(link_urls(), lambda url: urls.is_internal(url, F.col("site")))


def script_values(*, names: bool = True, texts: bool = True) -> Column:
    """The attribute values in ``script_parts``, and by default the attribute names and inline texts as well."""
    parts = {"values": True, "names": names, "texts": texts}
    return F.concat(
        *(f"script_parts.{part}" for part, include in parts.items() if include)
    )


def build_feature_table(pages: DataFrame) -> DataFrame:
    """Replace each page's body with its div ids, links, resources, scripts and generator.

    The stored table can be passed to any detector or report instead of the raw pages.
    """
    return with_features(
        pages, ("div_ids", "links", "resources", "scripts", "generator")
    ).drop("body")


def count_features(features: DataFrame) -> DataFrame:
    """Count the div ids, links, scripts and script sources in each row of a feature table."""
    scripts_with_src = F.filter(
        "scripts", lambda script: script["attributes"]["src"] != ""
    )
    return features.select(
        "response_id",
        F.size("div_ids").alias("n_div_ids"),
        F.size(link_urls()).alias("n_links"),
        F.size("scripts").alias("n_scripts"),
        F.size(scripts_with_src).alias("n_script_sources"),
        "generator",
    )


def build_header_table(pages: DataFrame) -> DataFrame:
    """Return one row per page and lowercased header name, keeping the last value of duplicate headers."""
    return pages.select("response_id", F.inline(normalized_headers(F.col("headers"))))


def build_div_id_table(pages: DataFrame) -> DataFrame:
    """Return one row per div with an id, numbered in document order."""
    return unnest(
        with_features(pages, ["div_ids"]), ["response_id"], "div_ids", "div_id"
    )


def build_link_table(pages: DataFrame) -> DataFrame:
    """Return one row per link, anchors before forms, with a flag for internal links."""
    n_anchors = F.size("links.anchors").alias("n_anchors")
    links = unnest(
        with_features(pages, ["links"]),
        ["response_id", "domain", "site", n_anchors],
        link_urls(),
        "url",
    )
    tag = F.when(F.col("pos") < F.col("n_anchors"), "a").otherwise("form")
    is_internal = urls.is_internal(F.col("url"), F.col("site"))
    return links.select(
        "response_id",
        "domain",
        "pos",
        tag.alias("tag"),
        "url",
        is_internal.alias("internal"),
    )


def build_script_table(pages: DataFrame) -> DataFrame:
    """Return one row per script with its source, type, start tag and inline text."""
    return unnest(
        with_features(pages, ["scripts"]), ["response_id"], "scripts", "script"
    ).select(
        "response_id",
        "pos",
        F.col("script.attributes")["src"].alias("src"),
        F.col("script.attributes")["type"].alias("script_type"),
        "script.start_tag",
        "script.inline_text",
    )


def build_generator_table(pages: DataFrame) -> DataFrame:
    """Return the content of each page's generator meta tag, or an empty string if it has none."""
    return with_features(pages, ["generator"]).select(
        "response_id", "domain", "generator"
    )
