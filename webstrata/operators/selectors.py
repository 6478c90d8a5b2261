"""Detect technologies with CSS attribute selectors on any tag, such as ``meta[name="generator"][content^="Hugo"]``.

A selector is an optional tag name and one or more conditions: ``[a]`` for presence, and ``[a="v"]``, ``[a*="v"]``,
``[a^="v"]`` and ``[a$="v"]`` for a value that equals, contains, starts with or ends with the literal ``v``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions import html
from webstrata.functions.arrays import bind
from webstrata.functions.entities import decode_entities
from webstrata.functions.text import lower
from webstrata.operators.frames import join_lookup, unnest

_TAG_PATTERN = r"[a-z][a-z0-9:_-]*+"
_ATTRIBUTE_SELECTOR_PATTERN = (
    r"""\[([^\s\[\]"'=*^$~|/>]++)(?:([*^$]?=)"([^"]*+)")?+\]"""
)


def is_supported_selector() -> Column:
    """Return whether ``selector`` uses the supported syntax. Never null."""
    return (
        lower("selector")
        .rlike(rf"^(?:{_TAG_PATTERN})?+(?:{_ATTRIBUTE_SELECTOR_PATTERN})++\z")
        .eqNullSafe(True)
    )


def match_selectors(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Count the start tags that satisfy all of a rule's conditions as ``n_tags``, per matching page and rule.

    Matching is case-insensitive. The join key is the rule's first attribute, so unrelated rules add little cost.
    """
    selector = lower("selector")
    parts = (
        F.regexp_extract_all(selector, F.lit(_ATTRIBUTE_SELECTOR_PATTERN), group)
        for group in (1, 2, 3)
    )
    parsed_rules = rules.filter(is_supported_selector()).select(
        "rule_no",
        "technology",
        F.regexp_extract(selector, f"^{_TAG_PATTERN}", 0).alias("element"),
        F.regexp_extract(selector, _ATTRIBUTE_SELECTOR_PATTERN, 1).alias("attribute"),
        F.arrays_zip(*parts)
        .cast("array<struct<name: string, operator: string, text: string>>")
        .alias("tests"),
    )
    tags = unnest(
        pages, ["response_id"], html.tags_with_attributes(F.col("body")), "tag"
    )
    tag_attributes = tags.withColumn(
        "attribute",
        F.explode_outer(F.array_distinct(html.attribute_names(F.col("tag")))),
    )
    element_matches = (F.col("element") == "") | (
        F.col("element") == html.tag_name(F.col("tag"))
    )
    attribute_map = F.map_from_entries(html.attributes(F.col("tag")))
    attributes_match = bind(
        attribute_map,
        lambda attrs: F.forall(
            "tests",
            lambda condition: _matches_attribute(attrs[condition["name"]], condition),
        ),
    )
    return (
        join_lookup(tag_attributes, parsed_rules, "attribute")
        .filter(element_matches & attributes_match)
        .groupBy("response_id", "rule_no", "technology")
        .agg(F.size(F.collect_set("pos")).alias("n_tags"))
    )


def _matches_attribute(raw_value: Column, condition: Column) -> Column:
    def compare(value: Column) -> Column:
        operator = condition["operator"]
        text = condition["text"]
        return (
            F.when(operator == "=", F.btrim(value, F.lit("\t\n\f\r ")) == text)
            .when(operator == "^=", value.startswith(text))
            .when(operator == "$=", value.endswith(text))
            .otherwise(value.contains(text))
        )

    return raw_value.isNotNull() & bind(lower(decode_entities(raw_value)), compare)
