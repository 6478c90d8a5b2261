"""Detect technologies with a small set of rules compiled into column expressions.

Detection is a projection: it needs no shuffle or Python UDF, and works unchanged on streaming DataFrames.
For catalogs of hundreds of rules, see ``webstrata.operators.catalog``.
"""

import re
from abc import ABC, abstractmethod
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions import urls
from webstrata.functions.arrays import (
    SEPARATOR,
    bind,
    join_with_commas,
    to_search_text,
    sorted_distinct_names,
)
from webstrata.functions.headers import header_value
from webstrata.operators.features import (
    FEATURE_OF_VECTOR,
    internal_urls,
    link_urls,
    script_values,
    with_features,
)
from webstrata.operators.frames import unnest
from webstrata.operators.pages import (
    BY_SITE,
    BY_SITE_AND_CRAWL,
    get_latest_records,
    prefilter_latest_records,
)
from webstrata.rules import BUILT_IN_RULES, VECTORS, Rule


class Detector(ABC):
    """Base detector. Extraction and matching are separate steps so that features can be joined or reused."""

    @abstractmethod
    def features(self, pages: DataFrame) -> DataFrame:
        """Add the feature columns this detector needs, extracted from ``body``."""

    @abstractmethod
    def match(self, features: DataFrame, vectors: Sequence[str] = VECTORS) -> DataFrame:
        """Add ``technologies``: the sorted, distinct names matched by the rules for the given vectors."""

    def detect(self, pages: DataFrame) -> DataFrame:
        """Add ``technologies`` to raw pages."""
        return self.match(self.features(pages)).select(*pages.columns, "technologies")


@dataclass(frozen=True)
class RuleSet(Detector):
    """A detector for up to a few dozen rules with lowercase needles (search substrings).

    In ``strict`` mode, script needles match only in attribute values, and link needles only at the end of
    the path of a relative or same-site URL. This avoids false positives such as "react" in "reaction".
    """

    rules: tuple[Rule, ...] = BUILT_IN_RULES
    strict: bool = False

    def only(self, *vectors: str) -> "RuleSet":
        """Return a rule set restricted to the given vectors. Features for other vectors are not extracted."""
        return RuleSet(
            tuple(rule for rule in self.rules if rule.vector in vectors), self.strict
        )

    def features(self, pages: DataFrame) -> DataFrame:
        needles_by_feature = {
            name: tuple(rule.needle for rule in rules)
            for vector, name in FEATURE_OF_VECTOR.items()
            if (rules := self.only(vector).rules)
        }
        return with_features(pages, list(needles_by_feature), needles_by_feature)

    def match(self, features: DataFrame, vectors: Sequence[str] = VECTORS) -> DataFrame:
        return features.withColumn("technologies", self.only(*vectors).technologies())

    def technologies(self) -> Column:
        """Return the sorted, distinct technology names matched in a feature row."""
        return _compile_rules(self.rules, self.strict)


BUILT_IN_DETECTOR = RuleSet()
STRICT_DETECTOR = RuleSet(strict=True)


def vector_values(
    vector: str, field: Column | str = "", strict: bool = False
) -> Column:
    """Return the lowercased feature values that a vector's rules are matched against.

    Strict link values end with an empty string so that ``to_search_text`` puts a separator after every path.
    """
    match vector:
        case "header":
            return F.array(header_value(F.col("headers"), field))
        case "link" if strict:
            return F.array_append(
                F.transform(
                    link_urls(), lambda url: urls.same_site_path(url, F.col("site"))
                ),
                "",
            )
        case "link":
            return internal_urls()
        case "div":
            return F.col("div_ids")
        case "script":
            return script_values(names=not strict, texts=not strict)
        case "generator":
            return F.array("generator")
    raise ValueError(f"unknown vector {vector!r}")


@cache
def _compile_rules(rules: tuple[Rule, ...], strict: bool) -> Column:
    rule_groups = defaultdict(list)
    for rule in rules:
        rule_groups[rule.vector, rule.field].append(rule)
    matches = [
        _match_rules(vector, field, group, strict)
        for (vector, field), group in rule_groups.items()
    ]
    return (
        sorted_distinct_names(*matches) if matches else F.array().cast("array<string>")
    )


def _match_rules(vector: str, field: str, rules: list[Rule], strict: bool) -> Column:
    """Return an array with one element per rule: its technology if it matches, otherwise null."""
    values = vector_values(vector, field, strict)
    suffix = SEPARATOR if strict and vector == "link" else ""

    def contains_needle(text: Column, needle: str) -> Column:
        # A literal regex has more setup overhead than ``contains``, but scans long scripts faster.
        return (
            text.rlike(re.escape(needle))
            if vector == "script"
            else text.contains(needle + suffix)
        )

    return bind(
        to_search_text(values),
        lambda text: F.array(
            *(
                F.when(contains_needle(text, rule.needle), rule.technology)
                for rule in rules
            )
        ),
    )


def findings(pages: DataFrame, detector: Detector = BUILT_IN_DETECTOR) -> DataFrame:
    """Return one row per page and detected technology."""
    return unnest(
        detector.detect(pages), ["response_id", "domain"], "technologies", "technology"
    ).drop("pos")


def profiles(pages: DataFrame, detector: Detector = BUILT_IN_DETECTOR) -> DataFrame:
    """Return each page's comma-separated technologies and their count, including pages with no matches."""
    return detector.detect(pages).select(
        "response_id",
        "domain",
        join_with_commas("technologies").alias("technologies"),
        F.size("technologies").alias("n_technologies"),
    )


def detect_site_stacks(
    pages: DataFrame,
    detector: Detector = BUILT_IN_DETECTOR,
    by: Sequence[str] = BY_SITE,
) -> DataFrame:
    """Return ``response_id``, ``fetched_at`` and ``technologies`` for each site's latest page."""
    return get_latest_records(
        detector.detect(prefilter_latest_records(pages, by)), "technologies", by=by
    )


def build_crawl_snapshots(
    pages: DataFrame, detector: Detector = BUILT_IN_DETECTOR
) -> DataFrame:
    """Return the technology stack of the latest page per site and crawl."""
    return detect_site_stacks(pages, detector, BY_SITE_AND_CRAWL)
