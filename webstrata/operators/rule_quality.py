"""Identify unused, redundant or miscalibrated rules for catalog maintainers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.functions.text import lower
from webstrata.operators.catalog import (
    FULL_CONFIDENCE,
    Catalog,
    explode_matches,
    match_page_rules,
    match_site_rules,
)
from webstrata.operators.counting import symmetrize_pairs, count_pairs
from webstrata.operators.validation import audits
from webstrata.rules import VECTORS


def rule_coverage(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Return each rule's page and site counts, last match time, and how often it was its technology's only match."""
    is_sole_match = (
        F.size(
            F.filter("rules", lambda rule: rule["technology"] == F.col("technology"))
        )
        == 1
    )
    match_stats = (
        explode_matches(match_page_rules(pages, catalog), "site", "fetched_at", "rules")
        .select("sig_id", "site", "fetched_at", is_sole_match.alias("sole"))
        .groupBy("sig_id")
        .agg(
            F.count("*").alias("n_pages"),
            F.count_distinct("site").alias("n_sites"),
            F.count_if("sole").alias("n_sole"),
            F.max("fetched_at").alias("last_match_at"),
        )
    )
    return (
        catalog.signatures.select("sig_id", "technology")
        .join(match_stats, "sig_id", "left")
        .fillna(0)
    )


def rule_overlap(
    pages: DataFrame, catalog: Catalog, min_sites: int = 5, min_percent: int = 95
) -> DataFrame:
    """Find rules that match at least ``min_sites`` sites, of which another rule matches at least ``min_percent``."""
    pairs = count_pairs(
        match_site_rules(pages, catalog), "rules.sig_id", min_sites * min_percent // 100
    )
    overlapping_pairs = symmetrize_pairs(pairs).filter(
        (F.col("n_a") >= min_sites)
        & (100 * F.col("n_both") >= min_percent * F.col("n_a"))
    )
    rules = catalog.signatures.select(
        "sig_id", F.struct("technology", "vector", lower("needle").alias("needle"))
    )
    rule = F.col("rule")
    covering_rule = F.col("cover")
    return (
        overlapping_pairs.join(rules.toDF("a", "rule"), "a")
        .join(rules.toDF("b", "cover"), "b")
        .select(
            F.col("a").alias("sig_id"),
            F.col("b").alias("covered_by"),
            F.col("n_a").alias("n_sites"),
            "n_both",
            (rule["technology"] == covering_rule["technology"]).alias(
                "same_technology"
            ),
            (
                (rule["vector"] == covering_rule["vector"])
                & rule["needle"].contains(covering_rule["needle"])
            ).alias("needle_inside"),
        )
    )


def vector_contribution(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Count the current findings that each detection vector supports, in total and exclusively."""
    vector_stats = (
        explode_matches(match_site_rules(pages, catalog), "site")
        .groupBy("site", "technology")
        .agg(F.collect_set("vector").alias("vectors"))
        .select(
            "site",
            "technology",
            (F.size("vectors") == 1).alias("exclusive"),
            F.explode("vectors").alias("vector"),
        )
        .groupBy("vector")
        .agg(
            F.count("*").alias("n_findings"),
            F.count_if("exclusive").alias("n_exclusive"),
            F.count_distinct("site").alias("n_sites"),
            F.count_distinct("technology").alias("n_technologies"),
        )
    )
    vectors = pages.sparkSession.tvf.explode(F.lit(list(VECTORS))).toDF("vector")
    return vectors.join(vector_stats, "vector", "left").fillna(0)


def calibrate_confidence(
    pages: DataFrame, known_stacks: DataFrame, catalog: Catalog, prior_weight: int = 2
) -> DataFrame:
    """Compute ``new_confidence``, each rule's smoothed precision on audited sites, as a percentage.

    The old confidence is a prior weighted as ``prior_weight`` sites, so a rule with no audited matches keeps it.
    """
    audited_sites = audits(known_stacks)
    match_stats = (
        explode_matches(
            match_site_rules(pages, catalog, among=audited_sites).join(
                audited_sites, "site"
            ),
            "known",
        )
        .groupBy("sig_id")
        .agg(
            F.count("*").alias("n_matched"),
            F.count_if(F.array_contains("known", F.col("technology"))).alias(
                "n_correct"
            ),
        )
    )
    old_confidence = F.coalesce("confidence", F.lit(FULL_CONFIDENCE)).alias(
        "old_confidence"
    )
    weighted_sum = FULL_CONFIDENCE * F.col("n_correct") + prior_weight * F.col(
        "old_confidence"
    ).cast("long")
    return (
        catalog.signatures.select("sig_id", "technology", old_confidence)
        .join(match_stats, "sig_id", "left")
        .fillna(0)
        .select("sig_id", "technology", "n_matched", "n_correct", "old_confidence")
        .withColumn(
            "new_confidence",
            F.floor(weighted_sum / (F.col("n_matched") + prior_weight)).cast("int"),
        )
    )
