"""Suggest technologies that a site probably uses but that were not detected on its page.

The model is a table of false negative rates per feature and technology, computed from audits. Training is an
aggregation and inference is a join, so there is no limit on the number of features or technologies.
"""

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webstrata.functions.arrays import append_total_marker
from webstrata.learning.traits import Predictions, build_site_features
from webstrata.operators.catalog import Catalog
from webstrata.operators.frames import MAX_BROADCAST_ROWS, top_n_per_group, join_lookup
from webstrata.sources.workspace import materialize

log = logging.getLogger(__name__)

# Additive smoothing: a pseudocount of sites without false negatives, added per feature so rare features score low.
SMOOTHING = 4


def suggest_missing(
    pages: DataFrame,
    catalog: Catalog,
    known_stacks: DataFrame,
    n_suggestions: int = 3,
    hints_per_broadcast: int = MAX_BROADCAST_ROWS,
) -> Predictions:
    """Return the top ``n_suggestions`` technologies outside each site's detected stack.

    Evaluated by hit rate: the fraction of held-out sites with an undetected technology that get a correct suggestion.
    ``hints_per_broadcast`` trades memory against shuffle size and does not affect the result.
    """
    sites = materialize(build_site_features(pages, catalog, known_stacks))
    rates = _false_negative_rates(
        sites.filter(F.col("known").isNotNull() & ~F.col("held_out"))
    )
    rank_order = [F.desc("score"), "technology"]

    # Keep enough ranks per feature to leave n_suggestions, even if all of a site's detected technologies rank first.
    rank_limit = F.array_size("technologies") + n_suggestions
    max_rank = sites.agg(F.max(rank_limit)).first()[0] or 1
    rankings = materialize(
        top_n_per_group(rates, max_rank, by=["trait"], order=rank_order)
        .groupBy("trait", "n_with_trait")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "technology", "score"))
            ).alias("hints")
        )
    )
    site_features = sites.select(
        "site", "held_out", "technologies", F.explode("traits").alias("trait")
    )
    undetected = F.filter(
        F.slice("hints", 1, rank_limit),
        lambda hint: ~F.array_contains("technologies", hint.technology),
    )
    candidates = (
        _join_rankings(site_features, rankings, hints_per_broadcast // max_rank)
        .select("site", "held_out", F.inline(F.slice(undetected, 1, n_suggestions)))
        .groupBy("site", "held_out", "technology")
        .agg(F.max("score").alias("score"))
    )
    top_candidates = top_n_per_group(
        candidates, n_suggestions, by=["site"], order=rank_order
    )
    suggestions = materialize(
        top_candidates.select("site", "place", "held_out", "technology", "score")
    )
    hit_rate = _hit_rate(sites, suggestions)
    log.info("Held-out hit rate: %s", hit_rate)
    return Predictions(suggestions, hit_rate)


def _join_rankings(
    site_features: DataFrame, rankings: DataFrame, n_hot_keys: int
) -> DataFrame:
    """Join site features to their rankings on the skewed ``trait`` key.

    Rare features grow with the crawl until the rankings are too large to broadcast, but most rows have a common one.
    The ``n_hot_keys`` most frequent features are always broadcast, so only the remaining rows may be shuffled.
    """
    hot_rankings = materialize(
        rankings.orderBy(F.desc("n_with_trait"), "trait").limit(n_hot_keys)
    )
    long_tail_dfs = (
        df.join(F.broadcast(hot_rankings.select("trait")), "trait", "left_anti")
        for df in (site_features, rankings)
    )
    return site_features.join(F.broadcast(hot_rankings), "trait").unionByName(
        join_lookup(*long_tail_dfs, "trait", n_hot_keys)
    )


def _false_negative_rates(train_sites: DataFrame) -> DataFrame:
    """Return, per feature and audited technology, the smoothed usage rate among sites where it was not detected."""
    is_detected, is_used = (
        F.array_contains(col_name, F.col("technology"))
        for col_name in ("technologies", "known")
    )
    counts = (
        train_sites.withColumn(
            "technology",
            F.explode(append_total_marker(F.array_union("known", "technologies"))),
        )
        .select(
            "technology",
            is_detected.alias("shown"),
            is_used.alias("used"),
            F.explode("traits").alias("trait"),
        )
        .groupBy("trait", "technology")
        .agg(
            F.count("*").alias("n_sites"),
            F.count_if("shown").alias("n_shown"),
            F.count_if(~F.col("shown")).alias("n_hidden"),
            F.bool_or("used").alias("used"),
        )
        .withColumn("n_with_trait", F.max("n_sites").over(Window.partitionBy("trait")))
    )
    n_not_detected = F.col("n_with_trait") - F.col("n_shown")
    rates = counts.withColumn("score", F.col("n_hidden") / (n_not_detected + SMOOTHING))
    return rates.filter("used").select("trait", "n_with_trait", "technology", "score")


def _hit_rate(sites: DataFrame, suggestions: DataFrame) -> float | None:
    false_negative_sites = sites.filter(
        F.col("held_out") & (F.size(F.array_except("known", "technologies")) > 0)
    )
    site_suggestions = (
        suggestions.filter("held_out")
        .groupBy("site")
        .agg(F.collect_list("technology").alias("suggested"))
    )
    is_hit = F.coalesce(F.arrays_overlap("known", "suggested"), F.lit(False))
    return (
        false_negative_sites.join(site_suggestions, "site", "left")
        .agg(F.avg(is_hit.cast("int")))
        .first()[0]
    )
