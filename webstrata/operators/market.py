"""Analyze current technology usage. ``stacks`` has one row per site with its ``technologies``.

Window functions here run over counts aggregated by technology, never over site-level rows.
"""

import math
from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webstrata.functions.arrays import join_with_commas
from webstrata.functions.text import lower
from webstrata.operators.counting import lift, count_pairs, share, count_technologies
from webstrata.operators.discovery import count_banners
from webstrata.operators.frames import unnest
from webstrata.sources.workspace import materialize

# (technology, origin of the banner that reports its version, prefix before the version number)
VERSION_MARKERS = (
    ("Apache", "server", "apache/"),
    ("Nginx", "server", "nginx/"),
    ("LiteSpeed", "server", "litespeed/"),
    ("PHP", "x-powered-by", "php/"),
    ("WordPress", "generator", "wordpress "),
)
_VERSION_PATTERN = r"([0-9]++(?:\.[0-9]++){0,2})"


def _rank_by_site_count(*partition_cols: str) -> Column:
    return (
        F.rank()
        .over(Window.partitionBy(*partition_cols).orderBy(F.desc("n_sites")))
        .alias("place")
    )


def compute_market_share(stacks: DataFrame) -> DataFrame:
    """Rank technologies by their share of all sites. Ties get the same rank."""
    return count_technologies(stacks).select(
        "technology", "n_sites", share(), _rank_by_site_count()
    )


def category_share(stacks: DataFrame, categories: DataFrame) -> DataFrame:
    """Rank technologies by their share of the sites that use any technology in the same category."""
    category_stacks = (
        unnest(stacks, ["site"], "technologies", "technology")
        .join(categories, "technology", "left")
        .fillna({"category": "unknown"})
        .groupBy("site", "category")
        .agg(F.collect_list("technology").alias("technologies"))
    )
    return count_technologies(category_stacks, "category").select(
        "technology",
        "category",
        "n_sites",
        F.col("all_sites").alias("category_sites"),
        share(),
        _rank_by_site_count("category"),
    )


def compute_share_by_suffix(stacks: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Compute each technology's share per domain suffix and its ``lift`` over its share of all sites.

    Each site is assigned its longest matching suffix, or the empty suffix if none matches.
    """
    candidate_suffixes = F.array_append(
        F.regexp_extract_all("site", F.lit(r"(?s)\.(?=(.+))"), 1), ""
    )
    known_suffixes = suffixes.filter(F.col("suffix") != "")
    grouped = (
        stacks.select(
            "site", "technologies", F.explode(candidate_suffixes).alias("ending")
        )
        .join(known_suffixes, F.col("ending") == F.col("suffix"), "left")
        .fillna({"suffix": ""})
        .groupBy("site", "technologies")
        .agg(F.max_by(F.struct("suffix", "kind"), F.length("suffix")).alias("group"))
    )
    # Also add every site to the null group to compute overall shares in the same pass.
    counts = count_technologies(
        grouped.withColumn("group", F.explode(F.array("group", F.lit(None)))), "group"
    )
    overall_share = F.max(F.when(F.col("group").isNull(), F.col("share"))).over(
        Window.partitionBy("technology")
    )
    return (
        counts.select("*", share())
        .withColumn("lift", F.col("share") / overall_share)
        .filter(F.col("group").isNotNull())
        .withColumnRenamed("all_sites", "suffix_sites")
        .select(
            "group.suffix",
            "technology",
            "group.kind",
            "n_sites",
            "suffix_sites",
            "share",
            "lift",
        )
    )


def compute_cooccurrence(stacks: DataFrame, min_sites: int = 2) -> DataFrame:
    """Return co-occurring technology pairs with their Jaccard similarity and lift."""
    jaccard = F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))
    pairs = count_pairs(stacks, "technologies", min_sites).select(
        "a", "b", "n_both", jaccard, lift()
    )
    return pairs.toDF("tech_a", "tech_b", "n_both", "jaccard", "lift")


def mine_frequent_itemsets(
    stacks: DataFrame, min_sites: int = 2, min_percent: float = 1
) -> DataFrame:
    """Mine frequent itemsets of two or more technologies and count the stacks that match each one exactly."""
    baskets = materialize(stacks.select(F.col("technologies").alias("items")))
    n_baskets = baskets.count()
    min_count = max(min_sites, math.ceil(n_baskets * min_percent / 100))
    # FPGrowth converts fractional support back to a count; subtracting 0.5 avoids rounding errors.
    fp_growth = FPGrowth(minSupport=min(1.0, (min_count - 0.5) / max(n_baskets, 1)))
    itemsets = fp_growth.fit(baskets).freqItemsets.select(
        F.sort_array("items").alias("items"), F.col("freq").alias("n_sites")
    )
    exact_counts = baskets.groupBy("items").agg(F.count("*").alias("n_exact"))
    return (
        itemsets.filter((F.size("items") >= 2) & (F.col("n_sites") >= min_count))
        .join(exact_counts, "items", "left")
        .select(
            join_with_commas("items").alias("technologies"),
            F.size("items").alias("set_size"),
            "n_sites",
            F.coalesce("n_exact", F.lit(0)).alias("n_exact"),
            F.try_divide("n_sites", F.lit(n_baskets)).alias("support"),
        )
    )


def search_stacks(
    stacks: DataFrame,
    domains: DataFrame,
    all_of: Sequence[str] = (),
    any_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Return listed sites whose stack matches all three filters, with their list names. Empty filters are ignored."""

    def count_matches(names: Sequence[str]) -> Column:
        return F.size(F.array_intersect("technologies", F.array(*map(F.lit, names))))

    predicate = (
        (count_matches(all_of) == len(set(all_of)))
        & (count_matches(any_of) >= min(len(any_of), 1))
        & (count_matches(none_of) == 0)
    )
    site_lists = domains.groupBy(lower("root_domain").alias("site")).agg(
        join_with_commas(F.sort_array(F.collect_set("list_name"))).alias("list_names")
    )
    matching = stacks.filter(predicate).join(site_lists, "site")
    return matching.select(
        "site",
        join_with_commas("technologies").alias("technologies"),
        "fetched_at",
        "list_names",
    )


def _version_sort_key(version: Column) -> Column:
    """Build a numeric sort key from three version components of any length, treating missing ones as zero."""
    parts = F.slice(F.split(F.concat(version, F.lit(".0.0")), r"\."), 1, 3)
    normalized_parts = F.transform(parts, lambda part: F.ltrim(part, F.lit("0")))
    return F.transform(normalized_parts, lambda part: F.struct(F.length(part), part))


def compute_version_usage(pages: DataFrame) -> DataFrame:
    """Return the site count, share and number of newer versions in use per technology and reported version."""
    reported_versions = F.array(
        *(
            F.struct(
                F.lit(technology).alias("technology"),
                F.when(
                    F.col("origin") == origin,
                    F.regexp_extract("banner", prefix + _VERSION_PATTERN, 1),
                ).alias("version"),
            )
            for technology, origin, prefix in VERSION_MARKERS
        )
    )
    counts = (
        count_banners(pages)
        .select(F.inline(reported_versions), "n_sites")
        .filter(F.col("version") != "")
        .groupBy("technology", "version")
        .agg(F.sum("n_sites").alias("n_sites"))
    )
    technology_window = Window.partitionBy("technology")
    return counts.withColumns(
        {
            "share": F.col("n_sites") / F.sum("n_sites").over(technology_window),
            "n_newer": F.rank().over(
                technology_window.orderBy(_version_sort_key(F.col("version")).desc())
            )
            - 1,
        }
    )
