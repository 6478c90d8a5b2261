"""Queries for current technology usage and market share."""

from pyspark.sql import DataFrame, SparkSession

from webstrata.dataset import Dataset
from webstrata.functions.arrays import join_with_commas
from webstrata.jobs.lists import export_search
from webstrata.jobs.stacks import CurrentStacks, split_by_quarter
from webstrata.operators import implications, market, similarity
from webstrata.operators.detect import detect_site_stacks
from webstrata.sources.workspace import scratch_path


def current_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each site's current stack by incrementally merging quarterly batches of responses."""
    table = CurrentStacks(spark, scratch_path(spark, "current-stacks"))
    for batch in split_by_quarter(Dataset(spark, data_dir).pages):
        table.merge(batch)
    return table.read().withColumn("technologies", join_with_commas("technologies"))


def tech_market_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank technologies by their share of sites."""
    return market.compute_market_share(
        detect_site_stacks(Dataset(spark, data_dir).pages)
    )


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each catalog technology's market share within its category."""
    data = Dataset(spark, data_dir)
    return market.category_share(
        detect_site_stacks(data.pages, data.catalog), data.categories
    )


def tech_by_suffix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute technology usage by domain suffix: country-code, generic and hosting platform."""
    data = Dataset(spark, data_dir)
    return market.compute_share_by_suffix(detect_site_stacks(data.pages), data.suffixes)


def tech_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-occurrence of catalog technologies."""
    data = Dataset(spark, data_dir)
    return market.compute_cooccurrence(detect_site_stacks(data.pages, data.catalog))


def frequent_tech_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent technology itemsets with a minimum support of 1% of sites."""
    return market.mine_frequent_itemsets(
        detect_site_stacks(Dataset(spark, data_dir).pages)
    )


def stack_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find listed WordPress sites with jQuery, on Apache or Nginx, that use neither Cloudflare nor Yoast SEO."""
    data = Dataset(spark, data_dir)
    return export_search(
        detect_site_stacks(data.pages),
        data.domains,
        scratch_path(spark, "search"),
        all_of=["WordPress", "jQuery"],
        any_of=["Apache", "Nginx"],
        none_of=["Cloudflare", "Yoast SEO"],
    )


def tech_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the server, runtime and platform versions in use, and how outdated each is."""
    return market.compute_version_usage(Dataset(spark, data_dir).pages)


def dependency_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites that depend on each technology, directly or through implications."""
    data = Dataset(spark, data_dir)
    return implications.dependency_reach(
        detect_site_stacks(data.pages, data.catalog), data.implications
    )


def similar_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each site, find up to five other sites with a nearly identical stack."""
    data = Dataset(spark, data_dir)
    return similarity.find_similar_sites(detect_site_stacks(data.pages, data.catalog))
