"""Queries for redirects, shared accounts and links between sites."""

from pyspark.sql import DataFrame, SparkSession

from webstrata.dataset import Dataset
from webstrata.operators import networks
from webstrata.operators.detect import detect_site_stacks


def redirect_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each listed site's redirects to the final host."""
    data = Dataset(spark, data_dir)
    return networks.resolve_redirects(data.domains, data.redirects)


def alias_adjusted_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute technology shares, deduplicating sites that redirect to the same host."""
    data = Dataset(spark, data_dir)
    resolved = networks.resolve_redirects(data.domains, data.redirects)
    return networks.alias_adjusted_share(detect_site_stacks(data.pages), resolved)


def shared_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sites by shared accounts, which suggest a common operator."""
    return networks.group_sites_by_account(Dataset(spark, data_dir).pages)


def site_link_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites using the link graph of their home pages."""
    return networks.compute_link_rank(Dataset(spark, data_dir).pages)
