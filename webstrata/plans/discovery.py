"""Queries that find candidates for new detection rules."""

from pyspark.sql import DataFrame, SparkSession

from webstrata.dataset import Dataset
from webstrata.operators import discovery
from webstrata.operators.detect import detect_site_stacks


def script_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most used script sources that match no rule."""
    data = Dataset(spark, data_dir)
    return discovery.get_top_unknown_sources(data.pages, data.catalog)


def banner_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find server, runtime and generator products that match no rule."""
    data = Dataset(spark, data_dir)
    return discovery.find_unknown_banners(data.pages, data.catalog)


def signature_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine script tokens as candidate signatures for each audited technology."""
    data = Dataset(spark, data_dir)
    return discovery.mine_signatures(data.pages, data.known_stacks)


def implication_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine candidate implications, where one technology nearly always co-occurs with another."""
    data = Dataset(spark, data_dir)
    return discovery.mine_implications(
        detect_site_stacks(data.pages, data.catalog), data.implications
    )


def emerging_script_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find third-party script hosts whose site count grew between the first and last crawls."""
    return discovery.emerging_script_hosts(Dataset(spark, data_dir).pages)
