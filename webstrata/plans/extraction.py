"""Queries that extract page features: headers, div IDs, links, scripts and generator tags."""

from pyspark.sql import DataFrame, SparkSession

from webstrata.dataset import Dataset
from webstrata.operators import features
from webstrata.operators.pages import select_pages
from webstrata.sources.tables import write_table
from webstrata.sources.workspace import scratch_path


def page_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the feature table that all detectors share, and count each page's features."""
    feature_table = features.build_feature_table(Dataset(spark, data_dir).pages)
    return features.count_features(
        write_table(feature_table, scratch_path(spark, "features"))
    )


def header_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize headers to one lowercase value per page and header name."""
    return features.build_header_table(select_pages(Dataset(spark, data_dir).responses))


def div_id_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the div IDs from each page."""
    return features.build_div_id_table(Dataset(spark, data_dir).pages)


def link_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the anchor URLs and form actions from each page."""
    return features.build_link_table(Dataset(spark, data_dir).pages).select(
        "response_id", "pos", "tag", "url"
    )


def internal_link_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's internal links."""
    links = features.build_link_table(Dataset(spark, data_dir).pages)
    return links.filter("internal").select("response_id", "domain", "pos", "url")


def script_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the source, type and inline text of each script."""
    return features.build_script_table(Dataset(spark, data_dir).pages)


def generator_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the tool declared in each page's generator meta tag."""
    return features.build_generator_table(Dataset(spark, data_dir).pages)
