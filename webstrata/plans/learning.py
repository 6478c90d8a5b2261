"""Machine learning queries for prediction and segmentation."""

from pyspark.sql import DataFrame, SparkSession

from webstrata.dataset import Dataset
from webstrata.learning.classifiers import predict_platforms, predict_render_need
from webstrata.learning.new_rules import learn_rules
from webstrata.learning.segments import segment_stacks
from webstrata.learning.suggestions import suggest_missing
from webstrata.operators.detect import detect_site_stacks
from webstrata.sources.tables import write_table
from webstrata.sources.workspace import scratch_path


def learn_site_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each site's most likely content management system."""
    data = Dataset(spark, data_dir)
    return predict_platforms(
        data.pages, data.catalog, data.known_stacks, data.categories
    ).rows


def learn_render_need(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that rendering each page reveals an additional technology."""
    data = Dataset(spark, data_dir)
    return predict_render_need(data.pages, data.renders, data.catalog).rows


def learn_missing_tech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest three likely but undetected technologies for each site."""
    data = Dataset(spark, data_dir)
    return suggest_missing(data.pages, data.catalog, data.known_stacks).rows


def learn_stack_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each site to one of eight segments by stack similarity."""
    segmentation = segment_stacks(detect_site_stacks(Dataset(spark, data_dir).pages))
    write_table(segmentation.segments, scratch_path(spark, "segments"))
    return segmentation.sites


def catalog_expand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn rules for the catalog's false negatives on audited sites, and also write them as catalog edits."""
    data = Dataset(spark, data_dir)
    learned = learn_rules(data.pages, data.catalog, data.known_stacks)
    write_table(learned.as_edits(data.signatures), scratch_path(spark, "edits"))
    return learned.rules
