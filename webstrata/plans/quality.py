"""Queries that evaluate detector accuracy and rule quality."""

from pyspark.sql import DataFrame, SparkSession

from webstrata.dataset import Dataset
from webstrata.jobs.catalog import calibrate_catalog
from webstrata.operators import rendering, rule_quality, validation
from webstrata.operators.detect import detect_site_stacks
from webstrata.sources.workspace import scratch_path


def detect_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true positives, false positives and false negatives per technology for the built-in rules."""
    data = Dataset(spark, data_dir)
    return validation.compute_accuracy_by_technology(data.pages, data.known_stacks)


def detector_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the accuracy of four detectors on the same audited sites."""
    data = Dataset(spark, data_dir)
    return validation.compare_detectors(
        data.pages, data.known_stacks, data.catalog, data.implications
    )


def strict_mode_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the detections that strict mode would keep, drop and add."""
    return validation.strict_mode_impact(Dataset(spark, data_dir).pages)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample up to ten unaudited sites per technology for manual review."""
    data = Dataset(spark, data_dir)
    return validation.audit_sample(detect_site_stacks(data.pages), data.known_stacks)


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report rule coverage to identify unused, declining and essential rules."""
    data = Dataset(spark, data_dir)
    return rule_quality.rule_coverage(data.pages, data.catalog)


def rule_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rules whose matches are almost entirely covered by another rule."""
    data = Dataset(spark, data_dir)
    return rule_quality.rule_overlap(data.pages, data.catalog)


def vector_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each vector's contribution to detection."""
    data = Dataset(spark, data_dir)
    return rule_quality.vector_contribution(data.pages, data.catalog)


def rule_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rule's confidence from audit labels."""
    data = Dataset(spark, data_dir)
    return calibrate_catalog(
        data.pages, data.known_stacks, data.catalog, scratch_path(spark, "calibrated")
    )


def render_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find technologies that are missed by static analysis but detected after browser rendering."""
    data = Dataset(spark, data_dir)
    return rendering.render_gain(data.pages, data.renders, data.catalog)
