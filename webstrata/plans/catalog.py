"""Queries for detection with a user-defined catalog and for catalog updates."""

from pyspark.sql import DataFrame, SparkSession

from webstrata.dataset import Dataset
from webstrata.jobs.catalog import (
    detect_with_rule_file,
    detect_with_selector_file,
    sync_findings,
    update_catalog,
)
from webstrata.operators.catalog import (
    Catalog,
    extract_evidence,
    explode_matches,
    match_page_rules,
    group_rules_by_technology,
    scores,
)
from webstrata.operators.edits import apply_edits, validate_edits
from webstrata.operators.features import build_feature_table
from webstrata.operators.pages import prefilter_latest_records
from webstrata.rules import BUILT_IN_SELECTORS
from webstrata.sources import schemas
from webstrata.sources.rule_files import write_rules
from webstrata.sources.workspace import scratch_path, stage, temporary_tables


def catalog_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per page and matching rule."""
    data = Dataset(spark, data_dir)
    return explode_matches(
        match_page_rules(data.pages, data.catalog), "response_id"
    ).drop("confidence")


def tech_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each page's technologies from their matching rules, keeping those that meet the confidence threshold."""
    data = Dataset(spark, data_dir)
    return scores(match_page_rules(data.pages, data.catalog), "response_id")


def detection_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the matched text for each current finding."""
    data = Dataset(spark, data_dir)
    return extract_evidence(data.pages, data.catalog)


def catalog_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each site's technologies from a JSON rule file, applying the confidence threshold and implications."""
    data = Dataset(spark, data_dir)
    rule_file = scratch_path(spark, "rules")
    write_rules(data.signatures, rule_file)
    return detect_with_rule_file(
        data.pages, rule_file, data.implications, scratch_path(spark, "detection")
    ).stacks


def catalog_edit_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each rule edit and report the reason for any rejection."""
    return validate_edits(Dataset(spark, data_dir).signature_edits).select(
        "edit_id", "verdict", "op", "sig_id"
    )


def catalog_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the valid edits and return the updated catalog."""
    data = Dataset(spark, data_dir)
    return update_catalog(
        data.signatures, data.signature_edits, scratch_path(spark, "catalog")
    )


def catalog_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill stored findings after catalog edits and return the added and removed findings."""
    data = Dataset(spark, data_dir)
    findings_path = scratch_path(spark, "findings")
    updated_catalog = Catalog(
        stage(apply_edits(data.signatures, validate_edits(data.signature_edits)))
    )
    with temporary_tables(spark) as create_temp_table:
        features = create_temp_table(
            build_feature_table(prefilter_latest_records(data.pages))
        )
        sync_findings(features, data.catalog, findings_path)
        return sync_findings(features, updated_catalog, findings_path)


def catalog_strict_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's technologies and their matching rules, using the catalog in strict mode."""
    data = Dataset(spark, data_dir)
    return group_rules_by_technology(data.pages, Catalog(data.signatures, strict=True))


def selector_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matching tags per page and built-in selector, loading the selectors from a JSON rule file."""
    rule_file = scratch_path(spark, "selectors")
    write_rules(spark.createDataFrame(BUILT_IN_SELECTORS, schemas.SELECTORS), rule_file)
    return detect_with_selector_file(
        Dataset(spark, data_dir).pages, rule_file, scratch_path(spark, "selected")
    )
