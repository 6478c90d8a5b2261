"""Queries for technology detection with the built-in rules."""

from pyspark.sql import DataFrame, SparkSession

from webstrata.dataset import Dataset
from webstrata.jobs.lists import detect_with_renders
from webstrata.operators.archive import build_host_profiles
from webstrata.operators.crawls import compute_technology_totals
from webstrata.operators.detect import (
    BUILT_IN_DETECTOR,
    STRICT_DETECTOR,
    findings,
    profiles,
)
from webstrata.operators.implications import with_implied
from webstrata.operators.pages import deduplicate_responses, select_pages
from webstrata.operators.rendering import triage
from webstrata.sources.profile_lines import profile_line
from webstrata.sources.workspace import scratch_path


def detect_header(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect servers, CDNs and runtimes from headers, without reading response bodies."""
    return findings(
        select_pages(Dataset(spark, data_dir).responses),
        BUILT_IN_DETECTOR.only("header"),
    )


def detect_link(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect server-side languages from file extensions in internal links and form actions."""
    return findings(Dataset(spark, data_dir).pages, BUILT_IN_DETECTOR.only("link"))


def detect_div(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect front-end frameworks from div IDs."""
    return findings(Dataset(spark, data_dir).pages, BUILT_IN_DETECTOR.only("div"))


def detect_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect libraries, analytics and site builders from script attributes and inline code."""
    return findings(Dataset(spark, data_dir).pages, BUILT_IN_DETECTOR.only("script"))


def detect_generator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect content management systems from the generator meta tag."""
    return findings(Dataset(spark, data_dir).pages, BUILT_IN_DETECTOR.only("generator"))


def tech_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's technologies and technology count, using all five detection vectors."""
    return profiles(Dataset(spark, data_dir).pages)


def tech_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct technologies on each page."""
    return tech_profile(spark, data_dir).drop("technologies")


def profile_jsonl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each page's profile as one line of JSON."""
    return BUILT_IN_DETECTOR.detect(Dataset(spark, data_dir).pages).select(
        "response_id", profile_line()
    )


def tech_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute technology totals per crawl and across all crawls."""
    return compute_technology_totals(Dataset(spark, data_dir).spread_responses)


def detect_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's profile in strict mode to reduce false positives."""
    return profiles(Dataset(spark, data_dir).pages, STRICT_DETECTOR)


def implied_tech(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's detected and implied technologies."""
    data = Dataset(spark, data_dir)
    detected = deduplicate_responses(
        BUILT_IN_DETECTOR.detect(data.pages), "technologies"
    )
    return with_implied(detected, data.implications, "response_id")


def render_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pages for which static analysis is inconclusive."""
    return triage(Dataset(spark, data_dir).pages)


def hybrid_render_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each page's profile, falling back to the rendered page when static analysis is inconclusive."""
    data = Dataset(spark, data_dir)
    return detect_with_renders(data.pages, data.renders, scratch_path(spark, "hybrid"))


def page_archive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one profile per host from an archive of URLs and HTML."""
    return build_host_profiles(Dataset(spark, data_dir).archive)
