"""Queries for domain lists, crawls and response storage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.dataset import Dataset
from webstrata.jobs.crawl import resume_crawl, scan_domains
from webstrata.jobs.lists import clean_domain_list, enrich_domain_list, queue_recrawl
from webstrata.jobs.publish import compact_responses, export_crawls
from webstrata.operators import crawls
from webstrata.operators.pages import select_pages
from webstrata.sources.tables import read_domain_list
from webstrata.sources.workspace import scratch_path


def domain_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw entries of the domain list."""
    return read_domain_list(spark, Dataset(spark, data_dir).path("domains"))


def response_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the responses eligible for detection: those with a domain and a 2xx status."""
    return select_pages(Dataset(spark, data_dir).responses).select(
        "response_id", "crawl_date", "domain", "status"
    )


def domain_technology_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full scan against stored responses, returning one JSON line per list entry and the total."""
    data = Dataset(spark, data_dir)
    scan = scan_domains(
        spark, data.path("domains"), scratch_path(spark, "scan"), data.spread_responses
    )
    return scan.lines.withColumn("total", F.lit(scan.total).cast("long"))


def crawl_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume the latest crawl, filling in the domains it did not reach from earlier crawls."""
    data = Dataset(spark, data_dir)
    return resume_crawl(
        data.domains,
        data.spread_responses,
        scratch_path(spark, "resumed"),
        transport=None,
    )


def stored_crawl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each stored crawl and return the published JSON lines."""
    return export_crawls(
        spark, Dataset(spark, data_dir).path("responses"), scratch_path(spark, "export")
    ).lines


def response_store_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate redelivered responses and summarize each compacted crawl."""
    return compact_responses(
        Dataset(spark, data_dir).responses, scratch_path(spark, "compacted")
    )


def domain_list_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the listed hosts and report whether each should be fetched."""
    return clean_domain_list(
        Dataset(spark, data_dir).domains, scratch_path(spark, "clean-list")
    )


def domain_list_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each list entry with its technologies by category, or the reason it has no profile."""
    data = Dataset(spark, data_dir)
    output_path = scratch_path(spark, "enriched")
    tables = (
        data.domains,
        data.responses,
        data.catalog,
        data.implications,
        data.categories,
    )
    return enrich_domain_list(*tables, output_path).drop("added_at")


def recrawl_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed sites to fetch in the next crawl."""
    data = Dataset(spark, data_dir)
    return queue_recrawl(data.domains, data.responses, scratch_path(spark, "queue"))


def fetch_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each crawl's fetch attempts by outcome."""
    return crawls.fetch_yield(Dataset(spark, data_dir).responses)


def proxy_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the fetch yield and latency added by the proxy in each crawl."""
    return crawls.proxy_effect(Dataset(spark, data_dir).responses)


def coverage_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find servers and CDNs that are undercounted because their sites return only errors."""
    return crawls.coverage_bias(Dataset(spark, data_dir).responses)
