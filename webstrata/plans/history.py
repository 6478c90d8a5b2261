"""Queries for changes in technology usage across crawls."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.dataset import Dataset
from webstrata.jobs.stacks import UsageHistory
from webstrata.operators import history
from webstrata.operators.detect import build_crawl_snapshots
from webstrata.sources.workspace import materialize, scratch_path


def run_fluctuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the change in the technology total between consecutive crawls by cause."""
    data = Dataset(spark, data_dir)
    return history.run_fluctuation(build_crawl_snapshots(data.pages), data.responses)


def adoption_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's share of sites per crawl."""
    return history.adoption_trend(build_crawl_snapshots(Dataset(spark, data_dir).pages))


def tech_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build usage intervals per site and technology from earlier crawls, then merge in the latest crawl."""
    snapshots = materialize(build_crawl_snapshots(Dataset(spark, data_dir).pages))
    table = UsageHistory(spark, scratch_path(spark, "history"))
    if latest_crawl_date := snapshots.agg(F.max("crawl_date")).first()[0]:
        table.rebuild(snapshots, through=latest_crawl_date - timedelta(days=1))
        table.merge(snapshots, latest_crawl_date)
    return table.read()


def tech_migrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sites that migrated from one catalog technology to a competitor."""
    data = Dataset(spark, data_dir)
    return history.count_migrations(
        build_crawl_snapshots(data.pages, data.catalog), data.categories
    )


def tech_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each technology's retention by site cohort."""
    return history.retention(build_crawl_snapshots(Dataset(spark, data_dir).pages))


def crawl_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the technologies that each site added and removed between the first and last crawls."""
    data = Dataset(spark, data_dir)
    dates = data.responses.agg(F.min("crawl_date"), F.max("crawl_date")).first()
    return history.crawl_diff(
        build_crawl_snapshots(data.pages.filter(F.col("crawl_date").isin(*dates))),
        *dates,
    )
