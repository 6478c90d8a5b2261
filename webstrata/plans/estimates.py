"""Approximate queries based on bounded-size sketches."""

from pyspark.sql import DataFrame, SparkSession

from webstrata.dataset import Dataset
from webstrata.operators import sketches
from webstrata.operators.pages import select_pages
from webstrata.sources.tables import write_table
from webstrata.sources.workspace import scratch_path


def approx_tech_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-crawl and cumulative distinct site counts for each technology from stored sketches."""
    reach_sketches = sketches.build_reach_sketches(Dataset(spark, data_dir).pages)
    return sketches.estimate_reach(
        write_table(reach_sketches, scratch_path(spark, "reach"))
    )


def approx_heavy_scripts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently loaded script sources (heavy hitters)."""
    return sketches.find_heavy_hitter_scripts(Dataset(spark, data_dir).pages)


def approx_fetch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency and page size percentiles per crawl."""
    return sketches.estimate_fetch_quantiles(
        select_pages(Dataset(spark, data_dir).responses)
    )
