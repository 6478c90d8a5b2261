"""Report script sources that match no catalog rule as soon as enough sites use them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.operators.catalog import Catalog
from webstrata.operators.discovery import find_unknown_sources
from webstrata.operators.frames import top_n_per_group, build_key_prefilter
from webstrata.operators.pages import select_pages
from webstrata.sources.store import Table, partition_by_bucket
from webstrata.sources.workspace import materialize
from webstrata.streaming.base import MergingJob, track_running_totals


class UnknownScripts(MergingJob):
    """Track each unknown source's site count, when it was first seen, and when it reached ``min_sites`` sites.

    Each source stores a count and its earliest ``min_sites`` sites. Late data can only make a site's first use
    earlier, so this state and the new batch are enough for an update; a popular source's full site list is never
    collected. The (source, site) pairs are kept in Spark's state store, where a batch looks up only its own keys.
    """

    SOURCES = Table(
        "sources",
        "src string, n_sites bigint, earliest array<struct<used_at: timestamp, site: string>>",
        key=("src",),
        part=partition_by_bucket("src"),
    )

    def __init__(
        self, spark: SparkSession, output: str, catalog: Catalog, min_sites: int = 3
    ):
        super().__init__(spark, output)
        self.catalog, self.min_sites = catalog, min_sites

    def transform(self, responses: DataFrame) -> DataFrame:
        unknown_sources = find_unknown_sources(select_pages(responses), self.catalog)
        return track_running_totals(
            unknown_sources, ["src", "site"], F.min("fetched_at").alias("used_at")
        )

    def merge(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        updates = materialize(batch)
        stored = self.store.read(
            self.SOURCES,
            build_key_prefilter(updates, "src"),
            self.SOURCES.parts_of(updates),
        )

        first_uses = (
            updates.drop("first")
            .unionByName(stored.select("src", F.inline("earliest")))
            .groupBy("src", "site")
            .agg(F.min("used_at").alias("used_at"))
        )
        earliest_sites = (
            top_n_per_group(
                first_uses, self.min_sites, by=["src"], order=["used_at", "site"]
            )
            .groupBy("src")
            .agg(
                F.sort_array(F.collect_list(F.struct("used_at", "site"))).alias(
                    "earliest"
                )
            )
        )
        site_counts = (
            stored.select("src", "n_sites")
            .union(updates.filter("first").select("src", F.lit(1)))
            .groupBy("src")
            .agg(F.sum("n_sites").alias("n_sites"))
        )
        return {self.SOURCES: site_counts.join(earliest_sites, "src")}

    def result(self) -> DataFrame:
        times = F.col("earliest.used_at")
        return (
            self.store.read(self.SOURCES)
            .filter(F.col("n_sites") >= self.min_sites)
            .select(
                "src",
                F.array_min(times).alias("first_seen_at"),
                F.array_max(times).alias("reached_at"),
                "n_sites",
            )
        )
