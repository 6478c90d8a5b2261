"""Incrementally maintain tables of each site's current and historical technologies."""

from collections.abc import Iterator
from datetime import UTC, date, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.functions.times import utc_date
from webstrata.operators.detect import BUILT_IN_DETECTOR, Detector, detect_site_stacks
from webstrata.operators.frames import build_key_prefilter
from webstrata.operators.history import compute_period_changes, build_usage_periods
from webstrata.sources.store import Store, Table, partition_by_bucket, partition_by_day
from webstrata.sources.workspace import materialize


class CurrentStacks:
    """A table of each site's latest page, its technologies, first-seen time and page count."""

    SITES = Table(
        "sites",
        "site string, response_id bigint, fetched_at timestamp, technologies array<string>, "
        "first_seen_at timestamp, n_pages bigint",
        key=("site",),
        part=partition_by_bucket("site"),
    )
    COUNTED = Table(
        "counted",
        "response_id bigint, fetched_at timestamp",
        part=partition_by_day("fetched_at"),
    )

    def __init__(
        self, spark: SparkSession, path: str, detector: Detector = BUILT_IN_DETECTOR
    ):
        self.store = Store(spark, path)
        self.detector = detector

    def read(self) -> DataFrame:
        """Return the table as of the last completed merge."""
        return self.store.read(self.SITES)

    def merge(self, batch: DataFrame) -> None:
        """Upsert the sites in a batch of pages, reading only the affected day partitions and site buckets.

        The merge is idempotent: processed pages are ignored, so batches may overlap, repeat or arrive out of order.
        """
        batch_keys = materialize(
            batch.select("response_id", "site", "fetched_at").distinct()
        )
        processed = self.store.read(
            self.COUNTED,
            build_key_prefilter(batch_keys, "response_id"),
            self.COUNTED.parts_of(batch_keys),
        )
        new_pages = materialize(batch_keys.join(processed, "response_id", "left_anti"))
        if new_pages.isEmpty():
            return
        site_stats = new_pages.groupBy("site").agg(
            F.min("fetched_at").alias("first_seen_at"), F.count("*").alias("n_pages")
        )
        latest_page = F.max(F.struct("fetched_at", "response_id", "technologies"))
        updated_sites = (
            detect_site_stacks(batch, self.detector)
            .join(site_stats, "site")
            .unionByName(
                self.store.read(
                    self.SITES,
                    build_key_prefilter(new_pages, "site"),
                    self.SITES.parts_of(new_pages),
                )
            )
            .groupBy("site")
            .agg(
                latest_page.alias("page"),
                F.min("first_seen_at").alias("first_seen_at"),
                F.sum("n_pages").alias("n_pages"),
            )
        )
        self.store.commit(
            {self.SITES: updated_sites.select("*", "page.*"), self.COUNTED: new_pages}
        )
        self.store.compact(self.SITES, self.COUNTED)


def split_by_quarter(pages: DataFrame) -> Iterator[DataFrame]:
    """Yield one DataFrame of pages per UTC calendar quarter of ``stored_at``, oldest first."""
    quarter_start = F.trunc(utc_date("stored_at"), "quarter")
    for bounds in sorted(
        pages.select(quarter_start, F.add_months(quarter_start, 3)).distinct().collect()
    ):
        start, end = (datetime.combine(day, time(), UTC) for day in bounds)
        yield pages.filter((F.col("stored_at") >= start) & (F.col("stored_at") < end))


class UsageHistory:
    """An SCD Type 2 table of the periods in which each site used each technology."""

    PERIODS = Table(
        "periods",
        "site string, technology string, valid_from date, valid_to date, n_snapshots int",
        key=("site", "technology", "valid_from"),
    )
    CRAWLS = Table("crawls", "crawl_date date")

    def __init__(self, spark: SparkSession, path: str):
        self.store = Store(spark, path)

    def read(self) -> DataFrame:
        """Return the table as of the last completed merge."""
        return self.store.read(self.PERIODS)

    def last_crawl(self) -> date | None:
        """Return the latest crawl date that the table covers, or None if nothing has been committed."""
        labels = self.store.labels()
        return date.fromisoformat(labels[-1]) if labels else None

    def rebuild(self, snapshots: DataFrame, through: date) -> None:
        """Overwrite the table with the history built from snapshots up to and including ``through``."""
        snapshots_in_range = snapshots.filter(F.col("crawl_date") <= through)
        tables = {
            self.PERIODS: build_usage_periods(snapshots_in_range),
            self.CRAWLS: snapshots_in_range.select("crawl_date").distinct(),
        }
        self.store.commit(tables, through.isoformat(), replace=True)

    def merge(self, snapshots: DataFrame, crawl_date: date) -> None:
        """Close, extend and open periods using one crawl's snapshots. Merging a crawl again is a no-op.

        Raises ``ValueError`` for an out-of-order crawl that is not already in the table.
        """
        is_target_crawl = F.col("crawl_date") == crawl_date
        crawl_snapshots = snapshots.filter(is_target_crawl)
        if crawl_date <= (self.last_crawl() or date.min):
            if (
                self.store.read(self.CRAWLS).filter(is_target_crawl).isEmpty()
                and not crawl_snapshots.isEmpty()
            ):
                raise ValueError(
                    f"the history has gone past the crawl of {crawl_date} without it; rebuild it"
                )
            return
        tables = {
            self.PERIODS: compute_period_changes(self.read(), crawl_snapshots),
            self.CRAWLS: crawl_snapshots.select("crawl_date").distinct(),
        }
        self.store.commit(tables, crawl_date.isoformat())
        self.store.compact(*tables)
