"""Maintain a change feed of the technologies that sites add and remove between consecutive pages."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webstrata.functions.arrays import or_empty
from webstrata.operators.detect import BUILT_IN_DETECTOR
from webstrata.operators.frames import build_key_prefilter, unnest
from webstrata.operators.pages import select_pages
from webstrata.sources.store import Table, partition_by_bucket, partition_by_day
from webstrata.sources.workspace import materialize
from webstrata.streaming.base import MergingJob

_PAGE_COLUMNS = ("site", "fetched_at", "response_id", "technologies")


class StackChanges(MergingJob):
    """Store each page with its diff from the previous one. A late-arriving page also updates its successor.

    Pages are partitioned by day, with an index of the days on which each site has pages. A batch reads only the days
    it adds pages to and each site's nearest indexed days before and after them, regardless of history length.
    """

    PAGES = Table(
        "pages",
        "site string, response_id bigint, fetched_at timestamp, technologies array<string>, "
        "previous_response_id bigint, added array<string>, removed array<string>",
        key=("site", "response_id"),
        part=partition_by_day("fetched_at"),
    )
    DAYS = Table(
        "days",
        "site string, days array<bigint>",
        key=("site",),
        part=partition_by_bucket("site"),
    )

    def transform(self, responses: DataFrame) -> DataFrame:
        return BUILT_IN_DETECTOR.detect(select_pages(responses)).select(*_PAGE_COLUMNS)

    def merge(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        new_pages = materialize(batch)
        day = F.expr(self.PAGES.part)
        stored_days = self.store.read(
            self.DAYS,
            build_key_prefilter(new_pages, "site"),
            self.DAYS.parts_of(new_pages),
        )
        site_days = materialize(
            new_pages.groupBy("site")
            .agg(F.collect_set(day).alias("new_days"))
            .join(stored_days, "site", "left")
            .withColumn(
                "days", F.sort_array(F.array_union("new_days", or_empty("days")))
            )
        )
        days_to_read = site_days.select(
            "site", F.explode(F.filter("days", _is_adjacent_to_new_day)).alias("day")
        )
        stored_pages = self.store.read(
            self.PAGES,
            lambda df: df.withColumn("day", day).join(
                days_to_read, ["site", "day"], "left_semi"
            ),
            [row.day for row in days_to_read.select("day").distinct().collect()],
        ).select(*_PAGE_COLUMNS, F.lit(False).alias("new"))

        pages = (
            stored_pages.union(new_pages.withColumn("new", F.lit(True)))
            .groupBy(*_PAGE_COLUMNS)
            .agg(F.bool_and("new").alias("new"))
        )
        pages_with_previous = with_previous(pages, "response_id", "technologies", "new")
        affected_pages = pages_with_previous.filter(
            F.col("new") | F.col("previous.new")
        )
        diff_columns = {
            "previous_response_id": F.col("previous.response_id"),
            "added": F.array_except("technologies", "previous.technologies"),
            "removed": F.array_except("previous.technologies", "technologies"),
        }
        return {
            self.PAGES: affected_pages.withColumns(diff_columns),
            self.DAYS: site_days,
        }

    def result(self) -> DataFrame:
        changes = unnest(
            self.store.read(self.PAGES),
            ["*"],
            F.concat("added", "removed"),
            "technology",
        )
        change_type = F.when(
            F.array_contains("added", F.col("technology")), "added"
        ).otherwise("removed")
        return changes.select(
            "site",
            "response_id",
            "technology",
            change_type.alias("change"),
            "fetched_at",
            "previous_response_id",
        )


def _is_adjacent_to_new_day(_: Column, index: Column) -> Column:
    adjacent_days = F.array_compact(
        F.array(*(F.get("days", index + offset) for offset in (-1, 0, 1)))
    )
    return F.arrays_overlap(adjacent_days, "new_days")


def with_previous(pages: DataFrame, *columns: str) -> DataFrame:
    """Add a ``previous`` struct of ``columns`` from the site's preceding page, without a window over all its pages.

    To avoid skew, pages are range-partitioned into roughly equal sizes, so a hot site spans many partitions. Each
    is processed independently, using a copy of the site's last page from the preceding partition.
    """
    sort_keys = ("fetched_at", "response_id")
    partitioned = materialize(
        pages.repartitionByRange("site", *sort_keys).withColumn(
            "range", F.spark_partition_id()
        )
    )
    boundary_rows = (
        partitioned.groupBy("site", "range")
        .agg(F.max_by(F.struct(*pages.columns), F.struct(*sort_keys)).alias("last"))
        .select(
            "last.*",
            F.lead("range")
            .over(Window.partitionBy("site").orderBy("range"))
            .alias("range"),
        )
        .filter(F.col("range").isNotNull())
    )
    return (
        partitioned.withColumn("copy", F.lit(False))
        .union(boundary_rows.withColumn("copy", F.lit(True)))
        .withColumn(
            "previous",
            F.lag(F.struct(*columns)).over(
                Window.partitionBy("site", "range").orderBy(*sort_keys)
            ),
        )
        .filter(~F.col("copy"))
        .drop("copy", "range")
    )
