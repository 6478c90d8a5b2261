"""Join flagged pages with their browser renders as both streams arrive."""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.functions.arrays import join_with_commas
from webstrata.functions.times import micros, micros_between
from webstrata.operators.frames import salted_join, build_key_prefilter
from webstrata.operators.pages import select_pages
from webstrata.operators.rendering import (
    select_pages_to_render,
    extract_render_findings,
    with_rendered_technologies,
)
from webstrata.sources import schemas
from webstrata.sources.store import Table, partition_by_day
from webstrata.sources.workspace import materialize
from webstrata.streaming.base import MergingJob

_PAGE_COLUMNS = ("response_id", "site", "headers", "fetched_at", "reason")
_PAGE_KEY_COLUMNS = ("response_id", "fetched_at", "reason")
_RENDER_COLUMNS = ("response_id", "render_id", "rendered_at", "links", "in_markup")


class RenderJoin(MergingJob):
    """Left join flagged pages to renders made within ``deadline`` of the fetch.

    Spark's stream-stream outer join requires a watermark, which would drop late rows. Instead, both sides are
    stored without their HTML, and a page's unmatched row is deleted once its first match arrives.
    Both are partitioned by day, and a batch reads only the partitions within ``deadline`` of its own rows.
    """

    ARRIVALS = Table(
        "arrivals",
        f"response_id bigint, site string, headers {schemas.HEADERS}, fetched_at timestamp, reason string, "
        "render_id bigint, rendered_at timestamp, links struct<anchors: array<string>, forms: array<string>>, "
        "in_markup array<string>",
        part=partition_by_day("coalesce(fetched_at, rendered_at)"),
    )
    PAIRS = Table(
        "pairs",
        "response_id bigint, render_id bigint, reason string, rendered_at timestamp, technologies string, "
        "fetched_at timestamp",
        key=("response_id", "render_id"),
        part=partition_by_day("fetched_at"),
    )
    inputs = (schemas.RESPONSES, schemas.RENDERS)

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        deadline: timedelta = timedelta(hours=24),
    ):
        super().__init__(spark, output)
        self.deadline = deadline

    def transform(self, responses: DataFrame, renders: DataFrame) -> DataFrame:
        pages = select_pages_to_render(select_pages(responses)).select(*_PAGE_COLUMNS)
        return pages.unionByName(
            extract_render_findings(renders), allowMissingColumns=True
        )

    def merge(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        new_arrivals = materialize(batch.distinct())
        day_partitions = self.ARRIVALS.parts_of(
            new_arrivals, math.ceil(self.deadline / timedelta(days=1))
        )
        stored_arrivals = self.store.read(
            self.ARRIVALS,
            build_key_prefilter(new_arrivals, "response_id"),
            day_partitions,
        )
        candidates = materialize(stored_arrivals.unionByName(new_arrivals).distinct())
        pages = candidates.filter(F.col("render_id").isNull()).select(*_PAGE_COLUMNS)
        renders = candidates.filter(F.col("render_id").isNotNull()).select(
            *_RENDER_COLUMNS
        )

        within_deadline = micros_between("fetched_at", "rendered_at").between(
            0, micros(self.deadline)
        )
        pair = F.struct(
            "render_id",
            "rendered_at",
            join_with_commas("rendered").alias("technologies"),
        )
        # Each match also emits a tombstone (a null pair), which overrides the page's unmatched row.
        matched = (
            with_rendered_technologies(
                salted_join(renders, pages, "response_id").filter(within_deadline)
            )
            .select(
                *_PAGE_KEY_COLUMNS, F.explode(F.array(pair, F.lit(None))).alias("pair")
            )
            .withColumn("deleted", F.col("pair").isNull())
        )
        new_pages = new_arrivals.filter(F.col("render_id").isNull())
        changes = (
            matched.unionByName(
                new_pages.select(*_PAGE_KEY_COLUMNS, F.lit(False).alias("deleted")),
                True,
            )
            .groupBy(*_PAGE_KEY_COLUMNS, "pair")
            .agg(F.bool_or("deleted").alias("deleted"))
        )
        return {self.ARRIVALS: new_arrivals, self.PAIRS: changes.select("*", "pair.*")}

    def result(self) -> DataFrame:
        return self.store.read(self.PAIRS).drop("fetched_at")
