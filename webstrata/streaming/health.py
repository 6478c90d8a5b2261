"""Monitor the health of a running crawl. Neither job reads headers or bodies."""

import math
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from webstrata.functions.times import micros, micros_between, time_bucket
from webstrata.operators.frames import build_key_prefilter
from webstrata.operators.pages import refused, is_successful, with_site
from webstrata.sources.store import Table, partition_by_day
from webstrata.sources.workspace import materialize
from webstrata.streaming.base import CountingJob, MergingJob, deduplicate_stream

MAX_GAP = timedelta(minutes=30)


class FetchHealth(CountingJob):
    """Count fetch outcomes in sliding windows.

    ``alarm`` is set for windows with at least ``min_attempts`` attempts and a success rate below 50%.
    """

    WINDOWS = Table(
        "windows",
        "window_start timestamp, n_attempts bigint, n_ok bigint, n_refused bigint, n_timeouts bigint, "
        "n_timed bigint, total_ms bigint, mean_ms double, alarm boolean",
        key=("window_start",),
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        length: str = "6 hours",
        slide: str = "3 hours",
        min_attempts: int = 10,
    ):
        super().__init__(spark, output)
        self.length = length
        self.slide = slide
        self.min_attempts = min_attempts

    def transform(self, responses: DataFrame) -> DataFrame:
        return deduplicate_stream(
            responses.select(
                "response_id", "fetched_at", "status", "error", "elapsed_ms"
            )
        )

    def merge(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        counters = {
            "n_attempts": F.lit(1),
            "n_ok": is_successful(),
            "n_refused": refused(),
            "n_timeouts": F.col("error") == "timeout",
            "n_timed": F.col("elapsed_ms").isNotNull(),
            "total_ms": F.col("elapsed_ms"),
        }
        windowed = batch.withColumn(
            "window_start", F.window("fetched_at", self.length, self.slide)["start"]
        )
        totals = self.add_up(self.WINDOWS, windowed, counters)
        alarm = (F.col("n_attempts") >= self.min_attempts) & (
            2 * F.col("n_ok") < F.col("n_attempts")
        )
        return {
            self.WINDOWS: totals.withColumns(
                {"mean_ms": F.try_divide("total_ms", "n_timed"), "alarm": alarm}
            )
        }

    def result(self) -> DataFrame:
        return self.store.read(self.WINDOWS).drop("n_timed", "total_ms")


class FailureBursts(MergingJob):
    """Sessionize each site's failed requests into runs with no gap longer than ``max_gap``.

    Runs of any length are stored, since a late-arriving failure can extend a run or merge two. New failures are
    pre-aggregated into time buckets of ``max_gap``, within which no gap can exceed the limit. This leaves at most
    one row per site and bucket, regardless of the failure count. A run is stored in every day partition it spans,
    so a batch reads only the partitions around its own failures.
    """

    RUNS = Table(
        "runs",
        "site string, started_at timestamp, ended_at timestamp, n_failures bigint, n_refused bigint, day bigint",
        key=("site", "started_at", "day"),
        part="day",
    )

    def __init__(
        self,
        spark: SparkSession,
        output: str,
        max_gap: timedelta = MAX_GAP,
        min_failures: int = 3,
    ):
        super().__init__(spark, output)
        self.max_gap = max_gap
        self.min_failures = min_failures

    def transform(self, responses: DataFrame) -> DataFrame:
        failures = with_site(
            responses.filter(F.col("domain").isNotNull() & ~is_successful())
        )
        return deduplicate_stream(
            failures.select(
                "response_id", "site", "fetched_at", refused().alias("refused")
            )
        )

    def merge(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        buckets = batch.groupBy(
            "site", time_bucket("fetched_at", self.max_gap).alias("slot")
        ).agg(
            F.min("fetched_at").alias("started_at"),
            F.max("fetched_at").alias("ended_at"),
            F.count("*").alias("n_failures"),
            F.count_if("refused").alias("n_refused"),
        )
        first_day = F.expr(partition_by_day("started_at"))
        last_day = F.expr(partition_by_day("ended_at"))
        new_runs = materialize(buckets.drop("slot"))
        days = self.RUNS.parts_of(
            new_runs.withColumn("day", first_day),
            math.ceil(2 * self.max_gap / timedelta(days=1)),
        )
        stored_runs = (
            self.store.read(self.RUNS, build_key_prefilter(new_runs, "site"), days)
            .drop("day")
            .distinct()
        )

        site_window = Window.partitionBy("site").orderBy("started_at", "stored_start")
        max_previous_end = F.max("ended_at").over(
            site_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        changed_runs = (
            stored_runs.withColumn("stored_start", F.col("started_at"))
            .unionByName(new_runs, allowMissingColumns=True)
            .withColumn(
                "after_pause",
                micros_between(max_previous_end, "started_at") > micros(self.max_gap),
            )
            .withColumn("run", F.count_if("after_pause").over(site_window))
            .groupBy("site", "run")
            .agg(
                F.min("started_at").alias("run_start"),
                F.max("ended_at").alias("ended_at"),
                F.sum("n_failures").alias("n_failures"),
                F.sum("n_refused").alias("n_refused"),
                F.collect_list("stored_start").alias("replaces"),
                F.bool_or(F.col("stored_start").isNull()).alias("changed"),
            )
            .filter("changed")
            .withColumn(
                "started_at", F.explode(F.array_union("replaces", F.array("run_start")))
            )
            .withColumn("day", F.explode(F.sequence(first_day, last_day)))
        )
        return {
            self.RUNS: changed_runs.withColumn(
                "deleted", F.col("started_at") != F.col("run_start")
            )
        }

    def result(self) -> DataFrame:
        runs = (
            self.store.read(self.RUNS)
            .filter(f"day = {partition_by_day('started_at')}")
            .drop("day")
        )
        return runs.filter(F.col("n_failures") >= self.min_failures)
