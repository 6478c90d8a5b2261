"""Detect technologies on pages as they arrive."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from webstrata.functions.times import utc_date
from webstrata.operators.detect import BUILT_IN_DETECTOR, Detector, profiles
from webstrata.operators.pages import select_pages
from webstrata.sources import files
from webstrata.sources.store import Table
from webstrata.streaming.base import CountingJob, StreamJob, deduplicate_stream


class ProfileStream(StreamJob):
    """Append each page's profile to ``output/profiles``. Spark tracks the name of every file it has read.

    Spark's file sink records each batch's files in a metadata log, so batches become visible atomically.
    """

    SCHEMA = "response_id bigint, domain string, technologies string"

    def __init__(
        self, spark: SparkSession, output: str, detector: Detector = BUILT_IN_DETECTOR
    ):
        super().__init__(spark, output)
        self.detector = detector

    def transform(self, responses: DataFrame) -> DataFrame:
        return profiles(select_pages(responses), self.detector).drop("n_technologies")

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.format("parquet").option("path", f"{self.output}/profiles")

    def result(self) -> DataFrame:
        return self.spark.read.schema(self.SCHEMA).parquet(f"{self.output}/profiles")


class RollingProfiles:
    """Run ``ProfileStream`` over an unbounded input with one subdirectory per arrival period, such as a day.

    Each period is a separate stream with its checkpoint and profiles in ``output/<period>``, so memory use scales
    with the files in one period rather than the full history. Late-arriving files in old periods are still processed.
    """

    def __init__(
        self, spark: SparkSession, output: str, detector: Detector = BUILT_IN_DETECTOR
    ):
        self.spark = spark
        self.output = output
        self.detector = detector

    def catch_up(self, input_path: str) -> None:
        """Sequentially process each period whose file count has increased since its last run."""
        for period in self._periods(input_path):
            marker_path = f"{self.output}/{period}/_read-{files.count_files(self.spark, f'{input_path}/{period}')}-files"
            if not files.exists(self.spark, marker_path):
                self._stream(period).catch_up(f"{input_path}/{period}")
                files.create_marker(self.spark, marker_path)

    def result(self) -> DataFrame:
        """Return the profiles from all completed batches."""
        empty_df = self.spark.createDataFrame([], ProfileStream.SCHEMA).limit(0)
        return reduce(
            DataFrame.union,
            (self._stream(period).result() for period in self._periods(self.output)),
            empty_df,
        )

    def _periods(self, path: str) -> list[str]:
        return [
            name
            for name in files.list_names(self.spark, path)
            if not name.startswith(("_", "."))
        ]

    def _stream(self, period: str) -> ProfileStream:
        return ProfileStream(self.spark, f"{self.output}/{period}", self.detector)


class DailyCounts(CountingJob):
    """Count distinct pages and sites per technology and UTC day."""

    COUNTS = Table(
        "counts",
        "fetch_day date, technology string, n_pages bigint, n_sites bigint",
        key=("fetch_day", "technology"),
    )

    def transform(self, responses: DataFrame) -> DataFrame:
        # Streaming queries do not support distinct counts. Instead, emit one record per page and one per
        # (site, technology) pair, then deduplicate them before counting.
        page_record = F.struct(
            F.col("response_id"), F.lit(None).alias("site"), F.col("technologies")
        )
        site_records = F.transform(
            "technologies",
            lambda name: F.struct(
                F.lit(None).alias("response_id"),
                F.col("site"),
                F.array(name).alias("technologies"),
            ),
        )
        records = F.inline(F.concat(F.array(page_record), site_records))
        detections = BUILT_IN_DETECTOR.detect(select_pages(responses))
        return deduplicate_stream(
            detections.select(utc_date("fetched_at").alias("fetch_day"), records)
        )

    def merge(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        records = batch.withColumn("technology", F.explode("technologies"))
        counters = {
            "n_pages": F.col("response_id").isNotNull(),
            "n_sites": F.col("site").isNotNull(),
        }
        return {self.COUNTS: self.add_up(self.COUNTS, records, counters)}

    def result(self) -> DataFrame:
        return self.store.read(self.COUNTS)
