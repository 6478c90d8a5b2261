"""Base classes and helpers for streaming jobs: file sources, checkpointing and idempotent batch commits."""

from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from webstrata.sources import schemas
from webstrata.sources.store import Store, Table

BYTES_PER_CORE_AND_BATCH = 256 << 20


class StreamJob(ABC):
    """A job that streams Parquet files from one or more input directories and writes its result under ``output``.

    The checkpoint is stored in ``output/progress``, so a new job with the same output resumes where the last one
    stopped. Rows can arrive months late, so there are no watermarks and late data is never dropped.
    """

    inputs: tuple[str, ...] = (schemas.RESPONSES,)
    """The schema of each input directory."""

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.output = output

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming query from the input streams."""

    @abstractmethod
    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        """Configure the query's output sink."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, *input_paths: str, interval: str | None = None) -> StreamingQuery:
        """Process all available files and stop, or keep running with a trigger ``interval`` such as "1 minute".

        The number of bytes per batch is bounded, regardless of the size of the backlog.
        """
        options = {
            "recursiveFileLookup": True,
            "maxBytesPerTrigger": BYTES_PER_CORE_AND_BATCH
            * self.spark.sparkContext.defaultParallelism,
            # By default, Spark skips files last modified more than a week before the newest file.
            "maxFileAge": "36500d",
        }
        streams = [
            self.spark.readStream.load(input_path, "parquet", schema, **options)
            for input_path, schema in zip(input_paths, self.inputs, strict=True)
        ]
        writer = self.transform(*streams).writeStream.option(
            "checkpointLocation", f"{self.output}/progress"
        )
        writer = (
            writer.trigger(processingTime=interval)
            if interval
            else writer.trigger(availableNow=True)
        )
        return self.sink(writer).start()

    def catch_up(self, *input_paths: str) -> None:
        """Process the files that have arrived since the last run, blocking until the query terminates."""
        self.start(*input_paths).awaitTermination()


class MergingJob(StreamJob):
    """A streaming job whose batches can update earlier results. Each batch is one commit to a store."""

    rewrites_tables = False
    """Whether ``merge`` returns full tables instead of incremental changes."""

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.store = Store(spark, f"{output}/tables")

    @abstractmethod
    def merge(self, batch: DataFrame) -> Mapping[Table, DataFrame]:
        """Return the rows to commit for one micro-batch. Materialize the batch if it is read more than once."""

    def sink(self, writer: DataStreamWriter) -> DataStreamWriter:
        return writer.outputMode("update").foreachBatch(self._commit_batch)

    def _commit_batch(self, batch: DataFrame, batch_id: int) -> None:
        label = f"batch{batch_id}"
        if self.store.labels()[-1:] == [label]:
            # The job stopped after the store commit but before Spark's. Replay the batch to rebuild Spark's state.
            batch.write.format("noop").mode("append").save()
            return
        changes = self.merge(batch)
        self.store.commit(changes, label, replace=self.rewrites_tables)
        self.store.compact(*changes)


class CountingJob(MergingJob):
    """A job that maintains counters per time period. Its table is small enough to rewrite on every batch."""

    rewrites_tables = True

    def add_up(
        self, table: Table, df: DataFrame, counters: Mapping[str, Column]
    ) -> DataFrame:
        """Sum the numeric or boolean ``counters`` over ``df`` by table key and add them to the stored totals."""
        increments = df.select(
            *table.key,
            *(counter.cast("long").alias(name) for name, counter in counters.items()),
        )
        sums = (F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in counters)
        return (
            self.store.read(table)
            .select(*increments.columns)
            .union(increments)
            .groupBy(*table.key)
            .agg(*sums)
        )


def track_running_totals(
    stream: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Compute running ``aggregates`` for each key in a ``MergingJob`` batch. ``first`` flags a key's first batch.

    ``dropDuplicates`` would shuffle all copies of a row to one task, whereas this partially aggregates within
    each task first. In a stream, ``current_timestamp`` is the batch timestamp, even when the batch is replayed.
    """
    is_first = (F.min("batch_time") == F.max("batch_time")).alias("first")
    return (
        stream.withColumn("batch_time", F.current_timestamp())
        .groupBy(*keys)
        .agg(*aggregates, is_first)
    )


def deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Deduplicate a ``MergingJob`` stream, emitting each distinct row only in the first batch that contains it."""
    return track_running_totals(stream, stream.columns).filter("first").drop("first")
