"""SparkSession configuration that the jobs are tuned for."""

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column expression triples the number of JVM calls.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Long-running streams would otherwise leave a checkpoint behind for every batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Rows contain full pages, so Spark's default batch of 4,096 rows can use gigabytes of memory.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # Streaming queries keep state for every response they process, so that state must stay off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def session_builder(app_name: str = "webstrata") -> SparkSession.Builder:
    """A builder that leaves the master, memory and ``spark.checkpoint.dir`` to the deployment."""
    return SparkSession.builder.appName(app_name).config(map=SETTINGS)
