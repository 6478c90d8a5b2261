"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def resolve_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the file or directory exists."""
    file_system, hadoop_path = resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def count_files(spark: SparkSession, directory: str) -> int:
    """Count the files in a directory recursively."""
    file_system, path = resolve_path(spark, directory)
    return file_system.getContentSummary(path).getFileCount()


def list_names(spark: SparkSession, directory: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = resolve_path(spark, directory)
    if not file_system.exists(path):
        return []
    # Fetch the listing as one "{path,path}" string: JVM calls are slow and a directory can have thousands of entries.
    paths = _get_jvm_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        file_system.listStatus(path)
    )
    listing = _get_jvm_class(spark, "org.apache.commons.lang3.ArrayUtils").toString(
        paths
    )
    return (
        sorted(f",{listing[1:-1]}".split(f",{paths[0].getParent()}/")[1:])
        if paths
        else []
    )


def make_folder(spark: SparkSession, directory: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, path = resolve_path(spark, directory)
    file_system.mkdirs(path)


def create_marker(spark: SparkSession, file_path: str) -> None:
    """Create an empty marker file. Fails if it already exists."""
    file_system, path = resolve_path(spark, file_path)
    file_system.create(path, False).close()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory within one file system."""
    file_system, path = resolve_path(spark, source)
    if not file_system.rename(path, resolve_path(spark, target)[1]):
        raise OSError(f"could not move {source} to {target}")


def read_chunks(
    spark: SparkSession, file_path: str, chunk_size: int = 1 << 20
) -> Iterator[bytes]:
    """Yield a file's contents in chunks of up to ``chunk_size`` bytes."""
    file_system, path = resolve_path(spark, file_path)
    with closing(file_system.open(path)) as stream:
        while chunk := stream.readNBytes(chunk_size):
            yield bytes(chunk)
