"""Read and write plain Parquet tables."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType

from webstrata.sources import schemas
from webstrata.sources.store import Store, Table

FETCHED = Table("fetched", f"{schemas.RESPONSES}, url string")
SMALL_BYTES_PER_CORE = 8 << 20


class SchemaError(ValueError):
    """Raised when a required column is missing or a column has the wrong type."""


def read_table(
    spark: SparkSession, path: str, schema: str, optional: Collection[str] = ()
) -> DataFrame:
    """Read the columns declared in ``schema`` from a Parquet table, ignoring any others.

    Spark fills missing columns with nulls, which would look like a crawl that found nothing.
    This function raises ``SchemaError`` instead, unless the column is listed in ``optional``.
    """
    df = spark.read.parquet(path)
    actual_types = {field.name: field.dataType for field in df.schema}
    expected_schema = StructType.fromDDL(schema)
    for field in expected_schema:
        if field.name not in actual_types and field.name not in optional:
            raise SchemaError(f"{path} has no column {field.name}")
        if (actual_types.get(field.name, field.dataType) == StringType()) != (
            field.dataType == StringType()
        ):
            raise SchemaError(
                f"column {field.name} of {path} is not of type {field.dataType.simpleString()}"
            )
    return df.to(expected_schema)


def read_domains(spark: SparkSession, path: str) -> DataFrame:
    """Read a domain list. Only ``root_domain`` is required; ``list_name`` and ``added_at`` default to null."""
    return read_table(spark, path, schemas.DOMAINS, optional=("list_name", "added_at"))


def read_domain_list(spark: SparkSession, path: str) -> DataFrame:
    """Read only the ``root_domain`` column of a domain list, without normalizing it."""
    return read_table(spark, path, schemas.DOMAIN_LIST)


def read_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read fetch attempts from a Parquet table or from a store written by a fetch job."""
    store = Store(spark, path)
    if store.holds(FETCHED):
        return store.read(FETCHED).drop("url")
    return read_table(spark, path, schemas.RESPONSES)


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table across all cores if it is small and has too few files for full parallelism.

    Parsing a small table costs far more than shuffling it. Large tables are returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= n_cores * SMALL_BYTES_PER_CORE
    )
    return (
        df.repartition(n_cores)
        if is_small and 2 * len(df.inputFiles()) <= n_cores
        else df
    )


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if the path exists."""
    df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)
