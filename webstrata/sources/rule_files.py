"""Read and write rule catalogs as JSON Lines, one rule per line, so that rule changes need no code changes."""

from pyspark.sql import DataFrame, SparkSession

from webstrata.sources import schemas
from webstrata.sources.store import Store, Table

EDITED_CATALOG = Table(
    "catalog", f"{schemas.SIGNATURES}, edit_id bigint", format="json"
)


def read_rules(spark: SparkSession, path: str) -> DataFrame:
    """Read rules from a JSON Lines file or directory, or from a catalog update's output. Fail on malformed lines."""
    store = Store(spark, path)
    if store.holds(EDITED_CATALOG):
        return store.read(EDITED_CATALOG).drop("edit_id")
    return spark.read.json(path, schemas.SIGNATURES, mode="FAILFAST")


def write_rules(signatures: DataFrame, path: str) -> None:
    """Write rules to a new JSON Lines directory."""
    signatures.write.json(path)
