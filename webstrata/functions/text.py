"""Helpers for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower(text: Column | str) -> Column:
    """Lowercase text using Unicode rules. Spark's default ``lower`` uses the JVM locale and may yield a dotless i."""
    return F.lower(F.collate(text, "UNICODE")).cast("string collate UTF8_BINARY")
