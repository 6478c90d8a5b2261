"""Profiles as text: one ``{"domain":"D","technologies":["A","B"]}`` per line, and a closing total."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.functions import strict_json
from webstrata.sources import schemas

TOTAL_PREFIX = "Total technologies detected: "


def profile_line() -> Column:
    """Serialize a row's ``domain`` and ``technologies`` as one line of JSON."""
    return F.to_json(F.struct("domain", "technologies")).alias("line")


def parse_profile(line: Column | str = "line") -> Column:
    """Parse a JSON line into a struct of ``domain`` and ``technologies``."""
    return F.from_json(line, schemas.PROFILES)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file or directory into a single ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Classify each line of console output by ``kind``: profile, total or rejected.

    A profile is exactly one JSON object with a string ``domain`` and a string array ``technologies``.
    ``n_technologies`` is the length of that array, or the count reported by a total line.
    """
    json_fields = strict_json.parse_object(F.col("line"), ["domain", "technologies"])
    parsed = lines.withColumns({"json": json_fields, "profile": parse_profile()})
    is_profile = (
        (strict_json.get_field_type("json", "domain") == "STRING")
        & strict_json.get_field_type("json", "technologies").isin(
            "ARRAY<STRING>", "ARRAY<VOID>"
        )
        & F.forall("profile.technologies", lambda name: name.isNotNull())
    )
    total = F.regexp_extract("line", rf"^{TOTAL_PREFIX}([0-9]+)\z", 1).try_cast(
        "bigint"
    )
    validated = parsed.select(
        "line",
        F.when(is_profile, F.col("profile")).alias("profile"),
        total.alias("stated"),
    )
    has_profile = F.col("profile").isNotNull()
    return validated.select(
        "line",
        F.when(has_profile, "profile")
        .when(F.col("stated").isNotNull(), "total")
        .otherwise("rejected")
        .alias("kind"),
        "profile.domain",
        "profile.technologies",
        F.when(has_profile, F.size("profile.technologies"))
        .otherwise(F.col("stated"))
        .alias("n_technologies"),
    )
