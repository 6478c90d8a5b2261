"""Validate a feed of JSON rule edits and merge it into a catalog."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions.strict_json import get_field, get_field_type, parse_object
from webstrata.operators.catalog import FULL_CONFIDENCE
from webstrata.rules import VECTORS

_TEXT_KEYS = ("op", "sig_id", "technology", "vector", "field", "needle")
_RULE_COLUMNS = ("technology", "vector", "field", "needle", "confidence")


def _text(key: str) -> Column:
    """Return the JSON value at ``key``, or an empty string if it is missing or not a string."""
    return F.when(
        get_field_type("json", key) == "STRING", get_field("json", key)
    ).otherwise("")


def validate_edits(edits: DataFrame) -> DataFrame:
    """Return one row per edit with a ``verdict``: its first validation error, or ``ok`` along with its decoded values."""
    parsed = edits.distinct().withColumn(
        "json", parse_object(F.col("line"), [*_TEXT_KEYS, "confidence"])
    )
    confidence_type = get_field_type("json", "confidence")
    confidence = F.when(confidence_type == "VOID", FULL_CONFIDENCE).when(
        confidence_type == "BIGINT", get_field("json", "confidence", "int")
    )
    decoded = parsed.withColumns(
        {key: _text(key) for key in _TEXT_KEYS} | {"confidence": confidence}
    )
    missing_header_name = (F.col("vector") == "header") & (F.col("field") == "")
    verdict = (
        F.when(F.col("json").isNull(), "bad_json")
        .when(~F.col("op").isin("put", "delete"), "bad_op")
        .when(F.col("sig_id") == "", "bad_id")
        .when(F.col("op") == "delete", "ok")
        .when(F.col("technology") == "", "bad_technology")
        .when(~F.col("vector").isin(*VECTORS), "bad_vector")
        .when(
            ~get_field_type("json", "field").isin("STRING", "VOID")
            | missing_header_name,
            "bad_field",
        )
        .when(F.col("needle") == "", "bad_needle")
        .when(F.col("confidence").between(0, FULL_CONFIDENCE), "ok")
        .otherwise("bad_confidence")
    )
    valid_values = (
        F.when(F.col("verdict") == "ok", F.col(name)).alias(name)
        for name in ("op", "sig_id", *_RULE_COLUMNS)
    )
    return decoded.withColumn("verdict", verdict).select(
        "edit_id", "edited_at", "line", "verdict", *valid_values
    )


def apply_edits(signatures: DataFrame, validated_edits: DataFrame) -> DataFrame:
    """Upsert or delete each rule according to its latest valid edit. ``edit_id`` identifies the put that wrote it."""
    latest = F.max_by(
        F.struct("op", *_RULE_COLUMNS, "edit_id"), F.struct("edited_at", "edit_id")
    )
    latest_edits = (
        validated_edits.filter(F.col("verdict") == "ok")
        .groupBy("sig_id")
        .agg(latest.alias("edit"))
    )
    merged = signatures.join(latest_edits, "sig_id", "full").filter(
        ~F.col("edit.op").eqNullSafe("delete")
    )
    is_edited = F.col("edit").isNotNull()
    columns = (
        F.when(is_edited, F.col(f"edit.{name}")).otherwise(F.col(name)).alias(name)
        for name in _RULE_COLUMNS
    )
    return merged.select("sig_id", *columns, "edit.edit_id")
