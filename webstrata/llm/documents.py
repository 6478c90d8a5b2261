"""DataFrame helpers shared by the operators: document keys, joining results to documents, and removing text spans."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions.arrays import bind

ResultColumnsFn = Callable[[Column], dict[str, Column]]

# Ids may be null or duplicated, so results are keyed by both the document id and the text hash.
DOCUMENT_KEY = ["doc_id", "text_hash"]
WHITE_SPACE = " \t\n\x0b\x0c\r"


def keyed(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select each document's ``DOCUMENT_KEY`` and the given columns."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
        *columns
    )


def place(*tiebreakers: str) -> Column:
    """Build a sort key that orders keyed rows by id (nulls last), text hash and ``tiebreakers``."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY, *tiebreakers
    )


def unused_column_name(df: DataFrame) -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing = {column.lower() for column in df.columns}
    name = "_result"
    while name in existing:
        name += "_"
    return name


def with_derived_columns(
    df: DataFrame, value: Column, derive_columns: ResultColumnsFn
) -> DataFrame:
    """Compute ``value`` once per row and add the columns that ``derive_columns`` builds from it."""
    temp_name = unused_column_name(df)
    return (
        df.withColumn(temp_name, value)
        .withColumns(derive_columns(F.col(temp_name)))
        .drop(temp_name)
    )


def join_document_results(
    docs: DataFrame,
    results: DataFrame,
    derive_columns: ResultColumnsFn,
    **extra_keys: Column
) -> DataFrame:
    """Left-join ``results`` and add the columns that ``derive_columns`` builds from each result (null if unmatched).

    ``results`` has at most one row per ``DOCUMENT_KEY`` and ``extra_keys``. Texts are shuffled only if used downstream.
    """
    hash_name = unused_column_name(docs)
    hashed = docs.withColumn(hash_name, F.xxhash64("text"))
    result_name = unused_column_name(hashed)
    join_keys = {"doc_id": F.col("doc_id"), "text_hash": F.col(hash_name), **extra_keys}
    join_conditions = [
        value.eqNullSafe(F.col(result_name)[name]) for name, value in join_keys.items()
    ]
    joined = hashed.join(
        results.select(F.struct("*").alias(result_name)), join_conditions, "left"
    )
    return joined.withColumns(derive_columns(F.col(result_name))).drop(
        hash_name, result_name
    )


def indexes_where(values: Column, wanted: Callable[[Column, Column], Column]) -> Column:
    """Return the zero-based indexes of the elements that satisfy the predicate ``wanted(element, index)``."""
    return F.array_compact(
        F.transform(values, lambda value, i: F.when(wanted(value, i), i))
    )


def select_lines(text: Column, selector: Callable[[Column], Column]) -> Column:
    """Keep only the lines of ``text`` at the indexes that ``selector`` returns for the array of all lines."""
    return bind(
        F.split(text, "\n"),
        lambda lines: F.array_join(
            F.transform(selector(lines), lambda i: lines[i]), "\n"
        ),
    )


def merge_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent half-open spans into a sorted array of (start, end) structs."""

    def merge(lows: Column, highs: Column) -> Column:
        merged_starts = F.filter(
            lows, lambda low, i: (i == 0) | (low > F.get(highs, i - 1))
        )
        merged_ends = F.filter(
            highs, lambda high, i: (i == F.size(lows) - 1) | (high < F.get(lows, i + 1))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda low, high: F.struct(low.alias("start"), high.alias("end")),
        )

    return bind(
        F.sort_array(starts),
        lambda lows: bind(F.sort_array(ends), lambda highs: merge(lows, highs)),
    )


def total_span_length(spans: Column) -> Column:
    """Return the total length of merged spans."""
    return F.aggregate(
        spans,
        F.lit(0).cast("long"),
        lambda total, span: total + span["end"] - span["start"],
    )


def parts_outside_spans(text: Column, spans: Column) -> Column:
    """Return the substrings before, between and after merged UTF-8 byte spans. A span may split a character."""

    def extract_parts(data: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(data))
        return F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(data, start + 1, end - start).cast("string"),
        )

    return bind(text.cast("binary"), extract_parts)
