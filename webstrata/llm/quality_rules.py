"""Rule-based quality checks for documents that are too short, too repetitive or mostly host-level boilerplate.

Uses only Spark SQL functions. Line counting shuffles hashes rather than text; the texts themselves are shuffled
only if the caller reads the cleaned ``text``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions.arrays import bind, or_empty
from webstrata.functions.text import lower
from webstrata.llm.documents import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    keyed,
    select_lines,
    unused_column_name,
    join_document_results,
    with_derived_columns,
)
from webstrata.sources.workspace import stage, temporary_tables

WINDOW_WORDS = 5

_SPACE = f"[{WHITE_SPACE}]"
_SYMBOLS = "#*$%&|<>"


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for detecting boilerplate lines and rejecting documents.

    A line is boilerplate if it appears in more than ``max_line_docs`` documents of a host. To cover small hosts, it
    also qualifies if it appears in more than ``max_line_percent`` of them and in at least ``min_line_docs``.

    A document fails with fewer than ``min_words`` words, or with more than ``max_repeat_percent`` of them in repeated
    n-grams. It is marked ``depleted`` if removing boilerplate leaves fewer than ``min_left_chars`` characters, or less
    than ``min_left_percent`` of its original length.
    """

    max_line_docs: int = 20
    max_line_percent: int = 30
    min_line_docs: int = 5
    min_words: int = 10
    max_repeat_percent: int = 20
    min_left_chars: int = 30
    min_left_percent: int = 20


def apply_quality_rules(
    docs: DataFrame,
    host: Column | str = "source",
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and add quality flags and the ``text_statistics`` of the input.

    Lines are compared after lowercasing, replacing numbers with 0 and collapsing whitespace. Adds ``base_failed``,
    ``n_boilerplate_lines``, ``depleted`` and ``kept``, which is true if neither failure flag is set.

    Every row is returned, and long texts are not truncated. Null and empty texts are unchanged, get zero counts and
    fail. Null hosts are grouped as one host. Rows with the same id (including null) and text count as one document
    per host. Other columns are preserved unless they share a name with an output column.
    """
    host_hash = F.xxhash64(host)
    boilerplate = _find_boilerplate_lines(
        keyed(docs, host_hash.alias("host"), "text"), limits
    )

    def build_base_columns(statistics: Column) -> dict[str, Column]:
        n_words = statistics["n_words"]
        n_repeat_words = statistics["n_repeat_words"]
        failed = (n_words < limits.min_words) | (
            100 * n_repeat_words > limits.max_repeat_percent * n_words
        )
        names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
        return {name: statistics[name] for name in names} | {"base_failed": failed}

    def build_result_columns(result: Column) -> dict[str, Column]:
        def get_retained_indices(lines: Column) -> Column:
            return F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), removed_indices
            )

        removed_indices = or_empty(result["numbers"])
        depleted = result["depleted"].eqNullSafe(True)
        return {
            "text": select_lines(F.col("text"), get_retained_indices),
            "n_boilerplate_lines": F.size(removed_indices).cast("long"),
            "depleted": depleted,
            "kept": ~F.col("base_failed") & ~depleted,
        }

    host_column = unused_column_name(docs)
    docs_with_stats = with_derived_columns(
        docs.withColumn(host_column, host_hash),
        text_statistics(F.col("text")),
        build_base_columns,
    )
    return join_document_results(
        docs_with_stats, boilerplate, build_result_columns, host=F.col(host_column)
    ).drop(host_column)


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a text, splitting words on ASCII whitespace.

    Fields: ``n_words``; ``word_chars``, the code points in words; ``n_symbols``, the characters among ``#*$%&|<>``;
    ``n_dup_lines``, the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words covered by
    any repeated n-gram of ``WINDOW_WORDS`` words.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(
        F.split(text, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != ""
    )

    def compute_statistics(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.length(F.regexp_replace(text, f"[^{_SYMBOLS}]++", "")),
            "n_dup_lines": bind(
                lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
            ),
            "n_repeat_words": F.when(
                F.size(words) > WINDOW_WORDS, _count_repeated_words(words)
            ).otherwise(0),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    return bind(F.array_remove(F.split(text, _SPACE), ""), compute_statistics)


def _count_repeated_words(words: Column) -> Column:
    """Count words in repeated n-grams by sorting. Most texts skip the sort because their n-gram hashes are unique."""

    def map_ngrams(func) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)
        return F.transform(
            starts,
            lambda start: func(start, [words[start + i] for i in range(WINDOW_WORDS)]),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return (ngram["text"] == F.get(sorted_ngrams, i - 1)["text"]) | (
                ngram["text"] == F.get(sorted_ngrams, i + 1)["text"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    hashes = map_ngrams(lambda _, ngram: F.xxhash64(*ngram))
    ngrams = map_ngrams(
        lambda start, ngram: F.struct(
            F.concat_ws(" ", *ngram).alias("text"), start.alias("start")
        )
    )
    all_distinct = F.size(F.array_distinct(hashes)) > F.size(words) - WINDOW_WORDS
    return F.when(all_distinct, 0).otherwise(
        bind(bind(F.sort_array(ngrams), find_duplicate_starts), count_covered_words)
    )


def _find_boilerplate_lines(texts: DataFrame, limits: QualityThresholds) -> DataFrame:
    """Return the boilerplate line ``numbers`` and ``depleted`` flag for each (document, host) with boilerplate."""
    normalized_line = F.regexp_replace(
        F.btrim("line", F.lit(WHITE_SPACE)), f"{_SPACE}{{2,}}+|[{WHITE_SPACE[1:]}]", " "
    )
    line_hash = F.xxhash64(F.regexp_replace(lower(normalized_line), "[0-9]++", "0"))
    exploded_lines = texts.withColumn(
        "doc_chars", F.length("text").cast("long")
    ).select(
        *DOCUMENT_KEY,
        "host",
        "doc_chars",
        F.posexplode_outer(F.split("text", "\n")).alias("number", "line"),
    )
    n_docs = F.col("n_docs")
    exceeds_count = n_docs > limits.max_line_docs
    exceeds_percent = 100 * n_docs > limits.max_line_percent * F.col("host_docs")
    remaining_chars = F.col("doc_chars") - F.sum(F.col("chars") + 1)
    depleted = (remaining_chars < limits.min_left_chars) | (
        100 * remaining_chars < limits.min_left_percent * F.col("doc_chars")
    )

    with temporary_tables(texts.sparkSession) as materialize:
        lines = materialize(
            exploded_lines.filter(F.btrim("line", F.lit(WHITE_SPACE)) != "")
            .withColumns({"line_hash": line_hash, "chars": F.length("line")})
            .drop("line")
        )

        def count_docs(*group_keys: str) -> DataFrame:
            return (
                lines.select(*group_keys, *DOCUMENT_KEY)
                .distinct()
                .groupBy(*group_keys)
                .agg(F.count("*").alias("n_docs"))
            )

        # Materialize both counts so the joins use plain shuffles and Spark can split skewed host or line partitions.
        candidate_lines = materialize(
            count_docs("host", "line_hash").filter(
                exceeds_count | (n_docs >= limits.min_line_docs)
            )
        )
        host_counts = materialize(
            count_docs("host").withColumnRenamed("n_docs", "host_docs")
        )
        boilerplate_lines = candidate_lines.join(host_counts, "host").filter(
            exceeds_count | exceeds_percent
        )
        return stage(
            lines.join(boilerplate_lines, ["host", "line_hash"], "left_semi")
            .drop("line_hash")
            .distinct()
            .groupBy(*DOCUMENT_KEY, "host", "doc_chars")
            .agg(F.collect_list("number").alias("numbers"), depleted.alias("depleted"))
        )
