"""Remove exact and near-duplicate lines with a deletion-neighbourhood join.

A *variant* is a line with a gap marking a deleted character or a possible insertion. Two lines are within ``k`` edits
if and only if they share a variant with ``k`` gaps. All lines with the same variant are therefore near-duplicates of
each other, so each is paired only with the earliest one, regardless of group size.

A line has twice as many variants as characters, and almost none of them match. Gaps are therefore narrowed in stages:
from half the line, to a short block, to one character. A gap is narrowed only if another line has the same surrounding
text, which prunes candidates without false negatives. The implementation uses only Spark SQL functions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions.arrays import bind, or_empty
from webstrata.llm.documents import (
    DOCUMENT_KEY,
    WHITE_SPACE,
    indexes_where,
    keyed,
    place,
    select_lines,
    join_document_results,
)
from webstrata.operators.frames import prefilter
from webstrata.sources.workspace import Stage, stage, temporary_tables

# Placeholder for existing gaps. A newline can never occur within a line.
_GAP_MARKER = "\n"


def dedup_lines(docs: DataFrame, max_edits: int = 1, min_chars: int = 12) -> DataFrame:
    """Remove from ``text`` each line that is within ``max_edits`` character edits of any earlier line in the input.

    Lines are split on ``\\n`` and trimmed for comparison. Lines shorter than ``min_chars`` must match exactly. Lines
    are ordered by ``doc_id``, then by position in the text. The cost grows with line length to the power of
    ``max_edits``. Adds the counts ``n_lines`` (non-blank lines), ``n_removed``, and ``n_near`` (removed lines that are
    not exact duplicates of an earlier line).

    Every row is returned. Blank lines, null texts and empty texts are unchanged, and lines are never truncated for
    comparison. Null ids sort last, and texts with the same id are ordered by hash. Rows with the same id and text count
    as one document and get the same result. Other columns are preserved unless they share a name with an output column.
    """
    if max_edits < 0:
        raise ValueError("max_edits must not be negative")
    texts = keyed(docs, "text")
    allow_fuzzy_match = (F.length("line") >= min_chars) & F.lit(max_edits > 0)
    half_variants = F.when(
        allow_fuzzy_match, _half_gap_variants(F.col("line"), max_edits)["variant"]
    )

    with temporary_tables(docs.sparkSession) as materialize:
        first_occurrences = materialize(
            _explode_lines(texts)
            .select(
                F.unhex(F.md5("line")).alias("digest"),
                "place",
                half_variants.alias("halves"),
            )
            .groupBy("digest")
            .agg(F.min("place").alias("place"), F.first("halves").alias("halves"))
            .drop("digest")
        )
        near_duplicates = _find_near_duplicates(
            texts, first_occurrences, max_edits, materialize
        )
        flagged_lines = first_occurrences.select(
            "place.*", F.lit(False).alias("is_near")
        ).union(near_duplicates.select("place.*", F.lit(True)))
        doc_results = stage(
            flagged_lines.groupBy(DOCUMENT_KEY).agg(
                F.collect_list(F.when(~F.col("is_near"), F.col("number"))).alias(
                    "first"
                ),
                F.collect_set(F.when(F.col("is_near"), F.col("number"))).alias("near"),
            )
        )
    return join_document_results(docs, doc_results, _result_columns)


def _result_columns(found: Column) -> dict[str, Column]:
    def is_blank(line: Column) -> Column:
        return _trim_line(line) == ""

    def get_output_indices(lines: Column) -> Column:
        return F.sort_array(
            F.concat(
                retained_indices, indexes_where(lines, lambda line, _: is_blank(line))
            )
        )

    retained_indices = or_empty(F.array_except(found["first"], found["near"]))
    n_lines = F.size(
        or_empty(F.filter(F.split("text", "\n"), lambda line: ~is_blank(line)))
    ).cast("long")
    return {
        "text": select_lines(F.col("text"), get_output_indices),
        "n_lines": n_lines,
        "n_removed": n_lines - F.size(retained_indices),
        "n_near": F.size(or_empty(found["near"])).cast("long"),
    }


def _trim_line(line: Column | str) -> Column:
    return F.btrim(line, F.lit(WHITE_SPACE))


def _explode_lines(texts: DataFrame) -> DataFrame:
    lines = texts.select(
        *DOCUMENT_KEY, F.posexplode_outer(F.split("text", "\n")).alias("number", "line")
    )
    return lines.select(
        place("number").alias("place"), _trim_line("line").alias("line")
    ).filter(F.col("line") != "")


def _find_near_duplicates(
    texts: DataFrame, first_occurrences: DataFrame, max_edits: int, materialize: Stage
) -> DataFrame:
    """Return the ``place`` of each distinct line that has an earlier near-duplicate. Rows may repeat."""

    def filter_shared_gaps(gaps: DataFrame) -> DataFrame:
        # Materialize first so both join inputs are plain shuffles and Spark can split skewed variant keys.
        variants = materialize(
            gaps.groupBy("variant").count().filter(F.col("count") > 1).select("variant")
        )
        return gaps.join(variants, "variant", "left_semi")

    def split_gaps(gaps: DataFrame, step: Column) -> DataFrame:
        return gaps.select(
            "place",
            F.inline(
                _narrow_gap(F.col("variant"), F.col("inside"), F.col("width"), step)
            ),
        )

    half_variants = filter_shared_gaps(
        first_occurrences.select("place", F.explode("halves").alias("variant"))
    )
    candidate_keys = materialize(
        half_variants.groupBy("place").agg(F.collect_set("variant").alias("halves"))
    )
    prefiltered_lines = _explode_lines(
        prefilter(texts, candidate_keys.select("place.text_hash"), "text_hash")
    )
    candidates = materialize(
        prefiltered_lines.dropDuplicates(["place"]).join(candidate_keys, "place")
    )

    half_gaps = F.filter(
        _half_gap_variants(F.col("line"), max_edits),
        lambda gap: F.array_contains("halves", gap["variant"]),
    )
    block_gaps = filter_shared_gaps(
        split_gaps(
            candidates.select("place", F.inline(half_gaps)),
            F.ceil(F.sqrt("width")).cast("int"),
        )
    )
    variants = materialize(split_gaps(block_gaps, F.lit(1)).select("variant", "place"))

    groups = variants.groupBy("variant").agg(
        F.min("place").alias("earliest"), F.count("*").alias("n_lines")
    )
    pairs = variants.join(
        materialize(groups.filter(F.col("n_lines") > 1)), "variant"
    ).filter("place > earliest")
    return (
        pairs.select("place", "earliest")
        .distinct()
        .join(candidates.select("place", "line"), "place")
        .join(
            candidates.select(
                F.col("place").alias("earliest"), F.col("line").alias("earlier_line")
            ),
            "earliest",
        )
        .filter(within_edits(F.col("line"), F.col("earlier_line"), max_edits))
        .select("place")
    )


def _half_gap_variants(line: Column, max_edits: int) -> Column:
    """Return the variants whose last gap spans half the line. All other gaps already have their final width."""

    def add_gap(text: Column) -> Column:
        def gaps_at(i: Column) -> Column:
            return F.array(
                *(
                    F.overlay(text, F.lit(_GAP_MARKER), i, n_deleted)
                    for n_deleted in (0, 1)
                )
            )

        return F.flatten(F.transform(F.sequence(F.lit(1), F.length(text) + 1), gaps_at))

    def build_half_gaps(text: Column) -> Column:
        widths = bind(F.length(text), lambda length: F.array(length, length + 1))
        return F.flatten(
            F.transform(
                widths,
                lambda n: _narrow_gap(F.xxhash64(n), text, n, F.shiftright(n + 1, 1)),
            )
        )

    variants = F.array(line)
    for _ in range(max_edits - 1):
        variants = F.array_distinct(F.flatten(F.transform(variants, add_gap)))
    return F.flatten(F.transform(variants, build_half_gaps))


def _narrow_gap(
    variant: Column, gap_text: Column, width: Column, step: Column
) -> Column:
    """Split a gap into gaps of ``step`` characters, returned as (variant, inside, width) structs.

    ``variant`` is the hash of the text around the gap. ``gap_text`` has ``width`` or ``width - 1`` characters. Each new
    gap's prefix is measured from the start and its suffix from the end, so matching lines of either length hash alike.
    """

    def build_gap(start: Column) -> Column:
        suffix_len = F.greatest(width - start - step, F.lit(0))
        return F.struct(
            F.xxhash64(
                variant, start, F.left(gap_text, start), F.right(gap_text, suffix_len)
            ).alias("variant"),
            F.substring(
                gap_text, start + 1, F.length(gap_text) - start - suffix_len
            ).alias("inside"),
            (width - start - suffix_len).alias("width"),
        )

    return F.transform(F.sequence(F.lit(0), width - 1, step), build_gap)


def within_edits(first: Column, second: Column, max_edits: int) -> Column:
    """Check whether the Levenshtein distance between two strings is at most ``max_edits``.

    Spark's ``levenshtein`` is quadratic even with a threshold, so the common prefix and suffix are stripped first.
    """

    def common_affix_length(take_affix, limit: Column) -> Column:
        def extend_match(length: Column, step: Column) -> Column:
            next_length = length + step
            is_match = (next_length <= limit) & (
                take_affix(first, next_length) == take_affix(second, next_length)
            )
            return F.when(is_match, next_length).otherwise(length)

        return F.aggregate(
            F.lit([1 << bit for bit in range(29, -1, -1)]), F.lit(0), extend_match
        )

    def compare(prefix_len: Column, suffix_len: Column) -> Column:
        stripped = (
            F.substring(text, prefix_len + 1, F.length(text) - prefix_len - suffix_len)
            for text in (first, second)
        )
        return F.levenshtein(*stripped, max_edits) >= 0

    min_len = F.least(F.length(first), F.length(second))
    return bind(
        common_affix_length(F.left, min_len),
        lambda prefix_len: bind(
            common_affix_length(F.right, min_len - prefix_len),
            lambda suffix_len: compare(prefix_len, suffix_len),
        ),
    )
