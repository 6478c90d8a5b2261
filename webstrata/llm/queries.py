"""Run each operator with production settings on a folder's documents, pages, labels and benchmark tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.llm.decontamination import decontaminate
from webstrata.llm.jaccard_join import similarity_groups
from webstrata.llm.language import fit_languages, identify_languages
from webstrata.llm.line_dedup import dedup_lines
from webstrata.llm.main_text import extract_main_text
from webstrata.llm.quality_classifier import fit_quality, score_quality
from webstrata.llm.quality_rules import apply_quality_rules
from webstrata.llm.substring_dedup import dedup_substrings
from webstrata.llm.tokenizer import encode
from webstrata.llm.vocabulary import Vocabulary
from webstrata.llm.warc import Archive, index_records, read_warc, write_warc
from webstrata.sources.tables import repartition_if_small
from webstrata.sources.workspace import scratch_path


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read a Parquet table from the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def held_out() -> Column:
    """Return whether a document is in the one-third holdout split. Documents with a null id are never held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def with_quality_scores(
    spark: SparkSession, docs: DataFrame, folder: str, *, toxic_is_bad: bool = False
) -> DataFrame:
    """Score documents with a model trained on the folder's quality labels, using the text size bucket as metadata.

    With ``toxic_is_bad``, a document whose ``toxic`` label is 1 is a negative example regardless of its quality label.
    A null value or missing ``toxic`` column is treated as non-toxic.
    """
    metadata = [F.floor(F.log2(F.zeroifnull(F.octet_length("text")) + 1))]
    labels = read(spark, folder, "labels").filter(~held_out())
    label = F.col("quality")
    fit_options = {}
    if toxic_is_bad and "toxic" in labels.columns:
        label = F.when(F.col("toxic") == 1, 0).otherwise(label)
        fit_options = {"rate": 4.0, "stem_bytes": 5}
    examples = labels.select("doc_id", label.alias("label"))
    return score_quality(
        docs,
        fit_quality(
            read(spark, folder, "documents"), examples, metadata, **fit_options
        ),
        metadata,
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line from each document."""
    deduplicated = dedup_lines(
        repartition_if_small(read(spark, folder, "documents")), max_edits=1
    )
    return deduplicated.select("doc_id", "text", "n_lines", "n_removed", "n_near")


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Store pages in a content-addressed archive, export it as WARC files, then read and index those files."""
    scratch_dir = scratch_path(spark, "warc")
    archive = Archive(spark, f"{scratch_dir}/archive")
    archive.write_pages(read(spark, folder, "pages"), min_revisit_bytes=0)
    write_warc(archive.records(), f"{scratch_dir}/files")
    return index_records(read_warc(spark, f"{scratch_dir}/files"))


def html_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page."""
    return extract_main_text(repartition_if_small(read(spark, folder, "pages"))).select(
        "page_id", "url", "text", "n_chars"
    )


def language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = read(spark, folder, "documents")
    predictions = identify_languages(
        repartition_if_small(docs),
        fit_languages(docs.filter(~held_out()), Vocabulary()),
    )
    return predictions.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality with a model fitted on the training split."""
    scored = with_quality_scores(
        spark, repartition_if_small(read(spark, folder, "documents")), folder
    )
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, with a count and digest of the matched items."""
    return decontaminate(
        repartition_if_small(read(spark, folder, "documents")),
        read(spark, folder, "benchmark"),
        window=10,
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's bytes covered by 50-byte substrings of earlier documents, and hash the remaining bytes."""
    return dedup_substrings(
        repartition_if_small(read(spark, folder, "documents")), min_bytes=50
    ).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's connected component and degree. Edges need 3-word shingle Jaccard similarity >= 0.9."""
    docs = repartition_if_small(read(spark, folder, "documents"))
    components = similarity_groups(
        docs, shingle_words=3, threshold=0.9, count_links=True
    )
    return components.select("doc_id", "n_shingles", "component_id", "n_links")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's text statistics and quality flags, using ``source`` as the host."""
    stat_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results = apply_quality_rules(
        repartition_if_small(read(spark, folder, "documents")), host="source"
    )
    return results.select(
        "doc_id",
        *stat_columns,
        "base_failed",
        "kept",
        "n_boilerplate_lines",
        "depleted",
    )


def sentencepiece_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenize each document and report whether its token ids decode to the original text."""
    encoded = encode(
        repartition_if_small(read(spark, folder, "documents")), Vocabulary()
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")
