"""Convert raw documents to training tokens: quality filtering, deduplication, decontamination and tokenization.

Each stage takes the Spark session, the previous stage's output and the input table directory. All stages except the
last return only ``COLUMNS``. Handling of null ids, duplicate ids and texts of any length is defined by each stage's
operator. Each result is materialized as Parquet in the shared directory, so losing an executor requires recomputing
at most part of one stage.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.llm.decontamination import decontaminate
from webstrata.llm.jaccard_join import drop_near_duplicates
from webstrata.llm.line_dedup import dedup_lines
from webstrata.llm.queries import read, with_quality_scores
from webstrata.llm.tokenizer import encode
from webstrata.llm.vocabulary import Vocabulary
from webstrata.session import session_builder
from webstrata.sources.tables import repartition_if_small, write_table
from webstrata.sources.workspace import stage, temporary_tables

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# Drop the entire document if more than this percentage of its words match benchmark items.
MAX_BENCHMARK_PERCENT = 50


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` after the text has been modified and select ``COLUMNS``."""
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as low quality or toxic. Null and empty texts are scored like any other."""
    scored_df = with_quality_scores(
        spark, repartition_if_small(docs), sf_dir, toxic_is_bad=True
    )
    return scored_df.filter(F.col("predicted") == 1).select(COLUMNS)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines within edit distance 1 of an earlier line. Drop documents that had lines but have none left."""
    deduped_df = dedup_lines(repartition_if_small(docs), max_edits=1)
    return _recompute_n_chars(
        deduped_df.filter(
            (F.col("n_removed") < F.col("n_lines")) | (F.col("n_lines") == 0)
        )
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the earliest document per group. Texts with no words are kept."""
    return drop_near_duplicates(
        repartition_if_small(docs), shingle_words=5, threshold=0.8
    ).select(COLUMNS)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop mostly contaminated documents. Texts with no words are kept."""
    cleaned_df = decontaminate(
        repartition_if_small(docs), read(spark, sf_dir, "benchmark"), window=10
    )
    return _recompute_n_chars(
        cleaned_df.filter(
            100 * F.col("n_hit") <= MAX_BENCHMARK_PERCENT * F.col("n_words")
        )
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row as token ids with a round-trip check. Null text yields null; empty text yields an empty array."""
    return encode(repartition_if_small(docs), Vocabulary()).select(
        "doc_id", "lang", "source", "token_ids", "n_tokens", "round_trip"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table. Empty input produces an empty result."""
    *cleaning_stages, final_stage = (transform for _, transform in STAGES)
    docs = read(spark, sf_dir, "documents")
    with temporary_tables(spark) as materialize:
        for transform in cleaning_stages:
            docs = materialize(transform(spark, docs, sf_dir))
        return stage(final_stage(spark, docs, sf_dir))


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="new folder for the tokens")
    args = parser.parse_args()
    write_table(
        run(session_builder("corpus-pipeline").getOrCreate(), args.tables), args.output
    )


if __name__ == "__main__":
    main()
