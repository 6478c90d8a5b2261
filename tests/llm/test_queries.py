"""Test the built-in queries on the sample tables against reference SQL, held-out labels and page markup."""

import html
import re
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pyarrow as pa
import pytest

from tests.helpers import assert_same_table
from tests.llm.corpus import with_conflicting_columns
from webstrata.llm import queries, sql

QUERIES_WITH_SQL = {
    queries.warc_round_trip: sql.WARC_ROUND_TRIP,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION,
    queries.substring_dedup: sql.SUBSTRING_DEDUP,
    queries.jaccard_components: sql.JACCARD_COMPONENTS,
    queries.quality_rules: sql.QUALITY_RULES,
}
QUERIES_WITHOUT_SQL = [
    queries.line_dedup,
    queries.html_main_text,
    queries.language_id,
    queries.quality_scores,
    queries.sentencepiece_tokens,
]


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, folder, query):
    with duckdb.connect() as connection:
        connection.execute("SET enable_caching_operators = false")
        for table in ("documents", "pages", "benchmark"):
            connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        expected = pa.table(connection.sql(QUERIES_WITH_SQL[query]))
    assert_same_table(query(spark, folder).toArrow(), expected)


def test_language_id_accuracy_on_held_out_documents(spark, folder):
    ground_truth_df = queries.read(spark, folder, "documents")
    held_out_df = (
        queries.language_id(spark, folder)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(lang_pred = lang))").first()[0] > 0.98


def test_quality_classifier_accuracy_on_held_out_documents(spark, folder):
    ground_truth_df = queries.read(spark, folder, "labels")
    held_out_df = (
        queries.quality_scores(spark, folder)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert held_out_df.selectExpr("avg(int(predicted = quality))").first()[0] > 0.98


def test_main_text_matches_article_element_of_sample_pages(spark, folder):
    for page in (
        queries.html_main_text(spark, folder)
        .join(queries.read(spark, folder, "pages"), "page_id")
        .collect()
    ):
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        assert page.text == "\n\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )


@pytest.mark.parametrize(
    "ids", [[], [None, 0, 0, 1, 2, 3]], ids=["no rows", "no texts"]
)
def test_queries_preserve_row_count_on_empty_or_null_input(spark, tmp_path, ids):
    tables = {
        "documents": [
            "id AS doc_id",
            "string(NULL) AS text",
            "'en' AS lang",
            "string(NULL) AS source",
        ],
        "pages": ["id AS page_id", "string(NULL) AS url", "string(NULL) AS html"],
        "labels": ["id AS doc_id", "int(nullif(id % 3, 2)) AS quality"],
        "benchmark": ["id AS item_id", "string(NULL) AS text"],
    }
    for name, columns in tables.items():
        df = spark.createDataFrame(
            pa.table({"id": pa.array(ids, pa.int64())})
        ).selectExpr(*columns, "1 AS held_out")
        with_conflicting_columns(df).write.parquet(str(tmp_path / f"{name}.parquet"))
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(
            lambda query: query(spark, str(tmp_path)).collect(),
            [*QUERIES_WITH_SQL, *QUERIES_WITHOUT_SQL],
        )
        assert [len(rows) for rows in results] == [len(ids)] * 10
