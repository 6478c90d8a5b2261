import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import (
    collect_multiset,
    documents,
    edge_case_documents,
    prose,
    with_conflicting_columns,
)
from webstrata.llm.decontamination import decontaminate
from webstrata.llm.quality_rules import apply_quality_rules
from webstrata.llm.queries import held_out, read
from webstrata.llm.tokenizer import decode, encode
from webstrata.llm.vocabulary import Vocabulary

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
CLEAN_TEXTS = {
    doc_id: f"{prose(doc_id, 40 + doc_id)}\n{prose(f'second {doc_id}', 60)}"
    for doc_id in range(60)
}
# A synthetic benchmark item and deliberately corrupted texts.
BENCHMARK_ITEM = prose("item", 25)
LOW_QUALITY_TEXTS = {
    doc_id: "### ".join(prose(doc_id, 80).upper().split()) for doc_id in range(100, 130)
}
UNIQUE_TEXTS = [prose(f"own {i}", 70) for i in range(3)]
INJECTED_TEXTS = {
    201: CLEAN_TEXTS[1],
    202: f"{prose(2, 42)}x\n{UNIQUE_TEXTS[0]}",
    203: CLEAN_TEXTS[3].replace("\n", " two\nwords "),
    204: f"{UNIQUE_TEXTS[1]} {BENCHMARK_ITEM}\n{UNIQUE_TEXTS[2]}",
    205: f"{BENCHMARK_ITEM} {prose(205, 20)}\n{BENCHMARK_ITEM} {BENCHMARK_ITEM}",
}


def with_n_chars(docs):
    return docs.withColumn("n_chars", F.length("text"))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    labels = [
        (doc_id, int(doc_id in CLEAN_TEXTS))
        for doc_id in CLEAN_TEXTS | LOW_QUALITY_TEXTS
    ]
    tables = {
        "documents": with_n_chars(
            documents(spark, (CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS).items())
        ),
        "labels": spark.createDataFrame(labels, "doc_id long, quality int"),
        "benchmark": spark.createDataFrame(
            [(1, BENCHMARK_ITEM)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    result = decode(corpus_pipeline.run(spark, folder), Vocabulary())
    expected = CLEAN_TEXTS | {
        202: UNIQUE_TEXTS[0],
        204: f"{UNIQUE_TEXTS[1]} \n{UNIQUE_TEXTS[2]}",
    }
    assert collect_multiset(result, "doc_id", "text") == dict.fromkeys(
        expected.items(), 1
    )


def test_classifier_drops_held_out_junk_and_toxic_documents(spark, data_root):
    sample_dir = str(data_root / "sf0.1")
    filtered_df = corpus_pipeline.keep_good_documents(
        spark, read(spark, sample_dir, "documents"), sample_dir
    )
    held_out_df = (
        read(spark, sample_dir, "labels")
        .filter(held_out())
        .join(filtered_df.withColumn("kept", F.lit(1)), "doc_id", "left")
    )
    category = F.expr(
        "CASE WHEN quality = 0 THEN 'junk' WHEN toxic = 1 THEN 'toxic' ELSE 'clean' END"
    )
    retention_rate = dict(
        held_out_df.groupBy(category).agg(F.avg(F.zeroifnull("kept"))).collect()
    )
    assert (
        retention_rate["clean"] > 0.99
        and retention_rate["junk"] < 0.02
        and retention_rate["toxic"] < 0.2
    )


@pytest.mark.parametrize(("name", "apply"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, folder, name, apply):
    assert apply(spark, with_n_chars(documents(spark, [])), folder).collect() == []
    result = apply(
        spark,
        with_n_chars(with_conflicting_columns(documents(spark, edge_case_documents()))),
        folder,
    )
    rows = result.collect()
    if name != "quality_classifier":
        assert {1001, 1002, 1003, 1006, None} < {row.doc_id for row in rows}
    if name == "sentencepiece":
        assert [row.round_trip for row in rows] == [True] * len(edge_case_documents())
    else:
        assert result.columns == COLUMNS
        assert all(
            row.n_chars == (None if row.text is None else len(row.text)) for row in rows
        )


def test_operators_chain_without_materializing_results(spark):
    docs = apply_quality_rules(
        documents(spark, [(1, f"{UNIQUE_TEXTS[0]}\n{BENCHMARK_ITEM}")])
    )
    decontaminated_df = decontaminate(
        docs, spark.createDataFrame([(1, BENCHMARK_ITEM)], "item_id long, text string")
    )
    assert collect_multiset(decontaminated_df, "n_hit") == {(25,): 1}
    assert collect_multiset(encode(decontaminated_df, Vocabulary()), "round_trip") == {
        (True,): 1
    }
