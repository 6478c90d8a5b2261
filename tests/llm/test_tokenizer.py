import random
import struct
from collections import Counter

import pytest

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    collect_multiset,
    documents,
    edge_case_documents,
    with_conflicting_columns,
)
from webstrata.llm.tokenizer import decode, encode
from webstrata.llm.vocabulary import WORD_BOUNDARY_MARKER, Vocabulary


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary()


def retyped(vocabulary, output_dir, model_type: int) -> Vocabulary:
    """Copy the vocabulary with a different model type, set by appending a protobuf field that overrides the original.

    Whitespace pieces get a typical score because -1e9 absorbs all other scores in SentencePiece's float32 sums.
    """
    model_proto = vocabulary.processor.serialized_model_proto().replace(
        struct.pack("<f", -1e9), struct.pack("<f", -300.5)
    )
    path = output_dir / "retyped.model"
    path.write_bytes(model_proto + bytes([0x12, 2, 0x18, model_type]))
    return Vocabulary(str(path))


def assert_same_ids(result, records, vocabulary):
    expected = Counter(
        (doc_id, None if text is None else tuple(vocabulary.processor.encode(text)))
        for doc_id, text in records
    )
    assert collect_multiset(result, "doc_id", "token_ids") == expected


def test_random_and_edge_case_rows_match_sentencepiece_and_round_trip(
    spark, vocabulary
):
    rng, pieces = random.Random(0), [
        piece.replace(WORD_BOUNDARY_MARKER, " ") for piece in vocabulary.ids
    ]
    pieces += [
        " ",
        "  ",
        " " * 19,
        "\n",
        "\t",
        "aaaa",
        "====",
        "🦜",
        "<s>",
        "<0x41>",
        "e",
        "in",
    ] * 1_500
    records = [
        (n, "".join(rng.choices(pieces, k=rng.randint(0, 40)))) for n in range(3_000)
    ] + edge_case_documents()
    result = encode(with_conflicting_columns(documents(spark, records)), vocabulary)
    assert_same_ids(result, records, vocabulary)
    assert result.filter(
        "round_trip AND n_tokens = coalesce(size(token_ids), 0)"
    ).count() == len(records)
    assert collect_multiset(
        decode(result.drop("text"), vocabulary), "doc_id", "text"
    ) == Counter(records)
    assert_conflicting_columns_preserved(result, "token_ids")


def test_unigram_model_selects_highest_scoring_segmentation(
    spark, vocabulary, tmp_path
):
    unigram = retyped(vocabulary, tmp_path, 1)
    rng = random.Random(1)
    syllables = ["inter", "nation", "al", "the", "re", "ing", "s", "on"]
    records = [
        (n, "".join(rng.choices(syllables, k=rng.randint(1, 6)))) for n in range(500)
    ]
    assert any(
        unigram.processor.encode(text) != vocabulary.processor.encode(text)
        for _, text in records
    )
    assert_same_ids(encode(documents(spark, records), unigram), records, unigram)


def test_rejects_unsupported_model_type(spark, vocabulary, tmp_path):
    with pytest.raises(ValueError, match="unigram and BPE"):
        encode(documents(spark, []), retyped(vocabulary, tmp_path, 4))


def test_literal_word_boundary_marker_fails_round_trip(spark, vocabulary):
    assert (
        not encode(documents(spark, [(1, f"a{WORD_BOUNDARY_MARKER}b")]), vocabulary)
        .first()
        .round_trip
    )


def test_decodes_special_and_invalid_token_ids(spark, vocabulary):
    hello_id = vocabulary.ids[f"{WORD_BOUNDARY_MARKER}Hello"]
    lead_byte_id = vocabulary.byte_ids[0xC3]
    rows = [
        ([1, hello_id, 2],),
        ([hello_id, lead_byte_id],),
        ([hello_id, None, 10**6],),
        ([],),
        (None,),
    ]
    decoded = decode(
        spark.createDataFrame(rows, "token_ids array<int>"), vocabulary
    ).collect()
    assert [row.text for row in decoded] == ["Hello", "Hello�", "Hello ⁇  ⁇ ", "", None]


def test_empty_input(spark, vocabulary):
    assert decode(encode(documents(spark, []), vocabulary), vocabulary).collect() == []
