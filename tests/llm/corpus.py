"""Small test corpora. All texts are synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
PAGES = pa.schema({"page_id": pa.int64(), "url": pa.string(), "html": pa.string()})

# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "_result _RESULT_ text_hash line number place block size start end offset digest host found label word count shard "
    "node spans items kept score predicted lang_pred n_words n_lines n_removed n_chars token_ids payload head sha256"
).split()


def documents(spark, records, schema: pa.Schema = DOCUMENT_SCHEMA) -> DataFrame:
    """Build a multi-partition DataFrame from tuples. Omitted trailing columns are null."""
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    return spark.createDataFrame(table).repartition(3)


def pages(spark, records) -> DataFrame:
    return documents(spark, records, PAGES)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(
    df: DataFrame, *overwritten_columns: str
) -> None:
    """Assert that each conflicting column appears once and that only ``overwritten_columns`` changed."""
    assert len({name.lower() for name in df.columns}) == len(df.columns)
    row = df.first()
    assert {name for name in CONFLICTING_COLUMNS if row[name] != "extra"} == set(
        overwritten_columns
    )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as a multiset of tuples, converting list values to tuples."""
    rows = df.select(*columns).collect()
    return Counter(
        tuple(tuple(value) if isinstance(value, list) else value for value in row)
        for row in rows
    )


def prose(seed, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(n_words)
    )


def edge_case_documents(long_text_words: int = 30_000) -> list[tuple]:
    """Build records with null and duplicate ids, duplicate rows, and null, empty, blank, non-ASCII and long texts."""
    shared_text = prose("shared", 60)
    long_text = prose("long", long_text_words)
    return [
        (1001, None),
        (1002, ""),
        (1003, " \t\r\n\n\x0b\x0c "),
        (None, None),
        (None, shared_text),
        (None, prose("unnamed", 40)),
        (1004, shared_text),
        (1004, shared_text),
        (1004, prose("same id", 40)),
        (1005, shared_text.upper()),
        (-7, f"日本語のテキスト 😀 İstanbul ÀÉ ß\x00z {shared_text}"),
        (2**62, f"{shared_text}\r\n{shared_text}\n"),
        (1006, long_text),
        (1007, f"{long_text} x"),
        (1008, "z" * 3 * long_text_words),
    ]
