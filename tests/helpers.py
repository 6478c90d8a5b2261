"""Helpers for building small test inputs and comparing results."""

from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from webstrata.operators.pages import select_pages

START = datetime(2025, 1, 6, tzinfo=UTC)

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")
COLUMNS = {
    "domains": {"root_domain": _TEXT, "list_name": _TEXT, "added_at": _TIME},
    "responses": {
        "response_id": _LONG,
        "crawl_date": pa.date32(),
        "domain": _TEXT,
        "fetched_at": _TIME,
        "stored_at": _TIME,
        "via_proxy": pa.bool_(),
        "elapsed_ms": _INT,
        "status": _INT,
        "error": _TEXT,
        "headers": pa.list_(pa.struct({"name": _TEXT, "value": _TEXT})),
        "body": _TEXT,
    },
    "renders": {
        "render_id": _LONG,
        "response_id": _LONG,
        "rendered_at": _TIME,
        "error": _TEXT,
        "dom": _TEXT,
    },
    "redirects": {
        "from_host": _TEXT,
        "to_host": _TEXT,
        "status": _INT,
        "seen_at": _TIME,
    },
    "known_stacks": {"domain": _TEXT, "technology": _TEXT, "checked_at": _TIME},
    "signatures": dict.fromkeys(
        ["sig_id", "technology", "vector", "field", "needle"], _TEXT
    )
    | {"confidence": _INT},
    "signature_edits": {"edit_id": _LONG, "edited_at": _TIME, "line": _TEXT},
    "implications": {"technology": _TEXT, "implies": _TEXT},
    "tech_categories": {"technology": _TEXT, "category": _TEXT},
    "suffixes": {"suffix": _TEXT, "kind": _TEXT},
    "pages": {"page_id": _LONG, "url": _TEXT, "html": _TEXT},
}


def at(**offset) -> datetime:
    """Return the timestamp at the given offset from the start of the first crawl."""
    return START + timedelta(**offset)


def make_attempt(
    response_id: int, domain: str | None = "shop.test", body: str | None = "", **columns
) -> dict:
    """Build a ``responses`` row, defaulting to a successful attempt in the first crawl."""
    fetched_at = columns.get("fetched_at", START)
    defaults = {
        "crawl_date": date(2025, 1, 6),
        "fetched_at": fetched_at,
        "stored_at": fetched_at,
        "status": 200,
    }
    return (
        defaults
        | {"response_id": response_id, "domain": domain, "body": body}
        | columns
    )


def scripts(*urls: str) -> str:
    """Build HTML with one script tag per URL."""
    return "".join(f'<script src="{url}"></script>' for url in urls)


def make_arrow_table(table_name: str, records) -> pa.Table:
    """Build an Arrow table from dicts or tuples using the named input table's schema."""
    columns = COLUMNS[table_name]
    records = [
        record if isinstance(record, dict) else dict(zip(columns, record))
        for record in records
    ]
    return pa.Table.from_pylist(records, pa.schema(columns))


def make_df(spark, table_name: str, records) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, records))


def write_file(path: Path, table_name: str, records) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(table_name, records), path)
    return str(path)


def read_output_lines(output_dir: Path) -> list[str]:
    """Return the sorted lines of all text part files in a Spark output directory."""
    return sorted(
        line
        for file in output_dir.glob("part-*")
        for line in file.read_text().splitlines()
    )


def pages_from_attempts(spark, attempts) -> DataFrame:
    return select_pages(make_df(spark, "responses", attempts))


def pages_from_bodies(spark, bodies) -> DataFrame:
    """Build one shop.test page per body, with response ids starting at 0."""
    return pages_from_attempts(
        spark, [make_attempt(i, body=body) for i, body in enumerate(bodies)]
    ).repartition(8)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        # DuckDB's cache of small chunks sometimes fails an internal assertion on dictionary-encoded columns.
        connection.execute("SET enable_caching_operators = false")
        for table_name in COLUMNS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return pa.table(connection.sql(query))


def rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as a sorted list of tuples."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    records = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(
        records,
        key=lambda row: [
            (value is not None, value) for value in row if not isinstance(value, float)
        ],
    )


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    sort_keys = [
        (field.name, "ascending")
        for field in expected.schema
        if field.type != pa.float64()
    ]
    actual_rows, expected_rows = (
        table.sort_by(sort_keys).to_pylist() for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        if actual_row != expected_row:
            approx_floats = {
                name: pytest.approx(value, rel=1e-9)
                for name, value in expected_row.items()
                if isinstance(value, float)
            }
            assert actual_row == expected_row | approx_floats
    assert len(actual_rows) == len(expected_rows)


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
