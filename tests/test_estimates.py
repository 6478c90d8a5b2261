"""Approximate results stay within their error bounds, including when the sketches are too small to be exact."""

from collections import Counter, defaultdict

import pytest

from tests.helpers import rows, run_sql
from webstrata.operators import sketches
from webstrata.plans import estimates
from webstrata.plans.sql import build_statement

N_PAGES = 300_000


@pytest.fixture(scope="module")
def many_pages(spark):
    """Build three crawls with overlapping sites. Every third page loads a common script; the rest load unique ones."""
    return spark.range(N_PAGES).selectExpr(
        "id AS response_id",
        "date_add(date'2025-01-01', int(id div 100000)) AS crawl_date",
        "concat('s', id % 100000 + id div 100000 * 30000) AS site",
        "int(pmod(hash(id), 10000)) AS elapsed_ms",
        "array(struct('server' AS name, 'nginx' AS value)) AS headers",
        "if(id % 3 = 0, concat('common', int(sqrt(id % 10000))), concat('own', id)) AS src",
        "concat('<script src=\"', src, '?v=', id, '\"></script>') AS body",
    )


def assert_reach_is_close(actual, expected):
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row[2:] == pytest.approx(expected_row[2:], rel=0.05, abs=2)


def assert_heavy_hitters_are_close(actual, loads):
    total = sum(loads.values())
    assert {src for src, n_loads in loads.items() if n_loads >= total / 200} <= {
        src for src, *_ in actual
    }
    assert len({src for src, *_ in actual}) == len(actual) > 0
    for src, n_loads, total_loads in actual:
        assert (
            loads[src] >= total / 400
            and abs(n_loads - loads[src]) <= max(total / 400, 1)
            and total_loads == total
        )


def assert_quantiles_are_close(actual, pages):
    groups = defaultdict(list)
    for crawl_date, elapsed_ms, body in pages:
        if elapsed_ms is not None:
            groups[crawl_date, "elapsed_ms"].append(elapsed_ms)
        if body is not None:
            groups[crawl_date, "body_bytes"].append(len(body.encode()))
    assert [row[:2] for row in actual] == sorted(groups)
    for crawl_date, metric, n_values, *percentiles, max_value in actual:
        values = groups[crawl_date, metric]
        assert (n_values, max_value) == (len(values), max(values))
        for probability, percentile in zip((0.5, 0.9, 0.99), percentiles):
            assert percentile in values
            assert (
                sum(value < percentile for value in values)
                <= (probability + 0.005) * n_values + 1
            )
            assert (
                sum(value <= percentile for value in values)
                >= (probability - 0.005) * n_values - 1
            )


@pytest.mark.parametrize("tables", ["awkward", "sample"])
def test_estimates_are_close_to_exact_results(spark, folders, tables):
    folder = folders[tables]
    reach, loads, pages = (
        run_sql(folder, build_statement(name))
        for name in ("exact_reach", "exact_loads", "unique_pages")
    )
    assert_reach_is_close(rows(estimates.approx_tech_reach(spark, folder)), rows(reach))
    assert_heavy_hitters_are_close(
        rows(estimates.approx_heavy_scripts(spark, folder)), dict(rows(loads))
    )
    quantiles = rows(estimates.approx_fetch_quantiles(spark, folder))
    assert_quantiles_are_close(
        quantiles, rows(pages, "crawl_date", "elapsed_ms", "body")
    )


def test_reach_sketches_stay_small_and_accurate_at_high_cardinality(spark, many_pages):
    sketch_table = sketches.build_reach_sketches(many_pages).toArrow()
    expected = [
        (day, "Nginx", 100_000, 100_000 + 30_000 * n)
        for n, (day,) in enumerate(rows(sketch_table, "crawl_date"))
    ]
    assert_reach_is_close(
        rows(sketches.estimate_reach(spark.createDataFrame(sketch_table))), expected
    )
    assert all(len(sketch) < 40_000 for (sketch,) in rows(sketch_table, "summary"))


def test_finds_heavy_hitter_scripts_in_long_tail_distribution(many_pages, monkeypatch):
    monkeypatch.setattr(sketches, "SUMMARY_LANES", 1)
    loads = Counter(many_pages.select("src").toArrow()["src"].to_pylist())
    assert_heavy_hitters_are_close(
        rows(sketches.find_heavy_hitter_scripts(many_pages.drop("src"))), loads
    )


def test_quantiles_stay_within_error_bounds_on_large_input(many_pages):
    pages = rows(many_pages.select("crawl_date", "elapsed_ms", "body"))
    assert_quantiles_are_close(
        rows(sketches.estimate_fetch_quantiles(many_pages)), pages
    )
