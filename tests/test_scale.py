"""Tests for physical plans and skew handling, which small inputs would not otherwise exercise."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import physical_plan, rows
from webstrata.dataset import Dataset
from webstrata.operators import (
    catalog,
    crawls,
    detect,
    discovery,
    graphs,
    market,
    rendering,
)
from webstrata.operators.frames import (
    top_n_per_group,
    join_lookup,
    prefilter,
    salted_join,
    build_key_prefilter,
)
from webstrata.operators.pages import get_latest_records, select_pages
from webstrata.sources import schemas
from webstrata.sources.store import Store, Table
from webstrata.sources.tables import read_table, repartition_if_small
from webstrata.sources.workspace import stage
from webstrata.streaming.changes import with_previous


@pytest.fixture(scope="module")
def data(spark, folders):
    return Dataset(spark, folders["sample"])


@pytest.fixture(scope="module")
def pages(data):
    """Return pages without the small-table repartition, so plans match those of a large table."""
    return select_pages(data.responses)


@pytest.fixture
def cluster(spark):
    """Return a session that simulates large-table planning, with auto-broadcast off and low skew thresholds."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "10k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "10k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    return session


def shuffled_columns(df) -> set[str]:
    plan = df._sc._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan))
        )
    )


def test_detection_is_single_pass_and_jvm_only(pages):
    plan = physical_plan(detect.findings(pages))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all(coalesce(body") == 1
    assert "GreaterThanOrEqual(status,200)" in plan


def test_catalog_matching_is_single_pass(data, pages):
    for df in (
        detect.findings(pages, data.catalog),
        discovery.find_unknown_sources(pages, data.catalog),
    ):
        plan = physical_plan(df)
        assert "Exchange" not in plan
        assert (
            plan.count("regexp_extract_all(coalesce(body")
            == plan.count("ArrowEvalPython")
            == 1
        )


def test_header_only_queries_prune_body_column(data, pages):
    reports = (
        report(data.responses)
        for report in (crawls.fetch_yield, crawls.proxy_effect, crawls.coverage_bias)
    )
    for df in (
        detect.findings(pages, detect.BUILT_IN_DETECTOR.only("header")),
        *reports,
    ):
        assert "body" not in physical_plan(df)


def test_html_is_never_shuffled(spark, data, pages):
    renders_df = read_table(spark, data.path("renders"), schemas.RENDERS)
    for df in (
        detect.detect_site_stacks(pages),
        detect.build_crawl_snapshots(pages, data.catalog),
        catalog.extract_evidence(pages, data.catalog),
        rendering.triage(pages),
        rendering.build_hybrid_profiles(pages, renders_df),
        rendering.render_gain(pages, renders_df, data.catalog),
        market.compute_version_usage(pages),
    ):
        shuffled = shuffled_columns(df)
        assert shuffled and not shuffled & {
            "body",
            "dom",
            "tokens",
            "script_parts",
            "texts",
        }
        assert not re.search("Cartesian|NestedLoop", physical_plan(df))


def test_repartitions_only_small_tables_with_few_files(spark):
    cores = spark.sparkContext.defaultParallelism
    assert "Exchange" not in physical_plan(
        repartition_if_small(stage(spark.range(100, numPartitions=cores)))
    )
    assert "Exchange" not in physical_plan(
        repartition_if_small(spark.range(10**12, numPartitions=1))
    )
    assert (
        repartition_if_small(
            stage(spark.range(100, numPartitions=1))
        ).rdd.getNumPartitions()
        == cores
    )


def test_top_n_per_group_limits_rows_before_shuffle(pages):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        physical_plan(top_n_per_group(pages, 3, ["site"], ["fetched_at"])),
    )


@pytest.mark.parametrize(
    ("words", "most_kept"), [(1, 20_000), (256, 2_000), (1 << 22, 1_005)]
)
def test_prefilter_has_no_false_negatives_even_when_saturated(spark, words, most_kept):
    input_df = spark.range(20_000)
    keys_df = spark.range(0, 20_000, 20)
    retained_keys = {
        key for (key,) in rows(prefilter(input_df, keys_df, "id", words=words))
    }
    dropped_keys = {
        key
        for (key,) in rows(prefilter(input_df, keys_df, "id", words=words, invert=True))
    }
    assert (
        set(range(0, 20_000, 20)) <= retained_keys and len(retained_keys) <= most_kept
    )
    assert dropped_keys == set(range(20_000)) - retained_keys


def test_skipping_older_pages_preserves_detected_stacks(pages):
    assert rows(detect.detect_site_stacks(pages)) == rows(
        get_latest_records(detect.BUILT_IN_DETECTOR.detect(pages), "technologies")
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_distributes_hot_key_and_matches_unsalted_join(cluster, how):
    facts_df = cluster.range(30_000).selectExpr(
        "id", "CASE WHEN id % 3 = 0 THEN 7 WHEN id % 50 > 0 THEN id END AS key"
    )
    lookup_df = cluster.range(20_000).selectExpr("id AS key", "-id AS value")
    joined_df = salted_join(facts_df, lookup_df, "key", how, rows_per_lane=200)
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key", how))
    partition_counts_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == 7).alias("n_hot")
    )
    assert max(rows(partition_counts_df, "n_hot")) < (3_000,)


@pytest.mark.parametrize(
    ("max_rows", "join"), [(100, "BroadcastHashJoin [key"), (99, "SortMergeJoin [key")]
)
def test_lookup_is_broadcast_only_within_row_limit(cluster, max_rows, join):
    facts_df = cluster.range(1_000).selectExpr("id % 200 AS key")
    lookup_df = cluster.range(100).toDF("key")
    joined_df = join_lookup(facts_df, lookup_df, "key", max_rows)
    assert (
        next(line for line in physical_plan(joined_df).splitlines() if "Inner" in line)
        .lstrip(" +-")
        .startswith(join)
    )
    assert rows(joined_df) == rows(facts_df.join(lookup_df, "key"))


def test_merge_shuffles_only_stored_rows_with_matching_keys(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    table = Table("numbers", "id bigint, n bigint", key=("id",))
    for _ in range(2):
        store.commit({table: spark.range(9).selectExpr("id", "id AS n")})
    plan = physical_plan(store.read(table, build_key_prefilter(spark.range(1), "id")))
    assert plan.index("partial_max_by") < plan.index("LeftSemi")


def test_hot_redirect_target_triggers_skew_join(cluster):
    pointers_df = cluster.range(1, 60_000).selectExpr(
        "id", "if(id % 2 = 0, 0, -id) AS next"
    )
    resolved_df = graphs.follow_pointers(
        pointers_df.select("id"), pointers_df, max_hops=3
    )
    assert len(resolved_df.collect()) == 59_999
    assert "skew=true" in physical_plan(resolved_df)


def test_with_previous_matches_lag_for_hot_site_across_range_partitions(cluster):
    df = cluster.range(9_000).selectExpr(
        "id AS response_id",
        "if(id % 3 = 0, 'hot', string(id % 500)) AS site",
        "timestamp_seconds(id % 7) AS fetched_at",
    )
    site_window = Window.partitionBy("site").orderBy("fetched_at", "response_id")
    expected_df = df.select(
        "response_id", F.lag("response_id").over(site_window).alias("before")
    )
    actual_df = with_previous(df, "response_id").select(
        "response_id", F.col("previous.response_id").alias("before")
    )
    assert rows(actual_df) == rows(expected_df)
