"""Use mergeable, bounded-size sketches to estimate metrics that need a large shuffle to compute exactly."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from webstrata.functions import urls
from webstrata.operators.detect import BUILT_IN_DETECTOR, Detector
from webstrata.operators.features import with_features
from webstrata.operators.frames import unnest

# 2^15 registers: at most 32 KB per sketch, and a standard error of 0.6%.
HLL_LOG_REGISTERS = 15
QUANTILE_ACCURACY = 10_000
SUMMARY_LANES = 64


def build_reach_sketches(
    pages: DataFrame, detector: Detector = BUILT_IN_DETECTOR
) -> DataFrame:
    """Build one HyperLogLog sketch of sites per crawl and technology."""
    findings = unnest(
        detector.detect(pages), ["crawl_date", "site"], "technologies", "technology"
    )
    sketch = F.hll_sketch_agg(F.xxhash64("site"), HLL_LOG_REGISTERS)
    return findings.groupBy("crawl_date", "technology").agg(sketch.alias("summary"))


def estimate_reach(sketches: DataFrame) -> DataFrame:
    """Estimate each technology's per-crawl and cumulative distinct site counts from the sketches alone."""
    cumulative_sketch = F.hll_union_agg("summary").over(
        Window.partitionBy("technology").orderBy("crawl_date")
    )
    return sketches.select(
        "crawl_date",
        "technology",
        F.hll_sketch_estimate("summary").alias("sites_in_crawl"),
        F.hll_sketch_estimate(cumulative_sketch).alias("sites_to_date"),
    )


def find_heavy_hitter_scripts(
    pages: DataFrame, inverse_support: int = 200
) -> DataFrame:
    """Return every script source with at least ``1 / inverse_support`` of all loads, and none below half that share.

    Sources are hash-partitioned into buckets, each with its own frequent-items sketch, so no single task merges them
    all. Sketch error is less than a quarter of the threshold; the cutoff is three quarters of the threshold.
    """
    sources = F.array_remove(F.transform("script_sources", urls.without_query), "")
    loads = unnest(with_features(pages, ["script_sources"]), [], sources, "src")
    top_k = F.call_function(
        "approx_top_k",
        F.col("src"),
        F.lit(2 * inverse_support),
        F.lit(16 * inverse_support),
    )
    return (
        loads.groupBy(F.pmod(F.xxhash64("src"), F.lit(SUMMARY_LANES)))
        .agg(top_k.alias("top"), F.count("*").alias("lane_loads"))
        .withColumn("total_loads", F.sum("lane_loads").over(Window.partitionBy()))
        .select(F.inline("top").alias("src", "n_loads"), "total_loads")
        .filter(4 * inverse_support * F.col("n_loads") >= 3 * F.col("total_loads"))
    )


def estimate_fetch_quantiles(pages: DataFrame) -> DataFrame:
    """Estimate latency and page size percentiles per crawl, with the exact count and maximum."""
    metrics = pages.select(
        "response_id",
        "crawl_date",
        "elapsed_ms",
        F.octet_length("body").alias("body_bytes"),
    )
    value = F.col("value").cast("long")
    metric_stats = (
        metrics.distinct()
        .unpivot("crawl_date", ["elapsed_ms", "body_bytes"], "metric", "value")
        .filter(value.isNotNull())
        .groupBy("crawl_date", "metric")
        .agg(
            F.count("*").alias("n_values"),
            F.percentile_approx(value, [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias(
                "percentiles"
            ),
            F.max(value).alias("max_value"),
        )
    )
    percentiles = (
        F.col("percentiles")[index].alias(name)
        for index, name in enumerate(("p50", "p90", "p99"))
    )
    return metric_stats.select(
        "crawl_date", "metric", "n_values", *percentiles, "max_value"
    )
