"""Crawl metrics: fetch outcomes, latency and coverage. Only the technology totals parse HTML."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webstrata.functions.arrays import append_total_marker
from webstrata.operators.detect import BUILT_IN_DETECTOR
from webstrata.operators.pages import refused, select_pages, is_successful, with_site

ALL_CRAWLS = "all"


def compute_technology_totals(responses: DataFrame) -> DataFrame:
    """Count profiles, findings and distinct technologies per crawl and across all crawls.

    Every crawl gets a row, even if it has no pages. The ``all`` row is present even for empty input.
    """
    crawl = F.col("crawl_date").cast("string")
    profiles = BUILT_IN_DETECTOR.detect(select_pages(responses))
    stack_counts = profiles.groupBy("crawl_date", "technologies").agg(
        F.count("*").alias("n")
    )
    crawls = responses.select("crawl_date").distinct()
    exploded = (
        stack_counts.unionByName(crawls, allowMissingColumns=True)
        .select(
            F.explode(F.array(crawl, F.lit(ALL_CRAWLS))).alias("crawl"),
            "technologies",
            "n",
        )
        .unionByName(
            responses.sparkSession.range(1).select(F.lit(ALL_CRAWLS).alias("crawl")),
            allowMissingColumns=True,
        )
        .select(
            "crawl",
            "n",
            "technologies",
            F.explode_outer(append_total_marker("technologies")).alias("technology"),
        )
    )

    def sum_counts_if(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    is_profile = F.col("technology").isNull()
    stack_size = F.array_size("technologies")
    totals = exploded.groupBy("crawl").agg(
        sum_counts_if(is_profile).alias("n_profiles"),
        sum_counts_if(stack_size == 0).alias("n_empty"),
        sum_counts_if(~is_profile).alias("total"),
        F.size(F.collect_set("technology")).cast("long").alias("n_distinct"),
        F.max(stack_size).alias("max_technologies"),
    )
    return totals.withColumn("mean_technologies", F.try_divide("total", "n_profiles"))


def fetch_yield(responses: DataFrame) -> DataFrame:
    """Return the attempt count, site count, share of attempts and total elapsed time per crawl and outcome."""
    outcome = F.when(is_successful(), "ok").otherwise(
        F.coalesce(
            F.concat(F.lit("http_"), F.col("status").cast("string")),
            "error",
            F.lit("unknown"),
        )
    )
    attempts = with_site(responses).select(
        "response_id", "crawl_date", "site", "elapsed_ms", outcome.alias("outcome")
    )
    counts = (
        attempts.distinct()
        .groupBy("crawl_date", "outcome")
        .agg(
            F.count("*").alias("n_attempts"),
            F.count_distinct("site").alias("n_sites"),
            F.coalesce(F.sum("elapsed_ms"), F.lit(0)).alias("total_ms"),
        )
    )
    share = F.col("n_attempts") / F.sum("n_attempts").over(
        Window.partitionBy("crawl_date")
    )
    return counts.select(
        "crawl_date",
        "outcome",
        "n_attempts",
        "n_sites",
        share.alias("share"),
        "total_ms",
    )


def proxy_effect(responses: DataFrame) -> DataFrame:
    """Count the sites in each crawl that failed directly but were recovered through the proxy.

    Also reports the mean latency of successful direct and proxied requests.
    """
    attempts = with_site(responses.dropna(subset=["domain", "via_proxy"])).select(
        "response_id",
        "crawl_date",
        "site",
        "via_proxy",
        "elapsed_ms",
        is_successful().alias("ok"),
    )

    def aggregate_route_stats(uses_route: Column) -> Column:
        elapsed = F.when(uses_route & F.col("ok"), F.col("elapsed_ms"))
        return F.struct(
            F.bool_or(uses_route).alias("tried"),
            F.bool_or(uses_route & F.col("ok")).alias("reached"),
            F.sum(elapsed).alias("total_ms"),
            F.count(elapsed).alias("n_timed"),
        )

    site_stats = (
        attempts.distinct()
        .groupBy("crawl_date", "site")
        .agg(
            aggregate_route_stats(~F.col("via_proxy")).alias("direct"),
            aggregate_route_stats(F.col("via_proxy")).alias("proxy"),
        )
    )
    direct_failed = F.col("direct.tried") & ~F.col("direct.reached")
    return site_stats.groupBy("crawl_date").agg(
        F.count_if(direct_failed).alias("n_direct_failed"),
        F.count_if(direct_failed & F.col("proxy.tried")).alias("n_proxied"),
        F.count_if(direct_failed & F.col("proxy.reached")).alias("n_recovered"),
        F.try_divide(F.sum("direct.total_ms"), F.sum("direct.n_timed")).alias(
            "direct_mean_ms"
        ),
        F.try_divide(F.sum("proxy.total_ms"), F.sum("proxy.n_timed")).alias(
            "proxy_mean_ms"
        ),
    )


def coverage_bias(responses: DataFrame) -> DataFrame:
    """Count the sites that returned only error responses, per crawl and header-detected technology."""
    header_detections = BUILT_IN_DETECTOR.only("header").detect(
        with_site(responses.dropna(subset=["domain", "status"]))
    )
    # There are few header rules, so collect_set stays small regardless of a site's response count.
    sites = header_detections.groupBy("crawl_date", "site").agg(
        F.array_distinct(F.flatten(F.collect_set("technologies"))).alias(
            "technologies"
        ),
        (~F.bool_or(is_successful())).alias("unprofiled"),
        F.bool_or(refused()).alias("refused"),
    )
    return (
        sites.withColumn("technology", F.explode("technologies"))
        .groupBy("crawl_date", "technology")
        .agg(
            F.count("*").alias("n_sites"),
            F.count_if("unprofiled").alias("n_unprofiled"),
            F.count_if(F.col("unprofiled") & F.col("refused")).alias("n_refused"),
        )
        .withColumn("unprofiled_share", F.col("n_unprofiled") / F.col("n_sites"))
    )
