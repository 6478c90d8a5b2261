"""Analyze technology stack changes across crawls. ``snapshots`` has one row per site and crawl.

A site has at most one snapshot per crawl regardless of its fetch count, so windows partitioned by site stay small.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from webstrata.functions.arrays import append_total_marker
from webstrata.operators.frames import unnest


def _crawl_date_window(*partition_cols: str) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy("crawl_date")


def _diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Add the site's previous snapshot, if any, and the technologies ``added`` and ``removed`` since then."""
    lag_cols = {
        "previous_crawl": F.lag("crawl_date").over(_crawl_date_window("site")),
        "previous": F.lag("technologies").over(_crawl_date_window("site")),
    }
    return snapshots.withColumns(lag_cols).withColumns(
        {
            "added": F.array_except("technologies", "previous"),
            "removed": F.array_except("previous", "technologies"),
        }
    )


def run_fluctuation(snapshots: DataFrame, responses: DataFrame) -> DataFrame:
    """Break down each crawl's change in total findings into new sites, lost sites and actual stack changes."""
    crawls = (
        responses.select("crawl_date")
        .distinct()
        .withColumn("preceding", F.lag("crawl_date").over(_crawl_date_window()))
    )
    size_aggs = {
        name: F.sum(F.size(name)).alias(name)
        for name in ("technologies", "previous", "added", "removed")
    }
    diff_counts = (
        _diff_snapshots(snapshots)
        .groupBy("crawl_date", "previous_crawl")
        .agg(*size_aggs.values())
    )
    in_both_crawls = F.col("previous_crawl").eqNullSafe(F.col("preceding"))

    def sum_if(name: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(name))), F.lit(0))

    crawl_totals = (
        crawls.join(diff_counts, "crawl_date", "left")
        .groupBy("crawl_date", "preceding")
        .agg(
            sum_if("technologies", F.lit(True)).alias("total"),
            sum_if("technologies", ~in_both_crawls).alias("from_new_sites"),
            sum_if("previous", in_both_crawls).alias("carried_over"),
            sum_if("added", in_both_crawls).alias("added"),
            sum_if("removed", in_both_crawls).alias("removed"),
        )
        .withColumn("previous_total", F.lag("total").over(_crawl_date_window()))
    )
    return crawl_totals.filter(F.col("preceding").isNotNull()).select(
        "crawl_date",
        F.col("preceding").alias("previous_crawl"),
        "total",
        "previous_total",
        "from_new_sites",
        (F.col("previous_total") - F.col("carried_over")).alias("from_lost_sites"),
        "added",
        "removed",
    )


def adoption_trend(snapshots: DataFrame) -> DataFrame:
    """Return the site count, share, previous share and first-time adopter count per technology and crawl."""
    is_first_use = F.col("crawl_date") == F.min("crawl_date").over(
        Window.partitionBy("site", "technology")
    )
    counts = (
        snapshots.select(
            "site",
            "crawl_date",
            F.explode(append_total_marker("technologies")).alias("technology"),
        )
        .withColumn("first_time", is_first_use)
        .groupBy("technology", "crawl_date")
        .agg(
            F.struct(
                F.count("*").alias("n_sites"),
                F.count_if("first_time").alias("n_first_time"),
            ).alias("counts")
        )
        .groupBy("technology")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("crawl_date", "counts"))).alias(
                "by_crawl"
            )
        )
    )
    # The totals row (null technology) covers every crawl, including those where a technology has no sites.
    totals = F.first(
        F.when(F.col("technology").isNull(), F.col("by_crawl")), True
    ).over(Window.partitionBy())
    dense_counts = (
        counts.withColumn("totals", totals)
        .filter(F.col("technology").isNotNull())
        .select(
            "technology", "by_crawl", F.explode("totals").alias("crawl_date", "crawl")
        )
        .withColumn("own", F.try_element_at("by_crawl", "crawl_date"))
        .select(
            "crawl_date",
            "technology",
            "own.*",
            F.col("crawl.n_sites").alias("all_sites"),
        )
        .fillna(0)
        .withColumn("share", F.col("n_sites") / F.col("all_sites"))
    )
    previous_share = (
        F.lag("share").over(_crawl_date_window("technology")).alias("previous_share")
    )
    return dense_counts.select(
        "crawl_date", "technology", "n_sites", "share", previous_share, "n_first_time"
    )


def build_usage_periods(snapshots: DataFrame) -> DataFrame:
    """Return one row per run of consecutive snapshots in which a site uses a technology (gaps and islands).

    ``valid_to`` is the crawl date of the first snapshot without the technology, or null while it is still in use.
    """
    numbered = snapshots.select(
        "site",
        "crawl_date",
        "technologies",
        F.row_number().over(_crawl_date_window("site")).alias("number"),
        F.lead("crawl_date").over(_crawl_date_window("site")).alias("next_crawl"),
    )
    return (
        unnest(
            numbered,
            ["site", "crawl_date", "number", "next_crawl"],
            "technologies",
            "technology",
        )
        .withColumn(
            "n_gaps",
            F.col("number")
            - F.row_number().over(_crawl_date_window("site", "technology")),
        )
        .groupBy("site", "technology", "n_gaps")
        .agg(
            F.min("crawl_date").alias("valid_from"),
            F.max_by("next_crawl", "crawl_date").alias("valid_to"),
            F.count("*").cast("int").alias("n_snapshots"),
        )
        .drop("n_gaps")
    )


def compute_period_changes(periods: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the new state of the usage periods closed, extended or opened by a single newer crawl's snapshots."""
    open_periods = (
        periods.filter(F.col("valid_to").isNull())
        .groupBy("site")
        .agg(
            F.collect_list(
                F.struct("technology", F.struct("valid_from", "n_snapshots"))
            ).alias("running")
        )
    )
    sites = snapshots.join(open_periods, "site", "left").withColumn(
        "running", F.map_from_entries("running")
    )
    affected_technologies = F.coalesce(
        F.array_union("technologies", F.map_keys("running")), "technologies"
    )
    period = F.try_element_at("running", "technology")
    in_use = F.array_contains("technologies", F.col("technology"))
    return sites.withColumn("technology", F.explode(affected_technologies)).select(
        "site",
        "technology",
        F.coalesce(period["valid_from"], "crawl_date").alias("valid_from"),
        F.when(~in_use, F.col("crawl_date")).alias("valid_to"),
        (F.coalesce(period["n_snapshots"], F.lit(0)) + in_use.cast("int")).alias(
            "n_snapshots"
        ),
    )


def count_migrations(snapshots: DataFrame, categories: DataFrame) -> DataFrame:
    """Count how often sites replaced a technology with another of the same category between consecutive snapshots."""
    changes = unnest(
        _diff_snapshots(snapshots),
        ["site", "crawl_date", "added"],
        F.concat("added", "removed"),
        "technology",
    )
    is_added = F.array_contains("added", F.col("technology"))
    migrations = (
        changes.join(categories.filter(F.col("category").isNotNull()), "technology")
        .groupBy("site", "crawl_date", "category")
        .agg(
            F.collect_list(F.when(~is_added, F.col("technology"))).alias("gone"),
            F.collect_list(F.when(is_added, F.col("technology"))).alias("new"),
        )
        .withColumn("from_technology", F.explode("gone"))
        .withColumn("to_technology", F.explode("new"))
        .groupBy("from_technology", "to_technology", "category")
        .agg(F.count("*").alias("n_moves"), F.count_distinct("site").alias("n_sites"))
    )
    unordered_pair_window = Window.partitionBy(
        F.sort_array(F.array("from_technology", "to_technology"))
    )
    return migrations.withColumn(
        "n_reverse", F.sum("n_moves").over(unordered_pair_window) - F.col("n_moves")
    )


def retention(snapshots: DataFrame) -> DataFrame:
    """Compute cohort retention per crawl, where a cohort is the sites first seen with a technology in the same crawl.

    A site missing from a crawl counts as neither retained nor churned.
    """
    timelines = snapshots.groupBy("site").agg(
        F.collect_list(F.struct("crawl_date", "technologies")).alias("timeline")
    )
    matching_snapshots = F.filter(
        "timeline",
        lambda snapshot: F.array_contains(
            snapshot["technologies"], F.col("technology")
        ),
    )
    return (
        timelines.withColumn(
            "technology",
            F.explode(F.array_distinct(F.flatten("timeline.technologies"))),
        )
        .withColumn("cohort", F.array_min(matching_snapshots["crawl_date"]))
        .select("technology", "cohort", F.inline("timeline"))
        .filter(F.col("crawl_date") >= F.col("cohort"))
        .groupBy("technology", "cohort", "crawl_date")
        .agg(
            F.count("*").alias("n_observed"),
            F.count_if(F.array_contains("technologies", F.col("technology"))).alias(
                "n_retained"
            ),
        )
        .withColumn("retention", F.col("n_retained") / F.col("n_observed"))
    )


def crawl_diff(
    snapshots: DataFrame, from_crawl: date | None, to_crawl: date | None
) -> DataFrame:
    """Return one row per site and technology ``added`` or ``removed`` between two crawls, for sites present in both."""
    crawls = {
        "from_crawl": F.lit(from_crawl).cast("date"),
        "to_crawl": F.lit(to_crawl).cast("date"),
    }
    old_snapshot, new_snapshot = (
        F.first(
            F.when(
                F.col("crawl_date") == crawl, F.struct("response_id", "technologies")
            ),
            ignorenulls=True,
        )
        for crawl in crawls.values()
    )
    before = F.col("old.technologies")
    after = F.col("new.technologies")
    return (
        snapshots.groupBy("site")
        .agg(old_snapshot.alias("old"), new_snapshot.alias("new"))
        .withColumn(
            "technology",
            F.explode(
                F.concat(F.array_except(after, before), F.array_except(before, after))
            ),
        )
        .select(
            "site",
            "technology",
            F.when(F.array_contains(after, F.col("technology")), "added")
            .otherwise("removed")
            .alias("change"),
            *(crawl.alias(name) for name, crawl in crawls.items()),
            F.col("old.response_id").alias("from_response_id"),
            F.col("new.response_id").alias("to_response_id"),
        )
    )
