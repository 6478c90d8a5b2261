"""Validate and enrich the crawl list, and select the sites that are due for a crawl."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions.arrays import join_with_commas, sorted_distinct_names, or_empty
from webstrata.functions.text import lower
from webstrata.functions.times import micros, micros_between
from webstrata.operators.frames import join_lookup, salted_join
from webstrata.operators.pages import is_successful, with_site
from webstrata.sources.workspace import materialize

MAX_HOST_LENGTH = 253
CATEGORY_COLUMNS = ("cms", "server", "cdn", "language", "framework", "analytics")
STALE_AFTER = timedelta(days=14)

_LABEL_PATTERN = r"(?!-)[\p{L}0-9-]{1,63}+(?<!-)"
_HOST_PATTERN = rf"^{_LABEL_PATTERN}(?:\.{_LABEL_PATTERN})++\z"


def _normalized_host() -> Column:
    return lower(F.trim(F.coalesce("root_domain", F.lit(""))))


def _classify_host(host: Column) -> Column:
    return (
        F.when(host == "", "missing")
        .when(F.length(host) > MAX_HOST_LENGTH, "too_long")
        .when(host.rlike(_HOST_PATTERN), "ok")
        .otherwise("malformed")
    )


def validate_hosts(domains: DataFrame) -> DataFrame:
    """Return one row per trimmed, lowercased host, with a ``verdict`` of ok, missing, too_long or malformed."""
    verdict = _classify_host(F.col("host"))
    return (
        domains.groupBy(_normalized_host().alias("host"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("list_name").alias("n_lists"),
            F.min("added_at").alias("first_added_at"),
        )
        .select("host", verdict.alias("verdict"), "n_rows", "n_lists", "first_added_at")
    )


def select_sites_to_crawl(
    domains: DataFrame, responses: DataFrame, stale_after: timedelta = STALE_AFTER
) -> DataFrame:
    """Return valid listed sites that are new, failed their last attempt, or have no success within ``stale_after``.

    Age is measured from the latest attempt in ``responses``, so the result does not depend on wall-clock time.
    """
    attempts = with_site(responses.filter(F.col("domain").isNotNull()))
    sort_key = F.struct("fetched_at", "response_id")
    history = materialize(
        attempts.groupBy("site").agg(
            F.max(sort_key).alias("last_attempt"),
            F.max(F.when(is_successful(), sort_key)).alias("last_success"),
        )
    )
    is_failing = ~F.col("last_attempt").eqNullSafe(F.col("last_success"))
    failures = attempts.filter(~is_successful()).select(
        "site", "fetched_at", "response_id"
    )
    consecutive_failures = (
        salted_join(failures, history.filter(is_failing), "site")
        .filter(F.col("last_success").isNull() | (sort_key > F.col("last_success")))
        .groupBy("site")
        .agg(F.count_distinct("response_id").alias("n_failures"))
    )
    latest_fetched_at = responses.agg(F.max("fetched_at")).scalar()
    reason = (
        F.when(F.col("last_attempt").isNull(), "new")
        .when(is_failing, "failing")
        .when(
            micros_between("last_success.fetched_at", latest_fetched_at)
            > micros(stale_after),
            "stale",
        )
    )
    valid_sites = (
        validate_hosts(domains)
        .filter(F.col("verdict") == "ok")
        .select(F.col("host").alias("site"))
    )
    return (
        valid_sites.join(history, "site", "left")
        .join(consecutive_failures, "site", "left")
        .select(
            "site",
            reason.alias("reason"),
            F.coalesce("n_failures", F.lit(0)).alias("n_failures"),
            F.col("last_attempt.fetched_at").alias("last_attempt_at"),
            F.col("last_success.fetched_at").alias("last_success_at"),
        )
        .filter(F.col("reason").isNotNull())
    )


def enrich_list(
    domains: DataFrame, responses: DataFrame, findings: DataFrame, categories: DataFrame
) -> DataFrame:
    """Add ``site`` and ``state`` to each list entry, plus technologies by category if the state is "profiled".

    The other states are "invalid", "unreached" and "not_crawled". ``findings`` has one row per site and technology.
    """
    category_column = F.when(
        F.col("category").isin(*CATEGORY_COLUMNS), F.col("category")
    ).alias("column")
    category_lookup = (
        findings.select("technology").distinct().join(categories, "technology", "left")
    )
    categorized = join_lookup(
        findings, category_lookup.select("technology", category_column), "technology"
    )
    stacks = categorized.groupBy("site").agg(
        F.collect_list(F.struct("technology", "column")).alias("found")
    )
    crawled_sites = (
        with_site(responses)
        .groupBy("site")
        .agg(F.max(F.when(is_successful(), F.col("fetched_at"))).alias("at"))
    )
    sites = crawled_sites.join(stacks, "site", "left").select(
        "site", F.struct("at", "found").alias("crawled")
    )

    is_valid = _classify_host(F.col("site")) == "ok"
    detected = or_empty("crawled.found")
    is_profiled = is_valid & F.col("crawled.at").isNotNull()
    state = (
        F.when(~is_valid, "invalid")
        .when(is_profiled, "profiled")
        .when(F.col("crawled").isNotNull(), "unreached")
    )

    def format_technologies(category: str | None) -> Column:
        return join_with_commas(
            sorted_distinct_names(
                F.filter(detected, lambda entry: entry["column"].eqNullSafe(category))[
                    "technology"
                ]
            )
        )

    profile = {"fetched_at": F.col("crawled.at"), "n_technologies": F.size(detected)}
    profile |= {
        category: format_technologies(category) for category in CATEGORY_COLUMNS
    } | {"other_technologies": format_technologies(None)}
    return (
        salted_join(
            domains.withColumn("site", _normalized_host()), sites, "site", "left"
        )
        .select(*domains.drop("site").columns, "site", "crawled")
        .withColumn("state", state.otherwise("not_crawled"))
        .withColumns(
            {name: F.when(is_profiled, value) for name, value in profile.items()}
        )
        .drop("crawled")
    )
