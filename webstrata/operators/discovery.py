"""Discover scripts, products, signatures and implications that are missing from the catalog."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from webstrata.functions import urls
from webstrata.functions.arrays import to_search_text, append_total_marker
from webstrata.functions.headers import header_value
from webstrata.operators.catalog import Catalog, scoped_text
from webstrata.operators.counting import symmetrize_pairs, lift, count_pairs
from webstrata.operators.features import script_values, with_features
from webstrata.operators.frames import top_n_per_group, prefilter, unnest
from webstrata.operators.pages import get_latest_records, prefilter_latest_records
from webstrata.operators.validation import audits
from webstrata.sources.workspace import materialize

BANNER_HEADERS = ("server", "x-powered-by")
_TOKEN_PATTERN = r"(?<![a-z0-9_])[a-z0-9_]{4,60}+(?![a-z0-9_])"


def find_unknown_sources(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Return ``site``, ``fetched_at`` and ``src`` (query string removed) for each script whose URL matches no rule."""
    sources = unnest(
        with_features(pages, ["script_sources"]),
        ["site", "fetched_at"],
        "script_sources",
        "src",
    )
    unmatched = catalog.unknown(sources, scoped_text("script", F.col("src")))
    return unmatched.select(
        "site", "fetched_at", urls.without_query(F.col("src")).alias("src")
    ).filter(F.col("src") != "")


def get_top_unknown_sources(
    pages: DataFrame, catalog: Catalog, top_n: int = 100
) -> DataFrame:
    """Return the ``top_n`` unknown script sources, ranked by distinct site count."""
    order = (F.desc("n_sites"), "src")
    counts = (
        find_unknown_sources(pages, catalog)
        .groupBy("src")
        .agg(F.count_distinct("site").alias("n_sites"))
    )
    return (
        counts.orderBy(*order)
        .limit(top_n)
        .withColumn("place", F.row_number().over(Window.orderBy(*order)))
    )


def count_banners(pages: DataFrame) -> DataFrame:
    """Count sites per ``banner`` and ``origin`` (a header name or "generator"), using each site's latest page."""
    values = F.array(
        *(header_value(F.col("headers"), name) for name in BANNER_HEADERS), "generator"
    )
    banners = F.arrays_zip(
        F.lit([*BANNER_HEADERS, "generator"]).alias("origin"), values.alias("banner")
    )
    sites = get_latest_records(
        with_features(prefilter_latest_records(pages), ["generator"]).withColumn(
            "banners", banners
        ),
        "banners",
    )
    return (
        sites.select(F.inline("banners"))
        .groupBy("origin", "banner")
        .agg(F.count("*").alias("n_sites"))
    )


def find_unknown_banners(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Count sites whose banner matches no rule, per origin and product (the banner's first word)."""
    origin, banner = F.col("origin"), F.col("banner")
    vector = F.when(origin == "generator", "generator").otherwise("header")
    return (
        catalog.unknown(count_banners(pages), scoped_text(vector, banner, origin))
        .withColumn("product", F.regexp_extract(F.trim(banner), "^[^ /]*", 0))
        .filter(F.col("product") != "")
        .groupBy("origin", "product")
        .agg(F.sum("n_sites").alias("n_sites"), F.min("banner").alias("example"))
    )


def mine_signatures(
    pages: DataFrame,
    known_stacks: DataFrame,
    top_n: int = 5,
    min_sites: int = 3,
    min_percent: int = 90,
) -> DataFrame:
    """Return each technology's top script tokens by recall on audited sites, with at least ``min_percent`` precision."""
    audited = audits(known_stacks)
    tokens = F.array_distinct(
        F.regexp_extract_all(
            to_search_text(script_values(names=False)), F.lit(_TOKEN_PATTERN), 0
        )
    )
    tokenized = with_features(
        prefilter_latest_records(pages, among=audited), ["script_parts"]
    ).withColumn("tokens", tokens)
    sites = materialize(
        get_latest_records(tokenized, "tokens")
        .join(audited, "site")
        .select("tokens", "known")
    )

    site_tokens = sites.select(F.explode("tokens").alias("token"), "known")
    frequent_tokens = materialize(
        site_tokens.groupBy("token")
        .agg(F.count("*").alias("n_token"))
        .filter(F.col("n_token") >= min_sites)
    )
    # Most tokens are one-off identifiers; drop them before exploding the labels multiplies the row count.
    candidates = (
        prefilter(site_tokens, frequent_tokens, "token")
        .select("token", F.explode("known").alias("technology"))
        .groupBy("technology", "token")
        .agg(F.count("*").alias("n_both"))
        .join(frequent_tokens, "token")
        .filter(
            (F.col("n_both") >= min_sites)
            & (100 * F.col("n_both") >= min_percent * F.col("n_token"))
        )
    )
    site_counts = (
        sites.select(F.explode("known").alias("technology"))
        .groupBy("technology")
        .count()
    )
    top_tokens = top_n_per_group(
        candidates,
        top_n,
        by=["technology"],
        order=[F.desc("n_both"), "n_token", "token"],
    )
    recall = (F.col("n_both") / F.col("count")).alias("recall")
    return top_tokens.join(site_counts, "technology").select(
        "technology", "token", "place", "n_both", "n_token", recall
    )


def mine_implications(
    stacks: DataFrame,
    implications: DataFrame,
    min_sites: int = 5,
    min_percent: int = 80,
) -> DataFrame:
    """Mine association rules between technologies, flagging those already in ``implications`` as ``listed``."""
    existing = (
        implications.select("technology", "implies")
        .distinct()
        .withColumn("listed", F.lit(True))
    )
    return (
        symmetrize_pairs(count_pairs(stacks, "technologies", min_sites))
        .filter(100 * F.col("n_both") >= min_percent * F.col("n_a"))
        .select("a", "b", "n_a", "n_both", lift())
        .toDF("technology", "implies", "n_sites", "n_both", "lift")
        .join(existing, ["technology", "implies"], "left")
        .fillna({"listed": False})
    )


def _third_party_hosts() -> Column:
    hosts = F.array_distinct(F.transform("script_sources", urls.host))
    return F.filter(
        hosts, lambda host: (host != "") & ~urls.is_same_site(host, F.col("site"))
    )


def emerging_script_hosts(pages: DataFrame, min_sites: int = 3) -> DataFrame:
    """Return the third-party script hosts whose share of sites grew between the first and last crawls."""
    counts = materialize(
        with_features(pages, ["script_sources"])
        .select(
            "crawl_date",
            "site",
            F.explode(append_total_marker(_third_party_hosts())).alias("host"),
        )
        .groupBy("crawl_date", "host")
        .agg(F.count_distinct("site").alias("n_sites"))
    )
    crawl_totals = counts.filter(F.col("host").isNull())
    first_date, first_total, last_date, last_total = crawl_totals.agg(
        F.min("crawl_date"),
        F.min_by("n_sites", "crawl_date"),
        F.max("crawl_date"),
        F.max_by("n_sites", "crawl_date"),
    ).first()

    def get_site_count(crawl_date: Column) -> Column:
        return F.max(
            F.when(F.col("crawl_date") == crawl_date, F.col("n_sites")).otherwise(0)
        )

    return (
        counts.filter(F.col("host").isNotNull())
        .groupBy("host")
        .agg(
            F.min("crawl_date").alias("first_crawl"),
            get_site_count(F.lit(first_date)).alias("n_first"),
            get_site_count(F.lit(last_date)).alias("n_last"),
        )
        .withColumns(
            {
                "share_first": F.col("n_first") / first_total,
                "share_last": F.col("n_last") / last_total,
            }
        )
        .filter(
            (F.col("n_last") >= min_sites)
            & (F.col("share_last") > F.col("share_first"))
        )
    )
