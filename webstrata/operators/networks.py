"""Analyze relationships between sites: redirects, shared accounts and links."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions import urls
from webstrata.functions.arrays import join_with_commas, or_empty
from webstrata.functions.text import lower
from webstrata.operators import graphs
from webstrata.operators.counting import share, count_technologies
from webstrata.operators.detect import BUILT_IN_DETECTOR
from webstrata.operators.features import with_features
from webstrata.operators.frames import salted_join, unnest
from webstrata.operators.pages import get_latest_records, prefilter_latest_records
from webstrata.sources.workspace import materialize

MAX_REDIRECTS = 32


def resolve_redirects(
    domains: DataFrame, redirects: DataFrame, max_hops: int = MAX_REDIRECTS
) -> DataFrame:
    """Resolve each listed site to its final host by following the latest redirects.

    Cycles and chains longer than ``max_hops`` remain unresolved.
    """
    edges = redirects.select(
        lower("from_host").alias("host"), lower("to_host").alias("next_host"), "seen_at"
    )
    latest_target = F.min(F.struct(-F.unix_micros("seen_at"), "next_host"))["next_host"]
    pointers = (
        edges.filter(F.col("host") != F.col("next_host"))
        .groupBy("host")
        .agg(latest_target)
    )
    sites = domains.select(lower("root_domain").alias("site")).dropna().distinct()
    is_resolved = F.col("hops") <= max_hops
    return graphs.follow_pointers(sites, pointers, max_hops).select(
        F.col("node").alias("site"),
        is_resolved.alias("resolved"),
        F.when(is_resolved, F.col("target")).alias("final_host"),
        F.when(is_resolved, F.col("hops").cast("int")).alias("hops"),
    )


def alias_adjusted_share(stacks: DataFrame, resolved_redirects: DataFrame) -> DataFrame:
    """Count each technology's sites before and after deduplicating sites that redirect to the same host.

    Each alias group uses the stack of its most recently fetched site.
    """
    alias_key = F.struct("resolved", F.coalesce("final_host", "site"))
    sites = materialize(
        stacks.join(resolved_redirects, "site").withColumn("website", alias_key)
    )
    adjusted_counts = count_technologies(
        get_latest_records(sites, "technologies", by=["website"])
    ).select(
        "technology",
        F.col("n_sites").alias("n_groups"),
        share().alias("adjusted_share"),
    )
    return (
        count_technologies(sites)
        .drop("all_sites")
        .join(adjusted_counts, "technology", "left")
        .fillna(0)
    )


def _extract_account_ids() -> Column:
    """Extract the distinct account IDs from a page's script sources, formatted as ``host?id=...``."""

    def parse_accounts(src: Column) -> Column:
        id_params = F.filter(
            urls.query_parts(src),
            lambda param: param.startswith("id=") & (param != "id="),
        )
        return F.transform(
            id_params, lambda param: F.concat_ws("?", urls.host(src), param)
        )

    accounts = F.array_distinct(
        F.flatten(F.transform("script_sources", parse_accounts))
    )
    return F.filter(accounts, lambda account: ~account.startswith("?"))


def group_sites_by_account(pages: DataFrame) -> DataFrame:
    """Group sites into connected components by the account IDs shared in their script sources.

    Each group is labeled with its lexicographically smallest site. Edges link sites to one representative
    per account rather than pairwise.
    """
    parsed = with_features(
        prefilter_latest_records(pages), ["script_sources"]
    ).withColumn("accounts", _extract_account_ids())
    sites = materialize(
        get_latest_records(parsed, "accounts")
        .filter(F.size("accounts") > 0)
        .select("site", "accounts")
    )
    site_accounts = sites.select("site", F.explode("accounts").alias("account"))
    representatives = site_accounts.groupBy("account").agg(
        F.min("site").alias("first_holder")
    )
    components = graphs.connected_components(
        salted_join(site_accounts, representatives, "account").drop("account")
    )
    members = materialize(
        sites.join(components.toDF("site", "component"), "site", "left").select(
            "site",
            F.coalesce("component", "site").alias("group_site"),
            F.size("accounts").alias("n_accounts"),
        )
    )
    group_sizes = members.groupBy("group_site").agg(F.count("*").alias("group_size"))
    return salted_join(members, group_sizes, "group_site").select(
        "site", "group_site", "group_size", "n_accounts"
    )


def compute_link_rank(
    pages: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank over the anchor links in each site's latest page, with inbound link counts and technologies."""
    anchor_hosts = F.transform("links.anchors", lambda url: urls.host(F.trim(url)))
    external_hosts = F.array_except(anchor_hosts, F.array("site", F.lit("")))
    parsed = BUILT_IN_DETECTOR.match(
        with_features(prefilter_latest_records(pages))
    ).withColumn("hosts", external_hosts)
    sites = materialize(
        get_latest_records(parsed, "technologies", "hosts").withColumnRenamed(
            "site", "node"
        )
    )

    links = unnest(sites, ["node"], "hosts", "target")
    edges = salted_join(links, sites.select(F.col("node").alias("target")), "target")
    adjacency_lists = edges.groupBy("node").agg(
        F.collect_list("target").alias("targets")
    )
    nodes = materialize(
        sites.join(adjacency_lists, "node", "left").select(
            "node", "technologies", or_empty("targets").alias("targets")
        )
    )
    in_degrees = (
        nodes.select(F.explode("targets").alias("node"))
        .groupBy("node")
        .agg(F.count("*").alias("n_inbound"))
    )
    return (
        graphs.page_rank(nodes, iterations, damping)
        .join(in_degrees, "node", "left")
        .fillna({"n_inbound": 0})
        .select(
            F.col("node").alias("site"),
            "score",
            "n_inbound",
            join_with_commas("technologies").alias("technologies"),
        )
    )
