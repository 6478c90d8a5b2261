"""Write lists for downstream tools: hosts to crawl, pages to render and sites that match a search."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.operators.catalog import Catalog, scores, match_site_rules
from webstrata.operators.domains import (
    select_sites_to_crawl,
    enrich_list,
    validate_hosts,
)
from webstrata.operators.implications import with_implied_scores
from webstrata.operators.market import search_stacks
from webstrata.operators.pages import select_pages
from webstrata.operators.rendering import build_hybrid_profiles
from webstrata.sources.tables import repartition_if_small, write_table
from webstrata.sources.workspace import materialize


def clean_domain_list(domains: DataFrame, output: str) -> DataFrame:
    """Write valid hosts to ``output/domains`` and invalid hosts to ``output/rejected``, and return all hosts."""
    hosts = materialize(validate_hosts(domains))
    is_valid = F.col("verdict") == "ok"
    write_table(
        hosts.filter(is_valid).select(F.col("host").alias("root_domain")),
        f"{output}/domains",
    )
    write_table(hosts.filter(~is_valid), f"{output}/rejected")
    return hosts


def queue_recrawl(domains: DataFrame, responses: DataFrame, output: str) -> DataFrame:
    """Write the sites due for crawling in the domain list format, and return them."""
    queue = write_table(
        select_sites_to_crawl(domains, responses).withColumnRenamed(
            "site", "root_domain"
        ),
        output,
    )
    return queue.withColumnRenamed("root_domain", "site")


def enrich_domain_list(
    domains: DataFrame,
    responses: DataFrame,
    catalog: Catalog,
    implications: DataFrame,
    categories: DataFrame,
    output: str,
) -> DataFrame:
    """Write and return the list enriched with confidently detected and implied technologies, keeping all input columns."""
    site_scores = scores(
        match_site_rules(select_pages(repartition_if_small(responses)), catalog), "site"
    )
    findings = materialize(
        with_implied_scores(site_scores, implications, "site").select(
            "site", "technology"
        )
    )
    return write_table(enrich_list(domains, responses, findings, categories), output)


def detect_with_renders(pages: DataFrame, renders: DataFrame, output: str) -> DataFrame:
    """Write and return ``output/profiles``. Pages that still need rendering are written to ``output/render_queue``."""
    profiles = write_table(build_hybrid_profiles(pages, renders), f"{output}/profiles")
    write_table(
        profiles.filter(F.col("mode") == "pending").select("response_id", "domain"),
        f"{output}/render_queue",
    )
    return profiles


def export_search(
    stacks: DataFrame,
    domains: DataFrame,
    output: str,
    all_of: Sequence[str] = (),
    any_of: Sequence[str] = (),
    none_of: Sequence[str] = (),
) -> DataFrame:
    """Write the listed sites that match a stack search as CSV with a header, and return them."""
    matching_sites = materialize(
        search_stacks(stacks, domains, all_of, any_of, none_of)
    )
    matching_sites.write.csv(
        output,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    )
    return matching_sites
