"""Command-line interface. Each command is a function whose parameters define its CLI options."""

import argparse
import inspect
import logging
import os
import sys
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.jobs import catalog, crawl, lists, publish, stacks
from webstrata.learning import new_rules
from webstrata.operators.catalog import MIN_SCORE, Catalog
from webstrata.operators.detect import (
    BUILT_IN_DETECTOR,
    STRICT_DETECTOR,
    Detector,
    build_crawl_snapshots,
    detect_site_stacks,
)
from webstrata.operators.features import build_feature_table
from webstrata.operators.history import crawl_diff
from webstrata.operators.market import compute_market_share
from webstrata.operators.pages import select_pages
from webstrata.plans import named_queries
from webstrata.rules import BUILT_IN_IMPLICATIONS
from webstrata.session import session_builder
from webstrata.sources import schemas
from webstrata.sources.http import HttpTransport
from webstrata.sources.rule_files import read_rules
from webstrata.sources.store import Store
from webstrata.sources.tables import (
    FETCHED,
    read_domain_list,
    read_domains,
    read_responses,
    read_table,
    repartition_if_small,
    write_table,
)
from webstrata.streaming.changes import StackChanges
from webstrata.streaming.detections import DailyCounts, ProfileStream, RollingProfiles
from webstrata.streaming.health import FailureBursts, FetchHealth
from webstrata.streaming.renders import RenderJoin
from webstrata.streaming.scripts import UnknownScripts

STREAMS = {
    "profiles": ProfileStream,
    "daily-counts": DailyCounts,
    "fetch-health": FetchHealth,
    "failure-bursts": FailureBursts,
    "stack-changes": StackChanges,
}
OPTIONS = {
    "domains": {"help": "Parquet list with a root_domain column"},
    "responses": {
        "help": "Parquet table of fetch attempts, or the output of fetch or compact"
    },
    "output": {"help": "folder to write to"},
    "rules": {"help": "JSON Lines rule file, or the output of update-catalog"},
    "strict": {
        "action": "store_true",
        "help": "match scripts only by attribute values, and links only by own paths",
    },
    "stdout": {
        "action": "store_true",
        "help": "also print the lines and then the total to standard output",
    },
    "limits": {
        "nargs": "+",
        "metavar": "NAME=NUMBER",
        "help": "any of max_redirects, max_bytes, and the seconds connect_timeout, read_timeout and answer_timeout",
    },
    "pace": {
        "nargs": "+",
        "metavar": "NAME=NUMBER",
        "help": "any of batch_rows, task_rows and batches_at_once",
    },
    "selectors": {"help": "JSON Lines file of rule_no, selector and technology"},
    "audits": {"help": "Parquet table of (domain, technology, checked_at)"},
    "categories": {"help": "Parquet table of (technology, category)"},
    "current_stacks": {"help": "the output of merge-stacks"},
    "from_crawl": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the crawl to compare with",
    },
    "to_crawl": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the crawl to compare",
    },
    "proxy_env": {
        "metavar": "NAME",
        "help": "environment variable that holds http://user:password@host:port",
    },
    "crawl_date": {
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
        "help": "the day that the crawl began",
    },
    "offline": {
        "action": "store_true",
        "help": "answer from earlier crawls instead of the web",
    },
    "text": {"help": "file or folder of console output"},
    "implications": {"help": "Parquet table of (technology, implies)"},
    "min_score": {
        "type": int,
        "help": "the least score of a credible finding, 0 to 100",
    },
    "edits": {"help": "Parquet table of JSON rule edits"},
    "all_of": {
        "nargs": "+",
        "metavar": "TECHNOLOGY",
        "help": "a site must use all of these",
    },
    "any_of": {
        "nargs": "+",
        "metavar": "TECHNOLOGY",
        "help": "a site must use one of these",
    },
    "none_of": {
        "nargs": "+",
        "metavar": "TECHNOLOGY",
        "help": "a site must use none of these",
    },
    "job": {"choices": STREAMS},
    "inbox": {"help": "folder in which Parquet files of responses arrive"},
    "render_inbox": {"help": "folder in which Parquet files of renders arrive"},
    "interval": {
        "help": 'keep watching, as in "1 minute"; without it, stop once caught up'
    },
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "QUERY",
        "help": "one of: %(choices)s",
    },
    "data": {"help": "folder that holds each table as NAME.parquet"},
}


def _build_transport(proxy_env: str | None, limits: Sequence[str]) -> HttpTransport:
    settings = {
        name: float(value) for name, value in (limit.split("=", 1) for limit in limits)
    }
    return HttpTransport(proxy=os.environ[proxy_env] if proxy_env else None, **settings)


def _parse_batch_config(pace: Sequence[str]) -> crawl.Pace:
    return crawl.Pace(
        **{
            name: int(value)
            for name, value in (setting.split("=", 1) for setting in pace)
        }
    )


def _load_detector(
    spark: SparkSession, rules: str | None, strict: bool = False
) -> Detector:
    if rules:
        return Catalog(read_rules(spark, rules), strict=strict)
    return STRICT_DETECTOR if strict else BUILT_IN_DETECTOR


def _load_implications(spark: SparkSession, path: str | None) -> DataFrame:
    if path:
        return read_table(spark, path, schemas.IMPLICATIONS)
    return spark.createDataFrame(BUILT_IN_IMPLICATIONS, schemas.IMPLICATIONS)


def _load_pages(spark: SparkSession, responses: str) -> DataFrame:
    """Load pages from a response table. If the path points to a feature table, return that table as is."""
    if (
        not Store(spark, responses).holds(FETCHED)
        and "scripts" in (table := spark.read.parquet(responses)).columns
    ):
        return table
    return select_pages(repartition_if_small(read_responses(spark, responses)))


def scan(
    spark,
    domains,
    output,
    responses=None,
    proxy_env=None,
    limits=(),
    pace=(),
    rules=None,
    strict=False,
    stdout=False,
):
    """Fetch each listed home page, or look it up in --responses, and write its profile as a JSON line."""
    source = (
        read_responses(spark, responses)
        if responses
        else _build_transport(proxy_env, limits)
    )
    result = crawl.scan_domains(
        spark,
        domains,
        output,
        source,
        _load_detector(spark, rules, strict),
        _parse_batch_config(pace),
    )
    if stdout:
        result.print_to(sys.stdout.buffer)


def fetch(spark, domains, output, proxy_env=None, limits=(), pace=(), crawl_date=None):
    """Fetch each listed home page into a response store. Rerun to resume, or pass a new --crawl-date to start over."""
    transport = _build_transport(proxy_env, limits)
    crawl.fetch_domains(
        read_domain_list(spark, domains),
        output,
        transport,
        crawl_date,
        _parse_batch_config(pace),
    )


def resume(spark, domains, responses, output, proxy_env=None, limits=(), offline=False):
    """Fetch the listed domains missing from the latest crawl. The interrupted fetch's output path can be reused."""
    transport = None if offline else _build_transport(proxy_env, limits)
    crawl.resume_crawl(
        read_domains(spark, domains),
        read_responses(spark, responses),
        output,
        transport,
    )


def features(spark, responses, output):
    """Parse pages into a feature table that detect, backfill, diff, search and the merge commands can reuse."""
    write_table(build_feature_table(_load_pages(spark, responses)), output)


def export(spark, responses, output, rules=None, strict=False):
    """Export the profiles of stored crawls as JSON Lines, one directory per crawl."""
    publish.export_crawls(
        spark, responses, output, _load_detector(spark, rules, strict)
    )


def import_profiles(spark, text, output):
    """Load the console output of earlier runs into a profile table."""
    publish.import_profiles(spark, text, output)


def compact(spark, responses, output):
    """Compact a response table by crawl, deduplicating redelivered rows."""
    publish.compact_responses(read_responses(spark, responses), output).show()


def detect(spark, responses, rules, output, implications=None, min_score=MIN_SCORE):
    """Match pages against a rule file, score the findings, add implied technologies and write each site's stack."""
    implications_df = _load_implications(spark, implications)
    catalog.detect_with_rule_file(
        _load_pages(spark, responses), rules, implications_df, output, min_score
    )


def select(spark, responses, selectors, output):
    """Match pages against a selector file. Selectors can test the attributes of any tag."""
    catalog.detect_with_selector_file(
        select_pages(repartition_if_small(read_responses(spark, responses))),
        selectors,
        output,
    )


def learn_rules(spark, responses, rules, audits, output):
    """Learn rules for what the catalog misses on audited sites, and write them as edits for update-catalog."""
    signatures = read_rules(spark, rules)
    known_stacks = read_table(spark, audits, schemas.KNOWN_STACKS)
    learned_rules = new_rules.learn_rules(
        _load_pages(spark, responses), Catalog(signatures), known_stacks
    )
    write_table(learned_rules.as_edits(signatures), output)


def update_catalog(spark, rules, edits, output):
    """Merge a feed of edits into a rule file."""
    catalog.update_catalog(
        read_rules(spark, rules),
        read_table(spark, edits, schemas.SIGNATURE_EDITS),
        output,
    )


def backfill(spark, responses, rules, output):
    """Sync a findings table with a rule file, without refetching pages."""
    catalog.sync_findings(
        _load_pages(spark, responses), Catalog(read_rules(spark, rules)), output
    )


def clean_list(spark, domains, output):
    """Validate and deduplicate a domain list."""
    lists.clean_domain_list(read_domains(spark, domains), output)


def enrich(spark, domains, responses, rules, categories, output, implications=None):
    """Enrich a domain list with each entry's technologies, pivoted into columns by category."""
    lists.enrich_domain_list(
        spark.read.parquet(domains),
        read_responses(spark, responses),
        Catalog(read_rules(spark, rules)),
        _load_implications(spark, implications),
        read_table(spark, categories, schemas.TECH_CATEGORIES),
        output,
    )


def queue(spark, domains, responses, output):
    """Write the list of new, failing and stale sites for the next crawl."""
    lists.queue_recrawl(
        read_domains(spark, domains), read_responses(spark, responses), output
    )


def merge_stacks(spark, responses, output, rules=None):
    """Merge a batch of responses into the current stacks table."""
    stacks.CurrentStacks(spark, output, _load_detector(spark, rules)).merge(
        _load_pages(spark, responses)
    )


def share(spark, current_stacks, output):
    """Write each technology's market share from the current stacks table, without reading any pages."""
    write_table(
        compute_market_share(stacks.CurrentStacks(spark, current_stacks).read()), output
    )


def merge_history(spark, responses, crawl_date, output, rules=None):
    """Merge one crawl into the usage history table. The initial load includes all crawls through --crawl-date."""
    history = stacks.UsageHistory(spark, output)
    pages = _load_pages(spark, responses)
    detector = _load_detector(spark, rules)
    if history.last_crawl() is None:
        history.rebuild(build_crawl_snapshots(pages, detector), through=crawl_date)
    else:
        history.merge(
            build_crawl_snapshots(
                pages.filter(F.col("crawl_date") == crawl_date), detector
            ),
            crawl_date,
        )


def diff(spark, responses, from_crawl, to_crawl, output, rules=None):
    """List the technologies that each site added and removed between two crawls."""
    pages = _load_pages(spark, responses).filter(
        F.col("crawl_date").isin(from_crawl, to_crawl)
    )
    write_table(
        crawl_diff(
            build_crawl_snapshots(pages, _load_detector(spark, rules)),
            from_crawl,
            to_crawl,
        ),
        output,
    )


def search(
    spark, domains, responses, output, all_of=(), any_of=(), none_of=(), rules=None
):
    """Filter the listed sites by required and excluded technologies and export them as CSV."""
    site_stacks = detect_site_stacks(
        _load_pages(spark, responses), _load_detector(spark, rules)
    )
    lists.export_search(
        site_stacks, read_domains(spark, domains), output, all_of, any_of, none_of
    )


def stream(spark, job, inbox, output, interval=None):
    """Run a streaming job over incoming responses."""
    STREAMS[job](spark, output).start(inbox, interval=interval).awaitTermination()


def stream_periods(spark, inbox, output, rules=None, strict=False):
    """Profile new responses in an inbox with one subdirectory per period. Memory stays bounded as periods accumulate."""
    RollingProfiles(spark, output, _load_detector(spark, rules, strict)).catch_up(inbox)


def stream_renders(spark, inbox, render_inbox, output, interval=None):
    """Run a stream-stream join of flagged pages and their renders."""
    RenderJoin(spark, output).start(
        inbox, render_inbox, interval=interval
    ).awaitTermination()


def stream_scripts(spark, inbox, rules, output, interval=None):
    """Report script sources in incoming responses that match no rule."""
    UnknownScripts(spark, output, Catalog(read_rules(spark, rules))).start(
        inbox, interval=interval
    ).awaitTermination()


def query(spark, name, data, output=None):
    """Run a predefined query over a directory of tables and write the result as Parquet, or show its first rows."""
    result = named_queries()[name](spark, data)
    if output:
        write_table(result, output)
    else:
        result.show(truncate=80)


COMMANDS = (
    scan,
    fetch,
    resume,
    export,
    import_profiles,
    compact,
    features,
    clean_list,
    enrich,
    queue,
    detect,
    select,
    learn_rules,
    update_catalog,
    backfill,
    merge_stacks,
    share,
    merge_history,
    diff,
    search,
    stream,
    stream_periods,
    stream_renders,
    stream_scripts,
    query,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "webstrata", description="Find out which technologies websites use."
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="override a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(command=command)
        _, *parameters = inspect.signature(command).parameters.values()
        for parameter in parameters:
            kwargs = (
                {"required": True}
                if parameter.default is parameter.empty
                else {"default": parameter.default}
            )
            subparser.add_argument(
                f"--{parameter.name.replace('_', '-')}",
                **OPTIONS[parameter.name],
                **kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command. Job messages, such as totals, are logged to stderr."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(message)s")
    logging.getLogger("webstrata").setLevel(logging.INFO)
    command = options.pop("command")
    overrides = dict(setting.split("=", 1) for setting in options.pop("conf"))
    command(session_builder().config(map=overrides).getOrCreate(), **options)
