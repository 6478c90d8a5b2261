"""Fetch a domain list, build technology profiles, and resume interrupted crawls."""

import logging
import math
import secrets
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, date, datetime, time
from threading import Event
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from webstrata.functions.arrays import join_with_commas
from webstrata.operators.answers import (
    build_domain_profiles,
    build_list_profiles,
    replay_stored_responses,
)
from webstrata.operators.detect import BUILT_IN_DETECTOR, Detector
from webstrata.operators.pages import select_pages
from webstrata.sources import files, http
from webstrata.sources.profile_lines import (
    TOTAL_PREFIX,
    parse_profile,
    profile_line,
    read_lines,
)
from webstrata.sources.release import StagedOutput
from webstrata.sources.store import Store
from webstrata.sources.tables import FETCHED, read_domain_list
from webstrata.sources.workspace import materialize

log = logging.getLogger(__name__)

_WORK_LIST_SCHEMA = "response_id bigint, domain string, batch bigint"


@dataclass(frozen=True)
class Pace:
    """Batching settings for fetching a domain list. Row counts are averages, independent of cluster size."""

    batch_rows: int = 500_000
    task_rows: int = 500
    batches_at_once: int = 4
    """Concurrent batches. Running several keeps the executors busy while one waits on a straggler."""


@dataclass(frozen=True)
class ScanResult:
    """The result of a domain scan."""

    lines: DataFrame
    """The output lines, each with its ``domain`` and ``n_technologies``."""
    total: int
    """The sum of ``n_technologies``; a technology counts once per line that contains it."""
    folder: str
    """The directory containing the output files."""

    def print_to(self, stream: BinaryIO) -> None:
        """Write the lines to a stream as UTF-8, followed by the total. Uses a single fixed-size buffer."""
        for file_name in files.list_names(self.lines.sparkSession, self.folder):
            if file_name.startswith("part-"):
                stream.writelines(
                    files.read_chunks(
                        self.lines.sparkSession, f"{self.folder}/{file_name}"
                    )
                )
        stream.write(f"{TOTAL_PREFIX}{self.total}\n".encode())
        stream.flush()


def scan_domains(
    spark: SparkSession,
    list_path: str,
    output: str,
    response_source: DataFrame | http.Transport,
    detector: Detector = BUILT_IN_DETECTOR,
    pace: Pace = Pace(),
) -> ScanResult:
    """Write one JSON line to ``output/profiles`` for each list entry that returns a page.

    ``response_source`` is either an HTTP transport, in which case responses are saved to ``output/responses``,
    or a DataFrame of stored responses to replay. A rerun fetches only the responses not yet stored
    and overwrites the profiles.
    """
    domains = read_domain_list(spark, list_path)
    if isinstance(response_source, DataFrame):
        profiles = build_list_profiles(
            domains.toDF("domain"), response_source, detector
        )
    else:
        profiles = detector.detect(
            select_pages(
                fetch_domains(
                    domains, f"{output}/responses", response_source, pace=pace
                )
            )
        )
    staged_output = StagedOutput(spark, output)
    profiles.select(profile_line()).write.text(
        f"{staged_output.draft}/profiles", compression="none"
    )
    staged_output.publish(["profiles"])

    parsed_lines = read_lines(spark, f"{output}/profiles").withColumn(
        "profile", parse_profile()
    )
    lines = parsed_lines.select(
        "profile.domain", "line", F.size("profile.technologies").alias("n_technologies")
    )
    total = lines.agg(F.sum("n_technologies")).first()[0] or 0
    log.info("%s%d", TOTAL_PREFIX, total)
    return ScanResult(lines, total, f"{output}/profiles")


def fetch_domains(
    domains: DataFrame,
    output: str,
    transport: http.Transport,
    crawl_date: date | None = None,
    pace: Pace = Pace(),
) -> DataFrame:
    """Fetch every ``root_domain``, append the responses to the store at ``output``, and return the stored rows.

    The work list is persisted in the store and each batch is committed atomically, so a rerun with the same list
    resumes and skips completed batches. To refetch a list, pass a new ``crawl_date``.
    """
    spark = domains.sparkSession
    store = Store(domains.sparkSession, output)
    list_name = _get_or_create_work_list(
        domains, f"{output}/_work", crawl_date, pace.batch_rows
    )
    crawl_date, work_list = date.fromisoformat(list_name[:10]), spark.read.schema(
        _WORK_LIST_SCHEMA
    ).parquet(f"{output}/_work/{list_name}")
    committed_labels = set(store.labels())
    stop_event = Event()

    def fetch_batch(batch_id: int, n_rows: int) -> None:
        if (
            label := f"{list_name}_{batch_id}"
        ) in committed_labels or stop_event.is_set():
            return
        try:
            responses = http.fetch(
                work_list.filter(F.col("batch") == batch_id),
                transport,
                math.ceil(n_rows / pace.task_rows),
            )
            _store_outcomes(store, responses, crawl_date, label)
        except BaseException:
            stop_event.set()
            raise

    with ThreadPoolExecutor(pace.batches_at_once) as pool:
        list(
            pool.map(
                lambda row: fetch_batch(*row),
                sorted(work_list.groupBy("batch").count().collect()),
            )
        )
    return store.read(FETCHED, label=list_name)


def _get_or_create_work_list(
    domains: DataFrame, work_dir: str, crawl_date: date | None, batch_rows: int
) -> str:
    """Return the name (``date_fingerprint_token``) of the latest work list for these domains, creating it if missing."""
    spark = domains.sparkSession
    n_rows, checksum = domains.agg(
        F.count("*"), F.sum(F.xxhash64("root_domain").cast("decimal(20)"))
    ).first()
    fingerprint = f"{int(checksum or 0) % 2**64:016x}"
    for list_name in reversed(files.list_names(spark, f"{work_dir}/_ready")):
        if f"{crawl_date or ''}_{fingerprint}_" in list_name:
            return list_name
    list_name = (
        f"{crawl_date or datetime.now(UTC).date()}_{fingerprint}_{secrets.token_hex(4)}"
    )
    batch_id = F.pmod("response_id", F.lit(math.ceil(n_rows / batch_rows) or 1))
    work_list = _with_response_ids(domains).withColumn("batch", batch_id)
    work_list.hint("rebalance", "batch").write.partitionBy("batch").parquet(
        f"{work_dir}/{list_name}"
    )
    files.create_marker(spark, f"{work_dir}/_ready/{list_name}")
    return list_name


def resume_crawl(
    domains: DataFrame,
    responses: DataFrame,
    output: str,
    transport: http.Transport | None,
) -> DataFrame:
    """Resume the latest crawl in ``responses``, and return each listed domain's status and technologies.

    The crawl's state is the union of its stored attempts and the responses in ``output``; only domains missing
    from both are fetched. Without a transport, their responses are replayed from earlier crawls.
    """
    store = Store(responses.sparkSession, output)
    crawl_date = responses.agg(F.max("crawl_date")).first()[0]
    is_latest_crawl = F.col("crawl_date") == F.lit(crawl_date)

    def read_crawl_responses() -> DataFrame:
        resumed = store.read(FETCHED).drop("url").withColumn("origin", F.lit("resumed"))
        return (
            responses.withColumn("origin", F.lit("stored"))
            .unionByName(resumed)
            .filter(is_latest_crawl)
        )

    work_list = _domains_listed_before(domains, crawl_date)
    attempted_domains = read_crawl_responses().select("domain").distinct()
    missing_domains = materialize(
        work_list.join(attempted_domains, "domain", "left_anti").toDF("root_domain")
    )
    if not missing_domains.isEmpty():
        if transport is not None:
            fetch_domains(missing_domains, output, transport, crawl_date)
        else:
            _store_outcomes(
                store,
                replay_stored_responses(
                    _with_response_ids(missing_domains),
                    responses.filter(~is_latest_crawl),
                ),
                crawl_date,
            )
    profiles = work_list.join(
        build_domain_profiles(read_crawl_responses(), "origin"), "domain"
    )
    return profiles.select(
        "domain",
        "origin",
        "status",
        join_with_commas("technologies").alias("technologies"),
    )


def _domains_listed_before(domains: DataFrame, crawl_date: date | None) -> DataFrame:
    """Return the distinct domains listed before the crawl began, or no rows if ``crawl_date`` is None."""
    was_listed = F.lit(False)
    if crawl_date is not None:
        was_listed = F.col("added_at").isNull() | (
            F.col("added_at") < datetime.combine(crawl_date, time(), UTC)
        )
    return (
        domains.filter(was_listed)
        .select(F.col("root_domain").alias("domain"))
        .dropna()
        .distinct()
    )


def _with_response_ids(domains: DataFrame) -> DataFrame:
    """Assign each row a ``response_id``. A random offset avoids ID collisions between runs."""
    response_id = F.monotonically_increasing_id() + secrets.randbits(62)
    return domains.select(
        response_id.alias("response_id"), F.col("root_domain").alias("domain")
    )


def _store_outcomes(
    store: Store, responses: DataFrame, crawl_date: date, label: str = ""
) -> None:
    metadata_cols = {
        "crawl_date": F.lit(crawl_date),
        "stored_at": F.current_timestamp(),
    }
    store.commit({FETCHED: responses.withColumns(metadata_cols)}, label)
