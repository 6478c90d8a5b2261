"""Export, import and compaction jobs for crawls and profiles."""

import logging
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from webstrata.functions.times import micros, micros_between
from webstrata.operators.detect import BUILT_IN_DETECTOR, Detector
from webstrata.operators.frames import prefilter
from webstrata.operators.pages import is_page, deduplicate_responses, select_pages
from webstrata.sources import files, schemas
from webstrata.sources.profile_lines import (
    TOTAL_PREFIX,
    classify_lines,
    parse_profile,
    profile_line,
    read_lines,
)
from webstrata.sources.release import StagedOutput
from webstrata.sources.tables import read_responses, repartition_if_small, write_table
from webstrata.sources.workspace import materialize

log = logging.getLogger(__name__)

EXPORTED_LINES_SCHEMA = "crawl_date date, line string"
QUARANTINE_SCHEMA = "response_id bigint, status int, error string, crawl_date date"
LATE_AFTER = timedelta(hours=24)


class RowCountMismatchError(RuntimeError):
    """Raised when a rewritten table does not have the expected row count."""


@dataclass(frozen=True)
class ExportResult:
    """The contents of an export directory."""

    lines: DataFrame
    quarantine: DataFrame
    total: int


@dataclass(frozen=True)
class ImportResult:
    """The result of importing console output."""

    lines: DataFrame
    """Every input line with its ``kind``."""
    gap: int
    """The reported totals minus the technologies imported, i.e. the number lost in rejected lines."""


def export_crawls(
    spark: SparkSession,
    responses_path: str,
    output: str,
    detector: Detector = BUILT_IN_DETECTOR,
) -> ExportResult:
    """Publish one JSON line per page to ``output/profiles``, and non-page responses to ``output/quarantine``.

    Both are partitioned by ``crawl_date``. Re-exporting a crawl overwrites only that crawl's partitions.
    """
    responses = read_responses(spark, responses_path)
    profiles = deduplicate_responses(
        detector.detect(select_pages(repartition_if_small(responses))),
        "crawl_date",
        profile_line(),
    )
    quarantined = deduplicate_responses(
        responses.filter(~is_page()), "crawl_date", "status", "error"
    )

    staged_output = StagedOutput(spark, output)
    tables = ("profiles", "quarantine")
    profiles.drop("response_id").write.partitionBy("crawl_date").text(
        f"{staged_output.draft}/profiles"
    )
    quarantined.write.partitionBy("crawl_date").parquet(
        f"{staged_output.draft}/quarantine"
    )
    partitions = set().union(*map(staged_output.partitions, tables))
    for table in tables:
        files.make_folder(spark, f"{output}/{table}")
        staged_output.publish(f"{table}/{partition}" for partition in partitions)

    lines = read_lines(spark, f"{output}/profiles").to(
        StructType.fromDDL(EXPORTED_LINES_SCHEMA)
    )
    total = lines.agg(F.sum(F.size(parse_profile()["technologies"]))).first()[0] or 0
    log.info("%s%d", TOTAL_PREFIX, total)
    return ExportResult(
        lines,
        spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{output}/quarantine"),
        total,
    )


def import_profiles(spark: SparkSession, text_path: str, output: str) -> ImportResult:
    """Load console output from earlier runs into ``output/profiles``; malformed lines go to ``output/rejected``."""
    lines = materialize(classify_lines(read_lines(spark, text_path)))
    kind = F.col("kind")
    write_table(
        lines.filter(kind == "profile").select("domain", "technologies"),
        f"{output}/profiles",
    )
    lines.filter(kind == "rejected").select("line").write.text(f"{output}/rejected")
    n_missing = (
        lines.agg(
            F.sum(F.when(kind == "total", 1).otherwise(-1) * F.col("n_technologies"))
        ).first()[0]
        or 0
    )
    log.info("Technologies stated but not imported: %d", n_missing)
    return ImportResult(lines.drop("technologies"), n_missing)


def compact_responses(responses: DataFrame, output: str) -> DataFrame:
    """Deduplicate responses, write them partitioned by ``crawl_date``, and return per-crawl statistics.

    Only the few responses with duplicates are shuffled. Compacting a crawl again overwrites its partition.
    """
    id_counts = materialize(
        responses.groupBy("crawl_date", "response_id").agg(
            F.count("*").alias("n_copies")
        )
    )
    duplicate_ids = id_counts.filter(F.col("n_copies") > 1)
    unique_responses = prefilter(responses, duplicate_ids, "response_id", invert=True)
    deduplicated = prefilter(responses, duplicate_ids, "response_id").dropDuplicates(
        ["response_id"]
    )
    input_counts = id_counts.groupBy("crawl_date").agg(
        F.sum("n_copies").alias("n_rows_in"), F.count("*").alias("n_attempts")
    )

    staged_output = StagedOutput(responses.sparkSession, output)
    reader = responses.sparkSession.read.schema(schemas.RESPONSES)
    unique_responses.union(deduplicated).write.partitionBy("crawl_date").parquet(
        staged_output.draft
    )
    row_counts = input_counts.join(
        reader.parquet(staged_output.draft).groupBy("crawl_date").count(),
        "crawl_date",
        "full",
    )
    if mismatches := row_counts.filter(
        ~F.col("count").eqNullSafe(F.col("n_attempts"))
    ).collect():
        raise RowCountMismatchError(
            f"the rows written differ from the attempts given: {mismatches}"
        )
    staged_output.publish(staged_output.partitions())

    output_stats = (
        reader.parquet(output)
        .groupBy("crawl_date")
        .agg(
            F.count("*").alias("n_rows_out"),
            F.count_if(
                micros_between("fetched_at", "stored_at") > micros(LATE_AFTER)
            ).alias("n_late"),
            F.coalesce(F.sum(F.octet_length("body")), F.lit(0)).alias("body_bytes"),
            F.max("stored_at").alias("last_stored_at"),
        )
    )
    return input_counts.drop("n_attempts").join(output_stats, "crawl_date")
