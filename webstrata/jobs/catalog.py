"""Jobs to run detection with a JSON rule catalog, update the catalog, and sync stored findings with it."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.functions.arrays import or_empty
from webstrata.operators.catalog import (
    MIN_SCORE,
    Catalog,
    defect,
    scores,
    match_site_rules,
)
from webstrata.operators.detect import detect_site_stacks
from webstrata.operators.edits import apply_edits, validate_edits
from webstrata.operators.frames import unnest
from webstrata.operators.implications import with_implied_scores
from webstrata.operators.rule_quality import calibrate_confidence
from webstrata.operators.selectors import is_supported_selector, match_selectors
from webstrata.sources import schemas
from webstrata.sources.rule_files import EDITED_CATALOG, read_rules, write_rules
from webstrata.sources.store import Store, Table
from webstrata.sources.tables import write_table
from webstrata.sources.workspace import materialize

log = logging.getLogger(__name__)

REJECTED_EDITS = Table(
    "rejected", "edit_id bigint, edited_at timestamp, line string, verdict string"
)
FINDINGS = Table(
    "findings", "site string, technology string", key=("site", "technology")
)


@dataclass(frozen=True)
class DetectionResult:
    """The result of running detection with a rule file."""

    stacks: DataFrame
    """One row per site and technology, with its ``score`` and whether it was ``detected`` or only implied."""
    dead_rules: DataFrame
    """The rules that can never match, with the reason in ``defect``."""


def detect_with_rule_file(
    pages: DataFrame,
    rules_path: str,
    implications: DataFrame,
    output: str,
    min_score: int = MIN_SCORE,
) -> DetectionResult:
    """Write each site's technologies that meet ``min_score``, plus those they imply, to ``output/stacks``.

    Rules that can never match are written to ``output/dead_rules``.
    """
    signatures = read_rules(pages.sparkSession, rules_path)
    dead_rules = write_table(
        signatures.withColumn("defect", defect()).dropna(subset="defect"),
        f"{output}/dead_rules",
    )
    log.info("Rules that can never match: %d", dead_rules.count())
    detections = scores(match_site_rules(pages, Catalog(signatures)), "site", min_score)
    return DetectionResult(
        write_table(
            with_implied_scores(detections, implications, "site"), f"{output}/stacks"
        ),
        dead_rules,
    )


def detect_with_selector_file(
    pages: DataFrame, rules_path: str, output: str
) -> DataFrame:
    """Write selector matches to ``output/matches`` and return them. Unsupported rules go to ``output/dead_rules``."""
    rules = pages.sparkSession.read.json(rules_path, schemas.SELECTORS, mode="FAILFAST")
    dead_rules = write_table(
        rules.filter(~is_supported_selector()), f"{output}/dead_rules"
    )
    log.info("Selectors that are not of the supported form: %d", dead_rules.count())
    return write_table(match_selectors(pages, rules), f"{output}/matches")


def update_catalog(signatures: DataFrame, edits: DataFrame, output: str) -> DataFrame:
    """Atomically commit the updated catalog (as JSON) and the rejected edits, then return the catalog.

    ``output`` can then be passed wherever a rule file is expected.
    """
    validated = materialize(validate_edits(edits))
    rejected = validated.filter(F.col("verdict") != "ok")
    store = Store(signatures.sparkSession, output)
    store.commit(
        {EDITED_CATALOG: apply_edits(signatures, validated), REJECTED_EDITS: rejected},
        replace=True,
    )
    return store.read(EDITED_CATALOG)


def sync_findings(pages: DataFrame, catalog: Catalog, output: str) -> DataFrame:
    """Sync the stored findings with the catalog's detections on each site's latest page, without refetching.

    Only changed rows are written. They are returned with a ``change`` column set to "added" or "removed".
    """
    store = Store(pages.sparkSession, output)
    stored = (
        store.read(FINDINGS)
        .groupBy("site")
        .agg(F.collect_list("technology").alias("stored"))
    )
    sites = detect_site_stacks(pages, catalog).join(stored, "site", "full")
    old_stack = or_empty("stored")
    new_stack = or_empty("technologies")
    changed_technologies = F.concat(
        F.array_except(old_stack, new_stack), F.array_except(new_stack, old_stack)
    )
    changes = materialize(
        unnest(sites, ["site", "stored"], changed_technologies, "technology").select(
            "site",
            "technology",
            F.array_contains(old_stack, F.col("technology")).alias("deleted"),
        )
    )
    if not changes.isEmpty():
        store.commit({FINDINGS: changes})
        store.compact(FINDINGS)
    return changes.select(
        "site",
        "technology",
        F.when(F.col("deleted"), "removed").otherwise("added").alias("change"),
    )


def calibrate_catalog(
    pages: DataFrame, known_stacks: DataFrame, catalog: Catalog, output: str
) -> DataFrame:
    """Write a new rule file with confidences calibrated against audits, and return the calibration results."""
    calibration = materialize(calibrate_confidence(pages, known_stacks, catalog))
    confidences = calibration.select(
        "sig_id", F.col("new_confidence").alias("confidence")
    )
    write_rules(
        catalog.signatures.drop("confidence").join(confidences, "sig_id"), output
    )
    return calibration
