"""Evaluate detectors against audited sites and sample sites for the next audit.

Only audited sites that have a page are evaluated, so a failed fetch never counts as a false negative.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions.arrays import or_empty
from webstrata.operators.catalog import MIN_SCORE, Catalog, scores
from webstrata.operators.counting import compare_sets
from webstrata.operators.detect import BUILT_IN_DETECTOR, STRICT_DETECTOR, Detector
from webstrata.operators.frames import top_n_per_group, unnest
from webstrata.operators.implications import with_implied_scores
from webstrata.operators.pages import (
    get_latest_records,
    prefilter_latest_records,
    with_site,
)
from webstrata.sources.workspace import materialize


def audits(known_stacks: DataFrame) -> DataFrame:
    """Aggregate each audited site's labels into ``known``, a sorted and possibly empty array of technologies."""
    labels = with_site(known_stacks.filter(F.col("domain").isNotNull()))
    return labels.groupBy("site").agg(
        F.sort_array(F.collect_set("technology")).alias("known")
    )


def _precision_and_recall() -> dict[str, Column]:
    tp = F.col("tp")
    return {
        "precision": F.try_divide(tp, tp + F.col("fp")),
        "recall": F.try_divide(tp, tp + F.col("fn")),
    }


def compute_accuracy_by_technology(
    pages: DataFrame, known_stacks: DataFrame, detector: Detector = BUILT_IN_DETECTOR
) -> DataFrame:
    """Compute TP, FP, FN, precision and recall per technology on the latest page of each audited site."""
    audited = audits(known_stacks)
    stacks = get_latest_records(
        detector.detect(prefilter_latest_records(pages, among=audited)), "technologies"
    )
    counts = compare_sets(
        stacks.join(audited, "site"), "technologies", "known", ("tp", "fp", "fn")
    )
    return counts.withColumns(_precision_and_recall())


def compare_detectors(
    pages: DataFrame,
    known_stacks: DataFrame,
    catalog: Catalog,
    implications: DataFrame,
    min_score: int = MIN_SCORE,
) -> DataFrame:
    """Compute overall precision, recall and F1 for four detectors, parsing each audited site's latest page once.

    Compares the built-in rules, their strict mode, the catalog, and the catalog with scores and implications.
    """
    audited = audits(known_stacks)
    matched = catalog.with_rules(
        catalog.features(prefilter_latest_records(pages, among=audited)).withColumns(
            {
                "builtin": BUILT_IN_DETECTOR.technologies(),
                "strict": STRICT_DETECTOR.technologies(),
            }
        )
    )
    sites = materialize(
        get_latest_records(matched, "builtin", "strict", "rules").join(audited, "site")
    )
    configured = (
        with_implied_scores(scores(sites, "site", min_score), implications, "site")
        .groupBy("site")
        .agg(F.collect_list("technology").alias("configured"))
    )
    predictions = {
        "builtin": F.col("builtin"),
        "strict": F.col("strict"),
        "catalog": F.col("rules.technology"),
        "configured": or_empty("configured"),
    }

    def count_outcomes(detector: str, predicted: Column) -> Column:
        outcomes = {
            "tp": F.array_intersect(predicted, "known"),
            "fp": F.array_except(predicted, "known"),
            "fn": F.array_except("known", predicted),
        }
        counts = (
            F.coalesce(F.sum(F.size(techs)), F.lit(0)).alias(outcome)
            for outcome, techs in outcomes.items()
        )
        return F.struct(F.lit(detector).alias("detector"), *counts)

    outcome_counts = F.array(
        *(
            count_outcomes(detector, predicted)
            for detector, predicted in predictions.items()
        )
    )
    totals = (
        sites.join(configured, "site", "left")
        .agg(outcome_counts.alias("tallies"))
        .select(F.inline("tallies"))
    )
    f1 = F.try_divide(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))
    return totals.withColumns(_precision_and_recall() | {"f1": f1})


def strict_mode_impact(pages: DataFrame) -> DataFrame:
    """Count the sites that strict mode would keep, drop and add per technology, with an example dropped site."""
    features = BUILT_IN_DETECTOR.features(prefilter_latest_records(pages))
    sites = get_latest_records(
        features.withColumns(
            {
                "lenient": BUILT_IN_DETECTOR.technologies(),
                "strict": STRICT_DETECTOR.technologies(),
            }
        ),
        "lenient",
        "strict",
    )
    example = F.min(F.when(~F.col("in_right"), F.col("site"))).alias("example_dropped")
    return compare_sets(
        sites, "lenient", "strict", ("n_both", "n_dropped", "n_added"), example
    )


def audit_sample(
    stacks: DataFrame, known_stacks: DataFrame, sample_size: int = 10
) -> DataFrame:
    """Sample up to ``sample_size`` unaudited sites per technology. Ordering by hash makes the sample deterministic."""
    unaudited = stacks.join(audits(known_stacks), "site", "left_anti")
    candidates = unnest(
        unaudited, ["site", "response_id"], "technologies", "technology"
    )
    sort_key = F.sha2(F.concat_ws("|", "technology", "site"), 256)
    sampled = top_n_per_group(
        candidates, sample_size, by=["technology"], order=[sort_key]
    )
    return sampled.select(
        "technology", "site", F.col("place").alias("draw"), "response_id"
    )
