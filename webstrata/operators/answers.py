"""Look up domains by exact match in stored fetch attempts instead of fetching them live."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.operators.detect import BUILT_IN_DETECTOR, Detector
from webstrata.operators.frames import salted_join
from webstrata.operators.pages import (
    get_latest_records,
    prefilter_latest_records,
    is_successful,
    with_site,
)

_BY_DOMAIN = ("domain",)
_OUTCOME_COLUMNS = ("via_proxy", "elapsed_ms", "status", "error", "headers", "body")


def build_domain_profiles(
    responses: DataFrame, *keep_cols: str, detector: Detector = BUILT_IN_DETECTOR
) -> DataFrame:
    """Return the ``status`` of each domain's latest attempt and, if it succeeded, the detected ``technologies``."""
    attempts = prefilter_latest_records(
        with_site(responses.filter(F.col("domain").isNotNull())), _BY_DOMAIN
    )
    detected = detector.detect(
        attempts.withColumn("body", F.when(is_successful(), F.col("body")))
    )
    profiles = get_latest_records(
        detected, "status", "technologies", *keep_cols, by=_BY_DOMAIN
    )
    return profiles.withColumn(
        "technologies", F.when(is_successful(), F.col("technologies"))
    )


def build_list_profiles(
    entries: DataFrame, responses: DataFrame, detector: Detector = BUILT_IN_DETECTOR
) -> DataFrame:
    """Return one profile per list entry whose ``domain`` succeeded on its latest attempt. Each page is parsed once."""
    profiles = (
        build_domain_profiles(responses, detector=detector)
        .filter(is_successful())
        .select("domain", "technologies")
    )
    return salted_join(entries.filter(F.col("domain").isNotNull()), profiles, "domain")


def replay_stored_responses(domains: DataFrame, responses: DataFrame) -> DataFrame:
    """Simulate fetching a set of distinct domains by replaying the latest stored attempt for each.

    Domains with no stored attempt get the error ``not_stored``.
    """
    attempts = prefilter_latest_records(
        responses.filter(F.col("domain").isNotNull()), _BY_DOMAIN, among=domains
    )
    outcomes = domains.join(
        get_latest_records(attempts, *_OUTCOME_COLUMNS, by=_BY_DOMAIN).drop(
            "response_id"
        ),
        "domain",
        "left",
    )
    return outcomes.withColumns(
        {
            "url": F.lit(None).cast("string"),
            "error": F.when(F.col("fetched_at").isNull(), "not_stored").otherwise(
                F.col("error")
            ),
            "fetched_at": F.coalesce("fetched_at", F.current_timestamp()),
        }
    )
