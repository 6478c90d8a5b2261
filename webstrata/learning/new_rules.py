"""Learn catalog rules for technologies that audits report but the catalog misses.

Every token in an audited site's detection vectors is a potential ``needle``. Tokens that co-occur with a missed
technology significantly more often than chance become candidate rules. Candidates are then matched as substrings, like
any catalog rule, and are kept only if they have high precision and rank first for several false negatives.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions.arrays import to_search_text
from webstrata.functions.headers import normalized_headers
from webstrata.learning.traits import held_out
from webstrata.operators.catalog import Catalog
from webstrata.operators.detect import vector_values
from webstrata.operators.features import DETECTION_FEATURES, FEATURE_OF_VECTOR
from webstrata.operators.frames import top_n_per_group, join_lookup, unnest
from webstrata.operators.pages import get_latest_records, prefilter_latest_records
from webstrata.operators.validation import audits
from webstrata.sources.workspace import Stage, stage, temporary_tables

log = logging.getLogger(__name__)

MIN_NEW_FINDINGS = 3
MIN_PRECISION_PERCENT = 90
# The probability of a token co-occurring with its false negatives by chance must be at most exp(-MIN_SURPRISE).
MIN_SURPRISE = 7

_WORD_KEY = ["vector", "field", "needle"]
_RULE_KEY = ["technology", *_WORD_KEY]
_WORD_PATTERNS = (
    r"[a-z]{3,}+",
    r"\.?[a-z_][a-z0-9_-]{2,}+",
    r"(?<![a-z0-9_-])[a-z0-9_-]++(?:\.[a-z][a-z0-9_-]*+)++",
)


@dataclass(frozen=True)
class LearnedRules:
    """Learned rules with their training set counts and held-out metrics."""

    rules: DataFrame
    precision: float | None
    """The fraction of findings added by the rules that audits confirm."""
    recall: float | None
    """The fraction of the catalog's false negatives that the rules recover."""

    def as_edits(self, signatures: DataFrame) -> DataFrame:
        """Convert the rules to ``put`` edits. Generated IDs are longer than any in the catalog to avoid collisions."""
        max_id_length = signatures.agg(F.max(F.length("sig_id"))).first()[0] or 0
        sig_id = F.concat(
            F.lit("learned-".ljust(max_id_length - 31, "-")),
            F.md5(F.to_json(F.struct(*_RULE_KEY))),
        )
        confidence = F.floor(100 * F.col("n_correct") / F.col("n_matched")).alias(
            "confidence"
        )
        line = F.to_json(
            F.struct(
                F.lit("put").alias("op"), sig_id.alias("sig_id"), *_RULE_KEY, confidence
            )
        )
        return self.rules.select(F.xxhash64(line), F.current_timestamp(), line).toDF(
            "edit_id", "edited_at", "line"
        )


def learn_rules(
    pages: DataFrame, catalog: Catalog, known_stacks: DataFrame
) -> LearnedRules:
    """Learn rules that add at least ``MIN_NEW_FINDINGS`` confirmed findings on the training set. Parses each page once."""
    audited_sites = audits(known_stacks)
    detected = catalog.match(
        catalog.features(prefilter_latest_records(pages, among=audited_sites))
    )
    is_correct, is_new = (
        F.array_contains(col_name, F.col("technology"))
        for col_name in ("known", "missed")
    )
    with temporary_tables(pages.sparkSession) as stage_temp:
        sites = stage_temp(
            get_latest_records(detected, "headers", *DETECTION_FEATURES, "technologies")
            .join(audited_sites, "site")
            .select(
                "*", held_out(), F.array_except("known", "technologies").alias("missed")
            )
        )
        candidate_catalog = Catalog(
            stage_temp(
                _generate_candidate_rules(sites.filter(~F.col("held_out")), stage_temp)
            )
        )
        site_cols = ["site", "held_out", "technologies", "known", "missed"]
        matches = stage_temp(
            unnest(
                candidate_catalog.with_rules(sites, _RULE_KEY),
                site_cols,
                "rules",
                "rule",
            ).select(*site_cols, "rule.*")
        )

        train_matches = matches.filter(~F.col("held_out"))
        count_conditions = {
            "n_matched": F.lit(True),
            "n_correct": is_correct,
            "n_new": is_new,
        }
        rule_counts = train_matches.groupBy(_RULE_KEY).agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            )
        )
        new_matches = train_matches.filter(is_new).join(
            stage_temp(rule_counts.filter(_meets_rule_thresholds())), _RULE_KEY
        )
        rank_order = [
            (F.col("n_correct") / (F.col("n_matched") + 1)).desc(),
            F.length("needle").desc(),
            *_WORD_KEY,
        ]
        best_matches = top_n_per_group(
            new_matches, 1, by=["site", "technology"], order=rank_order
        )
        rules = stage(
            best_matches.groupBy(*_RULE_KEY, *count_conditions)
            .count()
            .filter(F.col("count") >= MIN_NEW_FINDINGS)
            .drop("count")
        )

        test_matches = matches.filter(
            F.col("held_out") & ~F.array_contains("technologies", F.col("technology"))
        )
        additions = (
            test_matches.join(rules, _RULE_KEY, "left_semi")
            .select("site", "technology", is_new.alias("new"))
            .distinct()
        )
        n_additions, n_confirmed = additions.agg(
            F.count("*"), F.count_if("new")
        ).first()
        n_false_negatives = (
            sites.filter("held_out").agg(F.sum(F.size("missed"))).first()[0]
        )
    precision, recall = (
        n_confirmed / n if n else None for n in (n_additions, n_false_negatives)
    )
    log.info(
        "Held-out share of additions that are known: %s; of misses that get added: %s",
        precision,
        recall,
    )
    return LearnedRules(rules, precision, recall)


def _meets_rule_thresholds() -> Column:
    return (F.col("n_new") >= MIN_NEW_FINDINGS) & (
        100 * F.col("n_correct") >= MIN_PRECISION_PERCENT * F.col("n_matched")
    )


def _generate_candidate_rules(train_sites: DataFrame, stage_temp: Stage) -> DataFrame:
    """Return a signature table of the tokens that meet the rule thresholds under whole-token matching."""

    def tokenize(vector: str, field: Column, text: Column) -> Column:
        tokens = F.concat(
            *(
                F.regexp_extract_all(text, F.lit(pattern), 0)
                for pattern in _WORD_PATTERNS
            )
        )
        return F.transform(
            F.array_distinct(tokens), lambda token: F.array(F.lit(vector), field, token)
        )

    headers = normalized_headers(F.col("headers"))
    header_tokens = F.transform(
        headers, lambda header: tokenize("header", header["name"], header["value"])
    )
    markup_tokens = (
        tokenize(vector, F.lit(""), to_search_text(vector_values(vector)))
        for vector in FEATURE_OF_VECTOR
    )
    site_tokens = stage_temp(
        unnest(
            train_sites,
            ["known", "missed"],
            F.concat(F.flatten(header_tokens), *markup_tokens),
            "word",
        )
    )
    token_counts = stage_temp(
        site_tokens.groupBy("word")
        .agg(F.count("*").alias("n_matched"))
        .filter(F.col("n_matched") >= MIN_NEW_FINDINGS)
    )
    cooccurrences = stage_temp(
        site_tokens.select("word", "missed", F.explode("known").alias("technology"))
        .groupBy("word", "technology")
        .agg(
            F.count("*").alias("n_correct"),
            F.expr("count_if(array_contains(missed, technology))").alias("n_new"),
        )
        .filter(F.col("n_new") >= MIN_NEW_FINDINGS)
    )
    false_negative_counts = (
        train_sites.select(F.explode("missed").alias("technology"))
        .groupBy("technology")
        .count()
    )
    surprisal = F.col("n_new") * F.log(train_sites.count() / F.col("count"))
    candidates = join_lookup(
        cooccurrences.join(token_counts, "word").filter(_meets_rule_thresholds()),
        false_negative_counts,
        "technology",
    )
    return candidates.filter(surprisal >= MIN_SURPRISE).select(
        F.concat_ws(" ", "technology", "word").alias("sig_id"),
        "technology",
        *(F.col("word")[index].alias(name) for index, name in enumerate(_WORD_KEY)),
        F.lit(None).cast("int").alias("confidence"),
    )
