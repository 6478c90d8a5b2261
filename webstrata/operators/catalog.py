"""Match pages against a user-supplied rule catalog, score the detections and extract evidence snippets."""

import math
from collections.abc import Sequence
from functools import cache, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions.arrays import (
    SEPARATOR,
    bind,
    join_with_commas,
    to_search_text,
    sorted_distinct_names,
)
from webstrata.functions.headers import normalized_headers
from webstrata.functions.needles import find_needles
from webstrata.functions.text import lower
from webstrata.operators.detect import Detector, vector_values
from webstrata.operators.features import with_features
from webstrata.operators.frames import unnest
from webstrata.operators.pages import (
    get_latest_records,
    prefilter_latest_records,
    deduplicate_responses,
)
from webstrata.rules import VECTORS

RULES_PER_PASS = 100_000
FULL_CONFIDENCE = 100
MIN_SCORE = 50
RULE_FIELDS = ("sig_id", "technology", "vector", "confidence")


def defect() -> Column:
    """Return the validation error for a catalog row that can never match, or null for a valid rule."""
    return (
        F.when(F.coalesce(F.length("needle"), F.lit(0)) == 0, "empty_needle")
        .when(
            F.col("vector").isNull() | ~F.col("vector").isin(*VECTORS), "unknown_vector"
        )
        .when(
            (F.col("vector") == "header")
            & (F.coalesce(F.length("field"), F.lit(0)) == 0),
            "missing_field",
        )
    )


def scoped_text(
    vector: Column | str, text: Column, field: Column | None = None
) -> Column:
    """Tag lowercased text with the scope that determines which rules ``Catalog.search`` applies to it."""
    return F.struct(
        _scope(F.lit(vector), F.lit(field)).alias("scope"), text.alias("text")
    )


def _scope(vector: Column, field: Column) -> Column:
    return F.when(vector == "header", F.concat(F.lit("header:"), field)).otherwise(
        vector
    )


@cache
def _page_texts(vectors: tuple[str, ...], strict: bool) -> Column:
    def build_scoped_texts(vector: str) -> Column:
        if vector == "header":
            headers = normalized_headers(F.col("headers"))
            return F.transform(
                headers,
                lambda header: scoped_text(vector, header["value"], header["name"]),
            )
        return F.array(
            scoped_text(vector, to_search_text(vector_values(vector, strict=strict)))
        )

    return F.concat(*map(build_scoped_texts, vectors))


class Catalog(Detector):
    """A detector backed by a signature table. The cost per page is nearly independent of the number of rules.

    Rules are serialized with the tasks in shards of about ``rules_per_pass``, each matched in a separate pass. Matching
    is a projection regardless of the shard count, so it also works on streaming DataFrames.

    In ``strict`` mode, script needles match only attribute values, and link needles match only the path of a relative
    or same-site URL. Link needles that start with a dot must be a suffix of that path.
    """

    def __init__(
        self,
        signatures: DataFrame,
        rules_per_pass: int = RULES_PER_PASS,
        *,
        strict: bool = False,
    ):
        self.signatures, self.strict = signatures, strict
        is_suffix_rule = (
            F.lit(strict)
            & (F.col("vector") == "link")
            & F.col("needle").startswith(".")
        )
        rules = signatures.filter(defect().isNull()).withColumns(
            {
                "scope": _scope(F.col("vector"), lower("field")),
                "field": lower("field"),
                "needle": F.concat(
                    lower("needle"), F.when(is_suffix_rule, SEPARATOR).otherwise("")
                ),
                "confidence": F.greatest(
                    F.coalesce("confidence", F.lit(FULL_CONFIDENCE)), F.lit(0)
                ),
            }
        )
        n_shards = math.ceil(signatures.count() / rules_per_pass) or 1
        self._shards = [
            rules.filter(F.pmod(F.xxhash64("sig_id"), F.lit(n_shards)) == n)
            for n in range(n_shards)
        ]

    def features(self, pages: DataFrame) -> DataFrame:
        return with_features(pages)

    def match(self, features: DataFrame, vectors: Sequence[str] = VECTORS) -> DataFrame:
        matched = self.with_rules(features, ["technology"], vectors)
        return matched.withColumn(
            "technologies", sorted_distinct_names("rules.technology")
        ).drop("rules")

    def with_rules(
        self,
        features: DataFrame,
        fields: Sequence[str] = RULE_FIELDS,
        vectors: Sequence[str] = VECTORS,
    ) -> DataFrame:
        """Add a ``rules`` column with the distinct rules matching each row's features, as structs of ``fields``."""
        return self.search(features, _page_texts(tuple(vectors), self.strict), fields)

    def search(
        self, df: DataFrame, texts: Column, fields: Sequence[str] = RULE_FIELDS
    ) -> DataFrame:
        """Add a ``rules`` column with the rules matching an array of ``scoped_text`` structs."""
        prev_match_cols = []
        for shard in self._shards:
            # The explode acts as an optimizer barrier. Spark cannot plan a UDF whose argument contains nested lambdas,
            # and it would otherwise load the shards of adjacent UDFs into the same worker.
            df = df.withColumn("texts", F.explode(F.array(texts)))
            df = df.withColumn(
                "rules",
                F.concat(
                    *prev_match_cols, find_needles("texts", shard.toArrow(), fields)
                ),
            )
            texts, prev_match_cols = F.col("texts"), ["rules"]
        return df.drop("texts")

    def unknown(self, df: DataFrame, text: Column) -> DataFrame:
        """Return the rows whose ``scoped_text`` does not match any rule."""
        return (
            self.search(df, F.array(text), ["confidence"])
            .filter(F.size("rules") == 0)
            .drop("rules")
        )


def match_page_rules(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Return deduplicated pages with their ``site``, ``fetched_at`` and matching ``rules``."""
    return deduplicate_responses(
        catalog.with_rules(catalog.features(pages)), "site", "fetched_at", "rules"
    )


def match_site_rules(
    pages: DataFrame, catalog: Catalog, among: DataFrame | None = None
) -> DataFrame:
    """Return the ``rules`` that match each site's latest page.

    If ``among`` is given, results are only guaranteed to be correct for the sites it contains.
    """
    return get_latest_records(
        catalog.with_rules(
            catalog.features(prefilter_latest_records(pages, among=among))
        ),
        "rules",
    )


def explode_matches(matched: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode the output of ``match_page_rules`` or ``match_site_rules`` into one row per matching rule."""
    return unnest(matched, keep_cols, "rules", "rule").select(*keep_cols, "rule.*")


def group_rules_by_technology(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Return one row per page and detected technology, with the sorted, comma-separated ``sig_ids`` that matched."""
    matched = deduplicate_responses(
        catalog.with_rules(catalog.features(pages), ["sig_id", "technology"]),
        "domain",
        "rules",
    )
    detections = unnest(
        matched, ["*"], F.array_distinct("rules.technology"), "technology"
    )
    tech_rules = F.filter(
        "rules", lambda rule: rule["technology"] == F.col("technology")
    )
    return detections.select(
        "response_id",
        "domain",
        "technology",
        join_with_commas(sorted_distinct_names(tech_rules["sig_id"])).alias("sig_ids"),
    )


def scores(matched: DataFrame, key: str, min_score: int = MIN_SCORE) -> DataFrame:
    """Sum rule confidence per key and technology, cap it at 100 and keep scores of at least ``min_score``."""
    return (
        explode_matches(matched, key)
        .groupBy(key, "technology")
        .agg(
            F.least(F.sum("confidence"), F.lit(FULL_CONFIDENCE))
            .cast("int")
            .alias("score"),
            F.count("*").cast("int").alias("n_rules"),
            sum(
                F.max((F.col("vector") == vector).cast("int")) for vector in VECTORS
            ).alias("n_vectors"),
        )
        .filter(F.col("score") >= min_score)
    )


def extract_evidence(
    pages: DataFrame, catalog: Catalog, context_chars: int = 30
) -> DataFrame:
    """For each rule matching a site's latest page, count the matching values and extract a snippet from the first.

    The snippet is the needle with up to ``context_chars`` code points on each side. It is extracted
    map-side, so full scripts are never shuffled.
    """
    features = catalog.features(prefilter_latest_records(pages))
    matched = catalog.with_rules(
        features, ["sig_id", "technology", "vector", "field", "needle"]
    )
    markup_vectors = [vector for vector in VECTORS if vector != "header"]
    matched = matched.withColumns(
        {f"{vector}_values": vector_values(vector) for vector in markup_vectors}
    )

    def build_evidence(rule: Column) -> Column:
        def summarize_matches(matching_values: Column) -> Column:
            pos = F.instr(matching_values[0], rule["needle"])
            start = F.greatest(pos - context_chars, F.lit(1))
            snippet = F.substring(
                matching_values[0],
                start,
                pos - start + F.length(rule["needle"]) + context_chars,
            )
            id_cols = (rule[name].alias(name) for name in ("sig_id", "technology"))
            return F.struct(
                *id_cols,
                F.size(matching_values).alias("n_values"),
                snippet.alias("snippet"),
            )

        values = reduce(
            lambda acc, vector: acc.when(
                rule["vector"] == vector, F.col(f"{vector}_values")
            ),
            markup_vectors,
            F.when(rule["vector"] == "header", vector_values("header", rule["field"])),
        )
        return bind(
            F.filter(values, lambda value: value.contains(rule["needle"])),
            summarize_matches,
        )

    return explode_matches(
        get_latest_records(
            matched.withColumn("rules", F.transform("rules", build_evidence)), "rules"
        ),
        "site",
    )
