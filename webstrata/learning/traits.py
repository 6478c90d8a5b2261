"""Feature extraction and the train/test split shared by the models."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions import urls
from webstrata.functions.arrays import to_search_text, or_empty
from webstrata.functions.headers import header_value
from webstrata.functions.text import lower
from webstrata.operators.catalog import Catalog
from webstrata.operators.discovery import BANNER_HEADERS
from webstrata.operators.features import DETECTION_FEATURES, with_features
from webstrata.operators.pages import get_latest_records, prefilter_latest_records
from webstrata.operators.validation import audits

# A constant feature added to every page so that models can learn base rates.
BIAS_FEATURE = "any"
_WORD = r"[a-z_][a-z0-9_-]{2,}+"


@dataclass(frozen=True)
class Predictions:
    """A model's predictions and its held-out evaluation metric, which is None if it cannot be computed."""

    rows: DataFrame
    held_out_quality: float | None


def held_out() -> Column:
    """Return whether ``site`` is in the 25% test split. The split is hash-based, so it is stable across runs."""
    return (F.sha2("site", 256) < "4").alias("held_out")


def with_model_features(pages: DataFrame, catalog: Catalog) -> DataFrame:
    """Add the detected ``technologies`` and ``traits``, a feature array of those technologies and structural tokens.

    URL paths, element IDs and headers are stronger signals of a platform than the page's text content.
    """

    def add_prefix(prefix: str, values: Column | str) -> Column:
        return F.transform(values, lambda value: F.concat(F.lit(f"{prefix}:"), value))

    paths = F.transform(F.concat("script_sources", "resources"), urls.without_query)
    banners = F.array(
        "generator", *(header_value(F.col("headers"), name) for name in BANNER_HEADERS)
    )
    header_names = F.transform(or_empty("headers.name"), lambda name: lower(name))
    token_sources = {
        "path": paths,
        "div": F.col("div_ids"),
        "banner": banners,
        "header": header_names,
    }
    tokens = (
        add_prefix(source, F.regexp_extract_all(to_search_text(texts), F.lit(_WORD), 0))
        for source, texts in token_sources.items()
    )

    page_features = with_features(
        pages, [*DETECTION_FEATURES, "script_sources", "resources"]
    )
    detected = catalog.match(
        page_features.withColumn("words", F.array_distinct(F.concat(*tokens)))
    )
    model_features = F.concat(
        "words", add_prefix("uses", "technologies"), F.lit([BIAS_FEATURE])
    )
    return detected.select(
        *pages.columns, "technologies", model_features.alias("traits")
    )


def build_site_features(
    pages: DataFrame, catalog: Catalog, known_stacks: DataFrame
) -> DataFrame:
    """Return each site's latest ``technologies`` and ``traits``, its ``held_out`` flag, and ``known`` if audited."""
    sites = get_latest_records(
        with_model_features(prefilter_latest_records(pages), catalog),
        "technologies",
        "traits",
    )
    return sites.join(audits(known_stacks), "site", "left").select("*", held_out())
