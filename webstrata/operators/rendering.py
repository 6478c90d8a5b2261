"""Flag pages where static analysis is insufficient, and detect technologies in their rendered DOM.

Rendered HTML is reduced to findings before it is joined to its page. Only its links are carried through
the join, since identifying first-party links requires the page's domain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions import html
from webstrata.functions.arrays import join_with_commas, sorted_distinct_names
from webstrata.operators.counting import compare_sets
from webstrata.operators.detect import BUILT_IN_DETECTOR, Detector
from webstrata.operators.frames import prefilter
from webstrata.operators.pages import deduplicate_responses

MIN_VISIBLE_CHARS = 50


def _count_scripts() -> Column:
    return F.size(html.tokens(F.col("body"), {"script": ()}))


def triage_reason(min_chars: int = MIN_VISIBLE_CHARS) -> Column:
    """Return ``empty_body``, ``script_shell`` (scripts with little visible text), or null if no render is needed."""
    body = F.col("body")
    is_shell = ~html.has_min_visible_chars(body, min_chars) & (_count_scripts() > 0)
    return F.when(html.is_blank(body), "empty_body").when(is_shell, "script_shell")


def select_pages_to_render(
    pages: DataFrame, min_chars: int = MIN_VISIBLE_CHARS
) -> DataFrame:
    """Return the pages that need browser rendering, with their ``reason``."""
    return pages.withColumn("reason", triage_reason(min_chars)).filter(
        F.col("reason").isNotNull()
    )


def triage(pages: DataFrame, min_chars: int = MIN_VISIBLE_CHARS) -> DataFrame:
    """Return the deduplicated pages flagged for rendering, with their visible character and script counts."""
    return deduplicate_responses(
        select_pages_to_render(pages, min_chars),
        "domain",
        "reason",
        html.visible_chars(F.col("body")).alias("visible_chars"),
        _count_scripts().alias("n_scripts"),
    )


def extract_render_findings(
    renders: DataFrame, detector: Detector = BUILT_IN_DETECTOR
) -> DataFrame:
    """Extract ``links`` and ``in_markup`` (technologies detectable from the DOM alone) from each successful render."""
    doms = renders.filter(
        F.col("error").isNull() & F.col("dom").isNotNull()
    ).withColumnRenamed("dom", "body")
    findings = detector.match(detector.features(doms), ["div", "script", "generator"])
    return findings.select(
        "response_id",
        "render_id",
        "rendered_at",
        "links",
        F.col("technologies").alias("in_markup"),
    )


def with_rendered_technologies(
    page_renders: DataFrame, detector: Detector = BUILT_IN_DETECTOR
) -> DataFrame:
    """Add ``rendered``, the technologies detected for each render.

    Expects the output of ``extract_render_findings`` joined with the page's ``site`` and ``headers``.
    """
    findings = detector.match(page_renders, ["header", "link"]).withColumn(
        "rendered", sorted_distinct_names("in_markup", "technologies")
    )
    return findings.drop("technologies", "in_markup", "links")


def join_latest_renders(
    detected: DataFrame,
    renders: DataFrame,
    detector: Detector,
    *extra_cols: Column | str
) -> DataFrame:
    """Return one row per page with its ``static`` technologies and those of its latest successful render, or null."""
    static = deduplicate_responses(
        detected, "site", "headers", F.col("technologies").alias("static"), *extra_cols
    )
    latest_findings = F.max_by(
        F.struct("links", "in_markup"), F.struct("rendered_at", "render_id")
    )
    latest_renders = (
        extract_render_findings(renders, detector)
        .groupBy("response_id")
        .agg(latest_findings.alias("render"))
    )
    return with_rendered_technologies(
        static.join(
            latest_renders.select("response_id", "render.*"), "response_id", "left"
        ),
        detector,
    )


def build_hybrid_profiles(
    pages: DataFrame, renders: DataFrame, detector: Detector = BUILT_IN_DETECTOR
) -> DataFrame:
    """Build each page's profile, enriched with render findings if the page was flagged for rendering.

    ``mode`` is ``static`` if the page needs no render, otherwise ``rendered`` or ``pending``.
    """
    joined = join_latest_renders(
        detector.detect(pages),
        renders,
        detector,
        "domain",
        triage_reason().alias("reason"),
    )
    mode = (
        F.when(F.col("reason").isNull(), "static")
        .when(F.col("rendered").isNull(), "pending")
        .otherwise("rendered")
    )
    added = F.when(mode == "rendered", F.array_except("rendered", "static")).otherwise(
        F.array()
    )
    return joined.select(
        "response_id",
        "domain",
        mode.alias("mode"),
        join_with_commas(sorted_distinct_names("static", added)).alias("technologies"),
        F.size(added).alias("n_added"),
    )


def render_gain(pages: DataFrame, renders: DataFrame, detector: Detector) -> DataFrame:
    """Count the rendered pages where each technology is detected only before rendering, only after, or both."""
    detected = detector.detect(
        prefilter(pages, renders.filter(F.col("error").isNull()), "response_id")
    )
    rendered_pages = join_latest_renders(detected, renders, detector).filter(
        F.col("rendered").isNotNull()
    )
    counts = compare_sets(
        rendered_pages,
        "static",
        "rendered",
        ("n_both", "n_static_only", "n_rendered_only"),
    )
    n_pages = F.col("n_both") + F.col("n_static_only") + F.col("n_rendered_only")
    return counts.withColumn("missed_share", F.col("n_rendered_only") / n_pages)
