"""Profile hosts from an archive of URLs and HTML, which has no headers and many pages per host."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from webstrata.functions import urls
from webstrata.functions.arrays import join_with_commas, append_total_marker
from webstrata.functions.text import lower
from webstrata.operators.detect import BUILT_IN_DETECTOR
from webstrata.operators.features import internal_urls, link_urls, with_features


def build_host_profiles(archive: DataFrame) -> DataFrame:
    """Aggregate page, link and script counts per HTTP(S) host, with the technologies detected on any of its pages."""
    url = lower("url")
    pages = archive.filter(url.rlike("^https?://")).select(
        urls.host(url).alias("site"), F.col("html").alias("body")
    )
    detected = BUILT_IN_DETECTOR.match(
        with_features(pages.filter(F.col("site") != "")),
        ["link", "div", "script", "generator"],
    )
    metrics = {
        "n_pages": F.lit(1),
        "n_links": F.size(link_urls()),
        "n_internal_links": F.size(internal_urls()),
        "n_scripts": F.size("script_parts.texts"),
    }
    exploded = detected.withColumns(metrics).withColumn(
        "technology", F.explode(append_total_marker("technologies"))
    )
    totals = (
        F.sum(F.when(F.col("technology").isNull(), F.col(name))).alias(name)
        for name in metrics
    )
    technologies = join_with_commas(F.sort_array(F.collect_set("technology"))).alias(
        "technologies"
    )
    return exploded.groupBy(F.col("site").alias("host")).agg(*totals, technologies)
