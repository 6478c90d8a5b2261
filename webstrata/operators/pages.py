"""Filter and deduplicate crawl responses, and select the latest one per site."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webstrata.functions.text import lower
from webstrata.operators.frames import prefilter

BY_SITE = ("site",)
BY_SITE_AND_CRAWL = ("site", "crawl_date")


def is_successful() -> Column:
    """Return whether the response has a 2xx status. Never null."""
    return F.col("status").isNotNull() & F.col("status").between(200, 299)


def refused() -> Column:
    """Return whether the request was forbidden (403) or rate limited (429). Never null."""
    return F.col("status").isNotNull() & F.col("status").isin(403, 429)


def is_page() -> Column:
    """Return whether the response is eligible for detection: successful and with a domain. Never null."""
    return is_successful() & F.col("domain").isNotNull()


def with_site(df: DataFrame) -> DataFrame:
    """Add ``site``, the lower-cased domain."""
    return df.withColumn("site", lower("domain"))


def select_pages(responses: DataFrame) -> DataFrame:
    """Drop failed requests and error responses, and add ``site``."""
    return with_site(responses.filter(is_page()))


def deduplicate_responses(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Deduplicate by ``response_id``. Only that key and the given columns are shuffled and returned."""
    return df.select("response_id", *columns).dropDuplicates(["response_id"])


def get_latest_records(
    df: DataFrame, *columns: Column | str, by: Sequence[str] = BY_SITE
) -> DataFrame:
    """Return each group's latest row by ``fetched_at``, then ``response_id``, with those and the given columns.

    Partial aggregation means each task shuffles only one row for a hot key, however many it read.
    """
    latest_row = F.max_by(
        F.struct("response_id", "fetched_at", *columns),
        F.struct("fetched_at", "response_id"),
    )
    return df.groupBy(*by).agg(latest_row.alias("row")).select(*by, "row.*")


def prefilter_latest_records(
    df: DataFrame, by: Sequence[str] = BY_SITE, among: DataFrame | None = None
) -> DataFrame:
    """Drop most of the rows that ``get_latest_records`` would drop, without parsing or shuffling response bodies.

    Parse the remaining rows, then call ``get_latest_records`` on the smaller results. If ``among`` is given,
    only the groups present in it are guaranteed to keep their latest row.
    """
    latest_records = get_latest_records(df, by=by)
    if among is not None:
        latest_records = latest_records.join(among, list(by), "left_semi")
    return prefilter(df, latest_records, "response_id")
