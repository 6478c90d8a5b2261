"""Access input tables stored in a directory as ``NAME.parquet``."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from webstrata.operators.catalog import Catalog
from webstrata.operators.pages import select_pages
from webstrata.sources import schemas
from webstrata.sources.tables import (
    read_domains,
    read_responses,
    read_table,
    repartition_if_small,
)


def _lazy_table(name: str, schema: str) -> cached_property:
    return cached_property(
        lambda dataset: read_table(dataset.spark, dataset.path(name), schema)
    )


class Dataset:
    """A directory of tables, each loaded and validated against its schema on first access."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.folder}/{name}.parquet"

    redirects = _lazy_table("redirects", schemas.REDIRECTS)
    known_stacks = _lazy_table("known_stacks", schemas.KNOWN_STACKS)
    signatures = _lazy_table("signatures", schemas.SIGNATURES)
    signature_edits = _lazy_table("signature_edits", schemas.SIGNATURE_EDITS)
    implications = _lazy_table("implications", schemas.IMPLICATIONS)
    categories = _lazy_table("tech_categories", schemas.TECH_CATEGORIES)
    suffixes = _lazy_table("suffixes", schemas.SUFFIXES)

    @cached_property
    def domains(self) -> DataFrame:
        """The list of domains to crawl."""
        return read_domains(self.spark, self.path("domains"))

    @cached_property
    def responses(self) -> DataFrame:
        """All fetch attempts, including failures."""
        return read_responses(self.spark, self.path("responses"))

    @cached_property
    def spread_responses(self) -> DataFrame:
        """The responses table, repartitioned if small to parallelize body parsing."""
        return repartition_if_small(self.responses)

    @cached_property
    def pages(self) -> DataFrame:
        """The successful fetch attempts."""
        return select_pages(self.spread_responses)

    @cached_property
    def renders(self) -> DataFrame:
        """Browser render results for a subset of pages."""
        return repartition_if_small(
            read_table(self.spark, self.path("renders"), schemas.RENDERS)
        )

    @cached_property
    def archive(self) -> DataFrame:
        """Externally sourced URLs and HTML, read from the ``pages`` table."""
        return repartition_if_small(
            read_table(self.spark, self.path("pages"), schemas.PAGE_ARCHIVE)
        )

    @cached_property
    def catalog(self) -> Catalog:
        """The detector built from the ``signatures`` table."""
        return Catalog(self.signatures)
