"""Read HTTP headers, given as an ordered array of (name, value) structs in which names may repeat."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from webstrata.functions.arrays import deduplicate_by_name, or_empty
from webstrata.functions.text import lower


def normalized_headers(headers: Column) -> Column:
    """Lowercase header names and values, then deduplicate by name, keeping the last occurrence."""
    valid_headers = F.filter(
        or_empty(headers), lambda header: header["name"].isNotNull()
    )
    lowercased = F.transform(
        valid_headers,
        lambda header: F.struct(
            lower(header["name"]).alias("name"),
            _normalized_value(header).alias("value"),
        ),
    )
    return deduplicate_by_name(F.reverse(lowercased))


def header_value(headers: Column, name: Column | str) -> Column:
    """Return the lowercased value of the last matching header, or an empty string. ``name`` must be lowercase."""
    entries = F.filter(headers, lambda header: lower(header["name"]) == name)
    return _normalized_value(F.try_element_at(entries, F.lit(-1)))


def _normalized_value(header: Column) -> Column:
    return lower(F.coalesce(header["value"], F.lit("")))
