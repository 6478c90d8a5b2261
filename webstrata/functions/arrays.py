"""Small helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# An uppercase letter never occurs in lowercased text, so a lowercased search term cannot match across it.
SEPARATOR = "X"


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas, so an expensive expression
    referenced twice there would be computed twice.
    """
    return F.transform(F.array(value), func)[0]


def deduplicate_by_name(entries: Column) -> Column:
    """Keep the first entry for each name in an array of (name, value) structs. Order is not preserved."""

    def keep_first_per_name(ranked: Column) -> Column:
        first_entries = F.filter(
            ranked,
            lambda entry, i: ~entry["name"].eqNullSafe(F.get(ranked, i - 1)["name"]),
        )
        return F.transform(first_entries, lambda entry: entry.dropFields("index"))

    def deduplicate(items: Column) -> Column:
        indexed = F.transform(
            items,
            lambda entry, i: F.struct(
                entry["name"].alias("name"),
                i.alias("index"),
                entry["value"].alias("value"),
            ),
        )
        is_unique = (F.size(items) < 2) | (
            F.size(F.array_distinct(items["name"])) == F.size(items)
        )
        return F.when(is_unique, items).otherwise(
            bind(F.sort_array(indexed), keep_first_per_name)
        )

    return bind(entries, deduplicate)


def sorted_distinct_names(*arrays: Column | str) -> Column:
    """Return the distinct non-null names across the arrays, sorted by code point."""
    return F.sort_array(F.array_distinct(F.array_compact(F.concat(*arrays))))


def join_with_commas(names: Column | str) -> Column:
    """Join names into a comma-separated string. An empty array yields an empty string."""
    return F.array_join(names, ",")


def to_search_text(values: Column) -> Column:
    """Join lowercased values into one string that contains a search term if and only if one of the values does."""
    return F.array_join(values, SEPARATOR)


def or_empty(values: Column | str) -> Column:
    """Coalesce a null array to an empty array."""
    return F.coalesce(values, F.array())


def append_total_marker(names: Column | str) -> Column:
    """Append a null sentinel. After exploding and counting by name, the null group holds the input row count."""
    return F.concat(names, F.array(F.lit(None).cast("string")))
