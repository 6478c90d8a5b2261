"""Parse JSON strictly, unlike ``from_json``, which coerces types and ignores trailing text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from webstrata.functions.arrays import bind

# Matches a string literal (with its trailing colon if it is a key) or the text between string literals.
_PIECE = r'(?s)"(?:[^"\\]++|\\.)*+"(?:\s*+:)?+|[^"]++|".*+'


def parse_object(text: Column, keys: Sequence[str]) -> Column:
    """Return a map from ``keys`` to their variant values, or null if the text is not exactly one JSON object.

    A top-level duplicate of any of the ``keys`` is ambiguous and also yields null. Other keys are ignored.
    """

    def prefix_key_with_index(token: Column, i: Column) -> Column:
        is_key = token.startswith('"') & token.endswith(":")
        return F.when(
            is_key, F.concat(F.lit('"'), i, F.lit(":"), F.substr(token, F.lit(2)))
        ).otherwise(token)

    def parse(json: Column) -> Column:
        # The parser stops after the first value. Only a single value is valid inside both an array and an object.
        in_array = F.try_parse_json(F.concat(F.lit("["), json, F.lit("]")))
        in_object = F.try_parse_json(F.concat(F.lit('{"value":'), json, F.lit("}")))
        return F.when(
            json.rlike(r"^\s*\{") & in_array.isNotNull() & in_object.isNotNull(),
            F.try_parse_json(json),
        )

    def to_map_if_unique(entries: Column) -> Column:
        return F.when(
            F.size(F.array_distinct(entries["key"])) == F.size(entries),
            F.map_from_entries(entries),
        )

    # The parser rejects duplicate keys at any depth, so temporarily prefix each key with a unique index.
    parsed = bind(
        F.array_join(
            F.transform(
                F.regexp_extract_all(text, F.lit(_PIECE), 0), prefix_key_with_index
            ),
            "",
        ),
        parse,
    )
    members = F.transform(
        F.map_entries(F.try_variant_get(parsed, "$", "map<string, variant>")),
        lambda entry: entry.withField(
            "key", F.regexp_replace(entry["key"], r"^\d+:", "")
        ),
    )
    return bind(
        F.filter(members, lambda entry: entry["key"].isin(*keys)), to_map_if_unique
    )


def get_field(column_name: str, key: str, data_type: str = "string") -> Column:
    """Return the value for ``key`` in the named column, or null if it is missing or cannot be cast to ``data_type``."""
    return F.try_variant_get(F.col(column_name)[key], "$", data_type)


def get_field_type(column_name: str, key: str) -> Column:
    """Return the Spark type of the raw value, such as ``STRING`` or ``BIGINT``, or ``VOID`` if null or missing."""
    return F.coalesce(
        F.schema_of_variant(get_field(column_name, key, "variant")), F.lit("VOID")
    )
