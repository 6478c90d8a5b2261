"""Decode entities such as ``&amp;`` and ``&#x2B;`` in attribute values, following HTML5 rules."""

from html import unescape
from html.entities import html5
from zlib import crc32

from pyspark.sql import Column
from pyspark.sql import functions as F

from webstrata.functions.arrays import bind

# A name followed by "=" instead of a semicolon is not an entity, so "?a=1&copy=2" is left unchanged.
_ENTITY = r"&#[0-9]++;?|&#[xX][0-9a-fA-F]++;?|&[a-zA-Z0-9]++(?:;|(?!=))"
_PIECE = rf"{_ENTITY}|&|[^&]++"
_ANY_ENTITY_BUT_AMP = rf"(?!&amp;)(?:{_ENTITY})"

_N_BUCKETS = 128
# Numeric entities 128-159 map to the corresponding Windows-1252 characters.
_WINDOWS_1252 = "".join(unescape(f"&#{number};") for number in range(128, 160))


def decode_entities(value: Column) -> Column:
    """Decode named and numeric entities. ``value`` is evaluated several times, so pass a cheap expression."""
    pieces = F.regexp_extract_all(value, F.lit(_PIECE), 0)
    return (
        F.when(~value.contains("&"), value)
        .when(
            ~value.rlike(_ANY_ENTITY_BUT_AMP),
            F.replace(value, F.lit("&amp;"), F.lit("&")),
        )
        .otherwise(F.array_join(F.transform(pieces, _decode_piece), ""))
    )


def _decode_piece(piece: Column) -> Column:
    return (
        F.when(~piece.startswith("&") | (piece == "&"), piece)
        .when(
            piece.startswith("&#"), bind(_parse_code_point(piece), _decode_code_point)
        )
        .otherwise(
            bind(
                _decode_named_entity(piece),
                lambda text: F.when(text == "", piece).otherwise(text),
            )
        )
    )


def _decode_named_entity(entity: Column) -> Column:
    """Return the text of a named entity, or an empty string if the name is unknown.

    Spark map lookups are linear scans, so the entities are hashed into small buckets of " &name text" entries.
    Spaces and hyphens are safe delimiters because no name or text contains them.
    """
    buckets = [" "] * _N_BUCKETS
    for name, text in html5.items():
        buckets[crc32(f"&{name}".encode()) % _N_BUCKETS] += f"&{name} {text} "
    bucket = F.get(
        F.split(F.lit("-".join(buckets)), "-"),
        (F.crc32(entity) % _N_BUCKETS).cast("int"),
    )
    after_name = F.call_function(
        "substring_index", bucket, F.concat(F.lit(" "), entity, F.lit(" ")), F.lit(-1)
    )
    return F.substring_index(after_name, " ", 1)


def _parse_code_point(entity: Column) -> Column:
    """Parse the code point of a numeric entity. Return null if it has too many digits."""
    digits = F.regexp_extract(entity, r"^&#[xX]?0*([0-9a-fA-F]{1,7});?\z", 1)
    return (
        F.when(entity.rlike("^&#[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )


def _decode_code_point(number: Column) -> Column:
    is_valid = number.between(1, 0x10FFFF) & ~number.between(0xD800, 0xDFFF)
    utf32 = F.unhex(F.concat(F.lit("0000FEFF"), F.lpad(F.hex(number), 8, "0")))
    return (
        F.when(
            number.between(128, 159), F.substring(F.lit(_WINDOWS_1252), number - 127, 1)
        )
        .when(is_valid, F.decode(utf32, "UTF-32"))
        .otherwise("\N{REPLACEMENT CHARACTER}")
    )
