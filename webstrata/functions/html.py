"""Extract tags, attributes and text from raw HTML with linear-time regular expressions.

The patterns follow HTML5 tokenization and do no tree repair. They scan the document from left to
right, so tags inside comments, scripts, text areas or attribute values are never treated as markup.
Every repetition is atomic and may stop at the end of input, so malformed or very long pages cause
neither backtracking nor deep recursion.
"""

import re
from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from webstrata.functions.arrays import deduplicate_by_name
from webstrata.functions.text import lower

# ASCII whitespace, for use inside a character class.
SPACE = r"\t\n\f\r "
# Elements other than script whose content is parsed as text, not markup.
_TEXT_ELEMENTS = "style|title|textarea|xmp|iframe|noembed|noframes"

# Tag contents. A stray slash counts as a separator, and a quote opens a value only right after "=".
_NAME_END = rf"(?=[{SPACE}/>])"
_ATTRIBUTE_SEPARATOR = rf"[{SPACE}/]*+"
_EQUALS = rf"[{SPACE}]*+=[{SPACE}]*+"
_ATTRIBUTE_NAME = rf"[^{SPACE}/>](?>[^{SPACE}/>=]*)"
_VALUE = rf"""(?:{_EQUALS}(?>"[^"]*"?|'[^']*'?|[^{SPACE}>]*))?+"""
_ATTRIBUTE = rf"{_ATTRIBUTE_NAME}{_VALUE}"
# Fast path: try the common name="value" form first. This does not affect the result.
_ATTRIBUTES = rf'(?: \w+="[^"]*")*+(?>(?=>)|(?:{_ATTRIBUTE_SEPARATOR}{_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR})'
# One group captures the value in any quoting style; the lookbehinds determine the closing quote.
_CAPTURED_VALUE = (
    rf"""(?:{_EQUALS}["']?+((?<=")[^"]*|(?<=')[^']*|[^{SPACE}>]*)["']?)?"""
)
_NEXT_ATTRIBUTE = rf"\G(?:^<[^{SPACE}/>]+)?+{_ATTRIBUTE_SEPARATOR}"
_LEADING_TAG = rf"^<\w++{_ATTRIBUTES}>"

# Script text is escaped between "<!--" and "-->". In that state, "<script" makes the next closing tag part of the text.
_OPENS = f"script{_NAME_END}"
_CLOSES = f"/script{_NAME_END}"
_DOUBLE_ESCAPED = rf"<{_OPENS}(?:[^<-]+|-(?!->)|<(?!{_CLOSES}))*+(?:<{_CLOSES})?+"
_ESCAPED = rf"<!(?=--)(?:[^<-]+|-(?!->)|{_DOUBLE_ESCAPED}|<(?!{_CLOSES}))*+"

# The patterns below start just after a "<".
_SCRIPT = rf"{_OPENS}{_ATTRIBUTES}>(?:[^<]+|{_ESCAPED}|<(?!{_CLOSES}))*+"
_TEXT_ELEMENT = rf"(?<name>{_TEXT_ELEMENTS}){_NAME_END}{_ATTRIBUTES}>(?:[^<]+|<(?!/\k<name>{_NAME_END}))*+"
_TAG = rf"/?[a-z][^{SPACE}/>]*{_ATTRIBUTES}>?"
_PLAIN_END_TAG = r"/\w*>"
_COMMENT = r"!--(?>-?>|(?:[^-]+|-(?!-!?>))*+(?:--!?>)?)"
# The doctype and HTML5 bogus comments: "<?...>", "<!...>" and "</ ...>".
_DECLARATION = r"(?:[!?]|/(?!\z))[^>]*>?"
_MARKUP = rf"(?>{_SCRIPT}|{_TEXT_ELEMENT}|{_TAG}|{_COMMENT}|{_DECLARATION})"

# One span of non-visible content: whitespace or markup.
_HIDDEN = rf"(?:[{SPACE}]+|<(?>{_PLAIN_END_TAG}|{_MARKUP}))"


def tokens(html: Column, wanted: Mapping[str, Collection[str]]) -> Column:
    """Extract the raw start tags named in ``wanted`` in a single pass, in document order.

    Script tokens include their inline text. A tag truncated by the end of input is dropped.
    Any other tag name may map to lowercase search terms ("needles"); tags that clearly contain none are skipped.
    """
    if len({name[0] for name in wanted}) < len(wanted):
        raise ValueError(
            f"tokens are told apart by their initial, which some of these share: {list(wanted)}"
        )
    target_names = rf"(?:{'|'.join(wanted)}){_NAME_END}"
    nonmatching_tags = (
        _tag_without_needles_pattern(name, needles)
        for name, needles in wanted.items()
        if needles and name != "script"
    )
    fast_path = "|".join([_PLAIN_END_TAG, *nonmatching_tags])
    skip_pattern = (
        rf"(?>[^<]*)(?:<(?>{fast_path}|(?!{target_names}){_MARKUP}?+)[^<]*)*+"
    )
    # \G anchors each match to the end of the previous one. Group 1 is the name inside _TEXT_ELEMENT.
    pattern = rf"(?i)\G{skip_pattern}(<(?>{_SCRIPT}|\w++{_ATTRIBUTES}>))"
    return F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(pattern), 2)


def _tag_without_needles_pattern(name: str, needles: Collection[str]) -> str:
    """Build a pattern for a tag whose attribute values are all double-quoted and contain none of the needles.

    Tags with entities or non-ASCII characters never match, since decoding or lowercasing could produce a needle.
    """
    first_chars = re.escape("".join(sorted({needle[0] for needle in needles})))
    excluded = r'"&\x80-\x{10ffff}'
    value = rf"(?:[^{excluded}{first_chars}]+|(?!{'|'.join(map(re.escape, needles))})[^{excluded}])*+"
    return rf'{name}(?: [\w-]+="{value}")*+>'


def named(tag_tokens: Column | str, name: str) -> Column:
    """Filter the output of ``tokens`` by tag name, comparing only the first letter."""
    return F.filter(
        tag_tokens,
        lambda token: token.startswith(f"<{name[0]}")
        | token.startswith(f"<{name[0].upper()}"),
    )


def start_tag(script: Column) -> Column:
    """Extract the start tag from a script token."""
    return F.regexp_extract(script, _LEADING_TAG, 0)


def inline_text(script: Column) -> Column:
    """Extract the text after the start tag from a script token."""
    return F.regexp_replace(script, _LEADING_TAG, "")


def _up_to_attribute_pattern(attribute: str) -> str:
    """Build a pattern for a start tag up to the first occurrence of ``attribute``, or up to ``>`` if it is absent."""
    return rf"<\w++(?:{_ATTRIBUTE_SEPARATOR}(?!{attribute}[{SPACE}/>=]){_ATTRIBUTE})*+{_ATTRIBUTE_SEPARATOR}"


def has_attribute(tag: Column, name: str) -> Column:
    """Check whether a start tag has the given attribute, with or without a value."""
    return tag.rlike(rf"(?i)^{_up_to_attribute_pattern(name)}{name}")


def attribute_values(tags: Column, name: str) -> Column:
    """Extract an attribute's undecoded value from each start tag that has it, using the first if it repeats."""
    pattern = rf"(?i)\G(?:{_up_to_attribute_pattern(name)}>?+)++{name}{_CAPTURED_VALUE}{_ATTRIBUTES}>"
    return F.regexp_extract_all(F.array_join(tags, ""), F.lit(pattern), 1)


def tags_with_attributes(html: Column) -> Column:
    """Extract all raw start tags that have attributes, in document order."""
    pattern = rf"(?i)(?=(<[a-z][^{SPACE}/>]*+(?!{_ATTRIBUTE_SEPARATOR}>){_ATTRIBUTES}>)|<)<{_MARKUP}"
    return F.array_remove(
        F.regexp_extract_all(F.coalesce(html, F.lit("")), F.lit(pattern), 1), ""
    )


def tag_name(tag: Column) -> Column:
    """Return the lowercased name of a start tag."""
    return lower(F.regexp_extract(tag, rf"^<([^{SPACE}/>]+)", 1))


def attribute_names(tag: Column) -> Column:
    """Return the lowercased attribute names of a start tag, including duplicates."""
    return F.regexp_extract_all(
        lower(tag), F.lit(rf"{_NEXT_ATTRIBUTE}({_ATTRIBUTE_NAME}){_VALUE}"), 1
    )


def attributes(tag: Column) -> Column:
    """Parse attributes into structs of lowercased ``name`` and undecoded ``value``, keeping the first per name."""
    values = F.regexp_extract_all(
        tag, F.lit(rf"{_NEXT_ATTRIBUTE}{_ATTRIBUTE_NAME}{_CAPTURED_VALUE}"), 1
    )
    return deduplicate_by_name(
        F.arrays_zip(attribute_names(tag).alias("name"), values.alias("value"))
    )


def visible_chars(html: Column) -> Column:
    """Count the non-whitespace code points outside markup and text-only elements."""
    return F.length(
        F.regexp_replace(F.coalesce(html, F.lit("")), rf"(?i){_HIDDEN}++", "")
    )


def has_min_visible_chars(html: Column, min_chars: int) -> Column:
    """Check whether ``visible_chars`` is at least ``min_chars``, short-circuiting once the threshold is reached."""
    return F.coalesce(html, F.lit("")).rlike(rf"(?is)^(?:{_HIDDEN}*+.){{{min_chars}}}+")


def is_blank(html: Column) -> Column:
    """Check whether a document is null, empty or only whitespace."""
    return html.isNull() | html.rlike(rf"^[{SPACE}]*+\z")
