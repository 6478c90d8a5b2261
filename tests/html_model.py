"""A character-by-character reference HTML5 tokenizer used to validate the regular expressions."""

import re
from dataclasses import dataclass, field
from html.entities import html5
from string import ascii_letters

SPACE = "\t\n\f\r "
RAW_TEXT_ELEMENTS = {
    "script",
    "style",
    "title",
    "textarea",
    "xmp",
    "iframe",
    "noembed",
    "noframes",
}


@dataclass
class Tag:
    name: str
    source: str
    attributes: dict[str, str]
    text: str = ""


@dataclass
class Document:
    tags: list[Tag] = field(default_factory=list)
    visible_chars: int = 0

    def values(self, tag_name: str, attribute: str) -> list[str]:
        return [
            tag.attributes[attribute]
            for tag in self.tags
            if tag.name == tag_name and attribute in tag.attributes
        ]


def parse(html: str) -> Document:
    document, pos = Document(), 0
    while pos < len(html):
        rest = html[pos:]
        if rest.startswith("<!--"):
            end_offsets = [
                rest.find(marker, start) + len(marker)
                for marker, start in (("-->", 2), ("--!>", 4))
                if marker in rest[start:]
            ]
            pos += min(end_offsets, default=len(rest))
        elif _starts_with_tag(rest, "<") or _starts_with_tag(rest, "</"):
            tag = _read_tag(rest)
            if tag is None:
                break
            pos += len(tag.source)
            if not rest.startswith("</"):
                document.tags.append(tag)
                if tag.name in RAW_TEXT_ELEMENTS:
                    tag.text = _text_until_end_tag(html[pos:], tag.name)
                    pos += len(tag.text)
        elif rest.startswith(("<!", "<?", "</")) and rest != "</":
            pos += rest.index(">") + 1 if ">" in rest else len(rest)
        else:
            document.visible_chars += rest[0] not in SPACE
            pos += 1
    return document


def _starts_with_tag(text: str, prefix: str) -> bool:
    return (
        text.startswith(prefix)
        and len(text) > len(prefix)
        and text[len(prefix)] in ascii_letters
    )


def _text_until_end_tag(text: str, tag_name: str) -> str:
    def is_tag_at(pos: int, prefix: str) -> bool:
        return text[pos : pos + len(prefix + tag_name) + 1].lower() in {
            f"{prefix}{tag_name}{delimiter}" for delimiter in SPACE + "/>"
        }

    state = "data"
    for pos in range(len(text)):
        if is_tag_at(pos, "</"):
            if state != "double escaped":
                return text[:pos]
            state = "escaped"
        elif text.startswith("-->", pos):
            state = "data"
        elif state == "data" and tag_name == "script" and text.startswith("<!--", pos):
            state = "escaped"
        elif state == "escaped" and is_tag_at(pos, "<"):
            state = "double escaped"
    return text


def _read_tag(text: str) -> Tag | None:
    """Parse the tag at the start of ``text``. Return None if it is unterminated."""
    state = "tag name"
    tag_name = ""
    attribute_pairs = []
    for pos in range(2 if text.startswith("</") else 1, len(text)):
        char = text[pos]
        if state in ('"', "'"):
            if char == state:
                state = "before name"
            else:
                attribute_pairs[-1][1] += char
        elif char == ">":
            attributes = {
                key.lower(): decode(value) for key, value in reversed(attribute_pairs)
            }
            return Tag(tag_name.lower(), text[: pos + 1], attributes)
        elif char in SPACE:
            state = {
                "name": "after name",
                "after name": "after name",
                "before value": state,
            }.get(state, "before name")
        elif state == "before value" and char in "\"'":
            state = char
        elif state in ("before value", "value"):
            state = "value"
            attribute_pairs[-1][1] += char
        elif char == "/":
            state = "before name"
        elif state == "tag name":
            tag_name += char
        elif char == "=" and state != "before name":
            state = "before value"
        elif state == "name":
            attribute_pairs[-1][0] += char
        else:
            state = "name"
            attribute_pairs.append([char, ""])
    return None


def decode(value: str) -> str:
    prefix, *segments = value.split("&")
    return prefix + "".join(map(_decode_after_ampersand, segments))


def _decode_after_ampersand(text: str) -> str:
    if numeric_match := re.match(r"#(?:([0-9]+)|[xX]([0-9a-fA-F]+));?", text):
        code_point = (
            int(numeric_match[1]) if numeric_match[1] else int(numeric_match[2], 16)
        )
        if code_point == 0 or code_point > 0x10FFFF or 0xD800 <= code_point <= 0xDFFF:
            code_point = 0xFFFD
        cp1252_char = (
            bytes([code_point]).decode("cp1252", "ignore")
            if 128 <= code_point < 160
            else ""
        )
        return (cp1252_char or chr(code_point)) + text[numeric_match.end() :]
    entity = next(
        (text[:length] for length in range(len(text), 0, -1) if text[:length] in html5),
        None,
    )
    if entity is None or (
        not entity.endswith(";") and re.match("[=a-zA-Z0-9]", text[len(entity) :])
    ):
        return "&" + text
    return html5[entity] + text[len(entity) :]
