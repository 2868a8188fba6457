"""Expressions for extracting elements and text from saved HTML pages.

The regexes use possessive quantifiers to avoid backtracking on malformed markup.
"""

import html
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

_ATTRIBUTES = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_NON_CONTENT_MARKUP = r"<!--.*?(?:-->|\z)|<script[\s>].*?(?:</script\s*>|\z)|<style[\s>].*?(?:</style\s*>|\z)"
_STRIPPABLE_MARKUP = (
    rf"(?is)(?=<)(?:{_NON_CONTENT_MARKUP}|(</?[a-z][^\s/<>]*+)[\s/]{_ATTRIBUTES}(>))"
)
_BARE_TAG = r"</?[A-Za-z][^\s<>]*+>"
_ENTITY = r"\A(?:#[0-9]++|#[xX][0-9A-Fa-f]++|[A-Za-z][A-Za-z0-9]*+);?"
# Legacy named entities also match without a semicolon, even if more letters or digits follow.
_UNTERMINATED_ENTITY = (
    rf"\A(?:{'|'.join(name for name in html5 if not name.endswith(';'))})"
)

# Spark map lookups are linear scans, so put common characters first.
_NAMED_ENTITIES = dict(sorted(html5.items(), key=lambda entity: entity[1]))
# HTML interprets numeric entities 128 to 159 as Windows-1252 rather than Unicode.
_WINDOWS_1252_CHARACTERS = "".join(
    html.unescape(f"&#{code};") for code in range(128, 160)
)


def clean_markup(page: Column) -> Column:
    """Strip comments, scripts, styles and attributes from a page, as required by :func:`elements`."""
    return F.regexp_replace(page, _STRIPPABLE_MARKUP, "$1$2")


def _element_pattern(tag: str) -> Column:
    """Build the regex for a ``tag`` element. An omitted end tag is implied by the next start tag of the same name."""
    return F.lit(rf"(?i)<{tag}>((?:[^<]++|<(?!/?{tag}>))*+)")


def elements(markup: Column, tag: str) -> Column:
    """Extract the contents of each ``tag`` element from cleaned markup."""
    return F.regexp_extract_all(markup, _element_pattern(tag), 1)


def first_element(markup: Column, tag: str) -> Column:
    """Return the first ``tag`` element in cleaned markup, or null. The search stops at the first match."""
    return F.regexp_substr(markup, _element_pattern(tag))


def text_of(markup: Column) -> Column:
    """Extract plain text: strip tags, decode entities, then collapse and trim Unicode whitespace."""
    stripped = F.regexp_replace(markup, _BARE_TAG, "")
    decoded = F.when(markup.contains("&"), _decode_entities(stripped)).otherwise(
        stripped
    )
    return F.trim(F.regexp_replace(decoded, r"(?U)\s+", " "))


def _decode_entities(text: Column) -> Column:
    entity_map = F.from_json(F.lit(json.dumps(_NAMED_ENTITIES)), "map<string,string>")

    def decode_segment(segment: Column, index: Column) -> Column:
        """Decode the leading entity of each segment after the first, restoring the ampersand if there is none."""
        entity, unterminated = (
            F.regexp_extract(segment, pattern, 0)
            for pattern in (_ENTITY, _UNTERMINATED_ENTITY)
        )
        character = F.when(
            segment.startswith("#"), _decode_numeric_entity(segment)
        ).otherwise(entity_map[entity])
        decoded = F.coalesce(
            F.concat(character, F.substr(segment, F.length(entity) + 1)),
            F.concat(
                entity_map[unterminated], F.substr(segment, F.length(unterminated) + 1)
            ),
            F.concat(F.lit("&"), segment),
        )
        return F.when(index == 0, segment).otherwise(decoded)

    return F.array_join(F.transform(F.split(text, "&"), decode_segment), "")


def _decode_numeric_entity(segment: Column) -> Column:
    """Decode the numeric entity, such as ``#160`` or ``#xA0``, at the start of ``segment``."""
    decimal = F.regexp_extract(segment, r"\A#0*([0-9]{1,8})", 1)
    hexadecimal = F.conv(
        F.regexp_extract(segment, r"\A#[xX]0*([0-9A-Fa-f]{1,7})", 1), 16, 10
    )
    code_point = F.coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))

    def to_character(code: Column) -> Column:
        is_scalar_value = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
        return (
            F.when(
                code.between(128, 159),
                F.substr(F.lit(_WINDOWS_1252_CHARACTERS), code - 127, F.lit(1)),
            )
            .when(
                is_scalar_value,
                F.decode(F.unhex(F.lpad(F.hex(code), 8, "0")), "UTF-32"),
            )
            .when(code.isNotNull(), "\N{REPLACEMENT CHARACTER}")
        )

    # Wrap the code point in a single-element array so it is parsed once rather than at each use.
    return F.transform(F.array(code_point), to_character)[0]
