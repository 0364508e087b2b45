"""Anchor extraction from HTML pages."""

from __future__ import annotations

import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_remove,
    coalesce,
    conv,
    decode,
    from_json,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    substr,
    transform,
    translate,
    trim,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from balancete.functions.columns import bind

_COMMENT = r"<!--.*?(?:--!?>|\z)"
_SCRIPT = r"<script(?=[\s/>]).*?(?:</script[\s/>]|\z)"
_STYLE = r"<style(?=[\s/>]).*?(?:</style[\s/>]|\z)"
_ATTRIBUTE_VALUE = r"""(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_ATTRIBUTE = rf"[^\s/>][^\s/>=]*+{_ATTRIBUTE_VALUE}"
_REST_OF_TAG = rf"(?:[\s/]++|{_ATTRIBUTE})*+"
_HREF = r"href(?=[\s/>=])"
_ANCHOR = rf"<a[\s/](?:[\s/]++|(?!{_HREF}){_ATTRIBUTE})*+({_HREF}{_ATTRIBUTE_VALUE}){_REST_OF_TAG}>"
_TEXT_AFTER_END_TAG = (
    rf"(?=(?:[^<]++|{_COMMENT}|<(?!/?a[\s/>]))*+(?:</a\s*+>([^<]*+))?+)"
)
_OTHER_TAG = rf"<[a-z][^\s/>]*+{_REST_OF_TAG}"

# Also match comments, scripts and other tags, so that anchor-like text inside them is skipped.
# Group 1 captures an anchor's href attribute; group 2 captures the text after the anchor.
_IGNORED_MARKUP = f"{_COMMENT}|{_SCRIPT}|{_STYLE}"
_MARKUP = f"(?is)(?=<)(?:{_ANCHOR}|{_IGNORED_MARKUP}|{_OTHER_TAG})"
_MARKUP_WITH_TAIL_TEXT = (
    f"(?is)(?=<)(?:{_ANCHOR}{_TEXT_AFTER_END_TAG}|{_IGNORED_MARKUP}|{_OTHER_TAG})"
)

# HTML interprets numeric references to C1 control characters as Windows-1252 bytes.
_WINDOWS_1252 = {
    chr(n): bytes([n]).decode("cp1252", "ignore") or chr(n) for n in range(128, 160)
}

_ENTITY_OR_TEXT = r"(?is)&#\d++;?|&#x[\da-f]++;?|&[a-z\d]++(?:;|(?!=))|.[^&]*+"


def anchor_hrefs(html: Column) -> Column:
    """Extract all anchor hrefs in document order, with entities decoded."""
    attributes = regexp_extract_all(html, lit(_MARKUP), 1)
    return transform(array_remove(attributes, ""), _parse_href_value)


def anchor_tail_texts(html: Column) -> Column:
    """Extract the text between ``</a>`` and the next tag for each entry in ``anchor_hrefs``."""
    tail_texts = zip_with(
        regexp_extract_all(html, lit(_MARKUP), 1),
        regexp_extract_all(html, lit(_MARKUP_WITH_TAIL_TEXT), 2),
        lambda attribute, tail_text: when(attribute != "", tail_text),
    )
    return array_compact(tail_texts)


def decode_entities(text: Column) -> Column:
    """Decode named and numeric entities in an attribute value, leaving unknown ones unchanged."""
    tokens = regexp_extract_all(text, lit(_ENTITY_OR_TEXT), 0)
    decoded = array_join(transform(tokens, _decode_entity_token), "")
    return when(text.contains("&"), decoded).otherwise(text)


def _parse_href_value(attribute: Column) -> Column:
    value = regexp_extract(attribute, r"""(?s)=\s*+(["']?)(.*)\1\z""", 2)
    # Browsers ignore leading and trailing spaces in a URL, and tabs and line breaks anywhere in it.
    return trim(regexp_replace(bind(value, decode_entities), r"[\t\r\n]", ""))


def _decode_entity_token(piece: Column) -> Column:
    named_entities = from_json(lit(json.dumps(html5)), "map<string,string>")
    hexadecimal = conv(regexp_extract(piece, r"[xX]0*(\p{XDigit}{1,8})", 1), 16, 10)
    decimal = regexp_extract(piece, r"\d+", 0)
    return (
        when(~piece.startswith("&"), piece)
        .when(piece.rlike(r"\A&#\d"), _decode_code_point(decimal))
        .when(piece.rlike(r"\A&#[xX]\p{XDigit}"), _decode_code_point(hexadecimal))
        .otherwise(
            coalesce(try_element_at(named_entities, substr(piece, lit(2))), piece)
        )
    )


def _decode_code_point(digits: Column) -> Column:
    code_point = digits.try_cast("int")
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    character = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    remapped = translate(
        character, "".join(_WINDOWS_1252), "".join(_WINDOWS_1252.values())
    )
    return when(is_valid, remapped).otherwise("\N{REPLACEMENT CHARACTER}")
