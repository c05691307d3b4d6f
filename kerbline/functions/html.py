"""Extract anchors and their attributes from raw HTML.

Patterns use possessive quantifiers, so a page of any length is scanned in one pass without
backtracking or recursion. Unlike its sibling modules, this one takes columns, not SQL strings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    concat_ws,
    conv,
    decode,
    format_string,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    split,
    transform,
    try_element_at,
    unhex,
    when,
)

_NAME = r"[^\s/>][^\s/>=]*+"
_VALUE = r"""(?:"[^"]*+"?+|'[^']*+'?+|[^\s>]*+)"""
_ATTRIBUTE = rf"{_NAME}(?:\s*+=\s*+{_VALUE})?+"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"

# Matches anchors and any markup that may contain anchor-like text. Unclosed markup extends to the
# end of the page. Only anchors populate group 2, which captures their attributes.
_MARKUP = "(?is)" + "|".join(
    (
        r"<!--(?:-?>|.*?(?:--!?>|\z))",
        rf"<(script|style)(?=[\s/>]){_ATTRIBUTES}.*?(?:</\1(?=[\s/>])|\z)",
        rf"<a(?=[\s/])({_ATTRIBUTES}(?=>))>",
        rf"<[a-z][^\s/>]*+{_ATTRIBUTES}",
    )
)

# Supported named character references.
_NAMED_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'"}
_CHARACTER_REFERENCE = rf"^&({'|'.join(_NAMED_ENTITIES)}|#[0-9]++|#[xX][0-9a-fA-F]++);"


def anchor_tags(html: Column) -> Column:
    """Extract the attribute text of each ``<a>`` start tag outside comments, scripts and styles."""
    return array_remove(regexp_extract_all(html, lit(_MARKUP), 2), "")


def attributes(tag: Column) -> Column:
    """Split a tag's attribute text into one ``name`` or ``name=value`` per attribute."""
    return regexp_extract_all(tag, lit(_ATTRIBUTE), 0)


def attribute_value(tag_attributes: Column, name: str) -> Column:
    """Return the raw value of the last ``name`` attribute: empty if valueless, null if absent."""
    matches = F.filter(
        tag_attributes, lambda attribute: attribute.rlike(rf"(?i)^{name}(?![^\s=])")
    )
    value_pattern = r"""(?s)^[^\s=]++(?:\s*+=\s*+(?:"(.*)"|'(.*)'|(.*)))?\z"""
    return regexp_replace(try_element_at(matches, lit(-1)), value_pattern, "$1$2$3")


def unescape_html(text: Column) -> Column:
    """Decode named and numeric character references in a single pass."""

    def decode_leading_reference(chunk: Column) -> Column:
        reference = regexp_extract(chunk, _CHARACTER_REFERENCE, 1)
        character = when(
            reference.startswith("#"), _decode_numeric_reference(reference)
        )
        for entity, replacement in _NAMED_ENTITIES.items():
            character = character.when(reference == entity, replacement)
        return concat_ws("", character, regexp_replace(chunk, _CHARACTER_REFERENCE, ""))

    decoded = array_join(transform(split(text, "(?=&)"), decode_leading_reference), "")
    return when(text.contains("&"), decoded).otherwise(text)


def _decode_numeric_reference(reference: Column) -> Column:
    """Decode a reference such as ``#65`` or ``#x41``. Invalid code points become U+FFFD."""
    hex_digits = regexp_extract(reference, r"^#[xX]0*(\w{1,6})\z", 1)
    digits = coalesce(
        conv(hex_digits, 16, 10), regexp_extract(reference, r"^#(\d+)", 1)
    )
    code_point = digits.try_cast("int")
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    utf32 = unhex(
        format_string("0000FEFF%08X", when(is_valid, code_point).otherwise(0xFFFD))
    )
    return decode(utf32, "UTF-32")
