"""Strict parsing of JSON text that may be truncated, wrongly typed or not JSON at all.

Spark's parser stops after the first value and ignores trailing content. Each input is therefore
wrapped in an array that ends with a sentinel. The sentinel is parsed as the second element only if
the input is exactly one well-formed value.

The parser also reformats numbers, so raw JSON is always extracted from the source text instead.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr, regexp_replace
from pyspark.sql.types import StringType, StructType

_END_SENTINEL = "kerbline_end_of_text"
_STRICT_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', '_corrupt_record')"
)

# Matches every JSON string, and captures its content only where it is an object's key.
_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_ANY_STRING = rf'"(?:({_STRING_CONTENT})"(?=\s*:)|{_STRING_CONTENT}")'

# Well-formed tokens. The last pattern matches from the previous match through the next string value
# or number. It captures the text before that value and, for strings, the closing quote.
_OPEN_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})*+'
_NUMBER = r"-?+(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?+\d++)?+(?![\d.eE+-])"
_UP_TO_NEXT_VALUE = (
    rf'\G((?:[^"\d-]++|{_OPEN_STRING}"\s*+:)*+)(?:{_OPEN_STRING}(")|{_NUMBER})'
)

# A fragment ends at the next comma outside strings and innermost brackets, or at the final closing
# bracket. A nested value can span several fragments.
_STRING = f'"{_STRING_CONTENT}"'
_INNERMOST = rf'[\[{{](?:[^"\[\]{{}}]++|{_STRING})*+[\]}}]'
_FRAGMENT = (
    rf'\G\s*+[\[{{,]((?:[^",\[\]{{}}]++|{_STRING}|{_INNERMOST}|[\[\]{{}}](?!\s*+\z))*+)'
)
_MEMBER = rf"(?s)\A({_STRING})\s*+:\s*+(.*)"
# Matches parser output that may be a reformatted non-string value.
_REFORMATTED_VALUE = r'\A(?:[\[{"]|(?:0|-?\d+\.[\dE-]+)\z)'


def is_object(text: str) -> Column:
    """Check whether the text is exactly one well-formed JSON object. Never null."""
    return expr(_is_object_sql(text))


def is_array(text: str) -> Column:
    """Check whether the text is exactly one well-formed JSON array. Never null."""
    return expr(f"{_decode_elements_sql(text)} IS NOT NULL")


def array_elements(text: str) -> Column:
    """Return the raw JSON of each element, or null if the text is not a well-formed array."""
    return expr(
        f"transform(array(array_size({_decode_elements_sql(text)})), count ->"
        f" IF(count IS NULL, NULL, {_split_items_sql(text, 'count')}))[0]"
    )


def object_members(text: str) -> Column:
    """Return a map from each key of a well-formed object to its raw JSON value."""
    return expr(_object_members_sql(text))


def as_text(value: str) -> Column:
    """Convert a JSON value to text: decode strings, map null to NULL and keep others unchanged."""
    return expr(_as_text_sql(value))


def object_fields(text: str, schema: str) -> Column:
    """Parse the schema's top-level fields into a struct, or return null for an invalid object.

    A type mismatch nulls only the affected field, except that string fields accept any value in
    its original form. Input is parsed once, and is reparsed only if the parser flags it as corrupt
    or may have reformatted a value.
    """
    wrapped_json = (
        f"""concat('{{"{_END_SENTINEL}":[', {text}, ',{{"{_END_SENTINEL}":true}}]}}')"""
    )
    wrapped_schema = f"{_END_SENTINEL} ARRAY<STRUCT<{schema}, {_END_SENTINEL} BOOLEAN>>, _corrupt_record STRING"
    is_valid = (
        f"read._corrupt_record IS NULL AND get(read.{_END_SENTINEL}, 1).{_END_SENTINEL}"
    )
    fields = StructType.fromDDL(f"{schema}, {_END_SENTINEL} BOOLEAN")
    string_fields = [field.name for field in fields if field.dataType == StringType()]
    verbatim_checks = (
        f"(get(read.{_END_SENTINEL}, 0).{name} RLIKE r'{_REFORMATTED_VALUE}') IS NOT TRUE"
        for name in string_fields
    )

    def field_value_sql(name: str) -> str:
        return (
            _as_text_sql(f"again.sent['{name}']")
            if name in string_fields
            else f"again.parsed.{name}"
        )

    parsed = (
        f"from_json({text}, '{schema}, {_END_SENTINEL} BOOLEAN', {_STRICT_OPTIONS})"
    )
    struct_args = ", ".join(
        f"'{name}', {field_value_sql(name)}" for name in fields.names
    )
    parsed_and_raw = f"named_struct('parsed', {parsed}, 'sent', {_object_members_sql(text) if string_fields else 'NULL'})"
    reparsed = (
        f"transform(array({parsed_and_raw}), again -> named_struct({struct_args}))[0]"
    )
    return expr(
        f"transform(array(from_json({wrapped_json}, '{wrapped_schema}', {_STRICT_OPTIONS})), read ->"
        f" CASE WHEN {' AND '.join([is_valid, *verbatim_checks])} THEN get(read.{_END_SENTINEL}, 0)"
        f" WHEN {_is_object_sql(text)} THEN {reparsed} END)[0]"
    )


def mask_values(text: str) -> Column:
    """Replace every string value with "0" and every number with 0, preserving keys.

    A feed's payloads have few distinct structures. Masking stops at the first malformed token,
    so the result is well-formed if and only if the input is.
    """
    return regexp_replace(expr(text), _UP_TO_NEXT_VALUE, r"$1$2\0$2")


def field_types(text: str) -> Column:
    """Return the distinct top-level (field, json_type) pairs of a well-formed object."""
    entries = (
        f"map_entries(from_json({_blank_strings_sql(text)}, 'map<string, string>'))"
    )
    json_type = """CASE coalesce(left(entry.value, 1), 'n')
        WHEN 'n' THEN 'null' WHEN '' THEN 'string' WHEN '{' THEN 'object' WHEN '[' THEN 'array'
        WHEN 't' THEN 'boolean' WHEN 'f' THEN 'boolean' ELSE 'number' END"""
    pair = f"struct(entry.key AS field, {json_type} AS json_type)"
    return expr(f"array_distinct(transform({entries}, entry -> {pair}))")


def _is_object_sql(text: str) -> str:
    values = f"""from_json(concat('[', {text}, ',"{_END_SENTINEL}"]'), 'array<string>', {_STRICT_OPTIONS})"""
    return rf"(({text} RLIKE r'^\s*\{{') <=> true AND slice({values}, 2, 2) <=> array('{_END_SENTINEL}'))"


def _decode_elements_sql(text: str) -> str:
    """Build SQL for an array's elements, with strings decoded and other values as JSON text."""
    wrapped_json = f"""concat('[', {text}, ',["{_END_SENTINEL}"]]')"""
    return (
        f"transform(array(from_json({wrapped_json}, 'array<array<string>>', {_STRICT_OPTIONS})), read ->"
        f" IF(slice(read, 2, 2) <=> array(array('{_END_SENTINEL}')), get(read, 0), NULL))[0]"
    )


def _split_items_sql(text: str, item_count: str = "NULL") -> str:
    """Build SQL that splits a well-formed array or object on its top-level commas.

    Fragments are merged while the nesting depth is above zero. Merging is skipped if the number
    of fragments already equals ``item_count``.
    """
    brackets = rf"""regexp_replace(fragment, r'{_STRING}|[^"\[\]{{}}]++', '')"""
    depth_delta = f"length({brackets}) - 2 * length(translate({brackets}, '[{{', ''))"
    merge_fn = """(state, next) -> IF(
        state.depth + next.change > 0,
        named_struct('items', state.items, 'depth', state.depth + next.change,
                     'open', concat(state.open, next.fragment, ',')),
        named_struct('items', concat(state.items, array(state.open || next.fragment)),
                     'depth', 0, 'open', ''))"""
    merged = f"""aggregate(
        transform(fragments, fragment -> named_struct('fragment', fragment, 'change', {depth_delta})),
        named_struct('items', CAST(array() AS ARRAY<STRING>), 'depth', 0, 'open', ''),
        {merge_fn}).items"""
    items = (
        f"transform(array(regexp_extract_all({text}, r'{_FRAGMENT}', 1)), fragments ->"
        f" IF(size(fragments) = {item_count}, fragments, {merged}))[0]"
    )
    return (
        rf"array_remove(transform({items}, item -> trim(BOTH ' \t\r\n' FROM item)), '')"
    )


def _object_members_sql(text: str) -> str:
    key = _unquote_sql(f"regexp_extract(member, r'{_MEMBER}', 1)")
    entry = (
        f"named_struct('key', {key}, 'value', regexp_extract(member, r'{_MEMBER}', 2))"
    )
    # Keep the last value for duplicate keys, matching the parser's behaviour.
    return (
        f"transform(array(reverse(transform({_split_items_sql(text)}, member -> {entry}))), entries ->"
        " map_from_entries(filter(entries, (entry, place) ->"
        " array_position(entries.key, entry.key) = place + 1)))[0]"
    )


def _as_text_sql(value: str) -> str:
    unquoted = _unquote_sql(value)
    return f"""CASE WHEN {value} LIKE '"%' THEN {unquoted} WHEN {value} <> 'null' THEN {value} END"""


def _unquote_sql(json_string: str) -> str:
    return f"from_json(concat('[', {json_string}, ']'), 'array<string>')[0]"


def _blank_strings_sql(text: str) -> str:
    """Build SQL that empties string values, so that "12" can be distinguished from 12."""
    return f"""regexp_replace({text}, r'{_ANY_STRING}', '"$1"')"""
