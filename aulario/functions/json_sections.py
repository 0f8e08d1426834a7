"""Parse a JSON object that maps headers to text or labelled values into an array of sections."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.functions.arrays import let, pair
from aulario.functions.sections import section

_UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(("maxStringLen", "maxNumLen"), str(2**31 - 1))
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_LENGTH_OPTIONS,
}
_MEMBERS_TYPE = "map<string,string>"
# Spark returns nested objects as JSON text. Prefixing every string with a marker distinguishes real
# strings from that text, and stops the input from spoofing the unmarked sentinel appended after it.
_STRING_MARKER = "="
_STRING_TAIL_PATTERN = r'(?:[^"\\]++|\\.)*+"?+'
_SENTINEL_OBJECT = '{"last":""}'
# The parser rejects long keys but accepts long values, so each key is moved into its own member.
_NEXT_KEY_PATTERN = (
    rf'\G((?:[^"]++|"{_STRING_TAIL_PATTERN}(?!\s*+:))*+)("{_STRING_TAIL_PATTERN})'
)


def _strip_marker(value: Column) -> Column:
    marker_pattern = f'(?:"n":)?+"{_STRING_MARKER}({_STRING_TAIL_PATTERN})(?:,"v")?+'
    restored_json = F.regexp_replace(value, marker_pattern, '"$1')
    return F.when(
        value.startswith(_STRING_MARKER), F.substr(value, F.lit(2))
    ).otherwise(restored_json)


def _transform_members(
    members: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func`` to each original key and value, which alternate in the map's values."""

    def transform_pairs(items: Column) -> Column:
        keys, values = (
            F.filter(items, lambda _, i: i % 2 == parity) for parity in (0, 1)
        )
        return F.zip_with(
            keys, values, lambda key, value: func(_strip_marker(key), value)
        )

    return let(F.map_values(members), transform_pairs)


def _to_section(header: Column, value: Column) -> Column:
    members = F.from_json(value, _MEMBERS_TYPE, _STRICT_JSON_OPTIONS)
    entries = _transform_members(
        members, lambda label, val: pair(label, _strip_marker(val))
    )
    return section(header, _strip_marker(value), F.when(value.startswith("{"), entries))


def sections_from_json(text: Column) -> Column:
    """Parse a JSON object into one section per member, preserving order and duplicate keys.

    Returns null unless the text is exactly one JSON object. The members of a nested object become
    the section's entries. Any other value becomes free text: strings are not parsed further, even
    if they look like JSON, and numbers, booleans and arrays keep their JSON representation.
    """
    marked = F.regexp_replace(
        text, f'"({_STRING_TAIL_PATTERN})', f'"{_STRING_MARKER}$1'
    )
    keys_as_values = F.regexp_replace(marked, _NEXT_KEY_PATTERN, '$1"n":$2,"v"')
    json_array = F.concat(F.lit("["), keys_as_values, F.lit(f",{_SENTINEL_OBJECT}]"))

    def to_sections(objects: Column) -> Column:
        is_single_object = (F.size(objects) == 2) & F.map_contains_key(
            F.get(objects, 1), "last"
        )
        return F.when(
            is_single_object, _transform_members(F.get(objects, 0), _to_section)
        )

    parsed = let(
        F.from_json(json_array, f"array<{_MEMBERS_TYPE}>", _STRICT_JSON_OPTIONS),
        to_sections,
    )
    return F.when(text.rlike(r"\A[ \t\r\n]*\{"), parsed)
