"""Decode HTML character references such as ``&agrave;`` and ``&#224;``."""

import json
import zlib
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.functions.arrays import constant_array, constant_map, let

_SEGMENT_PATTERN = r"(?i)[^&]++|&#\d++;?|&#x[\da-f]++;?|&\w*+[;=]?"
# Legacy entities may omit the semicolon, even when directly followed by other text.
_LEGACY_ENTITIES = {
    f"&{name}": html5[name] for name in sorted(html5, key=len)[::-1] if name[-1] != ";"
}
# Numeric references in this range are decoded as Windows-1252.
_WINDOWS_1252_RANGE = range(0x80, 0xA0)
# Spark map lookups are linear scans, so entity names are hashed into this many small maps.
_N_ENTITY_BUCKETS = 128


def _decode_named(reference: Column) -> Column:
    buckets: list[dict] = [{} for _ in range(_N_ENTITY_BUCKETS)]
    for name, characters in html5.items():
        buckets[zlib.crc32(f"&{name}".encode()) % _N_ENTITY_BUCKETS][
            f"&{name}"
        ] = characters
    lookup_table = F.from_json(F.lit(json.dumps(buckets)), "array<map<string,string>>")
    return lookup_table[F.crc32(reference) % _N_ENTITY_BUCKETS][reference]


def _decode_numeric(reference: Column) -> Column:
    def to_character(code_point: Column) -> Column:
        is_invalid = ~code_point.between(1, 0x10FFFF) | code_point.between(
            0xD800, 0xDFFF
        )
        windows_1252_chars = constant_array(
            unescape(f"&#{code};") for code in _WINDOWS_1252_RANGE
        )
        return F.coalesce(
            F.when(is_invalid, "\N{REPLACEMENT CHARACTER}"),
            F.get(
                windows_1252_chars, (code_point - _WINDOWS_1252_RANGE.start).cast("int")
            ),
            F.decode(
                F.unhex(F.lpad(F.hex(code_point), 16, "0000FEFF00000000")), "UTF-32"
            ),
        )

    # Eight digits are enough to detect an out-of-range code point.
    digits = F.regexp_extract(reference, r"(?i)&#x?0*([\da-f]{1,8})", 1)
    decimal = F.when(reference.ilike("&#x%"), F.conv(digits, 16, 10)).otherwise(digits)
    return let(decimal.cast("long"), to_character)


def _decode_legacy_prefix(reference: Column) -> Column:
    return let(
        F.regexp_extract(reference, "|".join(_LEGACY_ENTITIES), 0),
        lambda name: F.concat(
            constant_map(_LEGACY_ENTITIES)[name],
            F.substr(reference, F.length(name) + 1),
        ),
    )


def decode(text: Column, in_attribute: bool = False) -> Column:
    """Decode each reference once. In attributes, ``&copy=1`` and ``&region`` are left unchanged."""

    def decode_segment(segment: Column) -> Column:
        named = F.coalesce(
            _decode_named(segment),
            *([] if in_attribute else [_decode_legacy_prefix(segment)]),
            segment,
        )
        numeric = F.when(segment.startswith("&#"), _decode_numeric(segment))
        return numeric.when(segment.startswith("&"), named).otherwise(segment)

    segments = F.transform(
        F.regexp_extract_all(text, F.lit(_SEGMENT_PATTERN), 0), decode_segment
    )
    return F.when(text.contains("&"), F.array_join(segments, "")).otherwise(text)
