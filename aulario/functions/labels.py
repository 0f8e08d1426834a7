"""Normalize labels to a canonical form that ignores case, accents and punctuation."""

import re
import unicodedata
from collections.abc import Mapping
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.fields import SYNONYMS
from aulario.functions.arrays import constant_array, constant_map, let

_APOSTROPHES = "'’`"
# Higher planes hold ideographs, tags and private-use characters, not Latin letters, digits or accents.
_CODE_POINT_LIMIT = 0x20000


@cache
def _build_folding_map() -> dict[str, str]:
    """Map characters to their ASCII-folded form, omitting those that simply become a space."""
    folding_map = dict.fromkeys(_APOSTROPHES, "")
    for character in map(chr, range(_CODE_POINT_LIMIT)):
        decomposed = unicodedata.normalize("NFKD", character.lower())
        if decomposed != character or unicodedata.combining(character):
            base_chars = "".join(
                c for c in decomposed if c != "'" and not unicodedata.combining(c)
            )
            folded = re.sub("[^a-z0-9]+", " ", base_chars)
            if folded != " ":
                folding_map[character] = folded
    return folding_map


def _translate(text: Column, folding_map: Mapping[str, str]) -> Column:
    """Apply the mappings that delete a character or replace it with a single character."""
    single_char_map = {
        character: folded
        for character, folded in folding_map.items()
        if len(folded) == 1
    }
    deleted_chars = [
        character for character, folded in folding_map.items() if not folded
    ]
    return F.translate(
        text,
        "".join([*single_char_map, *deleted_chars]),
        "".join(single_char_map.values()),
    )


def _is_ascii(text: Column) -> Column:
    return F.octet_length(text) == F.length(text)


def canonical(label: Column) -> Column:
    """Reduce a label to lower-case ASCII words: ``Modalità  d'esame:`` is ``modalita desame``.

    Spark has no Unicode decomposition. Since the rule works character by character, it is derived
    from the Unicode tables once and runs in the JVM as a ``translate``; the rare characters that
    stand for several letters (``ﬁ``, ``½``) are looked up afterwards.
    """
    folding_map = _build_folding_map()
    ascii_map = {
        character: folded
        for character, folded in folding_map.items()
        if character.isascii()
    }
    multi_char_map = {
        character: folded
        for character, folded in folding_map.items()
        if len(folded) > 1
    }

    def expand_character(character: Column) -> Column:
        position = F.instr(F.lit("".join(multi_char_map)), character) - 1
        return F.coalesce(
            F.get(constant_array(multi_char_map.values()), position), character
        )

    def expand_text(text: Column) -> Column:
        expanded = F.transform(F.split(text, ""), expand_character)
        return F.when(_is_ascii(text), text).otherwise(F.array_join(expanded, ""))

    def fold_to_ascii(text: Column) -> Column:
        unicode_folded = let(_translate(text, folding_map), expand_text)
        return F.when(_is_ascii(text), _translate(text, ascii_map)).otherwise(
            unicode_folded
        )

    return F.trim(F.regexp_replace(let(label, fold_to_ascii), "[^a-z0-9]+", " "))


def map_label_to_field(
    canonical_label: Column, synonyms: Mapping[str, str] = SYNONYMS
) -> Column:
    """Return the teaching field for a canonical label, or null if the label is unknown."""
    return constant_map(synonyms)[canonical_label]
