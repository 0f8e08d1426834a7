"""Functions for pivoting a row's label-value pairs into the columns of a very wide table.

Spark map lookups are linear scans, which would cost O(labels * cells) per row. Instead, each
label's code (its column index) is found by binary search in a sorted dictionary. The cells are
sorted by code and the gaps between them are padded, so a row costs O(labels + cells).
In CSV output a gap is just a run of commas, generated in one step regardless of its length.
"""

import json
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.functions.arrays import let, pairs_or_empty
from aulario.functions.csv_text import csv_field, format_csv_record

_DICTIONARY_TYPE = "array<struct<label:string,code:int>>"
_BINARY_SEARCH_STRIDES = (
    f"array({', '.join(str(2**bit) for bit in reversed(range(30)))})"
)


def build_label_dictionary(labels: Column) -> Column:
    """Build a sorted dictionary from distinct labels, using each label's position as its code."""
    entries = F.transform(
        labels, lambda label, i: F.struct(label.alias("label"), i.alias("code"))
    )
    return F.sort_array(entries)


def constant_label_dictionary(labels: Iterable[str]) -> Column:
    """Like ``build_label_dictionary``, but constant-folded for labels known in advance."""
    entries = sorted((label, code) for code, label in enumerate(labels))
    entries_json = json.dumps(
        [{"label": label, "code": code} for label, code in entries]
    )
    return F.from_json(F.lit(entries_json), _DICTIONARY_TYPE)


def _make_cell(code: Column, position: Column, val: Column) -> Column:
    return F.struct(code.alias("code"), (-position).alias("age"), val.alias("val"))


def _encode_pairs(pairs: Column, dictionary: Column, strides: Column) -> Column:
    def lookup_code(label: Column) -> Column:
        def search_step(index: Column, stride: Column) -> Column:
            can_advance = F.get(dictionary, index + stride)["label"] <= label
            return F.when(can_advance, index + stride).otherwise(index)

        def code_if_match(index: Column) -> Column:
            return F.when(
                F.get(dictionary, index)["label"] == label,
                F.get(dictionary, index)["code"],
            )

        return F.aggregate(strides, F.lit(0), search_step, code_if_match)

    cells = F.transform(
        pairs, lambda item, i: _make_cell(lookup_code(item["label"]), i, item["val"])
    )
    return F.filter(cells, lambda cell: cell["code"].isNotNull())


def _merged(cells: Column) -> Column:
    """Return a dense array of the first value per code in sorted cells, with null in the gaps."""

    def pad_cell(cell: Column, index: Column) -> Column:
        gap = cell["code"] - F.coalesce(F.get(cells, index - 1)["code"], F.lit(-1)) - 1
        padded = F.array_append(
            F.array_repeat(F.lit(None).cast("string"), gap), cell["val"]
        )
        return F.when(gap >= 0, padded).otherwise(F.array())

    return F.flatten(F.transform(cells, pad_cell))


def _cells_to_csv(cells: Column) -> Column:
    """Like ``_merged``, but format the values as CSV fields, each preceded by a comma."""

    def pad_cell(cell: Column, index: Column) -> Column:
        n_commas = cell["code"] - F.coalesce(F.get(cells, index - 1)["code"], F.lit(-1))
        field = F.concat_ws("", F.repeat(F.lit(","), n_commas), csv_field(cell["val"]))
        return F.when(n_commas > 0, field)

    return F.array_join(F.transform(cells, pad_cell), "")


def _align_to_dictionary(
    pairs: Column, dictionary: Column, merge: Callable[[Column], Column]
) -> Column:
    """Apply ``merge`` to the sorted cells, which end with a null sentinel for the last label."""

    def align(entries: Column) -> Column:
        width = F.size(entries)
        strides = F.filter(
            F.expr(_BINARY_SEARCH_STRIDES), lambda stride: stride < width
        )
        cells = let(strides, lambda s: _encode_pairs(pairs_or_empty(pairs), entries, s))
        sentinel = _make_cell(width - 1, F.lit(-1), F.lit(None).cast("string"))
        return let(F.sort_array(F.array_append(cells, sentinel)), merge)

    return let(dictionary, align)


def pivot_values(pairs: Column, dictionary: Column) -> Column:
    """Return the last value for each dictionary label in code order, with null for missing labels."""
    return _align_to_dictionary(pairs, dictionary, _merged)


def build_csv_line(leading_values: Column, pairs: Column, dictionary: Column) -> Column:
    """Build a CSV record from one or more ``leading_values`` followed by the ``pivot_values``."""
    return F.concat(
        format_csv_record(leading_values),
        _align_to_dictionary(pairs, dictionary, _cells_to_csv),
    )
