"""Map nested labelled sections to the fixed set of teaching fields.

A section list has the type ``array<struct<header, body, entries: array<struct<label, val>>>>``.
Each list describes one page, so all transformations run within a row and need no shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.fields import (
    CREDIT_LABELS,
    CREDIT_SECTIONS,
    FIELDS,
    GENERAL_SECTION,
    SYNONYMS,
)
from aulario.functions.arrays import (
    constant_array,
    first,
    get_last_value,
    deduplicate_keep_last,
    let,
    pair,
)
from aulario.functions.labels import canonical, map_label_to_field
from aulario.functions.text import strip


def section(header: Column, body: Column, entries: Column) -> Column:
    """Build a section struct: labelled values in ``entries``, or free text in ``body`` if null."""
    return F.struct(
        header.alias("header"), body.alias("body"), entries.alias("entries")
    )


def deduplicate_sections(sections: Column) -> Column:
    """Deduplicate sections by header and entries by label, keeping first position and last value."""

    def deduplicate_entries(item: Column) -> Column:
        entries = F.transform(
            item["entries"], lambda entry: pair(entry["label"], entry["val"])
        )
        return section(item["header"], item["body"], deduplicate_keep_last(entries))

    return F.transform(deduplicate_keep_last(sections, "header"), deduplicate_entries)


def labelled_values(sections: Column) -> Column:
    """Flatten deduplicated sections into label-value pairs, with the general section first."""

    def order_general_first(items: Column) -> Column:
        return F.concat(
            F.filter(items, lambda item: item["header"] == GENERAL_SECTION),
            F.filter(items, lambda item: ~item["header"].eqNullSafe(GENERAL_SECTION)),
        )

    def to_pairs(item: Column) -> Column:
        return F.coalesce(item["entries"], F.array(pair(item["header"], item["body"])))

    return F.flatten(F.transform(let(sections, order_general_first), to_pairs))


def rank_field_candidates(
    pairs: Column, synonyms: Mapping[str, str] = SYNONYMS
) -> Column:
    """Rank the non-blank values that map to a field: longest after stripping, then earliest."""

    def to_candidate(item: Column, position: Column) -> Column:
        return F.struct(
            F.length(strip(item["val"])).alias("length"),
            (-position).alias("earliness"),
            map_label_to_field(canonical(item["label"]), synonyms).alias("field"),
            item["label"].alias("label"),
            item["val"].alias("val"),
        )

    candidates = F.transform(pairs, to_candidate)
    valid_candidates = F.filter(
        candidates, lambda item: item["field"].isNotNull() & (item["length"] > 0)
    )
    return F.sort_array(valid_candidates, asc=False)


def best_field_values(pairs: Column, synonyms: Mapping[str, str] = SYNONYMS) -> Column:
    """Return the top-ranked value for each field, as an array in ``FIELDS`` order."""

    def select_top_values(ranked: Column) -> Column:
        return let(
            ranked["field"],
            lambda ranked_fields: F.transform(
                constant_array(FIELDS),
                lambda field: F.get(
                    ranked, (F.array_position(ranked_fields, field) - 1).cast("int")
                )["val"],
            ),
        )

    return let(rank_field_candidates(pairs, synonyms), select_top_values)


def expand_field_columns(column_name: str) -> list[Column]:
    """Expand the named ``best_field_values`` array column into the 28 field columns."""
    return [
        F.expr(f"{column_name}[{position}] AS {field}")
        for position, field in enumerate(FIELDS)
    ]


def credits_text(sections: Column) -> Column:
    """Extract the credits text from deduplicated sections, using only the preferred general one."""

    def get_general_entries(items: Column) -> Column:
        def get_entries(header: str) -> Column:
            return first(F.filter(items, lambda item: item["header"] == header))[
                "entries"
            ]

        return F.coalesce(*map(get_entries, CREDIT_SECTIONS))

    def get_credits(entries: Column) -> Column:
        primary, fallback = (get_last_value(entries, label) for label in CREDIT_LABELS)
        return F.when(primary != "", primary).otherwise(fallback)

    return let(let(sections, get_general_entries), get_credits)
