"""Extractors for legacy-layout teaching pages, whose labels and values are paired by position."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.extract.course import ACCORDION_SELECTOR, HEADING_SELECTOR
from aulario.extract.facts import fact
from aulario.fields import GENERAL_SECTION
from aulario.functions import dom
from aulario.functions.arrays import first, last, deduplicate_keep_last, let, pair
from aulario.functions.dom import match
from aulario.functions.text import heading_code, teaching_title


def _zip_dt_dd(accordion: Column) -> Column:
    """Pair the k-th dt element with the k-th dd at any depth, dropping unpaired elements."""
    terms, values = (dom.find_all(match(tag), accordion) for tag in ("dt", "dd"))
    return F.filter(
        F.zip_with(terms, values, pair),
        lambda p: p["label"].isNotNull() & p["val"].isNotNull(),
    )


def _to_text_pair(elements: Column) -> Column:
    return pair(dom.text(elements["label"]), dom.text(elements["val"]))


@fact("u-filetto")
def headings() -> Column:
    """Extract the text of each bracketed heading; null if there are none."""
    return F.when(
        dom.exists(HEADING_SELECTOR), dom.texts(dom.find_all(HEADING_SELECTOR))
    )


@fact("accordion")
def accordion_pairs() -> Column:
    """Extract an array of positional label-value pairs for each accordion."""
    return F.transform(
        dom.find_all(ACCORDION_SELECTOR),
        lambda a: F.transform(_zip_dt_dd(a), _to_text_pair),
    )


@fact("accordion")
def mispaired() -> Column:
    """Return the positional pairs whose value differs from the text of the dd after their dt."""

    def find_mismatches(accordion: Column, accordion_pos: Column) -> Column:
        def compare_to_sibling(element_pair: Column, pair_pos: Column) -> Column:
            term = element_pair["label"]
            value = element_pair["val"]
            return F.when(
                term["next_dd"] != value["pos"],
                F.struct(
                    accordion_pos.alias("accordion_pos"),
                    pair_pos.alias("pair_pos"),
                    dom.text(term).alias("label"),
                    dom.text(value).alias("positional_val"),
                    dom.text(dom.next_dd(term)).alias("sibling_val"),
                ),
            )

        return F.transform(_zip_dt_dd(accordion), compare_to_sibling)

    candidates = F.flatten(
        F.transform(dom.find_all(ACCORDION_SELECTOR), find_mismatches)
    )
    return F.filter(
        candidates, lambda p: ~p["positional_val"].eqNullSafe(p["sibling_val"])
    )


@fact()
def legacy_status() -> Column:
    """Classify a page as ``no_data`` (no sections), ``no_heading``, ``no_accordion`` or ``ok``."""
    has_sections = dom.exists(lambda e: match("dt")(e) & match("dd")(dom.previous(e)))
    return (
        F.when(~has_sections.eqNullSafe(True), "no_data")
        .when(~dom.exists(HEADING_SELECTOR), "no_heading")
        .when(~dom.exists(ACCORDION_SELECTOR), "no_accordion")
        .otherwise("ok")
    )


@fact("u-filetto")
def legacy_record() -> Column:
    """Extract the last heading's code and title and first accordion's cells; null unless ``ok``."""

    def extract_cells(accordions: Column) -> Column:
        cells = deduplicate_keep_last(
            F.transform(_zip_dt_dd(first(accordions)), _to_text_pair)
        )
        has_multiple_accordions = F.size(accordions) > 1
        return F.filter(
            cells,
            lambda cell: has_multiple_accordions | (cell["label"] != GENERAL_SECTION),
        )

    def build_record(heading: Column) -> Column:
        return F.struct(
            heading_code(heading).alias("code"),
            teaching_title(heading).alias("title"),
            let(dom.find_all(ACCORDION_SELECTOR), extract_cells).alias("cells"),
        )

    heading = dom.text(last(dom.find_all(HEADING_SELECTOR)))
    return F.when(legacy_status.column() == "ok", let(heading, build_record))
