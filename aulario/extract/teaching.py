"""Extractors for current-layout teaching pages: title, sections and the flattened record."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.extract.facts import fact
from aulario.fields import CREDIT_SECTIONS
from aulario.functions import dom
from aulario.functions.arrays import first, deduplicate_keep_last, let, pair
from aulario.functions.dom import match
from aulario.functions.sections import (
    credits_text,
    best_field_values,
    labelled_values,
    section,
)
from aulario.functions.text import credits_in, normalize

_HEADING_SELECTOR = match("h1", "corso-title")
_BANNER_SELECTOR = match(cls="pageTitle")
_TITLE_SELECTORS = (
    (_BANNER_SELECTOR, _HEADING_SELECTOR),
    (_HEADING_SELECTOR,),
    (_BANNER_SELECTOR, match("h1")),
    (match("h1"),),
)


def _accordions() -> Column:
    return dom.select(match(cls="insegnamento-accordion"), match("dl", "accordion"))


@fact()
def title_match() -> Column:
    """Return the first non-empty title among each selector's first match, and its selector number."""
    headings = F.array(*(first(dom.select(*selector)) for selector in _TITLE_SELECTORS))
    candidates = F.transform(
        dom.texts(headings),
        lambda text, index: F.struct(
            text.alias("title"), (index + 1).alias("selector_no")
        ),
    )
    return first(F.filter(candidates, lambda candidate: candidate["title"] != ""))


@fact("corso-title")
def has_heading() -> Column:
    """Return whether the page has a teaching heading."""
    return dom.exists(_HEADING_SELECTOR)


@fact("insegnamento-accordion")
def has_accordion() -> Column:
    """Return whether the page has an accordion of teaching sections."""
    return first(_accordions()).isNotNull()


@fact()
def defect() -> Column:
    """Return the reason no teaching record can be extracted, or null if the page is valid."""
    return (
        F.when(F.col("page").isNull(), "no_markup")
        .when(~has_heading.column(), "no_heading")
        .when(~has_accordion.column(), "no_accordion")
        .when(title_match.column().isNull(), "no_title")
    )


@fact("corso-title")
def is_usable() -> Column:
    """Return whether a teaching record can be extracted from the page."""
    return defect.column().isNull()


def _extract_entries(content: Column) -> Column:
    """Extract the label-value pairs at any depth of a section's content."""

    def is_entry(e: Column) -> Column:
        return match("dt")(e) & (match("dl")(dom.parent(e)) | e["title"].isNotNull())

    def parse_entry(term: Column) -> Column:
        label = F.when(term["title"] != "", normalize(term["title"])).otherwise(
            dom.text(term)
        )
        return pair(label, F.coalesce(dom.text(dom.next_dd(term)), F.lit("")))

    entries = F.transform(dom.find_all(is_entry, content), parse_entry)
    return deduplicate_keep_last(F.filter(entries, lambda entry: entry["label"] != ""))


@fact("insegnamento-accordion")
def sections(headers: Sequence[str] = ()) -> Column:
    """Extract the titled sections, deduplicated by header; see ``aulario.functions.sections``.

    If ``headers`` is given, other sections are filtered out before their content is parsed.
    """

    def matches_headers(raw_section: Column) -> Column:
        return (
            raw_section["header"].isin(*headers)
            if headers
            else raw_section["header"] != ""
        )

    def find_section_terms(accordion: Column) -> Column:
        def starts_section(e: Column) -> Column:
            return (
                (e["parent"] == accordion["pos"]) & match("dt")(e) & (e["next_dd"] >= 0)
            )

        return dom.find_all(starts_section, accordion)

    def to_raw_section(term: Column) -> Column:
        caption = dom.text(dom.find(match(cls="flex-container"), term))
        header = let(
            caption, lambda text: F.when(text != "", text).otherwise(dom.text(term))
        )
        return F.struct(header.alias("header"), dom.next_dd(term).alias("content"))

    def parse_section(raw_section: Column) -> Column:
        def build_section(entries: Column) -> Column:
            is_table = F.size(entries) > 0
            body = F.when(~is_table, dom.text(raw_section["content"]))
            return section(raw_section["header"], body, F.when(is_table, entries))

        return let(_extract_entries(raw_section["content"]), build_section)

    ordered_terms = F.sort_array(
        F.flatten(F.transform(_accordions(), find_section_terms))
    )
    raw_sections = F.filter(F.transform(ordered_terms, to_raw_section), matches_headers)
    return F.transform(deduplicate_keep_last(raw_sections, "header"), parse_section)


@fact("insegnamento-accordion")
def record() -> Column:
    """Extract the title, credits and array of field values; null if the page is not usable."""

    def build_record(title: Column) -> Column:
        flat_record = let(
            sections.column(),
            lambda page_sections: F.struct(
                title.alias("title"),
                credits_in(credits_text(page_sections)).alias("cfu"),
                best_field_values(labelled_values(page_sections)).alias("fields"),
            ),
        )
        return F.when(title.isNotNull(), flat_record)

    is_complete = has_heading.column() & has_accordion.column()
    return F.when(is_complete, let(title_match.column()["title"], build_record))


@fact("insegnamento-accordion")
def cfu() -> Column:
    """Extract only the credits of ``record``, for jobs that do not need its fields."""
    return F.when(
        is_usable.column(), credits_in(credits_text(sections.column(CREDIT_SECTIONS)))
    )
