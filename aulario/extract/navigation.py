"""Extractors for navigation pages: home, department, teaching list and split teaching."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.extract.facts import fact
from aulario.functions import dom
from aulario.functions.arrays import first, let
from aulario.functions.dom import match
from aulario.functions.text import ascii_lower, collapse_spaces

# Card credit texts that trigger a module lookup, and the notice shown on a split teaching.
REQUIRED_CREDIT_MARKERS = ("12 cfu", "9 cfu")
MODULE_SPLIT_NOTICE = "diviso in moduli"


@fact("offerta-formativa")
def years() -> Column:
    """Extract the label and selected flag of each option in the enrolment year selector."""

    def parse_option(option: Column) -> Column:
        is_selected = option["selected"].isNotNull()
        return F.struct(dom.text(option).alias("label"), is_selected.alias("marked"))

    selector = dom.find(match(element_id="offerta-formativa"))
    return F.transform(
        let(selector, lambda s: dom.find_all(match("option"), s)), parse_option
    )


@fact("u-font-text")
def department_urls() -> Column:
    """Extract the department URLs from an enrolment year's page."""
    return dom.links(dom.find_all(match(cls="u-font-text")))


@fact("corsi-group-title")
def department_name() -> Column:
    """Extract the department name from a department page."""
    return dom.text(dom.find(match(cls="corsi-group-title")))


@fact("main-content")
def course_urls() -> Column:
    """Extract the course URLs from a department page."""
    return dom.links(dom.select(match(element_id="main-content"), match("a")))


@fact("card-insegnamento-right")
def cards() -> Column:
    """Extract each teaching card's URL, credit text and whether it has a required credit marker."""

    def has_required_credits(credit_box: Column) -> Column:
        normalized = ascii_lower(collapse_spaces(dom.raw_text(credit_box)))
        return let(
            normalized,
            lambda text: reduce(or_, map(text.contains, REQUIRED_CREDIT_MARKERS)),
        )

    def parse_card(card: Column) -> Column:
        anchor = dom.find(lambda e: match("a")(e) & e["href"].isNotNull(), card)
        footers = dom.find_all(
            match("div", class_part="card-insegnamento-footer"), card
        )
        return let(
            dom.descendants(footers, match("div", class_part="card-insegnamento-cfu")),
            lambda credit_boxes: F.struct(
                dom.link(anchor).alias("card_url"),
                dom.text(first(credit_boxes)).alias("cfu_text"),
                F.exists(credit_boxes, has_required_credits).alias("gated"),
            ),
        )

    return F.transform(dom.find_all(match(cls="card-insegnamento-right")), parse_card)


@fact("flex-container")
def listed_urls() -> Column:
    """Extract the URLs from a legacy-layout teaching list, which has no cards."""
    return dom.links(dom.select(match(cls="flex-container"), match("a")))


@fact("insegnamento-links")
def modules() -> Column:
    """Extract the module URLs of a teaching with a split notice; null for any other page.

    ``verbatim`` is true if the notice also matches before whitespace is collapsed, which the
    legacy-layout traversal requires.
    """

    def extract_modules(notices: Column) -> Column:
        anchors = dom.select(
            match("div", "insegnamento-links"), match("li"), match("a")
        )
        verbatim = F.exists(
            notices, lambda notice: notice.contains(MODULE_SPLIT_NOTICE)
        )
        return F.when(
            F.exists(
                notices,
                lambda notice: collapse_spaces(notice).contains(MODULE_SPLIT_NOTICE),
            ),
            F.struct(dom.links(anchors).alias("urls"), verbatim.alias("verbatim")),
        )

    paragraphs = dom.select(match("div", class_part="insegnamento-links"), match("p"))
    return let(
        F.transform(paragraphs, lambda p: ascii_lower(dom.raw_text(p))), extract_modules
    )
