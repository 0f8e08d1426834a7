"""Extractors for course pages: heading, general information, programme and teaching list URL."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.extract.facts import fact
from aulario.fields import GENERAL_SECTION, NO_PROGRAMME_PLACEHOLDER
from aulario.functions import dom
from aulario.functions.arrays import first, last, deduplicate_keep_last, let, pair
from aulario.functions.dom import match
from aulario.functions.text import ascii_lower

HEADING_SELECTOR = match(cls="u-filetto")
ACCORDION_SELECTOR = match(cls="accordion")
_DL = match("dl")
_DT = match("dt")
_DD = match("dd")


def _accordion() -> Column:
    """Return the first accordion, or null if the page has no heading."""
    return F.when(dom.exists(HEADING_SELECTOR), dom.find(ACCORDION_SELECTOR))


def _teaching_list_url() -> Column:
    """The link of ``.active ~ li + li a``: the first tab at least two places after the open one."""

    def find_tabs(active: Column) -> Column:
        def is_tab(item: Column) -> Column:
            after_active = F.exists(
                active,
                lambda a: (a["parent"] == item["parent"])
                & (a["pos"] < item["previous"]),
            )
            return match("li")(item) & match("li")(dom.previous(item)) & after_active

        return dom.find_all(is_tab)

    anchors = dom.descendants(
        let(dom.find_all(match(cls="active")), find_tabs), match("a")
    )
    return dom.link(first(anchors))


@fact("u-filetto")
def course_page() -> Column:
    """Extract the course page fields needed for catalogue traversal; null without a heading."""
    return F.when(
        dom.exists(HEADING_SELECTOR),
        F.struct(
            dom.text(dom.find(HEADING_SELECTOR)).alias("heading"),
            dom.exists(ACCORDION_SELECTOR).alias("has_accordion"),
            _teaching_list_url().alias("list_url"),
        ),
    )


def _general_info_blocks(accordion: Column) -> Column:
    """Return the general section's dl blocks, stopping before the first one without a dd."""

    def is_general_section(term: Column) -> Column:
        captions = dom.texts(dom.find_all(match("div"), term))
        return _DT(term) & F.exists(
            captions, lambda caption: caption.contains(GENERAL_SECTION)
        )

    def find_blocks(content: Column) -> Column:
        return dom.find_all(lambda e: _DL(e) & dom.find(_DT, e).isNotNull(), content)

    def take_while_valid(blocks: Column) -> Column:
        has_value = F.transform(blocks, lambda block: dom.find(_DD, block).isNotNull())
        first_invalid_pos = F.array_position(F.array_append(has_value, False), False)
        return F.slice(blocks, 1, (first_invalid_pos - 1).cast("int"))

    return let(
        let(dom.next_dd(dom.find(is_general_section, accordion)), find_blocks),
        take_while_valid,
    )


@fact("u-filetto")
def general_info() -> Column:
    """Extract the general section's label-value pairs, each with its associated link."""

    def make_attribute(label: Column, val: Column, link_url: Column) -> Column:
        return F.struct(
            label.alias("label"), val.alias("val"), link_url.alias("link_url")
        )

    def parse_block(block: Column) -> Column:
        def parse_value(value: Column) -> Column:
            anchor = dom.find(match("a"), value)
            text_element = F.coalesce(anchor, dom.find(match("span"), value), value)
            label = F.translate(dom.text(dom.find(_DT, block)), "\n", " ")
            return make_attribute(label, dom.text(text_element), dom.link(anchor))

        return let(dom.find(_DD, block), parse_value)

    def merge_duplicates(attributes: Column) -> Column:
        def with_last_link(attribute: Column) -> Column:
            same_label = F.filter(
                attributes, lambda other: other["label"] == attribute["label"]
            )
            link_url = last(F.array_compact(same_label["link_url"]))
            return make_attribute(attribute["label"], attribute["val"], link_url)

        return F.transform(deduplicate_keep_last(attributes), with_last_link)

    return let(
        F.transform(let(_accordion(), _general_info_blocks), parse_block),
        merge_duplicates,
    )


@fact("u-filetto")
def programme() -> Column:
    """Extract the text under the first dt that mentions a programme, with an availability flag."""

    def mentions_programme(term: Column) -> Column:
        return _DT(term) & ascii_lower(dom.text(term)).contains("programma")

    def with_default(text: Column) -> Column:
        has_text = F.coalesce(text != "", F.lit(False))
        return F.struct(
            has_text.alias("programma_disponibile"),
            F.when(has_text, text)
            .otherwise(NO_PROGRAMME_PLACEHOLDER)
            .alias("corso_descrizione"),
        )

    def extract_programme(accordion: Column) -> Column:
        text = dom.text(dom.next_dd(dom.find(mentions_programme, accordion)))
        return F.when(accordion.isNotNull(), let(text, with_default))

    return let(_accordion(), extract_programme)


@fact("u-filetto")
def positional_cells() -> Column:
    """Extract course cells by position: the dl blocks in the first dd, then one trailing pair."""

    def find_first_last_of_type(elements: Column) -> Column:
        return let(
            elements, lambda items: F.array_min(deduplicate_keep_last(items, "parent"))
        )

    def extract_cells(accordion: Column) -> Column:
        blocks = let(
            dom.find(_DD, accordion), lambda first_dd: dom.find_all(_DL, first_dd)
        )
        leading_pairs = F.transform(
            blocks, lambda dl: pair(dom.find(_DT, dl), dom.find(_DD, dl))
        )
        trailing_pair = pair(
            find_first_last_of_type(dom.find_all(_DT, accordion)),
            find_first_last_of_type(dom.find_all(_DD, accordion)),
        )
        valid_pairs = F.filter(
            F.concat(F.coalesce(leading_pairs, F.array()), F.array(trailing_pair)),
            lambda cell: cell["label"].isNotNull() & cell["val"].isNotNull(),
        )
        return F.transform(
            valid_pairs,
            lambda cell: pair(dom.text(cell["label"]), dom.text(cell["val"])),
        )

    return deduplicate_keep_last(let(_accordion(), extract_cells))
