"""Generic extractors that apply to any HTML page."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.extract.facts import fact
from aulario.functions import dom
from aulario.functions.arrays import first, let
from aulario.functions.dom import match

_NON_RENDERED_TAGS = ("script", "style", "title")


def _tag_with_classes(element: Column) -> Column:
    return F.concat(element["tag"], F.translate(F.rtrim(element["classes"]), " ", "."))


@fact()
def body_text() -> Column:
    """Extract the readable text of the page body, or an empty string if there is none."""
    return F.coalesce(dom.text(dom.find(match("body"))), F.lit(""))


@fact()
def headline() -> Column:
    """Extract the text of the first h1, falling back to the title element."""
    texts = dom.texts(F.array(dom.find(match("h1")), dom.find(match("title"))))
    return first(F.filter(texts, lambda text: text != ""))


@fact()
def hrefs() -> Column:
    """Extract all raw href values in document order, including duplicates."""
    return dom.hrefs(dom.find_all(match("a")))


@fact()
def link_urls() -> Column:
    """Extract all links as absolute URLs in document order, including duplicates."""
    return dom.links(dom.find_all(match("a")))


@fact()
def structure() -> Column:
    """Return the sorted, distinct ``parent > child`` edges where either element has a class.

    Classes come from a site's templates, so this captures the layout without authored content.
    """
    elements = dom.find_all(
        lambda e: (e["classes"] != "") | (dom.parent(e)["classes"] != "")
    )
    edges = F.transform(
        elements,
        lambda e: F.concat_ws(
            " > ", _tag_with_classes(dom.parent(e)), _tag_with_classes(e)
        ),
    )
    return F.sort_array(F.array_distinct(F.coalesce(edges, F.array())))


def _nearest_classed_ancestors() -> Column:
    """Return the position of each element's nearest ancestor-or-self with a class, or -1.

    Uses pointer jumping: each pass doubles the number of levels traversed.
    """

    def jump_pointers(pointers: Column, _: Column) -> Column:
        return F.transform(pointers, lambda pos: F.coalesce(F.get(pointers, pos), pos))

    def initial_pointer(element: Column) -> Column:
        return F.when(element["classes"] == "", element["parent"]).otherwise(
            element["pos"]
        )

    passes = F.array_repeat(
        F.lit(0), F.ceil(F.log2(F.size("page.elements") + 1)).cast("int")
    )
    return F.aggregate(
        passes, F.transform("page.elements", initial_pointer), jump_pointers
    )


def _css_selector(element: Column, ancestors: Column) -> Column:
    """Build a tag-and-class selector, scoping a classless element to its nearest classed ancestor."""
    ancestor = dom.at(F.get(ancestors, element["pos"]))
    return F.concat_ws(
        " ",
        F.when(element["classes"] == "", _tag_with_classes(ancestor)),
        _tag_with_classes(element),
    )


@fact()
def text_places() -> Column:
    """Return the ``text`` hash and CSS ``selector`` of each leaf element with visible text."""

    def is_rendered_leaf(element: Column) -> Column:
        return (element["last"] == element["pos"]) & ~element["tag"].isin(
            *_NON_RENDERED_TAGS
        )

    def locate_texts(ancestors: Column) -> Column:
        def make_location(element: Column, text: Column) -> Column:
            selector = _css_selector(element, ancestors).alias("selector")
            return F.when(
                text != "", F.struct(F.xxhash64(text).alias("text"), selector)
            )

        return let(
            dom.find_all(is_rendered_leaf),
            lambda leaves: F.zip_with(leaves, dom.texts(leaves), make_location),
        )

    return F.filter(let(_nearest_classed_ancestors(), locate_texts), F.isnotnull)
