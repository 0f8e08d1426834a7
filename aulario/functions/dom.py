"""Array expressions for selecting elements of a parsed page and extracting their text.

These functions depend on two columns: ``page`` (see ``markup``) and the page's ``url``.
A missing element is null, as is any value extracted from it.
"""

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.functions.arrays import first, let
from aulario.functions.text import normalize
from aulario.functions.urls import resolve

Test = Callable[[Column], Column]


def match(
    tag: str = "", cls: str = "", class_part: str = "", element_id: str = ""
) -> Test:
    """Build an element predicate. ``cls`` matches a full class name, ``class_part`` a substring."""

    def predicate(element: Column) -> Column:
        conditions = []
        if tag:
            conditions.append(element["tag"] == tag)
        if cls or class_part:
            conditions.append(element["classes"].contains(class_part or f" {cls} "))
        if element_id:
            conditions.append(element["id"].eqNullSafe(element_id))
        return reduce(and_, conditions)

    return predicate


def at(pos: Column) -> Column:
    """Return the element at the given position in the page."""
    return F.get("page.elements", pos)


def parent(element: Column) -> Column:
    """Return the element's parent."""
    return at(element["parent"])


def previous(element: Column) -> Column:
    """Return the element's previous sibling."""
    return at(element["previous"])


def next_dd(element: Column) -> Column:
    """Return the next ``dd`` sibling. Consecutive ``dt`` elements share the same one."""
    return at(element["next_dd"])


def find_all(test: Test, root: Column | None = None) -> Column:
    """Return all matching elements in document order, optionally only those under ``root``."""
    if root is None:
        return F.filter("page.elements", test)
    pos = root["pos"]
    return F.filter(F.slice("page.elements", pos + 2, root["last"] - pos), test)


def find(test: Test, root: Column | None = None) -> Column:
    """Return the first element that matches the predicate."""
    return first(find_all(test, root))


def exists(test: Test) -> Column:
    """Check whether any element of the page matches the predicate."""
    return F.exists("page.elements", test)


def descendants(ancestors: Column, test: Test) -> Column:
    """Return the matching descendants of ``ancestors``, which must be in document order.

    Overlapping ancestor ranges are merged first, so each element is tested once at any depth.
    With starts and ends both sorted, a new range begins wherever a start exceeds the previous end.
    """

    def search_ranges(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts, lambda pos, i: F.coalesce(F.get(ends, i - 1) < pos, F.lit(True))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.coalesce(F.get(starts, i + 1) > pos, F.lit(True))
        )
        slices = F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.slice("page.elements", a + 2, b - a),
        )
        return F.filter(F.flatten(slices), test)

    def to_ranges(elements: Column) -> Column:
        return F.struct(
            elements["pos"].alias("starts"),
            F.sort_array(elements["last"]).alias("ends"),
        )

    return let(
        let(ancestors, to_ranges),
        lambda ranges: search_ranges(ranges["starts"], ranges["ends"]),
    )


def select(outermost: Test, *inner: Test) -> Column:
    """Select elements by chaining predicates like a CSS descendant selector."""
    return reduce(descendants, inner, find_all(outermost))


def _pieces(element: Column) -> Column:
    start = element["text_from"]
    return F.slice("page.texts", start + 1, element["text_to"] - start)


def is_single_line(element: Column) -> Column:
    """Check that the element contains no line-breaking tags."""
    return F.forall(_pieces(element), F.isnotnull)


def raw_text(element: Column) -> Column:
    """Return the element's text without normalizing it or inserting line breaks for tags."""
    return F.array_join(_pieces(element), "")


def texts(elements: Column) -> Column:
    """Return each element's text, with line breaks at block tags and normalized whitespace."""
    return F.transform(
        elements, lambda e: normalize(F.array_join(_pieces(e), "", "\n"))
    )


def text(element: Column) -> Column:
    """Return the normalized text of a single element."""
    return first(texts(F.array(element)))


def hrefs(elements: Column) -> Column:
    """Return the elements' non-blank ``href`` attributes without resolving them."""
    return F.filter(elements["href"], lambda href: href != "")


def links(elements: Column) -> Column:
    """Return the absolute URLs of the elements that have a link."""
    return F.transform(hrefs(elements), lambda href: resolve(F.col("url"), href))


def link(element: Column) -> Column:
    """Return the absolute URL of a single element, or null if it has no link."""
    return first(links(F.array(element)))
