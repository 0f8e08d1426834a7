"""URL handling and relative link resolution (RFC 3986, section 5.2)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.functions.arrays import let

_SCHEME_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*:"
_ORIGIN_PATTERN = _SCHEME_PATTERN + "//[^/?#]+"


def address(url: Column) -> Column:
    """Return the URL without its fragment, which is the lookup key for page captures."""
    return F.substring_index(url, "#", 1)


def _remove_dot_segments(path: Column) -> Column:
    def apply_segment(acc: Column, segment: Column) -> Column:
        return (
            F.when(segment == "..", F.regexp_replace(acc, r"/[^/]*+\z", ""))
            .when(segment == ".", acc)
            .otherwise(F.concat(acc, F.lit("/"), segment))
        )

    padded_path = F.regexp_replace(path, r"/\.\.?\z", "$0/")
    segments = F.split(F.substr(padded_path, F.lit(2)), "/")
    return F.when(
        path.contains("/."), F.aggregate(segments, F.lit(""), apply_segment)
    ).otherwise(path)


def resolve(base: Column, href: Column) -> Column:
    """Resolve ``href`` to an absolute URL against the page URL ``base``, keeping its fragment.

    The href is returned unchanged if it has a scheme or ``base`` has no host. Nothing is
    case-folded or percent-encoded, because captures are looked up by their exact URL.
    """
    origin = F.regexp_extract(base, _ORIGIN_PATTERN, 0)
    base_dir = F.concat(
        F.regexp_extract(base, _ORIGIN_PATTERN + "+([^?#]*)/", 1), F.lit("/")
    )
    path = F.regexp_extract(href, r"\A[^?#]*", 0)
    merged_path = F.when(href.startswith("/"), path).otherwise(F.concat(base_dir, path))
    query_and_fragment = F.regexp_extract(href, "(?s)[?#].*", 0)
    return (
        F.when(href.rlike(_SCHEME_PATTERN) | base.isNull() | (origin == ""), href)
        .when(
            href.startswith("//"),
            F.concat(F.regexp_extract(base, _SCHEME_PATTERN, 0), href),
        )
        .when(
            href.startswith("?"),
            F.concat(F.substring_index(address(base), "?", 1), href),
        )
        .when(path == "", F.concat(address(base), href))
        .otherwise(
            F.concat(origin, let(merged_path, _remove_dot_segments), query_and_fragment)
        )
    )
