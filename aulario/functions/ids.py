"""Deterministic IDs made of a prefix and the first ten hex digits of a SHA-1 hash."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.functions.text import heading_code, strip


def _hash_id(prefix: str, text: Column) -> Column:
    return F.concat(F.lit(prefix), F.substring(F.sha1(text), 1, 10))


def teaching_id(title: Column) -> Column:
    """Return the teaching ID. It depends only on the title, so it is not a unique key."""
    return _hash_id("I-", title)


def error_id(url: Column) -> Column:
    """Return the ID of the placeholder row for a page that could not be read."""
    return _hash_id("I-ERROR-", url)


def course_id(heading: Column, year: Column) -> Column:
    """Return the course ID, derived from the code in its heading and the enrolment year."""
    return _hash_id("C-", F.concat(strip(heading_code(heading)), F.lit("|"), year))
