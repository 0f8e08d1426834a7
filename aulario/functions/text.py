"""Column functions for cleaning and parsing plain text."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.functions.arrays import let

# Whitespace is Unicode White_Space, which ends at U+3000, plus the separators U+001C to U+001F.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_SPACE = r"[\t\x1f\p{Zs}]"
_LINE_END = r"[\x1c\x1d\x1e\v]"
# The lookbehind makes the regex try a run of spaces once instead of from each of its characters.
_PADDED_LINE_END_PATTERN = (
    rf"(?:(?<!{_SPACE}){_SPACE}++)?(?:\r\n|{_LINE_END}){_SPACE}*+"
)
# Fast-path checks: most texts have no whitespace other than space and LF, and no runs to collapse.
_SPECIAL_SPACE_PATTERN = r"[\t\x0b\f\r\x1c\x1d\x1e\x1f\x85\xa0\x{1680}-\x{3000}]"
_EXCESS_WHITESPACE_PATTERN = r"[ \n][ \n](?:(?<!\n\n)|\n)"


def strip(text: Column) -> Column:
    """Remove all Unicode whitespace from both ends (``trim`` only handles U+0020)."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def is_filled(text: Column) -> Column:
    """Return true if the text is neither null nor blank."""
    return F.coalesce(strip(text) != "", F.lit(False))


def normalize(text: Column) -> Column:
    """Normalize whitespace while preserving paragraphs; null stays null.

    Lines are stripped and end in LF, runs of spaces, tabs and no-break spaces become one space,
    and runs of empty lines become one.
    """

    def normalize_whitespace(raw: Column) -> Column:
        collapsed = F.regexp_replace(raw, r"[ \t\xa0]{2,}|[\t\xa0]", " ")
        lines = F.regexp_replace(collapsed, _PADDED_LINE_END_PATTERN, "\n")
        paragraphs = strip(F.regexp_replace(lines, r"\n\n\n+", "\n\n"))
        needs_cleanup = raw.rlike(_EXCESS_WHITESPACE_PATTERN) | raw.rlike(
            _SPECIAL_SPACE_PATTERN
        )
        return F.when(needs_cleanup, paragraphs).otherwise(F.btrim(raw, F.lit(" \n")))

    return let(text, normalize_whitespace)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def collapse_spaces(text: Column) -> Column:
    """Replace each run of spaces, tabs, CRs and LFs with a single space."""
    return F.regexp_replace(text, r"[ \t\r\n]+", " ")


def format_boolean(flag: Column) -> Column:
    """Format a boolean as ``True`` or ``False``, matching the exported files."""
    return F.when(flag, "True").when(~flag, "False")


def heading_code(heading: Column) -> Column:
    """Extract ``CODE`` from ``[CODE] Name``, or the whole heading if it has no closing bracket."""
    return F.btrim(F.substring_index(heading, "]", 1), F.lit("["))


def course_title(heading: Column) -> Column:
    """Extract the text after the first ``]``, up to the next one; null if there is no ``]``."""
    return F.get(F.split(heading, r"\]", 3), 1)


def teaching_title(heading: Column) -> Column:
    """Extract the text after the first ``-``, up to the next one; null if there is no ``-``."""
    return F.get(F.split(heading, "-", 3), 1)


def credits_in(text: Column) -> Column:
    """Extract the first integer followed by ``CFU``. Note that ``6.5 CFU`` parses as 5."""
    digits = F.regexp_extract(
        text, r"(?<![0-9])([0-9]++)\p{IsWhite_Space}*+(?i:CFU)", 1
    )
    return digits.try_cast("int")


def exported_credits(text: Column) -> Column:
    """Parse credits in the format of earlier exports, ``6`` or ``6.0``; null for anything else."""
    return F.regexp_substr(text, F.lit(r"\A[0-9]{1,9}(?=(?:\.0)?\z)")).cast("int")
