"""Parse and format CSV text stored in a column (RFC 4180).

``from_csv`` parses a single record with a known schema, but these values are whole files, each with
its own columns. All quantifiers are possessive, so matching takes linear time and constant stack.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from aulario.functions.arrays import let, cumulative_sum

_QUOTED_CONTENT_PATTERN = '(?:[^"]++|"")*+'
_UNQUOTED_PATTERN = r"(?:[^,\r\n]++|\r(?!\n))*+"
# Quoting can only begin at the start of a field. An unclosed quote extends to the end of the text.
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+{_UNQUOTED_PATTERN}'
# Equivalent to ",++", but lets Java skip consecutive empty fields in one tight loop.
_COMMAS_PATTERN = "(?>,+)"
_RECORD_PATTERN = (
    rf"({_FIELD_PATTERN}(?:{_COMMAS_PATTERN}{_FIELD_PATTERN})*+)(?:\r?\n|\z)"
)
_QUOTED_FIELD_PATTERN = f'(?s)"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def csv_records(text: Column) -> Column:
    """Split CSV text into raw records, dropping the BOM, line terminators and empty lines."""
    without_bom = F.regexp_replace(text, r"\A\x{FEFF}", "")
    records = F.regexp_extract_all(without_bom, F.lit(_RECORD_PATTERN), 1)
    return F.array_remove(records, "")


def _unquote(field: Column) -> Column:
    quoted, trailing = (
        F.regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    unquoted = F.concat(F.replace(quoted, F.lit('""'), F.lit('"')), trailing)
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def csv_fields(record: Column) -> Column:
    """Split a record into its unquoted field values."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), record), F.lit(f",({_FIELD_PATTERN})"), 1
    )
    return F.transform(fields, _unquote)


def parse_non_empty_fields(record: Column) -> Column:
    """Return each non-empty field's 0-based ``column`` and ``val``, skipping empty fields."""

    def to_indexed_field(n_commas: Column, field: Column) -> Column:
        return F.struct((n_commas - 1).alias("column"), _unquote(field).alias("val"))

    def extract_non_empty(text: Column) -> Column:
        pattern = F.lit(f"({_COMMAS_PATTERN})({_FIELD_PATTERN})")
        commas, fields = (
            F.regexp_extract_all(text, pattern, group) for group in (1, 2)
        )
        indexed = F.zip_with(
            cumulative_sum(F.transform(commas, F.octet_length)),
            fields,
            to_indexed_field,
        )
        return F.filter(indexed, lambda field: field["val"] != "")

    return let(F.concat(F.lit(","), record), extract_non_empty)


def csv_field(value: Column) -> Column:
    """Format a value as a CSV field, quoting it only when necessary."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(value.rlike(r'[",\r\n]'), quoted).otherwise(value)


def format_csv_record(fields: Column) -> Column:
    """Format an array of values as a CSV record, writing nulls as empty fields."""
    return F.array_join(F.transform(fields, csv_field), ",", "")


def has_unclosed_quote(record: Column) -> Column:
    """Check whether the record's last field has an unclosed quote."""
    return record.rlike(rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_CONTENT_PATTERN}\z')
