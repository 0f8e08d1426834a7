"""Test the public contract: each query's column names, types and order, and the label synonyms."""

from configparser import ConfigParser
from pathlib import Path

import pytest

from aulario import fields
from aulario.queries import QUERIES
from tests.model import vocabulary

INTERFACE_SPEC = ConfigParser(delimiters="=")
INTERFACE_SPEC.read(Path(__file__).with_name("columns.ini"))


@pytest.mark.parametrize("query_name", QUERIES)
def test_output_schema_matches_spec(result, query_name):
    fields_ddl = ", ".join(f"{field} string" for field in vocabulary.FIELDS)
    expected = " ".join(INTERFACE_SPEC["columns"][query_name].split()).replace(
        "FIELDS", fields_ddl
    )
    assert ", ".join(map(" ".join, result.columns)) == expected


def test_fields_and_synonyms_match_model():
    assert fields.FIELDS == vocabulary.FIELDS
    assert fields.SYNONYMS == vocabulary.SYNONYMS
    assert fields.SYNONYMS_WITH_APOSTROPHES == vocabulary.SYNONYMS_WITH_APOSTROPHES
