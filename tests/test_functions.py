"""Test column functions on explicit cases and against the reference model on generated text."""

import sys
from itertools import product
from urllib.parse import urljoin

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from aulario.fields import FIELDS, SYNONYMS, SYNONYMS_WITH_APOSTROPHES
from aulario.functions import csv_text, ids, labels, text, urls
from aulario.plans.sections import flatten_sections
from aulario.sources.tables import SCHEMAS
from tests.model import text as model

WHITESPACE_CHARS = [c for c in map(chr, range(0x3001)) if c.isspace()]


def apply_to_columns(spark, function, *columns):
    """Apply a column function to the given string columns and return one value per row."""
    table = pa.table(
        {f"c{n}": pa.array(column, pa.string()) for n, column in enumerate(columns)}
    )
    df = spark.createDataFrame(table).coalesce(
        1
    )  # Evaluate in a task, not in the optimizer
    result_df = df.select(function(*map(F.col, table.column_names)))
    return result_df.toArrow()[0].to_pylist()


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.normalize,
            {None: None, " a\xa0\t b \r\n\r\n \r\nc\x85d ": "a b\n\nc\nd"},
        ),
        (
            text.heading_code,
            {"[A1] Foo": "A1", "[[A1[] x]": "A1", "plain": "plain", "": ""},
        ),
        (
            text.course_title,
            {"[A1] Foo - Bar": " Foo - Bar", "[A] b ] c": " b ", "plain": None},
        ),
        (
            text.teaching_title,
            {"[A1] Foo - Bar - Baz": " Bar ", "[A-1] - x": "1] ", "x": None},
        ),
        (
            text.credits_in,
            {"6.5 CFU": 5, "06cfu": 6, "6 crediti": None, "2147483648 CFU": None},
        ),
        (
            text.exported_credits,
            {"6": 6, "6.0": 6, " 6": None, "6\n": None, "6.5": None},
        ),
        (
            labels.canonical,
            {"MODALITÀ  d’esame:": "modalita desame", "Straße": "stra e", "**": ""},
        ),
        (ids.teaching_id, {"abc": "I-a9993e3647", None: None}),
        (ids.error_id, {"abc": "I-ERROR-a9993e3647"}),
        (
            csv_text.csv_fields,
            {'a,"b,""c""",,d"e': ["a", 'b,"c"', "", 'd"e'], '""': [""]},
        ),
        (
            csv_text.csv_records,
            {'a\r\n\n"b\nc"\n"d\n': ["a", '"b\nc"', '"d\n'], "": []},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_function_returns_expected_values(spark, function, cases):
    assert apply_to_columns(spark, function, list(cases)) == list(cases.values())


def test_course_id_ignores_padding_and_name_but_not_year(spark):
    headings = ["[A1] Uno", "[ A1 ] Due", "[A1] Uno"]
    years = ["2023", "2023", "2024"]
    base_id, variant_id, next_year_id = apply_to_columns(
        spark, ids.course_id, headings, years
    )
    assert base_id == variant_id == model.short_hash("C-", "A1|2023") != next_year_id


def test_normalize_matches_model_on_whitespace_combinations(spark):
    texts = ["".join(chars) for chars in product("a \n\r\xa0\N{EM SPACE}", repeat=6)]
    texts += [
        f"{c}a{c}b {c}{c}\nc{c}"
        for c in [*WHITESPACE_CHARS, "\N{MONGOLIAN VOWEL SEPARATOR}"]
    ]
    assert apply_to_columns(spark, text.normalize, texts) == list(
        map(model.tidy, texts)
    )


def test_canonical_matches_model_on_every_character(spark):
    characters = [chr(c) for c in range(sys.maxunicode + 1) if not 0xD800 <= c < 0xE000]
    texts = [
        "x".join(characters[start : start + 200])
        for start in range(0, len(characters), 200)
    ]
    assert apply_to_columns(spark, labels.canonical, texts) == list(
        map(model.canonical, texts)
    )


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.text(st.sampled_from(WHITESPACE_CHARS) | st.characters(codec="utf-8")),
        min_size=30,
    )
)
def test_normalization_is_idempotent(spark, texts):
    for function in (text.normalize, labels.canonical):
        normalized = apply_to_columns(spark, function, texts)
        assert apply_to_columns(spark, function, normalized) == normalized


def test_resolve_matches_urljoin(spark):
    bases = [
        "http://a/b/c/d;p?q",
        "https://a",
        "https://a/",
        "https://a?x/y",
        "http://a:80/b/",
    ]
    hrefs = (
        "g:h g ./g g/ /g //g ?y g?y #s g#s g?y#s ;x . ./ .. ../ ../g ../.. ../../../g /./g /../g "
        "g. .g g.. ..g ./../g ./g/. g/./h g/../h g?y/./x g#s/../x ?y#s?z mailto:x"
    ).split()
    pairs = list(product(bases, hrefs))
    assert apply_to_columns(spark, urls.resolve, *zip(*pairs)) == [
        urljoin(*pair) for pair in pairs
    ]


def test_resolve_does_not_over_normalize(spark):
    cases = {
        ("https://a/b", "HTTP://X/./y"): "HTTP://X/./y",
        ("https://a/b", "//x/../y"): "https://x/../y",
        ("https://a/b/c", "d//e f"): "https://a/b/d//e f",
        ("https://a/b?q#old", "#new"): "https://a/b?q#new",
        ("no-host", "../x"): "../x",
        (None, "x"): "x",
    }
    assert apply_to_columns(spark, urls.resolve, *zip(*cases)) == list(cases.values())


def test_regexes_handle_very_long_inputs(spark):
    spaces = "\N{EM SPACE}" * 300_000
    quoted = '"' + 'a"",\n' * 100_000 + '"'
    assert apply_to_columns(spark, text.normalize, [f"a{spaces}b{spaces}\nc"]) == [
        f"a{spaces}b\nc"
    ]
    assert apply_to_columns(
        spark, text.credits_in, ["1" * 300_000 + " ore, 6 CFU"]
    ) == [6]
    assert apply_to_columns(
        spark, csv_text.csv_records, [f"{quoted}\n{',' * 100_000}"]
    ) == [[quoted, "," * 100_000]]


def flatten(spark, sections, **options):
    df = spark.createDataFrame([(1, None, sections)], SCHEMAS["section_sets"])
    flat_df = flatten_sections(df.select("sections"), **options)
    assert flat_df.columns == list(FIELDS)
    return {
        field: value
        for field, value in flat_df.first().asDict().items()
        if value is not None
    }


def test_flatten_prefers_longest_then_general_section_then_earliest(spark):
    sections = [
        ("Sede", "Nord", None),
        ("Contenuti", "abc   ", None),
        ("Programma del corso", "xyz", None),
        (
            "Informazioni generali",
            "unused",
            [("SEDE", "Asti"), ("CFU", "9"), ("Altro", " ")],
        ),
        ("Crediti", "9 CFU", None),
        ("Testi", "unused", []),
    ]
    assert flatten(spark, sections) == {
        "sede": "Asti",
        "contenuti": "abc   ",
        "crediti": "9 CFU",
    }


def test_ascii_apostrophes_require_extended_synonyms(spark):
    sections = [("Verifica dell'apprendimento", "Orale", None)]
    assert (len(FIELDS), len(SYNONYMS)) == (28, 44)
    assert flatten(spark, sections) == {}
    actual = flatten(spark, sections, synonyms=SYNONYMS_WITH_APOSTROPHES)
    assert actual == {"verifica_dell_apprendimento": "Orale"}
