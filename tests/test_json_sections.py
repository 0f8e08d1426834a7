"""Test flattening of nested JSON objects. The malformed inputs are synthetic."""

from aulario import FIELDS, flatten_json
from tests.support import get_executed_plan

# JSON text -> expected non-null fields, or None if the text is not a valid JSON object.
CASES = {
    '{"Sede": "Bari", "Informazioni generali": {"CFU": 6, "Sede": "Pisa"}}': {
        "crediti": "6",
        "sede": "Pisa",
    },
    '{"Testi": "long and lost", "Testi esame": "bb", "Testi": "aa"}': {"testi": "aa"},
    '{"x": {"Lingua": "lost", "Lingua": null, "Altro": " \\u00e0\\"\\\\ "}}': {
        "altro": ' à"\\ '
    },
    '{"Altro": "{\\"Sede\\": \\"Bari\\"}", "Testi": "=1"}': {
        "altro": '{"Sede": "Bari"}',
        "testi": "=1",
    },
    f'{{"Contenuti": "{"x" * 300_000}"}}': {"contenuti": "x" * 300_000},
    ' {"Sede": {}, "Lingua": null}\n': {},
    f'{{"{"n" * 49_000}": 1, "{"n" * 60_000}": {{"{" " * 60_000}Sede" : "A"}}}}': {
        "sede": "A"
    },
    f'{{"Durata": {"7" * 2000}}}': {"durata": "7" * 2000},
    '{"Testi": ["a", {"v": "=b", "n": 2}]}': {"testi": '["a",{"v":"=b","n":2}]'},
    '{"Sede": "Bari": "Pisa"}': None,
    "{}": {},
    '{"Sede": "Bari"': None,
    '{"x": {"Sede": "Bari"}': None,
    '{"Sede": "Bari"} trailing': None,
    '{"Sede": "Bari"},{"last":""}]': None,
    '{"Sede": "a\nb"}': None,
    "{'Sede': 'Bari'}": None,
    '[{"Sede": "Bari"}]': None,
    "null": None,
    "": None,
    None: None,
}


def test_flattens_json_without_python_udfs_or_shuffles(spark):
    json_df = spark.createDataFrame(list(enumerate(CASES)), "n int, held string")
    flat_df = flatten_json(json_df, "held")
    assert flat_df.columns == ["n", "is_mapping", *FIELDS]
    assert "Python" not in get_executed_plan(
        flat_df
    ) and "Exchange" not in get_executed_plan(flat_df)
    for (_, is_mapping, *values), expected in zip(
        flat_df.collect(), CASES.values(), strict=True
    ):
        non_null_fields = {
            field: value for field, value in zip(FIELDS, values) if value is not None
        }
        assert (is_mapping, non_null_fields) == (expected is not None, expected or {})
