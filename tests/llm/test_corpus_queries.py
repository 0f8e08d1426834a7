"""Test the corpus queries against their equivalent SQL and through the CLI."""

import math

import duckdb
import pyarrow.parquet as pq
import pytest

from aulario.llm import cli, queries
from aulario.queries import load_equivalent_sql
from tests.llm.support import documents, prose, words
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    """Write synthetic texts and vectors with transitive matches, duplicates and invalid rows."""
    folder = tmp_path_factory.mktemp("odd-corpus")
    long_text = words("chain", 240)
    chain_docs = [
        (10 + step, " ".join(long_text[10 * step :][:200])) for step in range(4)
    ]
    short_docs = list(
        enumerate([None, "", " \t\n", "One  two", "one\x0bTWO", "É", "é"])
    )
    duplicate_docs = [
        (8, prose(1, 30)),
        (8, prose(1, 30)),
        (9, prose(1, 30)),
        (None, prose(1, 30)),
    ]
    chain_vectors = [
        (10 + step, [math.cos(0.3 * step), math.sin(0.3 * step)], 0)
        for step in range(4)
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    other_vectors = [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], 1),
        (22, [1.0, 0.0, 0.0], 0),
        chain_vectors[0],
    ]
    vectors = [
        *chain_vectors,
        *other_vectors,
        (None, [1.0, 0.0], 0),
        *((*row, 0) for row in enumerate(invalid_vectors)),
    ]
    embeddings = spark.createDataFrame(
        vectors, "vec_id long, embedding array<float>, label int"
    )
    docs = documents(spark, chain_docs + short_docs + duplicate_docs)
    pq.write_table(docs.toArrow(), folder / "documents.parquet")
    pq.write_table(embeddings.toArrow(), folder / "embeddings.parquet")
    return str(folder)


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
@pytest.mark.parametrize(
    "query", [queries.near_duplicate_documents, queries.near_duplicate_embeddings]
)
def test_query_matches_equivalent_sql(request, spark, query, tables):
    folder = request.getfixturevalue(tables)
    conn = duckdb.connect()
    for table in ("documents", "embeddings"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{folder}/{table}.parquet'")
    actual = query(spark, folder).toArrow()
    expected = conn.sql(load_equivalent_sql(query))
    assert actual.column_names == list(expected.columns)
    assert_same_rows(actual, expected.fetchall())
    if tables == "odd_dir":
        assert actual["component_id"].to_pylist().count(10) >= 4


def test_help_lists_every_command():
    help_text = cli.build_parser().format_help()
    assert all(query.__name__ in help_text for query in cli.COMMANDS)


def test_command_saves_result(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(
        ["document_fingerprints", "--data", odd_dir, "--save", str(tmp_path / "saved")]
    )
    saved_df = spark.read.parquet(str(tmp_path / "saved"))
    assert_same_rows(saved_df, queries.document_fingerprints(spark, odd_dir))
    assert saved_df.count() == 15
