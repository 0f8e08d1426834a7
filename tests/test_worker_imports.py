"""Tests that page-parsing workers do not import pandas, which would add significant memory overhead."""

import pytest

from aulario.queries import QUERIES

JOBS = [
    "legacy_runs_export",
    "course_links",
    "catalog_dead_ends",
    "module_closure",
]


@pytest.fixture(scope="module")
def broken_pandas(tmp_path_factory):
    """Return a directory with a pandas stub that raises RuntimeError, as PyArrow ignores ImportError."""
    stub_dir = tmp_path_factory.mktemp("modules")
    (stub_dir / "pandas.py").write_text(
        "raise RuntimeError('a worker imported pandas')"
    )
    return str(stub_dir)


@pytest.mark.parametrize("name", JOBS)
def test_page_parsing_does_not_import_pandas(
    spark, awkward_dir, broken_pandas, monkeypatch, name
):
    # Spark starts new workers when the environment changes, so imports from earlier tests do not carry over.
    monkeypatch.setitem(spark.sparkContext.environment, "PYTHONPATH", broken_pandas)
    assert QUERIES[name](spark.newSession(), awkward_dir).toArrow().num_rows > 0
