"""Compare queries that cannot be expressed in SQL with the brute-force reference model."""

from functools import partial

import pytest

from aulario.queries import QUERIES, load_equivalent_sql
from tests.model.crawl import Crawl
from tests.model.tables import Tables
from tests.support import assert_same_rows, read_rows


@pytest.mark.parametrize(
    "query_name", [name for name in QUERIES if hasattr(Crawl, name)]
)
def test_query_matches_crawl_model(result, crawl, query_name):
    assert_same_rows(result.table, getattr(crawl, query_name)())


@pytest.mark.parametrize(
    "query_name", [name for name in QUERIES if hasattr(Tables, name)]
)
def test_query_matches_tables_model(result, data_dir, query_name):
    assert_same_rows(
        result.table, getattr(Tables(partial(read_rows, data_dir)), query_name)()
    )


def test_every_exact_query_has_a_model_or_sql():
    inexact_prefixes = (
        "approx_",
        "learned_",
        "page_template_clusters",
        "redesign_record_recovery",
    )
    for name, query in QUERIES.items():
        has_reference = (
            hasattr(Crawl, name) or hasattr(Tables, name) or load_equivalent_sql(query)
        )
        assert has_reference or name.startswith(inexact_prefixes), name
