"""Compare each query with its equivalent SQL statement, run in DuckDB."""

import duckdb
import pytest

from aulario.queries import QUERIES, load_equivalent_sql
from aulario.sources.tables import SCHEMAS
from tests.support import assert_same_rows

SQL_STATEMENTS = {
    name: sql for name, query in QUERIES.items() if (sql := load_equivalent_sql(query))
}


@pytest.mark.parametrize("query_name", SQL_STATEMENTS)
def test_query_matches_equivalent_sql(result, data_dir, query_name):
    connection = duckdb.connect()
    for table in SCHEMAS:
        connection.execute(f"CREATE VIEW {table} AS FROM '{data_dir}/{table}.parquet'")
    expected = connection.sql(SQL_STATEMENTS[query_name])
    assert result.table.column_names == list(expected.columns)
    assert_same_rows(result.table, expected.fetchall())
