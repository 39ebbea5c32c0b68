"""Tests that every query with an exact result matches its DuckDB reference SQL."""

import pytest

from clicktill.queries.catalog import QUERIES
from clicktill.queries.sql import has_statement, load_statement
from tests.support import assert_same_rows, run_sql

QUERIES_WITH_SQL = [name for name in QUERIES if has_statement(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_duckdb_on_sample_data(spark, samples, name):
    data_dir = str(samples / "sf0.01")
    assert_same_rows(
        QUERIES[name](spark, data_dir), run_sql(data_dir, load_statement(name))
    )
