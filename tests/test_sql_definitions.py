"""Check that each query with a SQL definition returns the same results as that SQL."""

from functools import partial

import pytest

from mastwatch.catalog import discover_queries
from mastwatch.sql_definitions import sql_definition
from mastwatch.workspace import run_concurrently
from tests.comparison import assert_matches_definition

QUERIES_WITH_SQL = {
    name: query for name, query in discover_queries().items() if sql_definition(query)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(spark, sample_dir, awkward_dir, empty_dir, name):
    def compare_results(data_dir: str) -> None:
        assert_matches_definition(
            QUERIES_WITH_SQL[name](spark, data_dir), QUERIES_WITH_SQL[name], data_dir
        )

    run_concurrently(
        spark,
        *(partial(compare_results, d) for d in (sample_dir, awkward_dir, empty_dir))
    )
