"""Compare every built-in query that has an exact result with its reference SQL in DuckDB.

Each query runs on the small exports with default settings, and on the edge-case ("odd") exports with settings
that force the large-table code paths.
"""

import pytest

from tillhouse.queries.directory import all_queries, get_reference_sql

QUERIES_WITH_SQL = [
    name for name, query in all_queries().items() if get_reference_sql(query)
]


@pytest.mark.parametrize("exports", ["small", "odd"])
@pytest.mark.parametrize("query_name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, query_name, exports):
    comparisons[query_name, exports].result()


def test_only_estimates_models_and_lineage_lack_reference_sql():
    modules = {
        query.__module__.rpartition(".")[2]
        for name, query in all_queries().items()
        if name not in QUERIES_WITH_SQL
    }
    assert modules == {"estimates", "models", "medallion"}


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in all_queries().values())
