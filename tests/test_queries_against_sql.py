"""Test that every query with a SQL reference implementation returns the same columns and rows as that reference."""

from concurrent.futures import Future, ThreadPoolExecutor
from importlib import import_module
from pkgutil import iter_modules

import pytest

from tests.compare import assert_same_rows, collect_rows, run_sql
from tillwright import queries
from tillwright.queries.restated import load_sql_queries

QUERY_MODULES = [
    import_module(module.name)
    for module in iter_modules(queries.__path__, f"{queries.__name__}.")
]
REFERENCE_QUERIES = load_sql_queries()


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> dict[str, Future]:
    """Collect the columns and rows of the selected queries concurrently, since each leaves most cores idle."""

    def run_query(name: str) -> tuple[list[str], list[tuple]]:
        (query,) = (
            getattr(module, name) for module in QUERY_MODULES if hasattr(module, name)
        )
        result = query(spark, data_dir)
        return result.columns, collect_rows(result)

    selected = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(run_query, name)
            for name in sorted(selected, reverse=True)
        }


@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_query_matches_reference_sql(results, data_dir, name):
    columns, rows = results[name].result()
    expected_columns, expected_rows = run_sql(REFERENCE_QUERIES[name], data_dir)
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
