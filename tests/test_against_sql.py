"""Check that every query with reference SQL returns the same rows in Spark and DuckDB."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import resources

import pytest

from fallwatch.crosscheck import duckdb_sql
from tests.compare import assert_tables_equal, duckdb_table


def queries_with_sql() -> list:
    queries = []
    for name in ("plans", "streaming", "models"):
        package = importlib.import_module(f"fallwatch.{name}")
        members = {}
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members |= vars(importlib.import_module(module.name))
        queries += [
            members[file.name.removesuffix(".sql")]
            for file in (resources.files(package) / "sql").iterdir()
        ]
    return sorted(queries, key=lambda query: query.__name__)


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
@pytest.mark.parametrize("query", queries_with_sql(), ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, request, query, data):
    data_dir = request.getfixturevalue(data)
    with ThreadPoolExecutor() as executor:
        expected_future = executor.submit(duckdb_table, duckdb_sql(query), data_dir)
        assert_tables_equal(query(spark, data_dir), expected_future.result())
    assert (
        expected_future.result().num_rows > 0
    ), "the data does not exercise this query"
