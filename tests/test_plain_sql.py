"""Test that every query with a reference SQL file returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

from slabworks.cli import discover_queries
from slabworks.plain_sql import build_standalone_sql, list_sql_files
from slabworks.schemas import INPUT_SCHEMAS
from tests.support.data import assert_same_rows

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if name in list_sql_files()
}


@pytest.fixture(scope="module")
def database(data):
    with duckdb.connect() as connection:
        for name in INPUT_SCHEMAS:
            connection.read_parquet(f"{data.folder}/{name}.parquet").create(name)
        yield connection


@pytest.fixture(scope="module")
def results(request, spark, data):
    """Yield a result future per selected query. Small jobs mostly wait, so run them in parallel."""

    def run_query(name):
        return QUERIES[name](spark.newSession(), data.folder).toArrow()

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    with ThreadPoolExecutor(3) as pool:
        names = [item.callspec.params["name"] for item in selected_tests]
        yield {name: pool.submit(run_query, name) for name in names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, database, name):
    expected = database.sql(build_standalone_sql(name)).to_arrow_table()
    actual = results[name].result()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual.to_pylist(), expected.to_pylist())
