"""Test the named queries against their reference SQL on typical, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_tables import write_edge_case_tables, write_tables
from tests.support import assert_same, data_folder, run_sql
from trustmart.plain_sql import statements
from trustmart.registry import named_queries

QUERIES = named_queries()


@pytest.fixture(scope="module", params=["sf0.01", "awkward", "empty"])
def data_dir(request, spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    if request.param == "awkward":
        write_edge_case_tables(spark, folder, seed=1)
    elif request.param == "empty":
        write_tables(spark, folder, {})
    else:
        folder = data_folder(request.param)
    return folder


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected query. Queries on small tables are latency-bound, so they run concurrently."""
    selected = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]

    def run_query(name: str):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {name: pool.submit(run_query, name) for name in dict.fromkeys(selected)}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", [name for name in QUERIES if name in statements()])
def test_query_matches_reference_sql(results, data_dir, name):
    assert_same(results[name].result(), run_sql(data_dir, statements()[name]))


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in statements()])
def test_query_without_reference_sql_returns_finite_values(results, name):
    for column in results[name].result().columns:
        if column.type == "double":
            assert all(
                abs(value) < float("inf") for value in column.drop_null().to_pylist()
            )
