"""Incremental tables must match a full rebuild, regardless of batching or interruptions."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.awkward_tables import write_edge_case_tables
from tests.support import assert_same, data_folder, order, run_sql
from trustmart.incremental import queries
from trustmart.incremental.catalog import ProductDimension
from trustmart.models.shop import Shop


@pytest.fixture(scope="module")
def awkward(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    write_edge_case_tables(spark, folder, seed=4)
    return folder


def random_batches(df, num_batches: int):
    return {
        f"batch-{n}": df.filter(F.pmod(F.xxhash64(*df.columns), num_batches) == n)
        for n in range(num_batches)
    }


def test_product_dimension_is_independent_of_batching(spark, warehouse, awkward):
    dimension = ProductDimension(warehouse)
    syncs_df = Shop.from_folder(spark, awkward)["catalog_syncs"]
    for batch_id, batch_df in (
        random_batches(syncs_df, 3) | {"repeat": syncs_df.limit(50)}
    ).items():
        dimension.apply(batch_df, batch_id)
    assert_same(dimension.read(), run_sql(awkward, "FROM merge_catalog_syncs"))


@pytest.mark.parametrize(
    ("query", "table", "version"),
    [
        (queries.backfill_daily_revenue, "mart_daily_revenue", 2),
        (queries.merge_catalog_syncs, "products", 2),
    ],
)
def test_interrupted_job_resumes_and_rerun_is_idempotent(
    spark, warehouse, stop_at_commit, query, table, version
):
    data_dir = data_folder("sf0.001")
    stop_at_commit(table, version)
    with pytest.raises(InterruptedError):
        query(spark, data_dir, warehouse_dir=warehouse.root)
    for _ in range(2):
        assert_same(
            query(spark, data_dir, warehouse_dir=warehouse.root),
            run_sql(data_dir, f"FROM {query.__name__}"),
        )
