"""Tests for customer history snapshots: versioning rules, idempotent replays and restarts."""

from datetime import date

import pytest

from tests.support import (
    account,
    assert_same,
    data_folder,
    make_input_df,
    rows,
    run_sql,
)
from trustmart.history import queries
from trustmart.history.snapshots import ContentSnapshot
from trustmart.models.staging import stg_customers


def make_customer_extract(spark, *customer_specs: str):
    """Build a staged customer extract from specs such as ``"A US 01-10"`` (ID, country, last update date)."""
    entries = [spec.split() for spec in customer_specs]
    raw = [
        account(customer_id, country=country, updated=f"2024-{day} 00:00:00")
        for customer_id, country, day in entries
    ]
    return stg_customers(make_input_df(spark, "raw_customers", raw))


def test_content_snapshot_closes_versions_of_changed_and_missing_customers(
    spark, warehouse
):
    extract_dates = [date(2024, month, 1) for month in (1, 2, 3)]
    extracts = [
        make_customer_extract(spark, "A US 01-01", "B DE 01-01"),
        make_customer_extract(spark, "A CA 01-01"),
        make_customer_extract(spark, "A CA 03-01", "B DE 01-01"),
    ]
    snapshot = ContentSnapshot(warehouse)
    for index in (0, 1, 2, 2):
        snapshot.apply(extracts[index], extract_dates[index])
    assert rows(
        snapshot.read(), "customer_id", "valid_from", "valid_to", "country", "closed_by"
    ) == [
        ("A", extract_dates[0], extract_dates[1], "US", "change"),
        ("A", extract_dates[1], None, "CA", None),
        ("B", extract_dates[0], extract_dates[1], "DE", "absence"),
        ("B", extract_dates[2], None, "DE", None),
    ]
    with pytest.raises(ValueError, match="older than the history"):
        snapshot.apply(extracts[0], date(2024, 2, 15))


@pytest.mark.parametrize(
    ("query", "table", "version"),
    [
        (queries.customers_snapshot, "customers_snapshot", 2),
        (queries.snapshot_by_content, "customers_by_content", 4),
    ],
)
def test_interrupted_run_resumes_without_duplicate_versions(
    spark, warehouse, stop_at_commit, query, table, version
):
    data_dir = data_folder("sf0.001")
    stop_at_commit(table, version)
    with pytest.raises(InterruptedError):
        query(spark, data_dir, warehouse.root)
    assert warehouse.table("snapshots", table).read().count() > 0
    assert_same(
        query(spark, data_dir, warehouse.root),
        run_sql(data_dir, f"FROM {query.__name__}"),
    )
