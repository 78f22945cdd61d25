"""End-to-end tests of pipeline runs from CSV extracts, through the library API and the CLI."""

from datetime import date

import pytest

from tests.little_shop import CLEAN_TABLES, TODAY, write_extracts
from tests.support import account, order, rows
from trustmart.plans.build import GatedBuild
from trustmart.quality.health import HealthCheck, health_log, null_rate
from trustmart.sources.warehouse import Warehouse

MARTS_SKIPPED = {
    "mart_daily_revenue": "skipped",
    "mart_customer_lifetime_value": "skipped",
}


@pytest.mark.parametrize(
    ("table", "row", "not_ok"),
    [
        (
            "raw_orders",
            order("L3", product="P9"),
            {"stg_orders": "failed", "int_order_lines": "skipped"},
        ),
        ("raw_orders", order("L3", at="2030-01-01"), {"int_order_lines": "failed"}),
        (
            "raw_customers",
            account("C2", signup="soon"),
            {
                "stg_customers": "error",
                "int_order_lines": "skipped",
                "customers_snapshot": "skipped",
            },
        ),
    ],
)
def test_failure_skips_downstream_models(
    spark, warehouse, tmp_path, table, row, not_ok
):
    published_df = warehouse.publish_table(
        spark.range(7), "marts", "mart_daily_revenue"
    )
    extracts = write_extracts(
        spark, tmp_path, CLEAN_TABLES | {table: [*CLEAN_TABLES[table], row]}
    )
    report = rows(GatedBuild(warehouse, TODAY).run(extracts))
    assert len(report) == 10
    assert {
        name: status for name, status, *_ in report if status != "ok"
    } == not_ok | MARTS_SKIPPED
    for _, status, row_count, failed_tests in report:
        assert failed_tests == {"ok": 0, "failed": 1}.get(status) and (
            row_count is None
        ) == (failed_tests is None)
    assert rows(warehouse.table("marts", "mart_daily_revenue").read()) == rows(
        published_df
    )


def test_invalid_header_is_reported_and_unaffected_models_are_built(
    spark, warehouse, tmp_path
):
    extracts = write_extracts(spark, tmp_path, CLEAN_TABLES)
    (tmp_path / "raw_orders.csv" / "stray.csv").write_text("id,total\n1,2\n")
    statuses = dict(
        rows(GatedBuild(warehouse, TODAY).run(extracts), "relation", "status")
    )
    not_ok = {
        "raw_orders": "error",
        "stg_orders": "skipped",
        "int_order_lines": "skipped",
    } | MARTS_SKIPPED
    assert statuses == dict.fromkeys(statuses, "ok") | not_ok


def failing_health_checks() -> list[HealthCheck]:
    return [
        HealthCheck(
            "skus_are_missing", lambda shop: null_rate(shop.stg_products, "sku"), low=1
        )
    ]
