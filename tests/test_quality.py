"""Passing and failing cases for the data quality assertions, health checks and audits."""

import json
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from tests.little_shop import DIRTY_TABLES, CLEAN_TABLES, TODAY, make_shop
from tests.support import account, assert_same, data_folder, item, order, rows, run_sql
from trustmart.functions.money import decimals_to_doubles
from trustmart.models.relations import MARTS
from trustmart.models.shop import MissingWarehouseError, Shop
from trustmart.operators import assertions
from trustmart.quality import audit, diagnosis, health, queries
from trustmart.session import create_small_df


def failures(report_df) -> dict[str, int]:
    return {name: count for name, count, status in rows(report_df) if status == "FAIL"}


@pytest.mark.parametrize(
    ("in_mart", "violations"),
    [(0.3, []), (0.31, [(0.31, 0.3)]), (0.29, [(0.29, 0.3)]), (None, [])],
)
def test_reconciliation_is_exact_to_the_cent(spark, in_mart, violations):
    lines_df = create_small_df(
        spark,
        [("completed", 0.1), ("completed", 0.2), ("refunded", 9.0)],
        "status string, line_revenue_usd double",
    )
    daily_df = create_small_df(spark, [(in_mart,)], "revenue_usd double")
    assert (
        rows(
            decimals_to_doubles(assertions.check_revenue_reconciles(daily_df, lines_df))
        )
        == violations
    )


def test_health_report_on_dirty_data(spark):
    assert rows(
        health.health_report(make_shop(spark, DIRTY_TABLES)),
        "check_name",
        "metric_value",
        "status",
    ) == [
        ("freshness_days_stale", 1, "PASS"),
        ("null_rate_customer_email", 0.5, "FAIL"),
        ("null_rate_revenue", 0, "PASS"),
        ("orphan_order_rate", 0.25, "FAIL"),
        ("volume_latest_vs_trailing_avg", 4 / 3, "PASS"),
    ]


def test_health_checks_fail_with_explanation_on_empty_tables(spark):
    report = rows(
        health.health_report(make_shop(spark, dict.fromkeys(CLEAN_TABLES, []))),
        "metric_value",
        "status",
        "details",
    )
    assert [(*row[:2], row[2].split(" | ")[1]) for row in report] == [
        (None, "FAIL", "nothing to measure")
    ] * 5


def test_bounds_are_inclusive(spark):
    values_df = create_small_df(spark, zip([0.49, 0.5, 2.0, 2.01]), "value double")
    results = rows(values_df.withColumn("status", health.VOLUME.status(F.col("value"))))
    assert [status for _, status in results] == ["FAIL", "PASS", "PASS", "FAIL"]


def test_volume_check_uses_28_calendar_day_lookback_and_skips_missing_days(spark):
    lines_by_age = {0: 30, 1: 10, 28: 20, 29: 999}
    daily_df = create_small_df(
        spark,
        [(TODAY - timedelta(age), n) for age, n in lines_by_age.items()],
        "date_day date, order_lines long",
    )
    assert health.volume_latest_vs_trailing_avg(daily_df).first().metric_value == 2


def test_health_log_appends_runs_and_supports_custom_checks(spark, warehouse):
    data_dir = data_folder("sf0.001")
    for name in MARTS:
        Shop.from_folder(spark, data_dir).publish(warehouse, name)
    first_report_df = queries.health_report(
        spark, data_dir, warehouse_dir=warehouse.root
    )
    assert_same(
        first_report_df.drop("checked_at", "details"),
        run_sql(data_dir, "FROM health_verdicts"),
    )
    custom_check = health.HealthCheck(
        "null_rate_sku", lambda shop: health.null_rate(shop.stg_products, "sku"), high=1
    )
    second_report_df = queries.health_report(
        spark, data_dir, warehouse_dir=warehouse.root, checks=[custom_check]
    )
    assert rows(second_report_df, "check_name", "status") == [("null_rate_sku", "PASS")]
    assert health.health_log(warehouse).read().count() == 6
    assert [warehouse.table("marts", name).version().number for name in MARTS] == [1, 1]


def test_health_report_raises_missing_warehouse_error(spark, warehouse):
    with pytest.raises(MissingWarehouseError):
        queries.health_report(
            spark, data_folder("sf0.001"), warehouse_dir=warehouse.root
        )


def test_diagnosis_finds_injected_root_causes(spark):
    """Inject three defects: no date-only source rows on the last day, null EUR customer IDs and null DE emails.

    A promotion five days earlier triples sales uniformly, so that spike must not be attributed to any segment.
    """
    orders = []
    for age in range(1, 10):
        day = TODAY - timedelta(age)
        for n in range(900 if age == 6 else 300):
            created_at = f"{day} 10:00:00" if n % 3 == 0 else f"{day}"
            currency, customer = ("EUR", None) if n % 5 == 0 else ("USD", f"C{n % 300}")
            if age > 1 or n % 3 == 0:
                orders.append(
                    order(
                        f"L{age}-{n}",
                        f"O{age}-{n}",
                        customer,
                        currency=currency,
                        at=created_at,
                    )
                )
    customers = [
        (
            account(f"C{n}", email=f"{n}@x.test")
            if n % 4
            else account(f"C{n}", country="DE")
        )
        for n in range(300)
    ]
    shop = make_shop(
        spark,
        {"raw_orders": orders, "raw_customers": customers, "raw_products": [item()]},
    )
    last_day = TODAY - timedelta(1)
    promo_day = TODAY - timedelta(6)

    causes_df = diagnosis.explain_failures(shop, promo_day, last_day, segments=1)
    columns = (
        "check_name",
        "dimension",
        "segment",
        "observed",
        "expected",
        "is_significant",
    )
    assert rows(causes_df.filter(F.col("data_day") == last_day), *columns) == [
        ("null_rate_customer_email", "country", "DE", 60, 0, True),
        ("orphan_order_rate", "currency", "EUR", 620, 0, True),
        ("volume_latest_vs_trailing_avg", "source_system", "date_only", 0, 250, True),
    ]
    promo_df = causes_df.filter(
        (F.col("data_day") == promo_day) & (F.col("check_name") == health.VOLUME.name)
    )
    assert rows(promo_df, "metric_value", "segment") == [(3, None)]


def test_diagnosis_covers_all_failed_checks_and_identifies_future_dated_line(spark):
    events = [
        *CLEAN_TABLES["raw_orders"],
        order("L3", customer=None, at="2024-03-04"),
        order("L4", at="3/1/2031 10:00"),
    ]
    shop = make_shop(spark, CLEAN_TABLES | {"raw_orders": events})
    explanations = diagnosis.explain_failures(shop, TODAY, TODAY).toArrow()
    failed_df = health.health_report(shop).filter("status = 'FAIL'")
    assert rows(explanations, "check_name", "metric_value") == rows(
        failed_df, "check_name", "metric_value"
    )
    assert rows(
        explanations, "check_name", "segment", "symptom", "observed", "is_significant"
    ) == [
        ("orphan_order_rate", None, None, None, None),
        ("volume_latest_vs_trailing_avg", "us", "future_dated_lines", 1, True),
    ]


def test_diagnosis_is_empty_when_all_checks_pass(spark):
    day = TODAY - timedelta(1)
    assert diagnosis.explain_failures(
        make_shop(spark, CLEAN_TABLES), day, day
    ).isEmpty()


def test_rejected_rows_are_quarantined_unchanged_with_one_reason(spark, warehouse):
    report = rows(audit.cleaning_audit(make_shop(spark, DIRTY_TABLES), warehouse))
    assert {
        outcome: count for table, outcome, count, _ in report if table == "raw_orders"
    } == {
        "duplicate": 2,
        "missing_order_id": 1,
        "bad_timestamp": 1,
        "bad_quantity": 2,
        "bad_price": 1,
        "kept": 8,
    }
    quarantined = rows(warehouse.table("quarantine", "raw_orders").read())
    assert all(row[:-1] in DIRTY_TABLES["raw_orders"] for row in quarantined)
    assert [(row[4], row[-1]) for row in quarantined if row[0] == "L8"] == [
        ("-1", "bad_quantity"),
        ("1", "duplicate"),
    ]
    assert rows(
        warehouse.table("quarantine", "raw_customers").read(), "customer_id"
    ) == [("C0",), ("C2",)]


def test_defect_profile_writes_manifest(spark, tmp_path):
    profile = queries.defect_profile(
        spark, data_folder("sf0.001"), str(tmp_path)
    ).first()
    manifest = json.loads((tmp_path / "manifest.json").read_text())
    assert manifest == profile.asDict() | {
        "first_day": f"{profile.first_day}",
        "last_day": f"{profile.last_day}",
    }
