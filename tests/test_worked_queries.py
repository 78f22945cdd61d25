"""Test named queries on a shared synthetic dataset against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pytest import approx

from tests.awkward_tables import write_tables
from tests.support import account, item, order, rows
from trustmart.registry import named_queries

JAN, FEB = date(2024, 1, 1), date(2024, 2, 1)
JAN_30, JAN_31, FEB_2, FEB_3, FEB_4 = (
    date(2024, 1, 30),
    date(2024, 1, 31),
    *(date(2024, 2, day) for day in (2, 3, 4)),
)
TODAY = date(2024, 2, 5)

TABLES = {
    "raw_orders": [
        order(
            "L1",
            "O1",
            "C1",
            "P1",
            "2",
            "10",
            at="2024-01-30 10:00:00",
            delivered=JAN_30,
        ),  # 20 USD
        order(
            "L2",
            "O1",
            "C2",
            "P2",
            "1",
            "100",
            "EUR",
            at="1/30/2024 11:00",
            delivered=JAN_30,
        ),  # 108 USD, merged account
        order(
            "L3", "O2", "C1", "P1", "1", "0", at="2024-01-31", delivered=JAN_31
        ),  # free
        order(
            "L4", "O3", None, None, "1", "5", "€", at="2024-01-31", delivered=JAN_31
        ),  # unpriced
        order(
            "L1", "O1", "C1", "P1", "2", "10", at="2024-01-30 10:00:00", delivered=FEB_2
        ),  # late-arriving duplicate
        order(
            "L5", "O4", "C3", "P1", "1", "100", at="2024-01-31", delivered=FEB_2
        ),  # 100 USD, 10x the list price
        order(
            "L6", "O5", "C1", "P1", "10", "8", at="2024-02-03", delivered=FEB_3
        ),  # 80 USD
        order(
            "L7",
            "O5",
            "C1",
            "P2",
            "2",
            "10",
            status="refunded",
            at="2024-02-03",
            delivered=FEB_3,
        ),
        order(
            "L8", "O6", "C4", "P9", "1", "100", "GBP", at="2024-02-03", delivered=FEB_3
        ),  # 127 USD, closed account
        order("L9", "O7", "C1", "P1", at="soon", delivered=FEB_3),  # rejected
    ],
    "customer_extracts": [
        (*account("C1", email="ann@example.com", country="DE"), JAN),
        (*account("C3", last="Ray"), JAN),
        (*account("C3", last="Ray"), JAN),
        (*account("C4", country="GB"), JAN),
    ],
    "raw_customers": [
        account(
            "C1", email="ann@example.com", updated="2024-02-03 00:00:00"
        ),  # country changes at L6's order time
        account("C2", email=" ANN@example.com", signup="2024-01-02"),
        account("C3"),  # last name changes without a new update timestamp
    ],
    "raw_products": [
        item("P1", price="10.00"),
        item("P1", price="$10.00"),
        item("P2", category="Toys", price="99.00"),
        item("P2", category="Toys", price="101.00"),
        item("P2", price=None),
        item("P3", category=None),
    ],
    "catalog_syncs": [
        (*item("P1", price="10.00"), datetime(2024, 1, 31), JAN_31),
        (*item("P1", price="8.00"), datetime(2024, 2, 3), FEB_3),
    ],
    "fx_rates": [
        (JAN, "EUR", Decimal("1.1"), datetime(2024, 1, 1)),
        (FEB_4, "GBP", Decimal("1.3"), datetime(2024, 2, 4)),
    ],
}

EXPECTED = {
    "check_not_null": [
        ("customer_id", "L4", "O3", JAN_31, "completed"),
        ("line_revenue_usd", "L4", "O3", JAN_31, "completed"),
        ("product_id", "L4", "O3", JAN_31, "completed"),
    ],
    "extract_delivery_report": [
        (JAN_30, 2, 1, 1, 0, 0, 0, 0, None),
        (JAN_31, 2, 0, 0, 2, 0, 0, 0, None),
        (FEB, 0, 0, 0, 0, 0, 0, 0, None),
        (FEB_2, 2, 1, 0, 1, 0, 1, 2, 3),
        (FEB_3, 4, 0, 0, 3, 1, 0, 0, None),
    ],
    "feed_drift": [
        (FEB, "currency", approx(1 / 2), 1, 2),
        (FEB, "product_id", approx(1 / 3), 1, 1),
        (FEB, "quantity", approx(1 / 4), 1, 0),
        (FEB, "status", approx(1 / 6), 1, 0),
    ],
    "country_moves": [(FEB, "DE", "US", 1, 1, 33)],
    "revenue_by_country_at_purchase": [
        (JAN, "DE", 20, 0, -20),
        (JAN, "US", 100, 120, 20),
        (JAN, "Unmatched", 108, 108, 0),
        (FEB, "GB", 127, 0, -127),
        (FEB, "US", 80, 80, 0),
        (FEB, "Unmatched", 0, 127, 127),
    ],
    "revenue_bridge": [
        (JAN, "attributed", 3, 0, 120, approx(120 / 228)),
        (JAN, "merged_account", 1, 0, 108, approx(108 / 228)),
        (JAN, "no_customer", 1, 1, 0, 0),
        (FEB, "attributed", 1, 0, 80, approx(80 / 227)),
        (FEB, "refunded", 1, 0, 20, approx(20 / 227)),
        (FEB, "unknown_customer", 1, 0, 127, approx(127 / 227)),
    ],
    "order_summary": [
        (
            "O1",
            "C1",
            datetime(2024, 1, 30, 10),
            datetime(2024, 1, 30, 11),
            2,
            2,
            2,
            128,
            0,
            True,
        ),
        (
            "O2",
            "C1",
            datetime(2024, 1, 31),
            datetime(2024, 1, 31),
            1,
            1,
            1,
            0,
            0,
            False,
        ),
        (
            "O3",
            None,
            datetime(2024, 1, 31),
            datetime(2024, 1, 31),
            1,
            1,
            0,
            0,
            0,
            False,
        ),
        (
            "O4",
            "C3",
            datetime(2024, 1, 31),
            datetime(2024, 1, 31),
            1,
            1,
            1,
            100,
            0,
            False,
        ),
        (
            "O5",
            "C1",
            datetime(2024, 2, 3),
            datetime(2024, 2, 3),
            2,
            1,
            2,
            80,
            20,
            False,
        ),
        (
            "O6",
            "C4",
            datetime(2024, 2, 3),
            datetime(2024, 2, 3),
            1,
            1,
            1,
            127,
            0,
            False,
        ),
    ],
    "product_performance": [
        ("P1", "Home", 14, 4, 2, 200, FEB_3, 0, 0),
        ("P2", "Toys", 1, 1, 1, 108, JAN_30, 2, 2),
        ("P3", "Uncategorized", 0, 0, 0, 0, None, 0, None),
    ],
    "price_realization": [
        (JAN, "Home", 3, 2, 1, 100, 20, 5),
        (JAN, "Toys", 1, 0, 0, 0, 0, None),
        (FEB, "Home", 1, 1, 0, 80, 80, 1),
        (FEB, None, 1, 0, 0, 0, 0, None),
    ],
    "lifetime_value_merged_accounts": [
        ("C1", "ann@example.com", 2, JAN_30, FEB_3, 3, 208, 108),
        ("C3", None, 1, JAN_31, JAN_31, 1, 100, 0),
    ],
    "catalog_price_conflicts": [("P2", 3, 99, 101, 99, False)],
    "fx_rate_gaps": [
        ("EUR", JAN, JAN_30, JAN_30, 1, 100, 110),
        ("GBP", None, FEB_3, FEB_3, 1, 100, None),
    ],
    "check_plausible_prices": [
        ("L3", JAN_31, "P1", "USD", 0, 10, 0, -10, "free_line"),
        ("L5", JAN_31, "P1", "USD", 100, 10, 10, 90, "misplaced_point"),
    ],
    "orphan_causes": [
        ("C2", 1, 108, JAN_30, None, "merged_account"),
        ("C4", 1, 127, FEB_3, JAN, "closed_account"),
    ],
}

EXPECTED_TODAY = {
    "customer_extract_diff": [
        (FEB_4, "C1", "changed", "country", False),
        (FEB_4, "C2", "added", None, None),
        (FEB_4, "C3", "changed", "last_name", True),
        (FEB_4, "C4", "removed", None, None),
    ],
    "best_customers": [
        ("US", 1, "C1", "ann@example.com", 3, 100, 2, 0.5),
        ("US", 2, "C3", None, 1, 100, 5, 0.5),
    ],
    "purchase_intervals": [
        ("C1", 3, 2, 2, 3, 2, False),
        ("C3", 1, None, None, None, 5, None),
    ],
}


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("tables"))
    write_tables(spark, input_dir, TABLES)
    return lambda name, **options: rows(
        named_queries()[name](spark, input_dir, **options)
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(run, name):
    assert run(name) == EXPECTED[name]


@pytest.mark.parametrize("name", EXPECTED_TODAY)
def test_date_dependent_query_returns_expected_rows(run, name):
    assert run(name, today=TODAY) == EXPECTED_TODAY[name]


def test_revenue_trend_fills_date_gaps_and_resets_month_to_date(run):
    assert run("revenue_trend") == [
        (JAN_30, True, 128, 128, 128, 128, None, None),
        (JAN_31, True, 100, 228, 228, 228, None, None),
        (FEB, False, 0, 228, 228, 0, None, None),
        (FEB_2, False, 0, 228, 228, 0, None, None),
        (FEB_3, True, 207, 435, 435, 207, None, None),
    ]


def test_completeness_uses_first_delivery_and_only_settled_days(run):
    assert run("revenue_completeness", settled_after_days=5, today=TODAY) == [
        (0, 4, 128, 0.8, approx(128 / 228)),
        (2, 1, 100, 1, 1),
    ]


def test_health_history_fails_without_data_and_passes_at_thresholds(run):
    history = run("health_history", first_day=date(2024, 1, 29), today=FEB_4)

    def get_check_results(check_name: str) -> tuple[list, str]:
        check_rows = [row for row in history if row[1] == check_name]
        return [row[2] for row in check_rows], "".join(row[3][0] for row in check_rows)

    assert get_check_results("freshness_days_stale") == (
        [None, 1, 1, 2, 3, 1],
        "FPPPFP",
    )
    assert get_check_results("volume_latest_vs_trailing_avg") == (
        [None, None, 1.5, 1.5, 1.5, 0.8],
        "FFPPPP",
    )
    assert get_check_results("null_rate_revenue") == ([None, 0, 0, 0, 0, 0], "FPPPPP")
    assert get_check_results("null_rate_customer_email") == (
        [None, 0, 0.5, 0.5, 0.5, 0.5],
        "FPFFFF",
    )
    assert get_check_results("orphan_order_rate") == (
        [None, 0.5, 0.4, 0.4, 0.4, 0.375],
        "FFFFFF",
    )
