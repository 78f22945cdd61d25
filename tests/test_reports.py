"""Test reports on a small dataset against hand-calculated values rather than a reference implementation."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from tests.little_shop import make_shop
from tests.support import account, make_input_df, item, order, rows
from trustmart.analytics import customers, orders, products, retention, revenue
from trustmart.functions.money import decimals_to_doubles
from trustmart.incremental.restatement import revenue_restatements

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))
END_OF_MARCH = date(2024, 3, 31)


def make_shop_with_orders(spark, *events: tuple):
    accounts = [account(customer_id) for customer_id in ("C1", "C2", "C3")]
    return make_shop(
        spark,
        {
            "raw_orders": events,
            "raw_customers": accounts,
            "raw_products": [item("P1"), item("P2")],
        },
    )


@pytest.fixture(scope="module")
def shop(spark):
    """C1 buys in January and March, C2 in January only, and C3 in February and March on a single order."""
    return make_shop_with_orders(
        spark,
        order("L1", "O1", "C1", "P1", price="10", at="2024-01-01"),
        order("L2", "O2", "C2", "P2", price="20", at="2024-01-31"),
        order("L3", "O3", "C3", "P2", price="30", at="2024-02-20"),
        order("L4", "O3", "C3", "P1", price="5", at="2024-02-20"),
        order("L5", "O3", "C3", "P1", price="15", at="2024-03-01"),
        order("L6", "O4", "C1", "P1", price="40", at="2024-03-01"),
    )


def test_subtotals_count_distinct_orders_and_buyers(shop):
    cube = rows(
        revenue.revenue_cube(shop.int_order_lines).filter("level IN (3, 7)"),
        "order_month",
        "orders",
        "buyers",
    )
    assert cube == [(JANUARY, 2, 2), (FEBRUARY, 1, 1), (MARCH, 2, 2), (None, 4, 3)]


def test_previous_position_can_be_outside_top_n(shop):
    ranked_df = products.top_products(shop.priced_lines, shop.stg_products, count=1)
    assert rows(ranked_df, "order_month", "product_id", "previous_position") == [
        (JANUARY, "P2", None),
        (FEBRUARY, "P2", 1),
        (MARCH, "P1", 2),
    ]


def test_equal_values_get_equal_rfm_scores(shop):
    scores = customers.rfm_scores(shop.mart_customer_lifetime_value)
    assert [row[-3:] for row in rows(scores)] == [(2, 4, 2), (1, 1, 1), (2, 1, 2)]


def test_cohorts_include_months_without_purchases(shop):
    cohorts = retention.cohort_retention(
        shop.priced_lines, shop.stg_customers, END_OF_MARCH
    )
    assert rows(
        cohorts, "cohort_month", "months_since", "retention", "cumulative_value_usd"
    ) == [
        (JANUARY, 0, 1, 15),
        (JANUARY, 1, 0, 15),
        (JANUARY, 2, 0.5, 35),
        (FEBRUARY, 0, 1, 35),
        (FEBRUARY, 1, 1, 50),
    ]


def test_lifecycle_classifies_new_lapsed_retained_and_returned_customers(shop):
    assert rows(
        retention.customer_lifecycle(
            shop.priced_lines, shop.stg_customers, END_OF_MARCH
        )
    ) == [
        (JANUARY, "new", 2, 30, 0),
        (FEBRUARY, "lapsed", 2, 0, 30),
        (FEBRUARY, "new", 1, 35, 0),
        (MARCH, "retained", 1, 15, 35),
        (MARCH, "returned", 1, 40, 0),
    ]


def test_censored_buyer_is_at_risk_until_last_observed_day(shop):
    survival = rows(
        retention.repurchase_survival(
            shop.priced_lines, shop.stg_customers, END_OF_MARCH
        )
    )
    assert survival == [
        ("US", 10, 3, 1, 0, pytest.approx(2 / 3)),
        ("US", 60, 2, 1, 1, pytest.approx(1 / 3)),
    ]


def test_state_values_satisfy_bellman_equations(shop):
    """V0 = 5 + (V0 / 3 + 2 V1 / 3) / 2 and V1 = 20 + (V0 / 2) / 2; state 2 has no outgoing transitions."""
    values = rows(
        retention.recency_state_value(
            shop.priced_lines, shop.stg_customers, END_OF_MARCH, discount=0.5
        )
    )
    assert values == [
        ("C1", 0, pytest.approx(140 / 9)),
        ("C2", 2, 0),
        ("C3", 0, pytest.approx(140 / 9)),
    ]


def test_refunds_match_latest_prior_purchase_and_flag_over_refunds(spark):
    purchases = [
        order("A", at="2024-03-02"),
        order("C", at="2024-03-04"),
        order("B", at="2024-03-04"),
    ]
    refunds = [
        order(f"R{day}", status="refunded", at=f"2024-03-{day}") for day in (1, 3, 4, 9)
    ]
    matched_df = orders.match_refunds(
        make_shop_with_orders(spark, *purchases, *refunds).priced_lines
    )
    assert [row[-3:] for row in rows(matched_df)] == [
        (None, None, None),
        ("A", 1, False),
        ("B", 0, True),
        ("B", 5, True),
    ]


def test_latest_fx_rate_is_forward_filled_but_not_backfilled(spark):
    shop = make_shop_with_orders(
        spark,
        *[order(f"L{day}", currency="EUR", at=f"2024-03-{day}") for day in (1, 2, 9)],
    )
    quotes = [
        (date(2024, 3, 2), "eur", Decimal(rate), datetime(2024, 3, day))
        for day, rate in ((2, 9), (3, 2))
    ]
    variance = revenue.fx_variance(
        shop.priced_lines, make_input_df(spark, "fx_rates", quotes)
    )
    assert rows(decimals_to_doubles(variance)) == [
        (MARCH, "EUR", 3, 1, 1, 32.4, 40.0, 18.4)
    ]


def test_late_and_corrected_lines_restate_closed_month(spark):
    on_time_events = [
        order(line_id, at="2024-01-10", delivered=date(2024, 1, 31))
        for line_id in ("same", "repriced", "moved")
    ]
    late_events = [
        order("late", price="1", at="2024-01-10", delivered=FEBRUARY),
        order("repriced", price="12", at="2024-01-11", delivered=FEBRUARY),
        order("moved", at="2024-02-01", delivered=FEBRUARY),
    ]
    assert rows(
        revenue_restatements(
            make_input_df(spark, "raw_orders", on_time_events + late_events)
        )
    ) == [
        (JANUARY, 30, 23, -7, 1, 1, 1),
        (FEBRUARY, 10, 10, 0, 0, 0, 0),
    ]
