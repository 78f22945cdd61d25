"""Test the staging models, fact table and marts against hand-computed results."""

from datetime import date

import pytest

from tests.little_shop import DIRTY_TABLES, make_shop
from tests.support import account, assert_same, make_input_df, item, order, rows
from trustmart.functions.money import decimals_to_doubles
from trustmart.models import marts, staging
from trustmart.models.relations import MART_COMMENTS, RELATIONS
from trustmart.operators.cleaning import UnparseableValueError


@pytest.fixture(scope="module")
def shop(spark):
    return make_shop(spark, DIRTY_TABLES)


def test_fact_keeps_every_valid_line_and_flags_orphans(shop):
    columns = (
        "order_line_id",
        "line_revenue_usd",
        "customer_country",
        "product_category",
        "is_orphan_order",
    )
    assert rows(decimals_to_doubles(shop.int_order_lines), *columns) == [
        ("L1", 20.0, "US", "Home", False),
        ("L12", 0.0, "US", "Home", False),
        ("L2", 108.0, "US", "Uncategorized", False),
        ("L3", 38.1, "Unknown", "Home", False),
        ("L4", 5.0, None, "Home", True),
        ("L5", 7.0, None, None, True),
        ("L6", 50.0, "US", "Home", False),
        ("L7", None, "US", "Home", False),
    ]


def test_deduplication_keeps_earliest_customer_per_email_and_all_null_emails(shop):
    assert rows(
        shop.stg_customers, "customer_id", "first_name", "email", "country"
    ) == [
        ("C1", "Ann", "ann@example.com", "US"),
        ("C3", "Bo", None, "Unknown"),
        ("C4", "Cy", None, "DE"),
    ]


@pytest.mark.parametrize(
    ("compare", "prices"), [("text", [99, 1250.5, 11]), ("numeric", [101, 1250.5, 12])]
)
def test_catalog_prices_compare_as_text_or_as_numbers(shop, compare, prices):
    assert rows(
        decimals_to_doubles(staging.stg_products(shop["raw_products"], compare))
    ) == [
        ("P1", "K1", "Lamp", "Home", prices[0]),
        ("P2", None, "Desk", "Uncategorized", prices[1]),
        ("P3", "K3", "Mug", "Home", prices[2]),
    ]


def test_daily_mart(shop):
    assert rows(decimals_to_doubles(shop.mart_daily_revenue)) == [
        (date(2024, 3, 1), 2, 3, 166.1, 83.05),
        (date(2024, 3, 4), 4, 4, 12.0, 3.0),
    ]


def test_lifetime_value_mart(shop):
    assert rows(
        decimals_to_doubles(shop.mart_customer_lifetime_value).drop(
            "email", "country", "signup_date"
        )
    ) == [
        ("C1", date(2024, 3, 1), date(2024, 3, 4), 2, 128.0, 64.0, 1),
        ("C3", date(2024, 3, 1), date(2024, 3, 1), 1, 38.1, 38.1, 4),
    ]


def test_marts_match_when_built_from_published_fact(shop):
    fact_df = decimals_to_doubles(shop.int_order_lines)
    assert_same(marts.mart_daily_revenue(fact_df), shop.mart_daily_revenue)
    assert_same(
        marts.mart_customer_lifetime_value(fact_df, shop.stg_customers, shop.today),
        shop.mart_customer_lifetime_value,
    )


def test_high_precision_prices_keep_sign_and_are_rounded_once(spark):
    prices = {
        "huge": "12345678901234567",
        "below zero": "-0.0000000001",
        "tiny": "0.0049999999996",
        "zero": "-0.0",
    }
    events = [order(line_id, price=price) for line_id, price in prices.items()]
    events += [
        order("tie", price="1.0", status="pending"),
        order("tie", price="1.000", status="cancelled"),
    ]
    lines_df = decimals_to_doubles(
        make_shop(spark, {"raw_orders": events}).priced_lines
    )
    assert rows(
        lines_df,
        "order_line_id",
        "unit_price",
        "unit_price_usd",
        "line_revenue_usd",
        "status",
    ) == [
        ("huge", *[12345678901234567.0] * 3, "completed"),
        ("tie", 1, 1, 1, "cancelled"),
        ("tiny", 0.0049999999996, 0.0049999999996, 0, "completed"),
        ("zero", 0, 0, 0, "completed"),
    ]


def test_deduplication_breaks_ties_by_smallest_cleaned_values_in_any_row_order(spark):
    events = [
        order(quantity="10"),
        order(quantity=" 9"),
        order(quantity="2", customer=None),
        order(None),
        order(None, "O2"),
    ]
    for input_rows in (events, events[::-1] * 2):
        staged_df = staging.stg_orders(make_input_df(spark, "raw_orders", input_rows))
        assert rows(staged_df, "order_line_id", "order_id", "quantity") == [
            ("L1", "O1", 9),
            (None, "O1", 1),
        ]


@pytest.mark.parametrize(
    ("stage", "table", "blank", "unreadable"),
    [
        (
            staging.stg_orders,
            "raw_orders",
            order(price=" "),
            order(quantity="2.5", at="2020-01-01"),
        ),
        (
            staging.stg_customers,
            "raw_customers",
            account(signup=""),
            account("C2", updated="soon"),
        ),
        (
            staging.stg_products,
            "raw_products",
            item(price=None),
            item(None, price="free"),
        ),
    ],
)
def test_strict_mode_raises_on_unparseable_values_even_in_dropped_rows(
    spark, stage, table, blank, unreadable
):
    stage(make_input_df(spark, table, [blank]), strict=True)
    stage(make_input_df(spark, table, [blank, unreadable])).collect()
    with pytest.raises(UnparseableValueError):
        stage(make_input_df(spark, table, [blank, unreadable]), strict=True)


def test_published_relations_are_queryable_and_have_descriptions(
    spark, shop, warehouse
):
    shop.publish(warehouse, "stg_orders")
    shop.publish(warehouse, "mart_daily_revenue")
    assert spark.sql("SELECT count(*) FROM staging__stg_orders").first()[0] == 8
    comments = dict(
        rows(spark.sql("DESCRIBE marts__mart_daily_revenue"), "col_name", "comment")
    )
    assert len(comments) == 5 and comments.items() <= MART_COMMENTS.items()
    mart = RELATIONS["mart_daily_revenue"]
    assert mart.table(warehouse).version().description == mart.description
