"""Seasonal models train on the full history, and a mistyped year does not inflate their time series."""

from datetime import date, timedelta
from decimal import Decimal

from tests.support import rows
from trustmart.analytics.retention import active_buyers
from trustmart.ml import seasonal
from trustmart.operators.series import fill_missing_days
from trustmart.session import create_small_df

LAST_SUNDAY = date(2025, 8, 3)
MONDAY = LAST_SUNDAY + timedelta(1)
TUESDAY = LAST_SUNDAY + timedelta(2)


def make_seasonal_daily_rows() -> list[tuple]:
    """Build three years of daily rows with Mondays doubled except in the last 60 weeks, plus one row in year 224."""
    by_date = {
        LAST_SUNDAY - timedelta(age): 200 if age % 7 == 6 and age > 420 else 100
        for age in range(3 * 364)
    }
    return [*by_date.items(), (date(224, 3, 1), 1)]


def test_volume_bounds_learn_weekly_seasonality_from_full_history(spark):
    daily_df = create_small_df(
        spark, make_seasonal_daily_rows(), "date_day date, order_lines long"
    )
    assert rows(seasonal.volume_bounds(daily_df, MONDAY, MONDAY), "expected_lines") == [
        (200,)
    ]


def test_forecast_learns_weekly_seasonality_from_full_history(spark):
    sales = [
        (day, Decimal(amount), "completed", "Home")
        for day, amount in make_seasonal_daily_rows()
    ]
    schema = "order_date date, line_revenue_usd decimal(28,2), status string, product_category string"
    forecast_df = seasonal.revenue_forecast(
        create_small_df(spark, sales, schema), LAST_SUNDAY, 2
    )
    assert rows(forecast_df, "date_day", "forecast_usd") == [
        (MONDAY, 200),
        (TUESDAY, 100),
    ]


def test_active_buyers_handles_two_century_date_gap(spark):
    first_day = date(2025, 1, 1)
    last_day = date(2225, 1, 1)
    sales = [(first_day, "C-1"), (first_day, "C-2"), (last_day, "C-3")]
    lines_df = create_small_df(
        spark, sales, "order_date date, customer_id string"
    ).selectExpr("*", "'completed' AS status", "1.00 AS line_revenue_usd")
    buyers_df = active_buyers(lines_df)
    assert sorted(rows(buyers_df.groupBy(buyers_df.columns[1:]).count())) == [
        (0, 0, 0, 2, (last_day - first_day).days - 28),
        (0, 0, 2, 2, 21),
        (0, 2, 2, 2, 6),
        (1, 1, 1, 3, 1),
        (2, 2, 2, 2, 1),
    ]


def test_fill_missing_days_fills_only_short_gaps_before_covered_range(spark):
    series_df = create_small_df(
        spark, [(date(224, 3, 1), 1), (date(2024, 3, 1), 2)], "day date, n int"
    )
    filled_df = fill_missing_days(
        series_df, "day", (date(2024, 3, 3), date(2024, 3, 6)), longest_gap=1
    )
    assert [n for _, n in rows(filled_df)] == [1, 2, *[None] * 5]
