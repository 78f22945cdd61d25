"""Data quality assertions. Each returns its violations, so an empty DataFrame means the check passed."""

from collections.abc import Iterable
from datetime import date
from decimal import Decimal
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.dates import day_of
from trustmart.functions.money import MONEY_TYPE
from trustmart.operators.joins import lookup_join, union_all


def _value_counts(df: DataFrame, column: str) -> DataFrame:
    return df.groupBy(F.col(column).alias("value")).agg(F.count("*").alias("row_count"))


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Return each duplicated non-null ``value`` with its ``row_count``."""
    return _value_counts(df.filter(F.isnotnull(column)), column).filter("row_count > 1")


def check_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Return rows with nulls in ``columns``, once per null column, which is identified by ``column_name``."""
    null_columns = F.array_compact(
        F.array(*[F.when(F.isnull(name), name) for name in columns])
    )
    return df.filter(reduce(or_, map(F.isnull, columns))).select(
        F.explode(null_columns).alias("column_name"), "*"
    )


def check_relationships(
    child: DataFrame, foreign_key: str, parent: DataFrame, parent_key: str
) -> DataFrame:
    """Return child rows whose non-null ``foreign_key`` has no matching ``parent_key`` in the parent."""
    parent_keys = parent.select(F.col(parent_key).alias(foreign_key))
    return lookup_join(
        child.filter(F.isnotnull(foreign_key)), parent_keys, [foreign_key], "left_anti"
    ).select(*child.columns)


def check_accepted_values(
    df: DataFrame, column: str, accepted_values: Iterable
) -> DataFrame:
    """Return each non-null ``value`` not in ``accepted_values``, with its ``row_count``."""
    return _value_counts(
        df.filter(F.isnotnull(column) & ~F.col(column).isin(list(accepted_values))),
        column,
    )


def check_no_negative_revenue(
    daily_revenue: DataFrame, customer_ltv: DataFrame
) -> DataFrame:
    """Return negative revenue amounts from both marts. Customer-level rows have a null ``date_day``."""
    customer_revenue = customer_ltv.select(
        F.col("lifetime_revenue_usd").alias("revenue_usd")
    )
    return union_all(
        [daily_revenue.select("date_day", "revenue_usd"), customer_revenue]
    ).filter("revenue_usd < 0")


def check_revenue_reconciles(
    daily_revenue: DataFrame, lines: DataFrame, tolerance: Decimal = Decimal("0.01")
) -> DataFrame:
    """Return one row with the mart and completed-line revenue totals if they differ by at least ``tolerance``.

    Totals are compared as decimals, so a difference of exactly one cent is always detected. If either side
    has no amounts to sum, no violation is reported; the freshness check catches an empty mart.
    """
    mart_amounts = daily_revenue.select(
        F.col("revenue_usd").cast(MONEY_TYPE).alias("mart_revenue")
    )
    line_amounts = lines.filter("status = 'completed'").select(
        F.col("line_revenue_usd").cast(MONEY_TYPE).alias("lines_revenue")
    )
    amounts = union_all([mart_amounts, line_amounts])
    totals = amounts.agg(*[F.sum(name).alias(name) for name in amounts.columns])
    return totals.filter(
        F.abs(F.col("mart_revenue") - F.col("lines_revenue")) >= tolerance
    )


def is_future_order(today: date) -> Column:
    """Return whether a line is dated after ``today``, which indicates a clock error in the source system."""
    return F.col("order_date") > day_of(today)


def check_no_future_orders(lines: DataFrame, today: date) -> DataFrame:
    """Return the ID and order date of each line dated after ``today``, regardless of status."""
    return lines.filter(is_future_order(today)).select("order_line_id", "order_date")
