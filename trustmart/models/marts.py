"""Daily revenue and customer lifetime value marts. ``lines`` may be the enriched fact or staged orders with revenue.

Order counts are exact but non-additive: an order is counted once for each day and each customer it has
a line for. Lines in an unknown currency are included in counts but contribute no revenue.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.dates import days_between
from trustmart.functions.money import MONEY_TYPE, average_amount
from trustmart.models.lines import recognized_lines


def total_revenue() -> Column:
    """Return the exact sum of line revenue, or null if there are no non-null values."""
    return F.sum(F.col("line_revenue_usd").cast(MONEY_TYPE))


def mart_daily_revenue(lines: DataFrame) -> DataFrame:
    """Aggregate order count, line count and revenue per day, including lines with an unknown customer.

    Each line is exploded into an order row and an amount row, so that amounts are partially aggregated
    per day rather than per order before the shuffle.
    """
    is_amount = F.col("_is_amount")
    return (
        recognized_lines(lines)
        .withColumn("_is_amount", F.explode(F.lit([False, True])))
        .withColumn("line_revenue_usd", F.when(is_amount, F.col("line_revenue_usd")))
        .groupBy(F.col("order_date").alias("date_day"))
        .agg(
            F.count_distinct(F.when(~is_amount, F.col("order_id"))).alias("orders"),
            F.count_if(is_amount).alias("order_lines"),
            total_revenue().alias("revenue_usd"),
        )
        .withColumn(
            "avg_order_value_usd", average_amount(F.col("revenue_usd"), F.col("orders"))
        )
    )


def daily_line_counts(lines: DataFrame) -> DataFrame:
    """Count completed lines per day as the daily mart does, skipping its expensive distinct order count."""
    by_day = recognized_lines(lines).groupBy(F.col("order_date").alias("date_day"))
    return by_day.agg(F.count("*").alias("order_lines"))


def order_totals() -> list[Column]:
    """Return the aggregate expressions that summarise a customer's order lines."""
    return [
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.count_distinct("order_id").alias("total_orders"),
        total_revenue().alias("lifetime_revenue_usd"),
    ]


def customer_order_totals(lines: DataFrame) -> DataFrame:
    """Aggregate completed lines by customer ID, including IDs missing from the CRM."""
    return (
        recognized_lines(lines)
        .filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(*order_totals())
    )


def attach_customer_profile(totals: DataFrame, customers: DataFrame) -> DataFrame:
    """Inner join customer attributes to order totals, dropping unknown IDs and customers without purchases."""
    return customers.select("customer_id", "email", "country", "signup_date").join(
        totals, "customer_id"
    )


def lifetime_value(totals: DataFrame, customers: DataFrame, today: date) -> DataFrame:
    """Build the lifetime value mart from per-customer totals."""
    return attach_customer_profile(totals, customers).withColumns(
        {
            "avg_order_value_usd": average_amount(
                F.col("lifetime_revenue_usd"), F.col("total_orders")
            ),
            "days_since_last_order": days_between("last_order_date", today),
        }
    )


def mart_customer_lifetime_value(
    lines: DataFrame, customers: DataFrame, today: date
) -> DataFrame:
    """Compute historical lifetime value and recency for each customer with a purchase.

    Lines are aggregated before the join to avoid skew from high-volume customers such as resellers.
    """
    return lifetime_value(customer_order_totals(lines), customers, today)
