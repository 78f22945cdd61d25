"""Order-level and refund reports. An order may have any number of lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.choice import is_true
from trustmart.functions.dates import days_between, month_of
from trustmart.functions.money import sum_or_zero
from trustmart.models.lines import recognized_lines
from trustmart.models.marts import total_revenue
from trustmart.operators.joins import as_of_join, lookup_join

QUANTILES = {"p50_usd": 0.5, "p90_usd": 0.9, "p99_usd": 0.99}


def _has_multiple_values(column: str) -> Column:
    return is_true(F.min(column) != F.max(column))


def order_summary(lines: DataFrame) -> DataFrame:
    """Aggregate lines to one row per order, flagging orders with conflicting customers or currencies."""
    status = F.col("status")
    revenue = F.col("line_revenue_usd")
    first_customer = F.min(
        F.when(F.isnotnull("customer_id"), F.struct("created_at", "customer_id"))
    )
    return lines.groupBy("order_id").agg(
        first_customer["customer_id"].alias("customer_id"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
        F.count("*").alias("order_lines"),
        F.count_if(status == "completed").alias("completed_lines"),
        F.count_distinct("product_id").alias("products"),
        sum_or_zero(F.when(status == "completed", revenue)).alias("revenue_usd"),
        sum_or_zero(F.when(status == "refunded", revenue)).alias("refunded_usd"),
        (_has_multiple_values("customer_id") | _has_multiple_values("currency")).alias(
            "is_inconsistent"
        ),
    )


def match_refunds(lines: DataFrame) -> DataFrame:
    """Match each refund to the latest prior purchase of the same order and product, and flag over-refunds."""
    join_keys = ["order_id", "product_id"]
    refunds = recognized_lines(lines, ["refunded"]).select(
        F.col("order_line_id").alias("refund_line_id"),
        *join_keys,
        F.col("line_revenue_usd").alias("refund_usd"),
        "quantity",
        "created_at",
    )
    sales = recognized_lines(lines).filter(F.isnotnull("order_line_id"))
    purchases = lookup_join(
        sales, refunds.select(*join_keys).distinct(), join_keys, "left_semi"
    )
    purchase_aliases = {
        "order_line_id": "purchase_line_id",
        "created_at": "purchased_at",
        "quantity": "purchased",
    }
    matched_df = as_of_join(
        refunds, purchases, join_keys, "created_at", purchase_aliases
    )
    returned_quantities = matched_df.groupBy("purchase_line_id").agg(
        F.sum("quantity").alias("returned")
    )
    return lookup_join(matched_df, returned_quantities, ["purchase_line_id"]).select(
        "refund_line_id",
        *join_keys,
        "refund_usd",
        "purchase_line_id",
        days_between("purchased_at", "created_at").alias("days_to_refund"),
        (F.col("returned") > F.col("purchased")).alias("over_refunded"),
    )


def order_value_quantiles(lines: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Compute approximate monthly quantiles of order value.

    Each quantile is an observed value with a relative rank error of at most ``1 / accuracy``.
    """
    return (
        recognized_lines(lines)
        .groupBy(month_of("order_date").alias("order_month"), "order_id")
        .agg(total_revenue().cast("double").alias("value"))
        .filter(F.isnotnull("value"))
        .groupBy("order_month")
        .agg(
            F.count("*").alias("orders"),
            F.percentile_approx("value", list(QUANTILES.values()), accuracy).alias(
                "at"
            ),
        )
        .select(
            "order_month",
            "orders",
            *[F.col("at")[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )
