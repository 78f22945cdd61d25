"""Point-in-time order attribution, so that a customer's change of country does not restate historical revenue."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmart.functions.dates import month_of
from trustmart.functions.money import sum_or_zero
from trustmart.models.lines import recognized_lines, with_customer
from trustmart.models.marts import total_revenue
from trustmart.operators.joins import point_in_time_join

UNMATCHED = "Unmatched"


def with_customer_at_purchase(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Add ``valid_from``, country and email from the customer version in effect at ``created_at``."""
    column_mapping = {
        "valid_from": "valid_from",
        "country": "country_at_purchase",
        "email": "email_at_purchase",
    }
    return point_in_time_join(
        lines, history, ["customer_id"], "created_at", column_mapping
    )


def revenue_by_country(
    lines: DataFrame, history: DataFrame, customers: DataFrame
) -> DataFrame:
    """Compare monthly revenue by the customer's country at purchase with revenue by their current country."""
    customer_revenue = (
        with_customer_at_purchase(recognized_lines(lines), history)
        .groupBy(
            "customer_id",
            month_of("order_date").alias("order_month"),
            "country_at_purchase",
        )
        .agg(total_revenue().alias("amount"))
    )
    null_amount = F.lit(None)
    unpivot_expr = F.stack(
        F.lit(2),
        "country_at_purchase",
        "amount",
        null_amount,
        "customer_country",
        null_amount,
        "amount",
    )
    return (
        with_customer(customer_revenue, customers)
        .select("order_month", unpivot_expr.alias("country", "at_purchase", "current"))
        .fillna({"country": UNMATCHED})
        .groupBy("order_month", "country")
        .agg(
            sum_or_zero("at_purchase").alias("revenue_at_purchase_usd"),
            sum_or_zero("current").alias("revenue_current_usd"),
        )
        .withColumn(
            "shift_usd", F.col("revenue_current_usd") - F.col("revenue_at_purchase_usd")
        )
    )
