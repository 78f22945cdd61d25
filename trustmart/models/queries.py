"""Named queries that publish the staging, intermediate and mart relations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trustmart.functions.money import decimals_to_doubles
from trustmart.models import staging
from trustmart.models.lines import with_line_revenue_at_daily_rates
from trustmart.models.shop import Shop
from trustmart.policy import REPORT_DATE
from trustmart.sources.inputs import read_input
from trustmart.sources.warehouse import Warehouse, publish_view


def stg_orders(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Publish staged order lines: normalised, deduplicated, validated and priced in USD."""
    staged = staging.stg_orders(
        read_input(spark, data_dir, "raw_orders"), strict=strict
    )
    return publish_view(staged, "staging", "stg_orders")


def stg_customers(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Publish the cleaned CRM accounts, deduplicated by email."""
    staged = staging.stg_customers(
        read_input(spark, data_dir, "raw_customers"), strict=strict
    )
    return publish_view(staged, "staging", "stg_customers")


def stg_products(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Publish the cleaned catalog, one row per product."""
    staged = staging.stg_products(
        read_input(spark, data_dir, "raw_products"), strict=strict
    )
    return publish_view(staged, "staging", "stg_products")


def int_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the enriched order-line fact, flagging lines with no matching customer."""
    fact = Shop.from_folder(spark, data_dir).for_one_pass().int_order_lines
    return publish_view(fact, "intermediate", "int_order_lines")


def mart_daily_revenue(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the daily USD revenue mart and return it sorted by date."""
    shop = Shop.from_folder(spark, data_dir)
    return shop.publish(Warehouse(spark, warehouse_dir), "mart_daily_revenue").orderBy(
        "date_day"
    )


def mart_customer_lifetime_value(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Write the historical lifetime value and recency of each customer with a purchase."""
    shop = Shop.from_folder(spark, data_dir, today)
    return shop.publish(Warehouse(spark, warehouse_dir), "mart_customer_lifetime_value")


def convert_currency_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each order line to USD at the exchange rate on its order date."""
    shop = Shop.from_folder(spark, data_dir)
    return decimals_to_doubles(
        with_line_revenue_at_daily_rates(shop.stg_orders, shop["fx_rates"])
    ).select(
        "order_line_id",
        "order_date",
        "currency",
        "unit_price",
        "usd_rate",
        "unit_price_usd",
        "line_revenue_usd",
    )
