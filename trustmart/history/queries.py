"""Named queries that maintain and analyze historical data."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from trustmart.functions.money import decimals_to_doubles
from trustmart.history import attribution, changes
from trustmart.history.snapshots import (
    ContentSnapshot,
    CustomerSnapshot,
    rebuild_history,
)
from trustmart.models.shop import Shop
from trustmart.policy import REPORT_DATE
from trustmart.sources.inputs import read_input
from trustmart.sources.warehouse import Warehouse


def _customer_history(shop: Shop) -> DataFrame:
    return rebuild_history(shop["customer_extracts"], shop["raw_customers"])


def customers_snapshot(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge unprocessed CRM extracts into the stored SCD Type 2 history in order, followed by the current extract."""
    shop = Shop.from_folder(spark, data_dir)
    snapshot = CustomerSnapshot(Warehouse(spark, warehouse_dir))
    snapshot.take_new(shop["customer_extracts"])
    snapshot.apply(shop.stg_customers)
    return snapshot.read()


def scd2_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the full SCD Type 2 history from the extracts in one pass, to validate or restore the stored table."""
    return _customer_history(Shop.from_folder(spark, data_dir))


def snapshot_by_content(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Maintain an SCD Type 2 history that tracks email and country changes and closes deleted accounts."""
    extracts = read_input(spark, data_dir, "customer_extracts")
    snapshot = ContentSnapshot(Warehouse(spark, warehouse_dir))
    for extract_date, customers in snapshot.pending(extracts):
        snapshot.apply(customers, extract_date)
    if not snapshot.table.exists():
        snapshot.apply(extracts, date.min)
    return snapshot.read()


def point_in_time_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each order line to the customer version that was valid at order time."""
    shop = Shop.from_folder(spark, data_dir)
    lines = shop.priced_lines.select(
        "order_line_id", "customer_id", "created_at", "status", "line_revenue_usd"
    )
    return attribution.with_customer_at_purchase(
        decimals_to_doubles(lines), _customer_history(shop)
    )


def revenue_by_country_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report monthly revenue by customer country at purchase time and by current country."""
    shop = Shop.from_folder(spark, data_dir)
    return decimals_to_doubles(
        attribution.revenue_by_country(
            shop.priced_lines, _customer_history(shop), shop.stg_customers
        )
    )


def country_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the customers who move between countries each month."""
    return changes.country_moves(_customer_history(Shop.from_folder(spark, data_dir)))


def customer_extract_diff(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Derive a change feed from successive CRM extracts; the current extract is dated the day before ``today``."""
    shop = Shop.from_folder(spark, data_dir)
    return changes.diff_extracts(
        shop["customer_extracts"], shop["raw_customers"], today - timedelta(1)
    )


def catalog_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build list price validity periods for each product from catalog syncs."""
    return decimals_to_doubles(
        changes.price_history(read_input(spark, data_dir, "catalog_syncs"))
    )
