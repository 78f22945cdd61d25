"""Named queries that incrementally update warehouse tables.

Given a ``warehouse_dir`` from a previous run, they apply only the unprocessed extracts.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustmart.functions.dates import day_of
from trustmart.functions.money import decimals_to_doubles
from trustmart.incremental import restatement
from trustmart.incremental.catalog import ProductDimension
from trustmart.models.shop import Shop
from trustmart.models.staging import stg_customers
from trustmart.policy import REPORT_DATE
from trustmart.session import scratch_table
from trustmart.sources.inputs import read_input
from trustmart.sources.warehouse import Warehouse

MONTHLY_START_DATE = date(2025, 6, 1)


def backfill_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 3, 31),
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Restate a date range of the daily mart at daily exchange rates, publishing the mart first if it is missing."""
    shop = Shop.from_folder(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if not warehouse.table("marts", "mart_daily_revenue").exists():
        shop.keep("stg_orders").publish(warehouse, "mart_daily_revenue")
    return restatement.backfill_daily_revenue(
        warehouse, shop.stg_orders, shop["fx_rates"], first_day, last_day
    )


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the revenue reported at each month end with the final figure."""
    return decimals_to_doubles(
        restatement.revenue_restatements(read_input(spark, data_dir, "raw_orders"))
    )


def merge_catalog_syncs(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert each year's catalog syncs into the product dimension, keeping the latest version of each product."""
    dimension = ProductDimension(Warehouse(spark, warehouse_dir))
    dimension.take_new(read_input(spark, data_dir, "catalog_syncs"))
    return dimension.read()
