"""Named queries that run an end-to-end job on a directory of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from trustmart.models.shop import Shop
from trustmart.plans.release import release
from trustmart.policy import REPORT_DATE
from trustmart.sources.warehouse import Warehouse


def quarantine_test_failures(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    warehouse_dir: str | None = None,
    extract_dir: str | None = None,
) -> DataFrame:
    """Quarantine order lines that fail a data test, publish tested marts from the rest, and summarize both sets."""
    return release(
        Shop.from_folder(spark, data_dir, today),
        Warehouse(spark, warehouse_dir),
        extract_dir,
    )
