"""Named queries over delivered files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from trustmart.sources import deliveries
from trustmart.sources.inputs import read_input
from trustmart.sources.warehouse import Warehouse

# Most catalog prices look numeric, but some include a dollar sign.
TYPE_OVERRIDES = {"unit_price_raw": "string"}


def ingest_order_files(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load delivered order files, mapping columns by header name, and quarantine invalid records."""
    lines = read_input(spark, data_dir, "extract_lines").filter("feed = 'orders'")
    return deliveries.ingest_order_files(Warehouse(spark, warehouse_dir), lines)


def infer_extract_types(
    spark: SparkSession, data_dir: str, overrides: Mapping[str, str] = TYPE_OVERRIDES
) -> DataFrame:
    """Infer the column types of every delivered file, to expose schema drift."""
    return deliveries.infer_column_types(
        read_input(spark, data_dir, "extract_lines"), overrides
    )
