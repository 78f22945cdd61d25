"""Input tables and their declared schemas. Feed columns hold raw CSV values as strings."""

from pyspark.sql import DataFrame, SparkSession

ORDER_FIELDS = (
    "order_line_id",
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "currency",
    "status",
    "created_at",
)
CUSTOMER_FIELDS = (
    "customer_id",
    "first_name",
    "last_name",
    "email",
    "country",
    "signup_date",
    "updated_at",
)
PRODUCT_FIELDS = ("product_id", "sku", "product_name", "category", "unit_price_raw")

EXTRACT_FIELDS = {
    "raw_orders": ORDER_FIELDS,
    "raw_customers": CUSTOMER_FIELDS,
    "raw_products": PRODUCT_FIELDS,
}

# Fields that must be blank or parse as the given type. Type names are those accepted by ``cast_columns``.
ORDER_NUMERIC_TYPES = {"quantity": "int", "unit_price": "decimal"}
CUSTOMER_DATE_TYPES = {"signup_date": "date", "updated_at": "timestamp"}
PRODUCT_PRICE_TYPES = {"unit_price_raw": "money"}


def text_schema(fields: tuple[str, ...]) -> str:
    """Return a DDL schema with every field typed as a string."""
    return ", ".join(f"{name} string" for name in fields)


SCHEMAS = {
    "raw_orders": f"{text_schema(ORDER_FIELDS)}, extract_date date",
    "raw_customers": text_schema(CUSTOMER_FIELDS),
    "raw_products": text_schema(PRODUCT_FIELDS),
    "customer_extracts": f"{text_schema(CUSTOMER_FIELDS)}, extract_date date",
    "catalog_syncs": f"{text_schema(PRODUCT_FIELDS)}, synced_at timestamp_ntz, extract_date date",
    "fx_rates": "rate_date date, currency string, usd_rate decimal(12,6), published_at timestamp_ntz",
    "extract_lines": "file_name string, line_no bigint, feed string, line_text string",
}


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
