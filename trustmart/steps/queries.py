"""Named queries that return the output of one pipeline step, for tracing a metric back to the rule behind it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustmart.functions.money import decimals_to_doubles
from trustmart.models import lines, marts, staging
from trustmart.models.shop import VIEW_LAYERS, Shop
from trustmart.operators import cleaning, currency, dedupe, joins
from trustmart.policy import UNCATEGORIZED
from trustmart.quality import health
from trustmart.sources import warehouse
from trustmart.sources.inputs import ORDER_NUMERIC_TYPES, read_input


def blank_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of every order event, trimmed and with blanks converted to null."""
    id_columns = ["order_id", "customer_id", "product_id"]
    return cleaning.blank_to_null(
        read_input(spark, data_dir, "raw_orders"), id_columns
    ).select("order_line_id", *id_columns)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the uppercased currency and lowercased status of every order event."""
    codes = read_input(spark, data_dir, "raw_orders").select(
        "order_line_id", "currency", "status"
    )
    return cleaning.normalize_text(codes, {"currency": "upper", "status": "lower"})


def normalize_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized email that serves as each account's match key."""
    return cleaning.normalize_email(
        read_input(spark, data_dir, "raw_customers")
    ).select("customer_id", "email")


def fill_missing_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category of every catalog row, filling missing values with a default label."""
    categories = read_input(spark, data_dir, "raw_products").select(
        "product_id", "category"
    )
    return cleaning.fill_missing_labels(categories, {"category": UNCATEGORIZED})


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quantity and price of every order event, cast to numeric types."""
    raw = read_input(spark, data_dir, "raw_orders").select(
        "order_line_id", *ORDER_NUMERIC_TYPES
    )
    return decimals_to_doubles(cleaning.cast_columns(raw, ORDER_NUMERIC_TYPES))


def parse_timestamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed timestamp of every order event."""
    raw = read_input(spark, data_dir, "raw_orders")
    timestamps = raw.select(
        "order_line_id", F.col("created_at").alias("created_text"), "created_at"
    )
    return cleaning.parse_timestamps(timestamps, "created_at")


def parse_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed price of every catalog row."""
    raw = read_input(spark, data_dir, "raw_products")
    prices = raw.select(
        "product_id", "unit_price_raw", F.col("unit_price_raw").alias("unit_price_usd")
    )
    return decimals_to_doubles(cleaning.parse_money(prices, "unit_price_usd"))


def _load_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return staging.clean_orders(read_input(spark, data_dir, "raw_orders")).drop(
        "extract_date"
    )


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price of every order event, converted to USD at the static exchange rates."""
    prices = _load_order_events(spark, data_dir).select(
        "order_line_id", "currency", "unit_price", staging.EXACT_PRICE
    )
    return decimals_to_doubles(
        currency.convert_currency(prices, "unit_price", "currency")
    )


def filter_valid_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order events that pass row-level validation, including duplicates."""
    events = cleaning.with_pushdown_barrier(_load_order_events(spark, data_dir))
    return decimals_to_doubles(
        cleaning.filter_valid_rows(events, staging.order_validation_rules())
    )


def dedupe_latest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest event per order line, including invalid events that retract their line."""
    events = _load_order_events(spark, data_dir)
    return decimals_to_doubles(
        dedupe.dedupe_latest_event(
            events, "order_line_id", "created_at", staging.ORDER_TIEBREAKERS
        )
    )


def dedupe_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate accounts by email within each historical CRM extract."""
    accounts = staging.clean_customers(read_input(spark, data_dir, "customer_extracts"))
    deduplicated = dedupe.dedupe_accounts(
        accounts, "email", "signup_date", "customer_id", within=["extract_date"]
    )
    return deduplicated.select("extract_date", "customer_id", "email", "signup_date")


def dedupe_catalog(
    spark: SparkSession, data_dir: str, compare: str = "numeric"
) -> DataFrame:
    """Deduplicate the raw catalog by product, comparing prices numerically by default."""
    raw = read_input(spark, data_dir, "raw_products")
    return dedupe.dedupe_catalog(
        raw, "product_id", "unit_price_raw", staging.PRODUCT_TIEBREAKERS, compare
    )


def calculate_line_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order date and revenue of every staged line."""
    priced_lines = Shop.from_folder(spark, data_dir).priced_lines
    return decimals_to_doubles(
        priced_lines.select("order_line_id", "order_date", "line_revenue_usd")
    )


def filter_recognized_lines(
    spark: SparkSession, data_dir: str, attributed_only: bool = True
) -> DataFrame:
    """Return the order lines that count towards lifetime value."""
    recognized = lines.recognized_lines(
        Shop.from_folder(spark, data_dir).customer_lines,
        attributed_only=attributed_only,
    )
    return decimals_to_doubles(
        recognized.select(
            "order_line_id", "order_id", "customer_id", "order_date", "line_revenue_usd"
        )
    )


def enrich_with_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the catalog's SKU and list price to every staged line, flagging unknown products."""
    shop = Shop.from_folder(spark, data_dir)
    fact = shop.stg_orders.select("order_line_id", "product_id")
    column_mapping = {"sku": "sku", "unit_price_usd": "list_price_usd"}
    return decimals_to_doubles(
        joins.enrich_with_dimension(
            fact, shop.stg_products, "product_id", column_mapping, "is_unknown_product"
        )
    )


def daily_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count completed lines per day, the input to the volume check."""
    return marts.daily_line_counts(Shop.from_folder(spark, data_dir).priced_lines)


def aggregate_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate completed lines by customer id, including ids missing from the CRM."""
    return decimals_to_doubles(
        marts.customer_order_totals(Shop.from_folder(spark, data_dir).priced_lines)
    )


def attach_customer_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the totals per customer to the deduplicated accounts."""
    customers = Shop.from_folder(spark, data_dir).stg_customers
    return marts.attach_customer_profile(
        aggregate_customer_orders(spark, data_dir), customers
    )


def publish_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the staging and intermediate relations as temporary views, and return each view's row count."""
    shop = Shop.from_folder(spark, data_dir)
    return joins.union_all(
        warehouse.publish_view(shop[name], layer, name).agg(
            F.lit(warehouse.view_name(layer, name)).alias("view_name"),
            F.count("*").alias("row_count"),
        )
        for name, layer in VIEW_LAYERS.items()
    )


def publish_table(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the enriched fact as a table, so that consumers do not each recompute its view."""
    fact = Shop.from_folder(spark, data_dir).for_one_pass().int_order_lines
    description = "Every staged order line with its revenue, customer and product."
    return warehouse.Warehouse(spark, warehouse_dir).publish_table(
        fact, "marts", "order_lines", description
    )


def append_health_log(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Log the health of the input tables without publishing marts, and summarize each check's run history."""
    target = warehouse.Warehouse(spark, warehouse_dir)
    health.append_health_log(
        target, health.health_report(Shop.from_folder(spark, data_dir))
    )
    by_check = health.health_log(target).read().groupBy("check_name")
    return by_check.agg(
        F.count("*").alias("runs"),
        F.count_if(F.col("status") == "FAIL").alias("failed_runs"),
        F.max_by("metric_value", "checked_at").alias("latest_value"),
    )
