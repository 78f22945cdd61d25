"""Named queries for data quality testing, monitoring and auditing."""

from collections.abc import Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trustmart.functions.money import decimals_to_doubles
from trustmart.models.relations import MARTS, STAGED
from trustmart.models.shop import Shop
from trustmart.models.staging import clean_customers, clean_orders
from trustmart.operators import assertions
from trustmart.operators.joins import union_all
from trustmart.policy import REPORT_DATE
from trustmart.quality import (
    audit,
    defects,
    diagnosis,
    exposure,
    feeds,
    health,
    profiles,
)
from trustmart.session import run_concurrently, materialize, new_workspace_path
from trustmart.sources.files import Folder
from trustmart.sources.inputs import EXTRACT_FIELDS, read_input
from trustmart.sources.warehouse import Warehouse

HISTORY_START = date(2024, 1, 1)
RAW_UNIQUE_COLUMNS = (
    ("raw_orders", "order_line_id"),
    ("raw_customers", "email"),
    ("raw_products", "product_id"),
    ("raw_products", "sku"),
)
REQUIRED_LINE_COLUMNS = (
    "order_line_id",
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "line_revenue_usd",
)


def _with_labels(df: DataFrame, **labels: str) -> DataFrame:
    return df.select(*[F.lit(label).alias(name) for name, label in labels.items()], "*")


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the values that violate a uniqueness constraint in the raw extracts."""
    return union_all(
        _with_labels(
            assertions.check_unique(read_input(spark, data_dir, table), name),
            relation=table,
            column_name=name,
        )
        for table, name in RAW_UNIQUE_COLUMNS
    )


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the order lines with a null in a required column."""
    violations = assertions.check_not_null(
        Shop.from_folder(spark, data_dir).priced_lines, *REQUIRED_LINE_COLUMNS
    )
    return violations.select(
        "column_name", "order_line_id", "order_id", "order_date", "status"
    )


def check_no_future_orders(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """List the order lines dated after ``today``."""
    return assertions.check_no_future_orders(
        Shop.from_folder(spark, data_dir).priced_lines, today
    )


def health_report(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    warehouse_dir: str | None = None,
    checks: Sequence[health.HealthCheck] = health.STANDARD_CHECKS,
) -> DataFrame:
    """Run health checks on the published relations and log the results.

    The marts are built first only if ``warehouse_dir`` is not provided.
    """
    shop = Shop.from_folder(spark, data_dir, today)
    warehouse = Warehouse(spark, warehouse_dir)
    if warehouse_dir is None:
        projected = shop.priced_lines.select(
            "order_id", "order_date", "customer_id", "status", "line_revenue_usd"
        )
        shop = shop.replacing(priced_lines=projected).keep(
            "priced_lines", "stg_customers"
        )
        run_concurrently(spark, partial(shop.publish, warehouse), MARTS)
    return health.append_health_log(
        warehouse, health.health_report(shop.with_published(warehouse), checks)
    )


def _run_health_check(
    check: health.HealthCheck,
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
) -> DataFrame:
    report = health.health_report(Shop.from_folder(spark, data_dir, today), [check])
    return report.select("check_name", "status", "metric_value")


def freshness_days_stale(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Check the freshness of the latest revenue date, without logging the result."""
    return _run_health_check(health.FRESHNESS, spark, data_dir, today)


def volume_latest_vs_trailing_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest day's volume against the trailing average, without logging the result."""
    return _run_health_check(health.VOLUME, spark, data_dir)


def null_rate_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the null rate of daily revenue, without logging the result."""
    return _run_health_check(health.NULL_REVENUE, spark, data_dir)


def null_rate_customer_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the email null rate among purchasing customers, without logging the result."""
    return _run_health_check(health.NULL_EMAIL, spark, data_dir)


def orphan_order_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the fraction of order lines with no matching customer, without logging the result."""
    return _run_health_check(health.ORPHANS, spark, data_dir)


def health_history(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Backfill the daily health checks to show when they would have triggered."""
    shop = Shop.from_folder(spark, data_dir)
    history = health.health_history(
        shop.customer_lines, shop.stg_customers, first_day, today - timedelta(1)
    )
    return history.select("data_day", "check_name", "metric_value", "status")


def explain_health_failures(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Identify the segments that best explain each current or historical health check failure."""
    return diagnosis.explain_failures(
        Shop.from_folder(spark, data_dir, today), first_day, today - timedelta(1)
    )


def defect_profile(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Measure the size, date range and defects of the extracts, and write them to ``manifest.json``."""
    profile = materialize(
        audit.defect_profile(
            *[read_input(spark, data_dir, name) for name in EXTRACT_FIELDS]
        )
    )
    Folder(spark, output_dir or new_workspace_path(spark)).create_json(
        "manifest.json", profile.first().asDict()
    )
    return profile


def cleaning_audit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Classify every raw row as retained or rejected with a single reason, and quarantine the rejected rows."""
    return audit.cleaning_audit(
        Shop.from_folder(spark, data_dir), Warehouse(spark, warehouse_dir)
    )


def catalog_price_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the products with conflicting prices in the catalog."""
    return decimals_to_doubles(
        audit.catalog_price_conflicts(read_input(spark, data_dir, "raw_products"))
    )


def inject_defects(
    spark: SparkSession, data_dir: str, seed: int = 42, output_dir: str | None = None
) -> DataFrame:
    """Write the staged order lines as an extract with defects injected at known rates."""
    injector = defects.DefectInjector(output_dir or new_workspace_path(spark), seed)
    return injector.orders(Shop.from_folder(spark, data_dir).stg_orders)


def inject_account_defects(
    spark: SparkSession, data_dir: str, seed: int = 42, output_dir: str | None = None
) -> DataFrame:
    """Write the staged accounts as a CRM extract with known rates of missing emails and duplicate accounts."""
    injector = defects.DefectInjector(output_dir or new_workspace_path(spark), seed)
    return injector.customers(Shop.from_folder(spark, data_dir).stg_customers)


def inject_catalog_defects(
    spark: SparkSession, data_dir: str, seed: int = 42, output_dir: str | None = None
) -> DataFrame:
    """Write the staged catalog as an extract with known rates of text prices, missing categories and duplicates."""
    injector = defects.DefectInjector(output_dir or new_workspace_path(spark), seed)
    return injector.products(Shop.from_folder(spark, data_dir).stg_products)


def extract_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each daily order extract arrived, and how much of it was late, redelivered or unparseable."""
    return feeds.delivery_report(read_input(spark, data_dir, "raw_orders"))


def feed_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month distribution drift in the order feed."""
    return feeds.feed_drift(read_input(spark, data_dir, "raw_orders"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column for missing values, range and approximate distinct count."""
    return union_all(
        _with_labels(
            profiles.column_profile(read_input(spark, data_dir, name), fields),
            table_name=name,
        )
        for name, fields in EXTRACT_FIELDS.items()
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the heavy hitters among the customer IDs, product IDs and emails in the raw extracts."""
    shop = Shop.from_folder(spark, data_dir)
    heavy_order_keys = profiles.find_heavy_hitters(
        clean_orders(shop["raw_orders"]), ["customer_id", "product_id"]
    )
    return heavy_order_keys.unionByName(
        profiles.find_heavy_hitters(clean_customers(shop["raw_customers"]), ["email"])
    )


def revenue_completeness(
    spark: SparkSession,
    data_dir: str,
    settled_after_days: int = 90,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Report daily revenue completeness by arrival lag, to decide how long to wait before finalizing a day."""
    return decimals_to_doubles(
        exposure.revenue_completeness(
            read_input(spark, data_dir, "raw_orders"),
            today - timedelta(settled_after_days),
        )
    )


def fx_rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps in the daily FX rate table that overlap with sales, and the amounts affected."""
    shop = Shop.from_folder(spark, data_dir)
    return decimals_to_doubles(exposure.rate_gaps(shop.stg_orders, shop["fx_rates"]))


def check_plausible_prices(
    spark: SparkSession, data_dir: str, factor: int = 5
) -> DataFrame:
    """List recognised order lines priced far above or below the catalog, using ``factor`` as the ratio threshold."""
    shop = Shop.from_folder(spark, data_dir)
    return decimals_to_doubles(
        exposure.find_price_outliers(shop.priced_lines, shop.stg_products, factor)
    )


def orphan_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the root cause and affected revenue for each purchasing customer ID with no staged account."""
    shop = Shop.from_folder(spark, data_dir)
    return decimals_to_doubles(
        exposure.orphan_causes(
            shop.priced_lines,
            shop["raw_customers"],
            shop.stg_customers,
            shop["customer_extracts"],
        )
    )
