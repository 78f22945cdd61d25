"""Named reports on revenue, orders, products and customers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from trustmart.analytics import (
    customers,
    identity,
    namesakes,
    orders,
    products,
    retention,
    revenue,
)
from trustmart.functions.money import decimals_to_doubles
from trustmart.models.shop import Shop
from trustmart.operators.joins import union_all
from trustmart.policy import REPORT_DATE
from trustmart.sources.warehouse import Warehouse


def revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue, orders and buyers by month, country and category, with all subtotals."""
    return decimals_to_doubles(
        revenue.revenue_cube(Shop.from_folder(spark, data_dir).int_order_lines)
    )


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled daily series with rolling, month-to-date and prior-year revenue."""
    return decimals_to_doubles(
        revenue.revenue_trend(Shop.from_folder(spark, data_dir).mart_daily_revenue)
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ordered value, recognized revenue and attributed revenue for each month."""
    shop = Shop.from_folder(spark, data_dir)
    return decimals_to_doubles(
        revenue.revenue_bridge(
            shop.priced_lines, shop["raw_customers"], shop.stg_customers
        )
    )


def fx_revenue_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the monthly revenue variance between static and daily exchange rates."""
    shop = Shop.from_folder(spark, data_dir)
    return decimals_to_doubles(revenue.fx_variance(shop.priced_lines, shop["fx_rates"]))


def audit_sample(
    spark: SparkSession, data_dir: str, per_stratum: int = 25, seed: int = 42
) -> DataFrame:
    """Draw a deterministic sample of recognized lines for manual audit, stratified by month and currency."""
    return decimals_to_doubles(
        revenue.audit_sample(
            Shop.from_folder(spark, data_dir).priced_lines, per_stratum, seed
        )
    )


def order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate lines to order level and flag orders with inconsistent customers or currencies."""
    return decimals_to_doubles(
        orders.order_summary(Shop.from_folder(spark, data_dir).priced_lines)
    )


def refund_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each refund to its original purchase and flag unmatched or excessive refunds."""
    return decimals_to_doubles(
        orders.match_refunds(
            Shop.from_folder(spark, data_dir).keep("stg_orders").priced_lines
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per month."""
    return orders.order_value_quantiles(Shop.from_folder(spark, data_dir).priced_lines)


def product_performance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish a mart of sales, buyers and returns per product, including products with no sales."""
    shop = Shop.from_folder(spark, data_dir)
    mart = products.product_performance(shop.priced_lines, shop.stg_products)
    description = "Sales, buyers and returns of every catalog product."
    return Warehouse(spark, warehouse_dir).publish_table(
        mart, "marts", "product_performance", description
    )


def top_products(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top products by revenue per category and month, with their previous month's rank."""
    shop = Shop.from_folder(spark, data_dir)
    return decimals_to_doubles(
        products.top_products(shop.priced_lines, shop.stg_products, count)
    )


def price_realization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prices paid with the list price in effect at order time."""
    shop = Shop.from_folder(spark, data_dir)
    return decimals_to_doubles(
        products.price_realization(
            shop.priced_lines, shop.stg_products, shop["catalog_syncs"]
        )
    )


def products_bought_together(
    spark: SparkSession, data_dir: str, min_baskets: int = 3
) -> DataFrame:
    """Find product pairs that are frequently ordered together, with their lift."""
    return products.frequent_product_pairs(
        Shop.from_folder(spark, data_dir).stg_orders, min_baskets
    )


def frequent_baskets(
    spark: SparkSession, data_dir: str, min_baskets: int = 5, one_in: int = 10_000
) -> DataFrame:
    """Mine frequent itemsets from orders as candidates for product bundles."""
    return products.frequent_baskets(
        Shop.from_folder(spark, data_dir).stg_orders, min_baskets, one_in
    )


def best_customers(
    spark: SparkSession, data_dir: str, count: int = 100, today: date = REPORT_DATE
) -> DataFrame:
    """Return the top customers by lifetime value in each country, with their purchase recency."""
    shop = Shop.from_folder(spark, data_dir, today).keep("mart_customer_lifetime_value")
    return decimals_to_doubles(
        customers.best_customers(shop.mart_customer_lifetime_value, count)
    )


def rfm_scores(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Score every buyer from 1 to 5 on recency, frequency and revenue."""
    return decimals_to_doubles(
        customers.rfm_scores(
            Shop.from_folder(spark, data_dir, today).mart_customer_lifetime_value
        )
    )


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by lifetime revenue with their cumulative share."""
    return decimals_to_doubles(
        customers.revenue_concentration(
            Shop.from_folder(spark, data_dir).mart_customer_lifetime_value
        )
    )


def cohort_retention(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Compute monthly retention and revenue for each first-purchase cohort."""
    shop = Shop.from_folder(spark, data_dir)
    return decimals_to_doubles(
        retention.cohort_retention(
            shop.priced_lines, shop.stg_customers, today - timedelta(1)
        )
    )


def customer_lifecycle(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Segment each month's buyers and revenue into new, retained, returning and lapsed customers."""
    shop = Shop.from_folder(spark, data_dir)
    return decimals_to_doubles(
        retention.customer_lifecycle(
            shop.priced_lines, shop.stg_customers, today - timedelta(1)
        )
    )


def purchase_intervals(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Compute purchase interval statistics per customer and flag those overdue for a purchase."""
    shop = Shop.from_folder(spark, data_dir)
    return retention.purchase_intervals(shop.priced_lines, shop.stg_customers, today)


def repurchase_survival(
    spark: SparkSession, data_dir: str, today: date = REPORT_DATE
) -> DataFrame:
    """Estimate the survival curve of time to second purchase for each country."""
    shop = Shop.from_folder(spark, data_dir)
    return retention.repurchase_survival(
        shop.priced_lines, shop.stg_customers, today - timedelta(1)
    )


def recency_state_value(
    spark: SparkSession,
    data_dir: str,
    today: date = REPORT_DATE,
    monthly_discount: float = 0.99,
) -> DataFrame:
    """Estimate each buyer's discounted future revenue from their recency state (months since last purchase)."""
    shop = Shop.from_folder(spark, data_dir)
    return retention.recency_state_value(
        shop.priced_lines, shop.stg_customers, today - timedelta(1), monthly_discount
    )


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, rolling 7-day, rolling 28-day and cumulative distinct buyers."""
    return retention.active_buyers(Shop.from_folder(spark, data_dir).priced_lines)


def lifetime_value_merged_accounts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Publish the account-to-survivor mapping and compute lifetime value across each survivor's merged accounts."""
    shop = Shop.from_folder(spark, data_dir)
    survivor_mapping = Warehouse(spark, warehouse_dir).publish_table(
        identity.account_survivors(shop["raw_customers"], shop.stg_customers),
        "intermediate",
        "account_survivors",
        "Every CRM account and the account that survives for its email.",
    )
    return decimals_to_doubles(
        identity.merged_lifetime_value(shop.priced_lines, survivor_mapping)
    )


def likely_duplicate_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest likely duplicates for accounts with no email, using fuzzy name matching."""
    return namesakes.find_likely_duplicates(
        Shop.from_folder(spark, data_dir).stg_customers
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked by any current or historical email."""
    shop = Shop.from_folder(spark, data_dir)
    return identity.identity_groups(
        union_all([shop["customer_extracts"], shop["raw_customers"]])
    )
