"""Product sales, pricing and market basket reports."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.dates import month_of
from trustmart.functions.money import ratio, sum_of_products, sum_or_zero
from trustmart.history.changes import list_prices
from trustmart.models.lines import recognized_lines, with_product
from trustmart.models.marts import total_revenue
from trustmart.operators.dedupe import top_n_per_key
from trustmart.operators.itemsets import frequent_itemsets, frequent_pairs, item_support
from trustmart.operators.joins import as_of_join, lookup_join
from trustmart.session import materialize


def _if_status(status: str, column: str) -> Column:
    return F.when(F.col("status") == status, F.col(column))


def product_performance(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales, buyers and returns per catalog product, including products with no sales."""
    sales = (
        recognized_lines(lines, ["completed", "refunded"])
        .groupBy("product_id")
        .agg(
            F.sum(_if_status("completed", "quantity")).alias("units_sold"),
            F.count_distinct(_if_status("completed", "order_id")).alias("orders"),
            F.count_distinct(_if_status("completed", "customer_id")).alias("buyers"),
            F.sum(_if_status("completed", "line_revenue_usd")).alias("revenue_usd"),
            F.max(_if_status("completed", "order_date")).alias("last_sold"),
            F.sum(_if_status("refunded", "quantity")).alias("units_refunded"),
        )
    )
    return (
        products.select("product_id", "category")
        .join(sales, "product_id", "left")
        .fillna(0)
        .withColumn("return_rate", ratio("units_refunded", "units_sold"))
    )


def top_products(lines: DataFrame, products: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` products by revenue per category and month, with their previous month's rank.

    To avoid ranking entire categories, each top product's previous rank is computed by counting
    the products ranked at or above it.
    """
    group_keys = ["order_month", "product_category"]
    sales = materialize(
        recognized_lines(lines)
        .groupBy(month_of("order_date").alias("order_month"), "product_id")
        .agg(total_revenue().alias("revenue_usd"))
        .filter(F.isnotnull("revenue_usd"))
        .join(
            products.select("product_id", F.col("category").alias("product_category")),
            "product_id",
        )
    )
    top_sellers = top_n_per_key(
        sales,
        group_keys,
        [F.desc("revenue_usd"), F.asc("product_id")],
        count,
        "position",
    )
    category_totals = sales.groupBy(*group_keys).agg(
        F.sum("revenue_usd").alias("category_usd")
    )

    previous_sales = sales.withColumn("order_month", F.add_months("order_month", 1))
    top_seller_previous_sales = previous_sales.join(
        top_sellers, ["order_month", "product_id"], "left_semi"
    )
    peer_sales = previous_sales.withColumnsRenamed(
        {"product_id": "rival_id", "revenue_usd": "rival_usd"}
    )
    previous_ranks = (
        lookup_join(peer_sales, top_seller_previous_sales, group_keys, "inner")
        .filter(
            "rival_usd > revenue_usd OR (rival_usd = revenue_usd AND rival_id <= product_id)"
        )
        .groupBy("order_month", "product_id")
        .agg(F.count("*").cast("int").alias("previous_position"))
    )
    share = ratio("revenue_usd", "category_usd").alias("category_share")
    return (
        top_sellers.join(category_totals, group_keys)
        .join(previous_ranks, ["order_month", "product_id"], "left")
        .select(
            *group_keys,
            "position",
            "product_id",
            "revenue_usd",
            share,
            "previous_position",
        )
    )


def price_realization(
    lines: DataFrame, products: DataFrame, catalog_syncs: DataFrame
) -> DataFrame:
    """Compare prices paid with the list price in effect at order time, by month and category."""
    sales = (
        recognized_lines(lines)
        .filter(F.isnotnull("unit_price_usd"))
        .select(
            "product_id", "created_at", "quantity", "unit_price_usd", "line_revenue_usd"
        )
    )
    prices = list_prices(catalog_syncs).withColumnRenamed("synced_at", "created_at")
    sales_with_list_price = as_of_join(
        sales, prices, ["product_id"], "created_at", {"unit_price_usd": "list_price"}
    )
    list_price = F.col("list_price")
    return (
        with_product(sales_with_list_price, products)
        .groupBy(month_of("created_at").alias("order_month"), "product_category")
        .agg(
            F.count("*").alias("order_lines"),
            F.count(list_price).alias("listed_lines"),
            F.count_if(F.col("unit_price_usd") < list_price).alias("discounted_lines"),
            sum_or_zero(
                F.when(list_price.isNotNull(), F.col("line_revenue_usd"))
            ).alias("paid_usd"),
            sum_of_products(F.col("quantity"), list_price).alias("list_usd"),
        )
        .withColumn("realization", ratio("paid_usd", "list_usd"))
    )


def _baskets(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct (order, product) pairs from completed lines, and the number of orders they cover."""
    purchases = recognized_lines(lines).select(
        F.col("order_id").alias("basket"), F.col("product_id").alias("item")
    )
    basket_items = materialize(purchases.dropna().distinct())
    return basket_items, basket_items.select("basket").distinct().count()


def frequent_product_pairs(lines: DataFrame, min_baskets: int) -> DataFrame:
    """Return product pairs that co-occur in at least ``min_baskets`` orders, with their lift."""
    basket_items, basket_count = _baskets(lines)
    support = materialize(item_support(basket_items, min_baskets))
    frequent_items = lookup_join(basket_items, support, ["item"], "left_semi")
    pairs = frequent_pairs(frequent_items, min_baskets).toDF(
        "product_a", "product_b", "baskets_together"
    )
    for side in "ab":
        pairs = lookup_join(
            pairs,
            support.toDF(f"product_{side}", f"baskets_{side}"),
            [f"product_{side}"],
            "inner",
        )
    lift = (
        F.col("baskets_together")
        * float(basket_count)
        / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    )
    return pairs.select(
        "product_a",
        "product_b",
        "baskets_together",
        "baskets_a",
        "baskets_b",
        lift.alias("lift"),
    )


def frequent_baskets(lines: DataFrame, min_baskets: int, one_in: int) -> DataFrame:
    """Return itemsets that appear in at least ``min_baskets`` orders and have support of at least ``1 / one_in``."""
    basket_items, basket_count = _baskets(lines)
    return frequent_itemsets(
        basket_items, max(min_baskets, math.ceil(basket_count / one_in))
    ).select(
        F.col("items").alias("products"),
        F.size("items").alias("set_size"),
        "baskets",
        ratio("baskets", F.lit(basket_count)).alias("support"),
    )
