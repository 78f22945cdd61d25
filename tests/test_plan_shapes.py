"""Tests for physical plan properties that affect cluster performance: shuffles, column pruning and skew joins."""

import pytest
from pyspark.sql import functions as F

from tests.support import data_folder, physical_plan
from trustmart.analytics.products import top_products
from trustmart.history.attribution import with_customer_at_purchase
from trustmart.history.snapshots import rebuild_history
from trustmart.ml.categories import predict_categories
from trustmart.ml.recommendations import top_unpurchased_products
from trustmart.models.lines import with_customer, with_product
from trustmart.models.relations import STAGED
from trustmart.models.shop import Shop


@pytest.fixture
def shop(spark):
    return Shop.from_folder(spark, data_folder("sf0.001"))


@pytest.mark.parametrize("relation", STAGED)
def test_staging_drops_duplicates_before_single_shuffle(shop, relation):
    plan = physical_plan(shop[relation])
    _, before_shuffle = plan.split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "Python" not in plan


def test_daily_mart_has_no_joins_and_prunes_unused_columns(shop):
    plan = physical_plan(shop.mart_daily_revenue)
    assert "Join" not in plan and "extract_date" not in plan


@pytest.fixture
def large_tables(configure):
    """Simulate large tables by disabling automatic broadcast joins and lowering the AQE skew thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "50k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "50k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "10k",
        }
    )


@pytest.mark.parametrize("joined", ["customers", "products", "history"])
def test_hot_key_uses_skew_join_when_dimension_is_too_large_to_broadcast(
    spark, shop, large_tables, joined
):
    join_key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    lines_df = spark.range(60_000, numPartitions=8).withColumns(
        {
            "customer_id": join_key,
            "product_id": join_key,
            "created_at": F.timestamp_micros(F.hash("id")).cast("timestamp_ntz"),
        }
    )
    history_df = rebuild_history(shop["customer_extracts"], shop["raw_customers"])
    grouped = {
        "customers": with_customer(lines_df, shop.stg_customers).groupBy(
            "customer_id", "customer_country"
        ),
        "products": with_product(lines_df, shop.stg_products).groupBy(
            "product_id", "product_category"
        ),
        "history": with_customer_at_purchase(lines_df, history_df).groupBy(
            "customer_id", "country_at_purchase"
        ),
    }[joined]
    assert "skew=true" in physical_plan(grouped.agg(F.max("created_at"), F.count("*")))


def has_skew_join_on(join_key: str, df) -> bool:
    return any(
        "skew=true" in line and f" {join_key}#" in line
        for line in physical_plan(df).splitlines()
    )


def test_category_prediction_uses_skew_join_for_common_term(spark, large_tables):
    products_df = spark.range(20_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS product_id",
        "string(id % 2) AS category",
        "'Lamp' AS product_name",
        "id AS unit_price_usd",
    )
    assert has_skew_join_on(
        "term", predict_categories(products_df).agg(F.sum("confidence"))
    )


def test_recommendations_use_skew_join_for_globally_popular_products(
    spark, large_tables
):
    edges_df = spark.range(20_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS customer_id",
        "string(id % 500) AS product_id",
        "100L AS weight",
    )
    groups_df = spark.range(500).selectExpr(
        "string(id) AS product_id", "string(id) AS group", "id + 1 AS popularity"
    )
    assert has_skew_join_on(
        "shelf", top_unpurchased_products(edges_df, groups_df, 2).agg(F.sum("score"))
    )


def test_top_products_uses_skew_join_for_dominant_category(spark, large_tables):
    products_df = spark.range(20_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS product_id", "'Home' AS category"
    )
    lines_df = products_df.selectExpr(
        "product_id",
        "'completed' AS status",
        "pmod(hash(product_id), 1000) AS line_revenue_usd",
        "explode(array(DATE '2024-03-01', DATE '2024-04-01')) AS order_date",
    )
    assert has_skew_join_on("product_category", top_products(lines_df, products_df, 3))
