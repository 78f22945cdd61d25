"""Named ML queries. Predictions are returned alongside actual outcomes where those are available."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from trustmart.functions.money import decimals_to_doubles
from trustmart.ml import buyers, categories, recommendations, seasonal, segments
from trustmart.models.lines import with_product
from trustmart.models.marts import daily_line_counts
from trustmart.models.shop import Shop
from trustmart.policy import REPORT_DATE
from trustmart.sources.warehouse import Warehouse

BUYER_CUTOFF = date(2025, 5, 31)


def churn_model(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BUYER_CUTOFF,
    warehouse_dir: str | None = None,
    training_cutoffs: int = buyers.TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict buyer churn in the quarter after the cutoff, training on ``training_cutoffs`` prior quarters."""
    shop = Shop.from_folder(spark, data_dir)
    model_dir = Warehouse(spark, warehouse_dir).path("models", "churn")
    return buyers.predict_churn(
        shop.priced_lines,
        shop.stg_customers,
        cutoff,
        f"{model_dir}/{cutoff}",
        training_cutoffs,
    )


def predicted_customer_value(
    spark: SparkSession,
    data_dir: str,
    cutoff: date = BUYER_CUTOFF,
    warehouse_dir: str | None = None,
    training_cutoffs: int = buyers.TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict each buyer's revenue in the quarter after the cutoff, training on ``training_cutoffs`` prior quarters."""
    shop = Shop.from_folder(spark, data_dir)
    model_dir = Warehouse(spark, warehouse_dir).path("models", "value")
    return decimals_to_doubles(
        buyers.predict_value(
            shop.priced_lines,
            shop.stg_customers,
            cutoff,
            f"{model_dir}/{cutoff}",
            training_cutoffs,
        )
    )


def customer_segments(
    spark: SparkSession,
    data_dir: str,
    num_segments: int = 5,
    seed: int = 42,
    today: date = REPORT_DATE,
) -> DataFrame:
    """Cluster buyers into segments by recency, frequency and revenue (RFM)."""
    shop = Shop.from_folder(spark, data_dir, today)
    return segments.customer_segments(
        shop.mart_customer_lifetime_value, num_segments, seed
    )


def revenue_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 8, 3), days: int = 28
) -> DataFrame:
    """Forecast the daily revenue of every product category after the cutoff."""
    shop = Shop.from_folder(spark, data_dir)
    return decimals_to_doubles(
        seasonal.revenue_forecast(
            with_product(shop.priced_lines, shop.stg_products), cutoff, days
        )
    )


def learned_volume_bounds(
    spark: SparkSession,
    data_dir: str,
    start_date: date = date(2024, 2, 26),
    today: date = REPORT_DATE,
) -> DataFrame:
    """Flag daily volume anomalies using bounds learned from weekly seasonality and trend."""
    daily_counts = daily_line_counts(Shop.from_folder(spark, data_dir).priced_lines)
    return seasonal.volume_bounds(daily_counts, start_date, today - timedelta(1))


def predict_missing_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict categories for uncategorised products, with leave-one-out predictions to cross-check labelled ones."""
    return categories.predict_categories(Shop.from_folder(spark, data_dir).stg_products)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = BUYER_CUTOFF, top_n: int = 5
) -> DataFrame:
    """Recommend ``top_n`` products per buyer, excluding those already purchased by the cutoff."""
    lines = Shop.from_folder(spark, data_dir).for_one_pass().int_order_lines
    return recommendations.recommend(
        lines, cutoff, buyers.add_months(cutoff, buyers.HORIZON_MONTHS), top_n
    )
