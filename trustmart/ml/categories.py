"""Predict a product's category from its name and price using naive Bayes.

The model is a table of counts, so it scales to any vocabulary size. A labelled product is scored with
its own counts subtracted, which gives leave-one-out predictions at no extra cost.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustmart.operators.joins import lookup_join
from trustmart.policy import UNCATEGORIZED
from trustmart.session import materialize

# Sentinel term added to every product, so its counts are the category sizes.
_ALL_PRODUCTS_TERM = "#product"
# Pseudo-count, in products, for smoothing a term's per-category rate towards its overall rate.
_SMOOTHING = 20.0


def _extract_terms() -> Column:
    words = F.regexp_extract_all(
        F.upper(F.coalesce("product_name", F.lit(""))), F.lit(r"(\p{L}+)")
    )
    price_bucket = F.concat_ws(
        ":", F.lit("#price"), F.floor(F.log2(F.abs("unit_price_usd") + 1))
    )
    return F.array_union(words, F.array(price_bucket, F.lit(_ALL_PRODUCTS_TERM)))


def predict_categories(products: DataFrame) -> DataFrame:
    """Predict the most likely category of each staged product, with its posterior probability as ``confidence``."""
    label = F.nullif("category", F.lit(UNCATEGORIZED))
    catalog = materialize(
        products.select(
            "product_id",
            "category",
            label.alias("label"),
            _extract_terms().alias("terms"),
        )
    )
    num_labelled = catalog.filter(F.isnotnull("label")).count()
    product_terms = catalog.select(
        "product_id", "label", F.explode("terms").alias("term")
    )
    term_counts = (
        product_terms.filter(F.isnotnull("label"))
        .groupBy("term", F.col("label").alias("predicted_category"))
        .agg(F.count("*").alias("in_category"))
        .withColumn("in_all", F.sum("in_category").over(Window.partitionBy("term")))
    )

    leave_one_out_count = F.col("in_category") - F.col("label").eqNullSafe(
        F.col("predicted_category")
    ).cast("int")
    self_count = F.isnotnull("label").cast("int")
    is_sentinel = F.col("term") == _ALL_PRODUCTS_TERM
    category_share = F.when(is_sentinel, 0.0).otherwise(
        leave_one_out_count / (F.col("in_all") - self_count)
    )
    candidate_stats = (
        lookup_join(product_terms, term_counts, ["term"], "inner")
        .filter(leave_one_out_count > 0)
        .groupBy("product_id", "predicted_category")
        .agg(
            F.max(F.when(is_sentinel, leave_one_out_count)).alias("size"),
            F.sum(
                F.log1p(category_share * (num_labelled - self_count) / _SMOOTHING)
            ).alias("support"),
            F.sum(category_share).alias("term_shares"),
        )
    )

    # Each term's shares sum to 1 across categories, so the total is the product's number of known terms.
    product_window = Window.partitionBy("product_id")
    num_known_terms = F.round(F.sum("term_shares").over(product_window))
    log_joint = (
        F.log("size")
        + F.col("support")
        - num_known_terms * F.log(F.col("size") + _SMOOTHING)
    )
    predictions = (
        candidate_stats.withColumn("log_joint", F.round(log_joint, 9))
        .withColumn(
            "odds", F.exp(F.col("log_joint") - F.max("log_joint").over(product_window))
        )
        .groupBy("product_id")
        .agg(
            F.min(F.when(F.col("odds") == 1, F.col("predicted_category"))).alias(
                "predicted_category"
            ),
            (1 / F.sum("odds")).alias("confidence"),
        )
    )
    return catalog.select("product_id", "category").join(
        predictions, "product_id", "left"
    )
