"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmart.functions.choice import first_match
from trustmart.session import materialize

RFM_FEATURES = {
    "recency_z": "days_since_last_order",
    "frequency_z": "total_orders",
    "monetary_z": "lifetime_revenue_usd",
}


def _standardize_features(customer_ltv: DataFrame) -> DataFrame:
    """Log-transform and standardise the RFM features so that no single feature or outlier (e.g. a reseller) dominates."""
    log_columns = [
        F.log1p(F.greatest(F.col(source).cast("double"), F.lit(0.0))).alias(name)
        for name, source in RFM_FEATURES.items()
    ]
    features = materialize(customer_ltv.select("customer_id", *log_columns))
    stats = features.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in RFM_FEATURES]
    ).first()
    return features.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(RFM_FEATURES, stats, strict=True)
        }
    )


def customer_segments(
    customer_ltv: DataFrame, num_segments: int, seed: int
) -> DataFrame:
    """Cluster customers with k-means. ``segment`` is numbered from 1 in ascending order of mean monetary score."""
    scores = _standardize_features(customer_ltv)
    if scores.isEmpty():
        return scores.withColumn("segment", F.lit(1))
    features = VectorAssembler(
        inputCols=list(RFM_FEATURES), outputCol="features"
    ).transform(scores)
    clustered = (
        KMeans(k=num_segments, seed=seed, initSteps=num_segments, maxIter=60, tol=2e-3)
        .fit(features)
        .transform(features)
    )
    clusters = sorted(
        clustered.groupBy("prediction").avg("monetary_z").collect(),
        key=lambda row: (row[1], row[0]),
    )
    segment = first_match(
        (F.col("prediction") == row.prediction, rank)
        for rank, row in enumerate(clusters, 1)
    )
    return clustered.select(*scores.columns, segment.alias("segment"))
