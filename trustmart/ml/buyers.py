"""Predict each buyer's churn and revenue for the three months after a cutoff date.

Both models train on snapshots taken at ``training_cutoffs`` earlier cutoffs, a quarter apart. All training labels
are known by the prediction cutoff, and the default of four covers every season. That number limits only the
labelled examples: each snapshot's features aggregate the buyer's full history.
"""

import uuid
from datetime import date

import pandas as pd
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.dates import day_of, days_between
from trustmart.functions.money import sum_or_zero
from trustmart.models.lines import recognized_lines
from trustmart.session import materialize

HORIZON_MONTHS = 3
TRAINING_CUTOFFS = 4

# A purchase's weight decays by a factor of e over this many days.
_DECAY_DAYS = 90
# Prior for the days between purchases, assumed for a buyer with a single purchase.
_PRIOR_GAP_DAYS = 60
# Shrinkage strength: at this many purchase days, a buyer's own daily spend and the global mean have equal weight.
_PRIOR_PURCHASE_DAYS = 10


def add_months(day: date, months: int) -> date:
    """Add ``months`` to a date, mapping month ends to month ends."""
    return (
        pd.Timestamp(day)
        + pd.Timedelta(days=1)
        + pd.DateOffset(months=months)
        - pd.Timedelta(days=1)
    ).date()


def build_buyer_snapshots(
    lines: DataFrame, customers: DataFrame, cutoff: date, training_cutoffs: int
) -> DataFrame:
    """Aggregate each buyer's history and outcome as of the cutoff (``is_current``) and each earlier training cutoff."""
    bounds = [
        add_months(cutoff, HORIZON_MONTHS * step)
        for step in range(-training_cutoffs, 2)
    ]
    periods = [
        F.struct(day_of(start).alias("as_of"), day_of(end).alias("until"))
        for start, end in zip(bounds, bounds[1:])
    ]
    age_days = days_between("order_date", "as_of")
    past_age_days = F.when(age_days >= 0, age_days)
    return (
        recognized_lines(lines)
        .groupBy("customer_id", "order_date")
        .agg(F.sum("line_revenue_usd").alias("revenue"))
        .join(customers, "customer_id", "left_semi")
        .select("*", F.inline(F.array(*periods)))
        .where("order_date <= until")
        .groupBy("customer_id", "as_of", "until")
        .agg(
            F.min(past_age_days).alias("recency_days"),
            F.max(past_age_days).alias("tenure_days"),
            F.count(past_age_days).alias("purchase_days"),
            F.sum(F.exp(-past_age_days / _DECAY_DAYS)).alias("recent_activity"),
            sum_or_zero(F.when(age_days >= 0, F.col("revenue"))).alias(
                "past_revenue_usd"
            ),
            F.count_if(age_days < 0).alias("later_purchase_days"),
            sum_or_zero(F.when(age_days < 0, F.col("revenue"))).alias(
                "actual_revenue_usd"
            ),
        )
        .where("purchase_days > 0")
        .withColumns(
            {
                "is_current": F.col("as_of") == day_of(cutoff),
                "horizon_days": days_between("as_of", "until"),
            }
        )
    )


def _with_features(snapshots: DataFrame) -> DataFrame:
    recency = F.col("recency_days")
    tenure = F.col("tenure_days")
    purchase_days = F.col("purchase_days")
    avg_gap_days = (tenure - recency + _PRIOR_GAP_DAYS) / purchase_days
    features = {
        "silence": recency / _DECAY_DAYS,
        "log_silence": F.log1p(recency),
        "log_missed_purchases": F.log1p(recency / avg_gap_days),
        "log_purchases": F.log(purchase_days),
        "log_tenure": F.log(tenure + _PRIOR_GAP_DAYS),
        "log_recent_activity": F.log1p("recent_activity"),
    }
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(
        snapshots.withColumns(features)
    )


def _fit_and_predict_share(
    snapshots: DataFrame, label: Column, fallback: Column, model_dir: str
) -> DataFrame:
    """Fit a logistic model on ``label``, save and reload it, and return the current snapshots with a ``prediction``.

    Predicts ``fallback`` if the shop has too little history to provide any training examples.
    """
    features_df = _with_features(snapshots)
    train_df = features_df.where("NOT is_current")
    current_df = features_df.where("is_current")
    if train_df.isEmpty():
        return current_df.withColumn("prediction", fallback)
    estimator = GeneralizedLinearRegression(family="binomial", regParam=1e-4, tol=1e-4)
    model_path = f"{model_dir}/{uuid.uuid4().hex}"
    estimator.fit(
        train_df.select("features", label.cast("double").alias("label"))
    ).save(model_path)
    return GeneralizedLinearRegressionModel.load(model_path).transform(current_df)


def predict_churn(
    lines: DataFrame,
    customers: DataFrame,
    cutoff: date,
    model_dir: str,
    training_cutoffs: int = TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict each buyer's probability of making no purchase in the horizon, alongside the actual outcome."""
    snapshots = materialize(
        build_buyer_snapshots(lines, customers, cutoff, training_cutoffs)
    )
    churned = F.col("later_purchase_days") == 0
    return _fit_and_predict_share(snapshots, churned, F.lit(0.5), model_dir).select(
        "customer_id",
        "recency_days",
        churned.alias("churned"),
        F.col("prediction").alias("churn_probability"),
    )


def predict_value(
    lines: DataFrame,
    customers: DataFrame,
    cutoff: date,
    model_dir: str,
    training_cutoffs: int = TRAINING_CUTOFFS,
) -> DataFrame:
    """Predict each buyer's revenue in the horizon as expected purchase days times spend per purchase day.

    The label is the fraction of days with a purchase, so revenue outliers such as resellers do not distort the fit.
    """
    snapshots = materialize(
        build_buyer_snapshots(lines, customers, cutoff, training_cutoffs)
    )
    past_revenue = F.col("past_revenue_usd").cast("double")
    purchase_days = F.col("purchase_days")
    global_avg_spend = (
        snapshots.where("is_current")
        .agg(F.avg(past_revenue / purchase_days))
        .first()[0]
        or 0.0
    )
    smoothed_spend = (past_revenue + _PRIOR_PURCHASE_DAYS * global_avg_spend) / (
        purchase_days + _PRIOR_PURCHASE_DAYS
    )
    past_rate = purchase_days / (F.col("tenure_days") + _PRIOR_GAP_DAYS)
    scored = _fit_and_predict_share(
        snapshots,
        F.col("later_purchase_days") / F.col("horizon_days"),
        past_rate,
        model_dir,
    )
    predicted_revenue = F.col("prediction") * F.col("horizon_days") * smoothed_spend
    return scored.select(
        "customer_id",
        "past_revenue_usd",
        "actual_revenue_usd",
        predicted_revenue.alias("predicted_revenue_usd"),
    )
