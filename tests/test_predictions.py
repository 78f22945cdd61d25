"""Evaluate the ML models on holdout data and against simple baselines."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same, data_folder, rows, run_sql
from trustmart.ml import (
    buyers,
    categories,
    queries,
    recommendations,
    seasonal,
    segments,
)
from trustmart.models.marts import daily_line_counts
from trustmart.models.shop import Shop
from trustmart.session import create_small_df

CUTOFF = date(2025, 5, 31)
BUYERS_SQL = """
SELECT customer_id, DATE '2025-05-31' - max(order_date) FILTER (order_date <= '2025-05-31') AS recency_days,
    count(*) FILTER (order_date > '2025-05-31') = 0 AS churned,
    coalesce(sum(amount) FILTER (order_date <= '2025-05-31'), 0)::DOUBLE AS past_revenue_usd,
    coalesce(sum(amount) FILTER (order_date > '2025-05-31'), 0)::DOUBLE AS actual_revenue_usd
FROM sales WHERE NOT is_orphan_order AND order_date <= '2025-08-31' GROUP BY customer_id HAVING recency_days >= 0
"""


@pytest.fixture(scope="module")
def data():
    return data_folder("sf0.1")


@pytest.fixture(scope="module")
def small_shop(spark):
    return Shop.from_folder(spark, data_folder("sf0.001")).keep(
        "stg_customers", "int_order_lines"
    )


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def test_churn_model_beats_recency_and_constant_baselines(spark, data, tmp_path):
    table = queries.churn_model(spark, data, warehouse_dir=str(tmp_path)).toArrow()
    observed_columns = ["customer_id", "recency_days", "churned"]
    assert_same(
        table.select(observed_columns),
        run_sql(data, BUYERS_SQL).select(observed_columns),
    )
    result = table.to_pandas()
    assert result.churn_probability.between(0, 1).all()
    assert area_under_curve(
        result.churned, result.churn_probability
    ) > area_under_curve(result.churned, result.recency_days)
    assert (
        (result.churn_probability - result.churned) ** 2
    ).mean() < 0.7 * result.churned.var()
    assert list(tmp_path.glob("models/churn/2025-05-31/*/data/*.parquet"))


def test_predicted_value_ranks_better_than_past_revenue(spark, data):
    table = queries.predicted_customer_value(spark, data).toArrow()
    observed_columns = ["customer_id", "past_revenue_usd", "actual_revenue_usd"]
    assert_same(
        table.select(observed_columns),
        run_sql(data, BUYERS_SQL).select(observed_columns),
    )
    result = table.to_pandas().set_index("customer_id")
    correlation = result.rank().corr().actual_revenue_usd
    assert (result.predicted_revenue_usd >= 0).all()
    assert correlation.predicted_revenue_usd > correlation.past_revenue_usd + 0.2
    assert result.predicted_revenue_usd.sum() == pytest.approx(
        result.actual_revenue_usd.sum(), rel=0.2
    )


@pytest.mark.parametrize("predict", [buyers.predict_churn, buyers.predict_value])
def test_buyer_models_do_not_leak_future_data(small_shop, tmp_path, predict):
    lines_df = small_shop.int_order_lines
    with_future, without_future = (
        [
            row[-1]
            for row in rows(
                predict(input_df, small_shop.stg_customers, CUTOFF, str(tmp_path))
            )
        ]
        for input_df in (lines_df, lines_df.where(F.col("order_date") <= CUTOFF))
    )
    assert with_future == pytest.approx(without_future, rel=1e-6)


def test_churn_model_returns_default_probability_for_short_history(
    small_shop, tmp_path
):
    result = buyers.predict_churn(
        small_shop.int_order_lines,
        small_shop.stg_customers,
        date(2024, 2, 1),
        str(tmp_path),
    )
    assert {row[-1] for row in rows(result)} == {0.5}


def test_segments_are_compact_and_ordered_by_revenue(spark, data):
    result = (
        queries.customer_segments(spark, data)
        .toPandas()
        .merge(run_sql(data, "FROM rfm_scores").to_pandas())
    )
    for feature, source_column in segments.RFM_FEATURES.items():
        log_values = np.log1p(result[source_column].fillna(0).clip(lower=0))
        assert np.allclose(
            result[feature], (log_values - log_values.mean()) / log_values.std(ddof=0)
        )
    points = result[list(segments.RFM_FEATURES)]
    centroids = points.groupby(result.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.monetary_z.is_monotonic_increasing
    )
    nearest = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(
        axis=2
    ).argmin(axis=1) + 1
    assert (nearest == result.segment).mean() > 0.98

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((points - points.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    assert compute_inertia(result.segment) < compute_inertia(result.monetary_score)


def test_segment_count_is_capped_by_distinct_feature_vectors(spark):
    mart_df = create_small_df(
        spark,
        [(f"C{n}", 3, 1, [None, 10.0, 500.0][n % 3]) for n in range(9)],
        "customer_id string, days_since_last_order long, total_orders long, lifetime_revenue_usd double",
    )
    result = rows(
        segments.customer_segments(mart_df, 5, seed=1),
        "customer_id",
        "recency_z",
        "segment",
    )
    assert result == [(f"C{n}", 0.0, n % 3 + 1) for n in range(9)]


def test_forecast_beats_the_flat_baseline(spark, data):
    result = (
        queries.revenue_forecast(spark, data)
        .toPandas()
        .set_index(["product_category", "date_day"])
        .sort_index()
    )
    sales = run_sql(
        data, "SELECT product_category, order_date, amount::DOUBLE AS amount FROM sales"
    ).to_pandas()
    daily = sales.pivot_table("amount", "order_date", "product_category", "sum")
    past, future = np.split(
        daily.reindex(pd.date_range("2025-07-07", "2025-08-31").date)
        .fillna(0)
        .to_numpy(),
        2,
    )
    assert np.allclose(result.actual_usd, future.T.ravel())
    assert np.allclose(result.baseline_usd, past.mean(axis=0).repeat(28))
    errors = result.sub(result.actual_usd, axis=0).abs().sum()
    assert (
        result.forecast_usd >= 0
    ).all() and errors.forecast_usd < errors.baseline_usd


def test_forecast_does_not_leak_future_data(spark):
    lines_df = Shop.from_folder(spark, data_folder("sf0.01")).int_order_lines
    with_future, without_future = (
        seasonal.revenue_forecast(input_df, CUTOFF, 14).drop("actual_usd")
        for input_df in (lines_df, lines_df.where(F.col("order_date") <= CUTOFF))
    )
    assert_same(with_future, without_future)


def test_volume_bounds_flag_outliers_with_few_false_positives(spark, data):
    result = (
        queries.learned_volume_bounds(spark, data)
        .toPandas()
        .set_index("date_day")
        .sort_index()
    )
    counts = (
        run_sql(data, "FROM daily_line_counts")
        .to_pandas()
        .set_index("date_day")
        .order_lines
    )
    counts = counts.reindex(
        pd.date_range("2024-01-01", "2025-08-31").date, fill_value=0
    )
    assert result.order_lines.to_dict() == counts[date(2024, 2, 26) :].to_dict()
    assert (result.lower_bound >= 0).all()
    assert result.expected_lines.between(result.lower_bound, result.upper_bound).all()
    assert (
        result.is_anomaly
        != result.order_lines.between(result.lower_bound, result.upper_bound)
    ).all()

    weekday_median = pd.concat(
        [counts.shift(7 * weeks) for weeks in range(1, 5)], axis=1
    ).median(axis=1)
    is_outlier = ~counts.between(0.4 * weekday_median, 2.5 * weekday_median)[
        result.index
    ]
    assert (
        result.is_anomaly.mean() <= 0.1 and result.is_anomaly[is_outlier].mean() >= 0.8
    )
    baseline_error = (
        (counts.shift().rolling(28).mean() - counts)[result.index].abs().sum()
    )
    assert (
        result.expected_lines - result.order_lines
    ).abs().sum() < 0.8 * baseline_error


def test_volume_bounds_use_earlier_days_only(small_shop):
    daily_df = daily_line_counts(small_shop.int_order_lines)
    spike_df = daily_df.withColumn(
        "order_lines",
        F.when(F.col("date_day") >= CUTOFF, 999).otherwise(F.col("order_lines")),
    )
    without_spike, with_spike = (
        seasonal.volume_bounds(input_df, date(2024, 1, 1), date(2025, 8, 31))
        .where(F.col("date_day") <= CUTOFF)
        .drop("order_lines", "is_anomaly")
        for input_df in (daily_df, spike_df)
    )
    assert_same(without_spike, with_spike)


def test_category_prediction_beats_majority_class_baseline(spark, data):
    result = queries.predict_missing_category(spark, data).toPandas()
    labelled = result[result.category != "Uncategorized"]
    is_correct = labelled.category == labelled.predicted_category
    assert (
        result.predicted_category.isin(labelled.category).all()
        and result.confidence.between(0, 1).all()
    )
    assert (
        is_correct.mean() > labelled.category.value_counts(normalize=True).max() + 0.6
    )
    assert (
        labelled.confidence[is_correct].mean() > labelled.confidence[~is_correct].mean()
    )


@pytest.mark.parametrize("label", ["Novelties", "Uncategorized"])
def test_category_prediction_has_no_label_leakage(small_shop, label):
    products_df = small_shop.stg_products
    is_target = (
        F.col("product_id")
        == min(rows(products_df.where("category <> 'Uncategorized'")))[0]
    )
    relabelled_df = products_df.withColumn(
        "category", F.when(is_target, label).otherwise(F.col("category"))
    )
    assert_same(
        *(
            categories.predict_categories(df).where(is_target).drop("category")
            for df in (products_df, relabelled_df)
        )
    )


def test_recommendations_exclude_past_purchases_and_beat_popularity_baseline(
    spark, data
):
    purchases_sql = """SELECT DISTINCT customer_id, product_id, order_date <= '2025-05-31' AS is_past FROM sales
        WHERE NOT is_orphan_order AND product_category IS NOT NULL AND order_date <= '2025-08-31'"""
    purchases = run_sql(data, purchases_sql).to_pandas()
    past = purchases[purchases.is_past]
    purchased_by_customer = past.groupby("customer_id").product_id.agg(set)
    holdout = set(
        purchases[~purchases.is_past][["customer_id", "product_id"]].itertuples(
            index=False, name=None
        )
    )
    best_sellers = list(
        past.product_id.value_counts()
        .sort_index()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    result = (
        queries.product_recommendations(spark, data)
        .toPandas()
        .sort_values(["customer_id", "position"])
    )
    assert list(result.position) == [1, 2, 3, 4, 5] * len(purchased_by_customer)
    assert (
        not result.duplicated(["customer_id", "product_id"]).any()
        and result.product_id.isin(best_sellers).all()
    )
    assert (result.groupby("customer_id").score.diff().dropna() <= 0).all()
    for row in result.itertuples():
        assert row.product_id not in purchased_by_customer[row.customer_id]
        assert row.was_bought == ((row.customer_id, row.product_id) in holdout)

    def has_baseline_hit(customer: str, purchased: set) -> bool:
        recommended = [
            product
            for product in best_sellers[: len(purchased) + 5]
            if product not in purchased
        ][:5]
        return any((customer, product) in holdout for product in recommended)

    baseline_hits = sum(
        has_baseline_hit(*entry) for entry in purchased_by_customer.items()
    )
    assert result[result.was_bought].customer_id.nunique() > 1.25 * baseline_hits


def test_top_unpurchased_products_match_brute_force_scoring(spark):
    rng = np.random.default_rng(5)
    weights = rng.integers(100, 400, (30, 40)) * (
        rng.random((30, 40)) < np.linspace(0.1, 1, 30)[:, None]
    )
    group_ids = rng.integers(0, 4, 40)
    popularity = weights.sum(axis=0)
    edges = [
        (f"C{c:02}", f"P{p:02}", int(weights[c, p]))
        for c, p in zip(*weights.nonzero(), strict=True)
    ]
    groups = [(f"P{p:02}", f"G{group_ids[p]}", int(popularity[p])) for p in range(40)]

    same_group = group_ids[:, None] == group_ids
    affinity = np.maximum(weights @ same_group - 100, 0)
    scores = (
        affinity * (popularity / (popularity @ same_group))
        + 1000 * (popularity / popularity.sum())
    ) / 100
    expected = [
        (f"C{c:02}", position, f"P{p:02}")
        for c in np.flatnonzero(weights.any(axis=1))
        for position, p in enumerate(
            [p for p in np.argsort(-scores[c], kind="stable") if not weights[c, p]][:5],
            1,
        )
    ]
    result = recommendations.top_unpurchased_products(
        create_small_df(
            spark, edges, "customer_id string, product_id string, weight long"
        ),
        create_small_df(
            spark, groups, "product_id string, group string, popularity long"
        ),
        count=5,
    )
    assert rows(result, "customer_id", "position", "product_id") == expected
