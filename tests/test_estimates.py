"""Test sketch-based estimates and sampling against exact results."""

import math

import pandas as pd
import pytest

from tests.support import assert_same, data_folder, make_input_df, order, rows, run_sql
from trustmart.analytics import queries as analytics
from trustmart.analytics.retention import active_buyers
from trustmart.analytics.revenue import audit_sample
from trustmart.models.lines import with_line_revenue
from trustmart.models.shop import Shop
from trustmart.models.staging import stg_orders
from trustmart.quality import profiles
from trustmart.quality import queries as quality
from trustmart.session import create_small_df
from trustmart.sources.inputs import EXTRACT_FIELDS


@pytest.fixture(scope="module")
def data():
    return data_folder("sf0.1")


def test_active_buyers_are_within_five_percent(spark, data):
    sales = (
        run_sql(
            data, "SELECT DISTINCT order_date::TIMESTAMP AS d, customer_id FROM sales"
        )
        .to_pandas()
        .dropna()
    )
    sales["buyer"] = pd.factorize(sales.customer_id)[0]
    result = rows(analytics.approx_active_buyers(spark, data))
    assert [row[0] for row in result] == list(
        pd.date_range(sales.d.min(), sales.d.max()).date
    )
    for day, *estimates in result:
        age_days = (pd.Timestamp(day) - sales.d).dt.days
        for window_days, estimate in zip((1, 7, 28, math.inf), estimates, strict=True):
            exact = sales.buyer[(age_days >= 0) & (age_days < window_days)].nunique()
            assert abs(estimate - exact) <= 0.05 * exact


def test_active_buyers_are_zero_for_windows_without_sales(spark):
    raw_orders_df = make_input_df(
        spark,
        "raw_orders",
        [
            order("L1", at="2024-01-01"),
            order("L2", at="2024-03-01"),
            order("L3", customer=""),
        ],
    )
    result = rows(active_buyers(with_line_revenue(stg_orders(raw_orders_df))))
    assert [row[1:] for row in (result[0], result[7], result[28], result[-1])] == [
        (1, 1, 1, 1),
        (0, 0, 1, 1),
        (0, 0, 0, 1),
        (1, 1, 1, 1),
    ]


def test_order_value_quantiles_are_within_rank_error_bound(spark, data):
    query = "SELECT order_month, sum(amount)::DOUBLE AS v FROM sales WHERE amount IS NOT NULL GROUP BY 1, order_id"
    values_by_month = dict(
        list(run_sql(data, query).to_pandas().groupby("order_month").v)
    )
    result = rows(analytics.approx_order_value_quantiles(spark, data))
    assert [row[0] for row in result] == sorted(values_by_month)
    for month, order_count, *estimates in result:
        values = values_by_month[month]
        assert order_count == len(values)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert (values == estimate).any()
            assert (values < estimate).sum() <= (quantile + 0.002) * order_count + 1
            assert (values <= estimate).sum() >= (quantile - 0.002) * order_count - 1


def test_heavy_hitters_have_no_false_negatives_or_false_positives(spark, data):
    result = quality.approx_heavy_keys(spark, data).toPandas()
    sources = {
        "customer_id": "order_events",
        "product_id": "order_events",
        "email": "normalize_email",
    }
    for column, source in sources.items():
        exact = (
            run_sql(data, f"SELECT {column} AS v FROM {source}")
            .to_pandas()
            .v.value_counts()
        )
        estimates = (
            result[result.column_name == column].set_index("value").estimated_rows
        )
        assert set(exact[exact >= 0.002 * exact.sum()].index) <= set(estimates.index)
        assert (exact[estimates.index] >= 0.001 * exact.sum()).all()
        assert (
            (estimates - exact[estimates.index]).abs()
            <= math.ceil(0.0005 * exact.sum())
        ).all()


def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_size(spark):
    keys_df = spark.range(600_000, numPartitions=6).selectExpr(
        "IF(id % 500 = 0, -1, IF(id % 1200 = 1, -2, id)) AS key"
    )
    [(_, value, estimate)] = rows(profiles.find_heavy_hitters(keys_df, ["key"]))
    assert value == "-1" and abs(estimate - 1200) <= 300


def test_column_profile_is_exact_except_for_distinct_count(spark, data):
    result = {
        row[:2]: row[2:] for row in rows(quality.approx_column_profile(spark, data))
    }
    assert len(result) == 21
    for table in EXTRACT_FIELDS:
        raw = run_sql(data, f"SELECT * FROM {table}").to_pandas()
        for column in EXTRACT_FIELDS[table]:
            values = raw[column].dropna()
            trimmed = values.str.strip(" ")
            padded_count = ((trimmed != "") & (trimmed != values)).sum()
            *exact_stats, approx_distinct = result[table, column]
            assert exact_stats == [
                len(raw),
                len(raw) - len(values),
                (trimmed == "").sum(),
                padded_count,
                values.min(),
                values.max(),
            ]
            assert abs(approx_distinct - values.nunique()) <= 0.05 * values.nunique()


def test_column_profile_distinguishes_blank_strings_from_nulls(spark):
    df = create_small_df(
        spark, [("", None), (" ", None), ("", None)], "blank string, absent string"
    )
    assert rows(profiles.column_profile(df, df.columns)) == [
        ("absent", 3, 3, 0, 0, None, None, 0),
        ("blank", 3, 0, 3, 0, "", " ", 2),
    ]


def test_audit_sample_meets_stratum_quotas_and_is_uniform(spark, data):
    population = run_sql(
        data,
        "SELECT * FROM sales WHERE order_line_id IS NOT NULL ORDER BY order_line_id",
    ).to_pandas()
    population["amount"] = population.amount.astype(float).fillna(0)
    strata = population.groupby(["order_month", "currency"], dropna=False)
    population["size"] = strata.order_line_id.transform("size")
    rank_columns = ("order_line_id", "created_at", "amount")
    for column in rank_columns:
        population[f"by_{column}"] = (
            strata[column].rank(method="first") / population["size"]
        )
    sample = analytics.audit_sample(spark, data).toPandas()
    joined = sample[["order_line_id", "stratum_lines", "weight"]].merge(
        population, validate="1:1"
    )
    assert len(joined) == len(sample) == strata.size().clip(upper=25).sum()
    assert (joined.stratum_lines == joined["size"]).all()
    assert joined.weight.sum() == pytest.approx(len(population))
    for column in rank_columns:
        assert (
            0.44 < (joined[joined["size"] > 100][f"by_{column}"] <= 0.5).mean() < 0.56
        )


def test_audit_sample_depends_on_seed_but_not_partitioning(spark):
    lines_df = Shop.from_folder(spark, data_folder("sf0.001")).priced_lines
    assert_same(
        audit_sample(lines_df, 3, seed=1),
        audit_sample(lines_df.repartition(7), 3, seed=1),
    )
    assert rows(audit_sample(lines_df, 3, seed=1)) != rows(
        audit_sample(lines_df, 3, seed=2)
    )
