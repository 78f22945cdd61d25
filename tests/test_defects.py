"""Test defect injection rates and manifests, and that staging cleans up the injected defects."""

import json
import math

import pytest

from tests.support import assert_same, data_folder, run_sql
from trustmart.functions.money import decimals_to_doubles
from trustmart.models.shop import Shop
from trustmart.models.staging import clean_products, stg_customers
from trustmart.quality import queries
from trustmart.quality.defects import DefectInjector
from trustmart.sources.extracts import read_extract
from trustmart.sources.inputs import CUSTOMER_FIELDS, ORDER_FIELDS, text_schema


@pytest.fixture(scope="module")
def data():
    return data_folder("sf0.1")


def test_injected_defects_match_target_rates_and_output_files(spark, data, tmp_path):
    dirty_df = queries.inject_defects(spark, data, output_dir=str(tmp_path))
    extract_df = read_extract(
        spark, str(tmp_path / "raw_orders.csv"), text_schema(ORDER_FIELDS)
    )
    empty_as_null_df = dirty_df.select(*ORDER_FIELDS).replace("", None)
    assert_same(extract_df, empty_as_null_df)

    lines_with_duplicates = dirty_df.toPandas()
    clean = run_sql(
        data, "SELECT * FROM stg_orders WHERE order_line_id IS NOT NULL"
    ).to_pandas()
    lines = lines_with_duplicates[lines_with_duplicates.copy_no == 1].merge(
        clean, on="order_line_id", suffixes=("", "_clean")
    )
    assert len(lines) == len(clean)
    assert (lines.quantity.astype(int).abs() == lines.quantity_clean).all()
    assert (lines.unit_price == lines.unit_price_clean.map("{:.2f}".format)).all()

    def count_timestamps_in_format(fmt: str) -> int:
        return (lines.created_at == lines.created_at_clean.dt.strftime(fmt)).sum()

    injected = json.loads((tmp_path / "raw_orders_manifest.json").read_text())[
        "injected"
    ]
    counts_and_target_rates = {
        "duplicates": (len(lines_with_duplicates) - len(lines), 0.015),
        "negative_quantities": (lines.quantity.str.startswith("-").sum(), 0.01),
        "removed_customers": (
            lines.customer_id_clean.count() - lines.customer_id.count(),
            0.005,
        ),
        "iso_times": (count_timestamps_in_format("%Y-%m-%d %H:%M:%S"), 0.7),
        "us_times": (count_timestamps_in_format("%m/%d/%Y %H:%M"), 0.2),
        "date_only_times": (count_timestamps_in_format("%Y-%m-%d"), 0.08),
        "unreadable_times": ((~lines.created_at.str.contains("[0-9]")).sum(), 0.02),
    }
    for name, (count, rate) in counts_and_target_rates.items():
        assert count == injected[name]
        assert abs(count - rate * len(lines)) <= 5 * math.sqrt(rate * len(lines))
    casing_rates = (
        lines.status[lines.status_clean == "completed"]
        .value_counts(normalize=True)
        .to_dict()
    )
    assert casing_rates == pytest.approx(
        {"COMPLETED": 0.5, "completed": 0.3, "Completed": 0.2}, abs=0.005
    )


def test_injected_defects_do_not_depend_on_row_order(spark, tmp_path):
    lines_df = Shop.from_folder(spark, data_folder("sf0.001")).stg_orders
    assert_same(
        DefectInjector(str(tmp_path / "one"), seed=7).orders(lines_df),
        DefectInjector(str(tmp_path / "other"), seed=7).orders(lines_df.repartition(5)),
    )


def test_staging_removes_exactly_the_injected_duplicate_accounts(spark, data, tmp_path):
    queries.inject_account_defects(spark, data, output_dir=str(tmp_path))
    injected = json.loads((tmp_path / "raw_customers_manifest.json").read_text())[
        "injected"
    ]
    extract_df = read_extract(
        spark, str(tmp_path / "raw_customers.csv"), text_schema(CUSTOMER_FIELDS)
    )
    clean = run_sql(data, "FROM stg_customers")
    restaged = stg_customers(extract_df, strict=True).toArrow()
    unchanged_columns = ["customer_id", "country", "signup_date", "updated_at"]
    assert_same(restaged.select(unchanged_columns), clean.select(unchanged_columns))
    assert extract_df.count() - clean.num_rows == injected["duplicates"]
    assert (
        restaged["email"].null_count - clean["email"].null_count
        == injected["removed_emails"]
    )
    assert injected["removed_emails"] == pytest.approx(
        0.08 * len(clean["email"].drop_null()), rel=0.15
    )
    assert injected["duplicates"] == pytest.approx(
        0.02 * len(restaged["email"].drop_null()), rel=0.25
    )


def test_dirty_prices_round_trip_and_duplicates_drift_at_most_ten_percent(spark, data):
    dirty_df = queries.inject_catalog_defects(spark, data)
    clean = run_sql(data, "FROM stg_products").to_pandas()
    parsed = decimals_to_doubles(
        clean_products(dirty_df.withColumn("text", dirty_df.unit_price_raw))
    ).toPandas()
    joined = parsed.merge(clean, on="product_id", suffixes=("", "_clean"))
    originals = joined[joined.copy_no == 1]
    duplicates = joined[joined.copy_no == 2]
    assert len(originals) == len(clean) and originals.unit_price_usd.equals(
        originals.unit_price_usd_clean
    )
    assert (
        (duplicates.unit_price_usd / duplicates.unit_price_usd_clean)
        .dropna()
        .between(0.895, 1.105)
        .all()
    )
    is_formatted = originals.text.dropna().str.fullmatch(r"\$\d{1,3}(,\d{3})*\.\d\d")
    defect_rates = (
        len(duplicates) / len(clean),
        (originals.category != originals.category_clean).mean(),
        is_formatted.mean(),
    )
    assert defect_rates == pytest.approx((0.03, 0.05, 0.15), rel=0.25)
