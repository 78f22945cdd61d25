"""Test that jobs avoid unnecessary shuffles and materialization of order lines."""

from datetime import date
from hashlib import sha512

import pytest
from pyspark.sql import functions as F

from tests.support import (
    account,
    assert_same,
    make_input_df,
    item,
    order,
    physical_plan,
    rows,
)
from trustmart.ml.recommendations import top_unpurchased_products
from trustmart.models import queries, staging
from trustmart.models.lines import FACT_COLUMNS, int_order_lines, with_product
from trustmart.models.marts import mart_daily_revenue
from trustmart.models.relations import STAGED
from trustmart.models.shop import Shop
from trustmart.plans.release import find_lines_to_quarantine
from trustmart.sources.inputs import read_input
from trustmart.steps.queries import publish_table

NUM_LINES = 2000
NUM_ACCOUNTS = 1000
NAME_BYTES = 256


@pytest.fixture
def stages_of(spark, configure):
    """Disable automatic broadcast joins and return a function that runs an action and collects its stage metrics."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    jvm_context = spark.sparkContext._jsc.sc()

    def get_job_ids() -> set[int]:
        jvm_context.listenerBus().waitUntilEmpty()
        return set(spark.sparkContext.statusTracker().getJobIdsForGroup())

    def collect_stage_metrics(action) -> list:
        previous_job_ids = get_job_ids()
        tracker = spark.sparkContext.statusTracker()
        action()
        stage_ids = {
            stage_id
            for job_id in get_job_ids() - previous_job_ids
            for stage_id in tracker.getJobInfo(job_id).stageIds
        }
        # In a long session Spark evicts skipped stages first, even recent ones. They wrote nothing, so ignore them.
        return [
            jvm_context.statusStore().lastStageAttempt(stage_id)
            for stage_id in stage_ids
            if tracker.getStageInfo(stage_id)
        ]

    return collect_stage_metrics


@pytest.fixture
def shuffled_rows(stages_of):
    return lambda action: sum(
        stage.shuffleWriteRecords() for stage in stages_of(action)
    )


@pytest.fixture
def shuffled_bytes(stages_of):
    return lambda action: sum(stage.shuffleWriteBytes() for stage in stages_of(action))


@pytest.fixture
def tables(spark, tmp_path):
    """Write input tables for one day of synthetic orders with no duplicate lines, and return the directory."""
    records_by_table = {
        "raw_orders": [
            order(f"L{n}", f"O{n}", f"C{n % 5}" if n else "stranger")
            for n in range(NUM_LINES)
        ],
        "raw_customers": [account(f"C{n}") for n in range(5)],
        "raw_products": [item()],
    }
    for name, records in records_by_table.items():
        make_input_df(spark, name, records).write.parquet(
            str(tmp_path / f"{name}.parquet")
        )
    return str(tmp_path)


@pytest.fixture
def orders(spark, tables):
    return read_input(spark, tables, "raw_orders")


def test_large_dimensions_use_shuffled_hash_join_without_sort_or_extra_columns(
    spark, tables, configure
):
    shop = Shop.from_folder(spark, tables).keep(*STAGED)
    staged_dfs = [shop[name] for name in STAGED]
    expected = rows(int_order_lines(*staged_dfs))
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    plan = physical_plan(int_order_lines(*staged_dfs))
    assert (
        plan.count("ShuffledHashJoin") == 2
        and "Sort" not in plan
        and "42) AS" not in plan
    )
    assert rows(int_order_lines(*staged_dfs)) == expected


def test_quarantine_joins_only_candidate_lines(spark, tables, shuffled_rows):
    shop = Shop.from_folder(spark, tables).keep(*STAGED)
    quarantined = []
    assert (
        shuffled_rows(
            lambda: quarantined.extend(
                rows(find_lines_to_quarantine(shop), "order_line_id", "outcome")
            )
        )
        < NUM_LINES / 10
    )
    assert quarantined == [("L0", "unmatched_customer")]


def test_build_stages_unique_lines_without_shuffling_them(
    spark, warehouse, orders, monkeypatch
):
    duplicates = [
        order("L1", quantity="0", at="2024-03-02"),
        order("L2", at="2024-03-03"),
        order(None),
        order(None, "O2"),
    ]
    raw_orders_df = orders.union(make_input_df(spark, "raw_orders", duplicates))
    expected = rows(staging.stg_orders(raw_orders_df))
    original_dedupe = staging.dedupe_latest_event
    dedupe_input_counts = []

    def count_and_dedupe(events_df, *args):
        dedupe_input_counts.append(events_df.count())
        return original_dedupe(events_df, *args)

    monkeypatch.setattr(staging, "dedupe_latest_event", count_and_dedupe)
    shop = Shop(lambda name: raw_orders_df)
    shop.draft(warehouse, "stg_orders")
    assert dedupe_input_counts == [6] and rows(shop.stg_orders) == expected


def test_top_unpurchased_products_avoids_shuffling_all_purchases(spark, shuffled_rows):
    purchases_df = spark.range(NUM_LINES).selectExpr(
        "string(id % 10) AS customer_id",
        "string(id div 10) AS product_id",
        "100L AS weight",
    )
    product_groups_df = spark.range(500).selectExpr(
        "string(id) AS product_id", "'G' AS group", "id + 1 AS popularity"
    )
    recommendations_df = top_unpurchased_products(purchases_df, product_groups_df, 2)
    assert shuffled_rows(recommendations_df.collect) < NUM_LINES
    assert (
        rows(recommendations_df, "position", "product_id")
        == [(1, "499")] * 10 + [(2, "498")] * 10
    )


@pytest.fixture
def no_events_to_compare(monkeypatch):
    """Fail if staging passes any order event to ``dedupe_latest_event``."""

    def assert_no_events(events_df, *args):
        assert events_df.isEmpty()
        return events_df

    monkeypatch.setattr(staging, "dedupe_latest_event", assert_no_events)


def test_publishing_fact_table_does_not_sort_unique_lines(
    spark, tables, no_events_to_compare
):
    assert publish_table(spark, tables).count() == NUM_LINES


def test_fact_view_does_not_sort_unique_lines(spark, tables, no_events_to_compare):
    assert queries.int_order_lines(spark, tables).count() == NUM_LINES


def make_long_name_accounts() -> list[tuple]:
    """Generate synthetic accounts with long, hard-to-compress names that dominate the row size."""
    names = [
        [sha512(f"{part}{n}".encode()).hexdigest() for part in ("first", "last")]
        for n in range(NUM_ACCOUNTS)
    ]
    return [
        account(f"C{n}", *name, email=f"{n}@shop.example" if n % 2 else None)
        for n, name in enumerate(names)
    ]


def test_build_stages_unique_accounts_without_shuffling_them(
    spark, warehouse, shuffled_bytes
):
    duplicates = [
        account("older", email=" 1@SHOP.example", signup="2020-01-01"),
        *[account("twice", email=" ")] * 2,
    ]
    raw_customers_df = make_input_df(
        spark,
        "raw_customers",
        [*make_long_name_accounts(), *duplicates, account(None), account(None)],
    )
    shop = Shop(lambda name: raw_customers_df)
    assert (
        shuffled_bytes(lambda: shop.draft(warehouse, "stg_customers"))
        < NUM_ACCOUNTS * NAME_BYTES / 5
    )
    assert_same(shop.stg_customers, staging.stg_customers(raw_customers_df))
    assert shop.stg_customers.count() == NUM_ACCOUNTS + 2


@pytest.fixture
def varied_shop(spark, tables):
    """Return a staged shop in which each order line has a pseudorandom price in EUR."""
    inputs = Shop.from_folder(spark, tables)
    price = (F.pmod(F.hash("order_line_id"), F.lit(999_999)) / 100).cast("string")
    raw_orders_df = inputs["raw_orders"].withColumns(
        {"unit_price": price, "currency": F.lit("EUR")}
    )
    return Shop(
        lambda name: raw_orders_df if name == "raw_orders" else inputs[name]
    ).keep(*STAGED)


def test_fact_table_computes_revenue_after_shuffles(varied_shop, shuffled_bytes):
    priced_before_join_df = with_product(
        varied_shop.customer_lines, varied_shop.stg_products
    ).select(*FACT_COLUMNS)
    assert shuffled_bytes(varied_shop.int_order_lines.collect) < 0.9 * shuffled_bytes(
        priced_before_join_df.collect
    )
    assert rows(varied_shop.int_order_lines) == rows(priced_before_join_df)


def test_daily_revenue_mart_does_not_shuffle_per_order_amounts(
    varied_shop, shuffled_bytes
):
    lines_df = varied_shop.priced_lines
    zero_revenue_df = lines_df.withColumn(
        "line_revenue_usd", F.col("line_revenue_usd") * 0
    )
    assert shuffled_bytes(mart_daily_revenue(lines_df).collect) < 1.1 * shuffled_bytes(
        mart_daily_revenue(zero_revenue_df).collect
    )
