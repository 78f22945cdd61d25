"""Unblock a build by quarantining order lines that fail a data test and publishing the rest."""

import uuid
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.choice import first_match, is_true
from trustmart.functions.dates import day_of
from trustmart.functions.money import MONEY_TYPE, decimals_to_doubles
from trustmart.models.lines import int_order_lines
from trustmart.models.relations import MARTS, RELATIONS, STAGED
from trustmart.models.shop import Shop
from trustmart.models.staging import clean_orders
from trustmart.operators.assertions import check_relationships, is_future_order
from trustmart.operators.joins import (
    flag_by_bitmap,
    filter_by_keys,
    split_by_bitmap,
    union_all,
)
from trustmart.plans.layers import store_dictionary
from trustmart.quality.data_tests import (
    ORDER_PARENTS,
    ORDER_VALUES,
    quality_report,
    standard_tests,
    store_results,
)
from trustmart.session import run_concurrently, scratch_table
from trustmart.sources.extracts import extract_path, write_compressed_extract
from trustmart.sources.inputs import EXTRACT_FIELDS
from trustmart.sources.tables import Table
from trustmart.sources.warehouse import Warehouse

RELEASED = "released"


class FailedTestsError(RuntimeError):
    """Raised when data tests still fail after quarantining order lines. Nothing is published."""


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table of raw rows quarantined by the latest release, with the reason in ``outcome``."""
    return warehouse.table("quarantine", "held_orders")


def _quarantine_reason(
    customer_unmatched: Column, product_unmatched: Column, today: date
) -> Column:
    return first_match(
        [
            (F.isnull("order_line_id"), "missing_line_id"),
            (F.isnotnull("customer_id") & customer_unmatched, "unmatched_customer"),
            (F.isnotnull("product_id") & product_unmatched, "unmatched_product"),
            (
                ~is_true(F.col("currency").isin(*ORDER_VALUES["currency"])),
                "bad_currency",
            ),
            (~F.col("status").isin(*ORDER_VALUES["status"]), "bad_status"),
            (is_future_order(today), "future_date"),
        ]
    )


def _find_quarantine_candidates(shop: Shop) -> DataFrame:
    """Return a superset of the staged lines that would fail a test. Only distinct IDs are joined to the dimensions."""
    lines = shop.stg_orders.withColumn("order_date", day_of("created_at"))
    events = clean_orders(shop["raw_orders"])
    for key, parent in ORDER_PARENTS.items():
        orphan_keys = check_relationships(
            events.select(key).distinct(), key, shop[parent], key
        )
        lines = flag_by_bitmap(lines, orphan_keys, f"_doubtful_{key}")
    reason = _quarantine_reason(
        F.col("_doubtful_customer_id"), F.col("_doubtful_product_id"), shop.today
    )
    return lines.filter(reason.isNotNull()).select(*shop.stg_orders.columns)


def find_lines_to_quarantine(shop: Shop) -> DataFrame:
    """Return the order lines that would fail a test, with the first matching reason in ``outcome``."""
    candidates = int_order_lines(
        _find_quarantine_candidates(shop), shop.stg_customers, shop.stg_products
    )
    reason = _quarantine_reason(
        F.col("is_orphan_order"), F.isnull("product_category"), shop.today
    )
    invalid_lines = candidates.withColumn("outcome", reason).filter(
        F.isnotnull("outcome")
    )
    return invalid_lines.select(
        "order_line_id", "order_date", "status", "line_revenue_usd", "outcome"
    )


def _quarantine_lines(
    warehouse: Warehouse, raw_orders: DataFrame, invalid_lines: DataFrame
) -> DataFrame:
    """Quarantine all versions of the invalid lines so no older one survives deduplication; return the other rows."""
    reasons = invalid_lines.select(F.col("order_line_id").alias("held_id"), "outcome")
    candidates, valid_rows = split_by_bitmap(
        raw_orders, invalid_lines.select("order_line_id")
    )
    quarantined_rows = candidates.join(
        reasons, F.col("order_line_id").eqNullSafe(F.col("held_id"))
    )
    quarantine_table(warehouse).replace(quarantined_rows.drop("held_id"))
    return valid_rows.unionByName(
        filter_by_keys(candidates, invalid_lines.select("order_line_id"), "left_anti")
    )


def release(
    source: Shop, warehouse: Warehouse, extract_dir: str | None = None
) -> DataFrame:
    """Publish the data that passes all tests, and return line counts and revenue by day and outcome.

    The remaining rows are also written as gzipped CSV extracts to ``extract_dir``, which must be unused and defaults to
    a new folder in the warehouse's ``released`` layer. Every run revalidates all lines and overwrites the quarantine.
    """
    spark = warehouse.spark
    run_id = f"release-{source.today}-{uuid.uuid4().hex}"
    invalid_lines = scratch_table(find_lines_to_quarantine(source.for_one_pass()))
    remaining = {name: source[name] for name in EXTRACT_FIELDS}
    remaining["raw_orders"] = _quarantine_lines(
        warehouse, remaining["raw_orders"], invalid_lines
    )

    raw_tables = {name: RELATIONS[name].table(warehouse) for name in EXTRACT_FIELDS}
    drafts, extract_dir = {}, extract_dir or warehouse.path(RELEASED, run_id)

    def draft_and_export(name: str) -> None:
        drafts[name] = raw_tables[name].draft(
            remaining[name].select(*EXTRACT_FIELDS[name])
        )
        write_compressed_extract(
            raw_tables[name].rows_of(drafts[name]), extract_path(extract_dir, name)
        )

    run_concurrently(spark, draft_and_export, raw_tables)
    shop = Shop(lambda name: raw_tables[name].rows_of(drafts[name]), source.today)
    tests = standard_tests(source.today)
    model_drafts = shop.draft(warehouse, *STAGED) | shop.draft(
        warehouse, "int_order_lines", *MARTS
    )
    results = store_results(warehouse, quality_report(shop, tests, stored=True), run_id)
    if failed_tests := [
        row.test_name for row in results.filter("status = 'FAIL'").collect()
    ]:
        raise FailedTestsError(", ".join(failed_tests))
    for name, table in raw_tables.items():
        table.commit(drafts[name])
    shop.commit(warehouse, model_drafts)
    store_dictionary(warehouse, tests)

    published = (
        RELATIONS["int_order_lines"]
        .table(warehouse)
        .read()
        .withColumn("outcome", F.lit(RELEASED))
    )
    revenue = F.when(
        F.col("status") == "completed", F.col("line_revenue_usd").cast(MONEY_TYPE)
    ).alias("revenue")
    lines = union_all(
        df.select("order_date", "outcome", revenue) for df in (published, invalid_lines)
    )
    metrics = F.count("*").alias("order_lines"), F.sum("revenue").alias("revenue_usd")
    return decimals_to_doubles(lines.groupBy("order_date", "outcome").agg(*metrics))
