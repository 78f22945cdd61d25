"""Audit data quality defects in the raw extracts and how staging handles them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.choice import is_true
from trustmart.functions.dates import day_of
from trustmart.functions.money import ratio
from trustmart.functions.parsing import read_money
from trustmart.functions.text import email_key, nonblank
from trustmart.models import staging
from trustmart.models.shop import Shop
from trustmart.operators import dedupe
from trustmart.operators.cleaning import first_failed_rule
from trustmart.operators.joins import filter_by_keys, union_all
from trustmart.session import run_concurrently, scratch_table, create_small_df
from trustmart.sources.warehouse import Warehouse

PROFILE_COLUMNS = (
    "order_rows",
    "customer_rows",
    "product_rows",
    "duplicate_lines",
    "duplicate_emails",
    "duplicate_products",
    "missing_emails",
    "missing_categories",
    "negative_quantities",
    "bad_timestamps",
    "lines_without_customer",
    "first_day",
    "last_day",
)


def _count_duplicates(key: Column | str) -> Column:
    return F.count(key) - F.count_distinct(key)


def defect_profile(
    raw_orders: DataFrame, raw_customers: DataFrame, raw_products: DataFrame
) -> DataFrame:
    """Return a single row with the row counts, date range and known defect counts of the raw extracts."""
    metric_dfs = [
        staging.clean_orders(raw_orders).agg(
            F.count("*").alias("order_rows"),
            F.count_if(F.col("quantity") < 0).alias("negative_quantities"),
            F.count_if(F.isnull("created_at")).alias("bad_timestamps"),
            F.count_if(F.isnull("customer_id")).alias("lines_without_customer"),
            day_of(F.min("created_at")).alias("first_day"),
            day_of(F.max("created_at")).alias("last_day"),
        ),
        # Count duplicates separately so that only the IDs of the largest table are shuffled.
        raw_orders.agg(_count_duplicates("order_line_id").alias("duplicate_lines")),
        raw_customers.agg(
            F.count("*").alias("customer_rows"),
            _count_duplicates(email_key("email")).alias("duplicate_emails"),
            F.count_if(email_key("email").isNull()).alias("missing_emails"),
        ),
        raw_products.agg(
            F.count("*").alias("product_rows"),
            _count_duplicates("product_id").alias("duplicate_products"),
            F.count_if(nonblank("category").isNull()).alias("missing_categories"),
        ),
    ]
    return union_all(metric_dfs).agg(
        *[F.max(name).alias(name) for name in PROFILE_COLUMNS]
    )


def _get_rejected_rows(
    df: DataFrame, keys: dedupe.Keys, order_by: list[Column], rules: dict[str, Column]
) -> DataFrame:
    """Return the raw records that fail a rule, with their ``reason``. Rules may use the dedup flag ``survives``."""
    flagged_df = dedupe.mark_first(
        df, keys, [*order_by, F.asc("delivered")], "survives"
    )
    return flagged_df.select(
        "delivered.*", first_failed_rule(rules).alias("reason")
    ).filter(F.isnotnull("reason"))


def _with_raw_record(raw: DataFrame) -> DataFrame:
    return raw.withColumn("delivered", F.struct(*raw.columns))


def removed_orders(raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the raw order rows that staging rejects, each with its reason, and all possible reasons."""
    is_invalid = first_failed_rule(staging.order_validation_rules()).isNotNull()
    by_line = staging.clean_orders(raw).groupBy("order_line_id")
    candidate_keys_df = by_line.agg(
        ((F.count("*") > 1) | F.bool_or(is_invalid)).alias("loses_a_row")
    ).filter("loses_a_row")
    # Most lines are unique and valid, so rank only the duplicated or invalid ones.
    candidates_df = filter_by_keys(
        raw, scratch_table(candidate_keys_df.select("order_line_id"))
    )
    rules = {"duplicate": F.col("survives"), **staging.order_validation_rules()}
    order_by = dedupe.latest_first("created_at", staging.ORDER_TIEBREAKERS)
    return _get_rejected_rows(
        staging.clean_orders(_with_raw_record(candidates_df)),
        ["order_line_id"],
        order_by,
        rules,
    ), list(rules)


def removed_customers(raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the raw customer rows that staging rejects, each with its reason, and all possible reasons."""
    rules = {"duplicate_email": F.col("survives")}
    keys = dedupe.account_grouping_keys("email", "customer_id")
    order_by = dedupe.ascending_nulls_last(["signup_date", "customer_id"])
    return _get_rejected_rows(
        staging.clean_customers(_with_raw_record(raw)), keys, order_by, rules
    ), list(rules)


def removed_products(raw: DataFrame) -> tuple[DataFrame, list[str]]:
    """Return the raw product rows that staging rejects, each with its reason, and all possible reasons."""
    rules = {
        "missing_product_id": F.isnotnull("product_id"),
        "duplicate": F.col("survives"),
    }
    order_by = dedupe.highest_price_first("unit_price_raw", staging.PRODUCT_TIEBREAKERS)
    return _get_rejected_rows(
        _with_raw_record(raw), ["product_id"], order_by, rules
    ), list(rules)


_REMOVED_ROW_FINDERS = {
    "raw_orders": removed_orders,
    "raw_customers": removed_customers,
    "raw_products": removed_products,
}


def cleaning_audit(shop: Shop, warehouse: Warehouse) -> DataFrame:
    """Quarantine the rows that staging rejects and return row counts by outcome for each raw table."""

    def audit_table(table_name: str) -> list[tuple]:
        rejected_df, reasons = _REMOVED_ROW_FINDERS[table_name](shop[table_name])
        quarantine = warehouse.table("quarantine", table_name)
        quarantine.replace(rejected_df)
        total = shop[table_name].count()
        counts = dict.fromkeys(reasons, 0) | dict(
            quarantine.read().groupBy("reason").count().collect()
        )
        counts["kept"] = total - sum(counts.values())
        return [
            (table_name, outcome, count, total) for outcome, count in counts.items()
        ]

    report_rows = [
        row
        for table_rows in run_concurrently(
            warehouse.spark, audit_table, _REMOVED_ROW_FINDERS
        )
        for row in table_rows
    ]
    outcomes_df = create_small_df(
        warehouse.spark,
        report_rows,
        "table_name string, outcome string, row_count long, total long",
    )
    return outcomes_df.withColumn("share", ratio("row_count", "total")).drop("total")


def catalog_price_conflicts(raw_products: DataFrame) -> DataFrame:
    """Return products with conflicting prices, flagging whether string ordering kept the highest price."""
    price = read_money("unit_price_raw")
    return (
        raw_products.filter(F.isnotnull("product_id"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("row_count"),
            F.min(price).alias("lowest_price_usd"),
            F.max(price).alias("highest_price_usd"),
            read_money(F.max("unit_price_raw")).alias("kept_price_usd"),
        )
        .filter(F.col("lowest_price_usd") < F.col("highest_price_usd"))
        .withColumn(
            "kept_is_highest",
            is_true(F.col("kept_price_usd") == F.col("highest_price_usd")),
        )
    )
