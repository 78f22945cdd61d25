"""Staging models: the canonical definitions of order lines, customers and products.

With ``strict``, a non-blank value that cannot be parsed raises ``UnparseableValueError``
instead of becoming null.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.money import exact_column_name
from trustmart.functions.parsing import FEED_TIMESTAMP_FORMATS, TimestampFormat
from trustmart.operators import cleaning
from trustmart.operators.currency import EXACT_RATE, convert_currency
from trustmart.operators.dedupe import (
    dedupe_accounts,
    dedupe_catalog,
    dedupe_latest_event,
    account_grouping_keys,
    find_duplicate_keys,
)
from trustmart.operators.joins import split_by_bitmap
from trustmart.policy import UNCATEGORIZED, UNKNOWN_COUNTRY, USD_RATES
from trustmart.session import scratch_table
from trustmart.sources.inputs import (
    CUSTOMER_DATE_TYPES,
    CUSTOMER_FIELDS,
    ORDER_NUMERIC_TYPES,
    PRODUCT_FIELDS,
    PRODUCT_PRICE_TYPES,
)

EXACT_PRICE = exact_column_name("unit_price")

# Deduplication tiebreakers, in priority order, for events with equal timestamps and catalog rows with equal prices.
ORDER_TIEBREAKERS = (
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    EXACT_PRICE,
    "currency",
    "status",
)
PRODUCT_TIEBREAKERS = ("sku", "product_name", "category")

STAGED_ORDER_COLUMNS = (
    "order_line_id",
    "order_id",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price",
    "unit_price_usd",
    "currency",
    "status",
    "created_at",
    EXACT_PRICE,
    EXACT_RATE,
)


def clean_orders(
    raw: DataFrame, layouts: Sequence[TimestampFormat] = FEED_TIMESTAMP_FORMATS
) -> DataFrame:
    """Normalise and cast order event columns. No rows are dropped, and ``order_line_id`` is left unchanged."""
    return (
        raw.transform(cleaning.blank_to_null, ["order_id", "customer_id", "product_id"])
        .transform(cleaning.normalize_text, {"currency": "upper", "status": "lower"})
        .transform(cleaning.cast_columns, ORDER_NUMERIC_TYPES)
        .transform(cleaning.parse_timestamps, "created_at", layouts)
    )


def order_validation_rules() -> dict[str, Column]:
    """Return the predicates a cleaned order event must satisfy, keyed by rejection reason."""
    return {
        "missing_order_id": F.isnotnull("order_id"),
        "bad_timestamp": F.isnotnull("created_at"),
        "bad_quantity": F.col("quantity") > 0,
        "bad_price": F.col("unit_price") >= 0,
    }


def validate_and_price_orders(
    latest_events: DataFrame,
    rates: Mapping[str, Decimal] = USD_RATES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Validate each line's latest event and convert its price to USD. ``keep`` lists extra passthrough columns."""
    return (
        latest_events.transform(cleaning.filter_valid_rows, order_validation_rules())
        .transform(convert_currency, "unit_price", "currency", rates)
        .select(*STAGED_ORDER_COLUMNS, *keep)
    )


def stg_orders(
    raw: DataFrame,
    rates: Mapping[str, Decimal] = USD_RATES,
    layouts: Sequence[TimestampFormat] = FEED_TIMESTAMP_FORMATS,
    strict: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one row per valid order line, priced in USD.

    Deduplication runs before validation, so an invalid correction drops the line
    rather than leaving a stale version in the output.
    """
    if strict:
        cleaning.require_parseable(raw, ORDER_NUMERIC_TYPES)
    latest_events = dedupe_latest_event(
        clean_orders(raw, layouts),
        "order_line_id",
        "created_at",
        [*ORDER_TIEBREAKERS, *keep],
    )
    return validate_and_price_orders(latest_events, rates, keep)


def stg_orders_in_place(raw: DataFrame) -> DataFrame:
    """Return the same rows as :func:`stg_orders`, shuffling only potential duplicates.

    Line IDs are counted eagerly. Each action on the result re-parses the feed, so this is best for single-pass jobs.
    """
    duplicate_candidates, unique_rows = split_by_bitmap(
        raw, scratch_table(find_duplicate_keys(raw, "order_line_id"))
    )
    return validate_and_price_orders(
        cleaning.with_pushdown_barrier(clean_orders(unique_rows))
    ).unionByName(stg_orders(duplicate_candidates))


def clean_customers(raw: DataFrame) -> DataFrame:
    """Normalise and cast customer account columns. No rows are dropped."""
    return (
        raw.transform(cleaning.normalize_email)
        .transform(cleaning.normalize_text, {"first_name": "keep", "last_name": "keep"})
        .transform(cleaning.fill_missing_labels, {"country": UNKNOWN_COUNTRY})
        .transform(cleaning.cast_columns, CUSTOMER_DATE_TYPES)
    )


def stg_customers(
    raw: DataFrame, strict: bool = False, within: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate accounts by email, keeping the earliest signup. Accounts without an email are all retained.

    To stage multiple CRM extracts at once, pass the column that identifies each extract in ``within``.
    """
    if strict:
        cleaning.require_parseable(raw, CUSTOMER_DATE_TYPES)
    deduplicated = dedupe_accounts(
        clean_customers(raw), "email", "signup_date", "customer_id", within
    )
    return deduplicated.select(*CUSTOMER_FIELDS, *within)


def stg_customers_in_place(raw: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Return the same rows as :func:`stg_customers`, shuffling only potential duplicates.

    Email hashes are counted eagerly. Hash collisions are safe because deduplication compares the actual emails.
    """
    match_hash = F.xxhash64(*within, *account_grouping_keys("email", "customer_id"))
    hashed = cleaning.normalize_email(raw).withColumn("_match", match_hash)
    duplicate_candidates, unique_rows = split_by_bitmap(
        hashed, scratch_table(find_duplicate_keys(hashed, "_match"))
    )
    unique_customers = cleaning.with_pushdown_barrier(
        clean_customers(unique_rows).select(*CUSTOMER_FIELDS, *within)
    )
    return unique_customers.unionByName(
        stg_customers(duplicate_candidates, within=within)
    )


def clean_products(raw: DataFrame) -> DataFrame:
    """Normalise catalog rows and parse the raw price string into ``unit_price_usd``."""
    return (
        raw.transform(cleaning.blank_to_null, ["sku"])
        .transform(cleaning.normalize_text, {"product_name": "keep"})
        .transform(cleaning.fill_missing_labels, {"category": UNCATEGORIZED})
        .transform(cleaning.parse_money, "unit_price_raw")
        .withColumnsRenamed(
            {
                "unit_price_raw": "unit_price_usd",
                exact_column_name("unit_price_raw"): exact_column_name(
                    "unit_price_usd"
                ),
            }
        )
    )


def stg_products(
    raw: DataFrame, compare: str = "text", strict: bool = False
) -> DataFrame:
    """Deduplicate products, keeping the row with the highest price, compared as ``text`` or ``numeric``."""
    if strict:
        cleaning.require_parseable(raw, PRODUCT_PRICE_TYPES)
    catalog = raw.select(*PRODUCT_FIELDS)
    return clean_products(
        dedupe_catalog(
            catalog, "product_id", "unit_price_raw", PRODUCT_TIEBREAKERS, compare
        )
    )
