"""The order-line fact table. Each enrichment is a separate step, so a job runs only the joins it needs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.dates import day_of
from trustmart.functions.money import converted_price, line_amount
from trustmart.models.staging import EXACT_PRICE
from trustmart.operators.currency import EXACT_RATE, convert_currency_daily, daily_rates
from trustmart.operators.joins import enrich_with_dimension

FACT_COLUMNS = (
    "order_line_id",
    "order_id",
    "order_date",
    "customer_id",
    "product_id",
    "quantity",
    "unit_price_usd",
    "currency",
    "status",
    "line_revenue_usd",
    "customer_country",
    "product_category",
    "product_name",
    "is_orphan_order",
)


def _revenue() -> Column:
    return line_amount(F.col("quantity"), F.col(EXACT_PRICE), F.col(EXACT_RATE))


def with_line_revenue(orders: DataFrame) -> DataFrame:
    """Add ``order_date`` and ``line_revenue_usd``. Revenue uses the price paid, never the catalog price."""
    return orders.withColumns(
        {"order_date": day_of("created_at"), "line_revenue_usd": _revenue()}
    )


def with_line_revenue_at_daily_rates(
    orders: DataFrame, fx_rates: DataFrame, carry: bool = False
) -> DataFrame:
    """Like :func:`with_line_revenue`, but convert prices to USD at the exchange rate on the order date."""
    dated_orders = orders.withColumn("order_date", day_of("created_at"))
    return with_line_revenue(
        convert_currency_daily(
            dated_orders,
            daily_rates(fx_rates),
            "unit_price",
            "currency",
            "order_date",
            carry,
        )
    )


def recognized_lines(
    lines: DataFrame,
    statuses: Sequence[str] = ("completed",),
    attributed_only: bool = False,
) -> DataFrame:
    """Filter to the lines that count as revenue. Refunds are excluded, not subtracted."""
    recognized = lines.filter(F.col("status").isin(*statuses))
    return (
        recognized.filter(~F.col("is_orphan_order")) if attributed_only else recognized
    )


def with_customer(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Add ``customer_country`` and ``is_orphan_order``. Lines with no matching customer still count as revenue."""
    return enrich_with_dimension(
        lines,
        customers,
        "customer_id",
        {"country": "customer_country"},
        "is_orphan_order",
    )


def with_product(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``product_category`` and ``product_name``, which are null for an unknown product."""
    column_mapping = {"category": "product_category", "product_name": "product_name"}
    return enrich_with_dimension(lines, products, "product_id", column_mapping)


def int_order_lines(
    orders: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Enrich all staged lines, regardless of status, with revenue, customer and product columns.

    USD amounts are computed after the joins because shuffling the price and rate moves less data.
    """
    id_columns = ("order_line_id", "order_id", "customer_id", "product_id")
    order_date = day_of("created_at").alias("order_date")
    projected = orders.select(
        "status",
        "currency",
        *id_columns,
        EXACT_PRICE,
        order_date,
        "quantity",
        EXACT_RATE
    )
    usd_columns = {
        "unit_price_usd": converted_price(F.col(EXACT_PRICE), F.col(EXACT_RATE)),
        "line_revenue_usd": _revenue(),
    }
    return (
        with_product(with_customer(projected, customers), products)
        .withColumns(usd_columns)
        .select(*FACT_COLUMNS)
    )
