"""Reports of the revenue at risk from each feed quality issue, for data owners to act on."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustmart.functions.dates import day_of, days_between
from trustmart.functions.money import exact_column_name, line_amount, ratio, sum_or_zero
from trustmart.models.lines import (
    with_line_revenue_at_daily_rates,
    with_line_revenue,
    recognized_lines,
)
from trustmart.models.staging import EXACT_PRICE, stg_orders
from trustmart.operators.currency import daily_rates
from trustmart.operators.joins import enrich_with_dimension, lookup_join
from trustmart.policy import USD_RATES
from trustmart.session import create_small_df

# Maximum price deviation, on a log10 scale, expected from an ordinary discount or price change.
_NORMAL_DRIFT_THRESHOLD = 0.15


def revenue_completeness(raw_orders: DataFrame, last_settled_day: date) -> DataFrame:
    """Return the cumulative share of final order lines and revenue delivered, by delay in days.

    The delay is measured to the first delivery of a line's final version. Days after ``last_settled_day`` are
    excluded, because their late-arriving lines are still outstanding and the delay would be understated.
    """
    sales_df = recognized_lines(
        with_line_revenue(stg_orders(raw_orders, keep=["extract_date"]))
    )
    delay = F.greatest(days_between("order_date", "extract_date"), F.lit(0))
    by_delay_df = (
        sales_df.filter(F.col("order_date") <= day_of(last_settled_day))
        .groupBy(delay.alias("delay_days"))
        .agg(
            F.count("*").alias("order_lines"),
            sum_or_zero("line_revenue_usd").alias("revenue_usd"),
        )
    )
    cumulative_window = Window.orderBy("delay_days")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    totals = {
        "lines_delivered": F.sum("order_lines"),
        "revenue_delivered": F.sum("revenue_usd"),
    }
    return by_delay_df.withColumns(
        {
            name: ratio(total.over(cumulative_window), total.over(full_window))
            for name, total in totals.items()
        }
    )


def rate_gaps(orders: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Aggregate sales for each gap in the daily FX rates, keyed by currency and the preceding ``last_rate_date``.

    Currency codes that are neither accepted nor ever quoted are excluded; the data tests report them as feed errors.
    """
    accepted_currencies_df = create_small_df(
        orders.sparkSession, zip(USD_RATES), "currency string"
    )
    foreign_currencies_df = (
        daily_rates(fx_rates)
        .select("currency")
        .union(accepted_currencies_df)
        .filter("currency <> 'USD'")
        .distinct()
    )
    return (
        with_line_revenue_at_daily_rates(
            lookup_join(
                recognized_lines(orders),
                foreign_currencies_df,
                ["currency"],
                "left_semi",
            ),
            fx_rates,
            carry=True,
        )
        .filter(~F.col("rate_date").eqNullSafe(F.col("order_date")))
        .groupBy("currency", F.col("rate_date").alias("last_rate_date"))
        .agg(
            F.min("order_date").alias("first_sale"),
            F.max("order_date").alias("last_sale"),
            F.count("*").alias("order_lines"),
            F.sum(line_amount(F.col("quantity"), F.col(EXACT_PRICE))).alias(
                "amount_in_currency"
            ),
            F.sum("line_revenue_usd").alias("usd_at_last_rate"),
        )
    )


def find_price_outliers(
    lines: DataFrame, products: DataFrame, factor: int
) -> DataFrame:
    """Return the recognized lines priced more than ``factor`` times above or below the list price.

    Staging does not reject these lines. ``finding`` is ``free_line`` for a zero price, which may be intentional,
    ``misplaced_point`` for a price off by roughly a power of ten, and ``unexplained`` otherwise.
    """
    list_price_columns = {
        "unit_price_usd": "list_price_usd",
        exact_column_name("unit_price_usd"): "list_digits",
    }
    enriched_df = enrich_with_dimension(
        recognized_lines(lines), products, "product_id", list_price_columns
    )
    price_ratio = ratio("unit_price_usd", "list_price_usd")
    log_ratio = F.log10(price_ratio)
    is_decimal_shift = F.abs(log_ratio - F.round(log_ratio)) <= _NORMAL_DRIFT_THRESHOLD
    finding = (
        F.when(price_ratio == 0, "free_line")
        .when(is_decimal_shift, "misplaced_point")
        .otherwise("unexplained")
    )
    return enriched_df.filter(~price_ratio.between(1 / factor, factor)).select(
        "order_line_id",
        "order_date",
        "product_id",
        "currency",
        "unit_price_usd",
        "list_price_usd",
        price_ratio.alias("price_ratio"),
        (
            F.col("line_revenue_usd")
            - line_amount(F.col("quantity"), F.col("list_digits"))
        ).alias("excess_usd"),
        finding.alias("finding"),
    )


def orphan_causes(
    lines: DataFrame,
    raw_customers: DataFrame,
    customers: DataFrame,
    snapshots: DataFrame,
) -> DataFrame:
    """Return each customer ID that has sales but no staged account, with the cause and the revenue at risk.

    The cause is ``merged_account`` if the ID is still in the CRM, ``closed_account`` if it appears only in an
    earlier snapshot, and ``never_seen`` otherwise.
    """
    crm_ids_df = raw_customers.select("customer_id", F.lit(True).alias("is_in_crm"))
    last_seen_df = snapshots.groupBy("customer_id").agg(
        F.max("extract_date").alias("last_dump")
    )
    cause = F.when(F.col("is_in_crm"), "merged_account").when(
        F.isnotnull("last_dump"), "closed_account"
    )
    return (
        recognized_lines(lines)
        .filter(F.isnotnull("customer_id"))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_lines"),
            sum_or_zero("line_revenue_usd").alias("revenue_usd"),
            F.max("order_date").alias("last_order_date"),
        )
        .join(customers, "customer_id", "left_anti")
        .join(crm_ids_df, "customer_id", "left")
        .join(last_seen_df, "customer_id", "left")
        .withColumn("cause", cause.otherwise("never_seen"))
        .drop("is_in_crm")
    )
