"""Backfills and restatements of published revenue."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trustmart.functions.choice import is_true
from trustmart.functions.dates import day_of, month_of
from trustmart.functions.money import decimals_to_doubles, sum_or_zero
from trustmart.models import marts
from trustmart.models.lines import (
    with_line_revenue_at_daily_rates,
    with_line_revenue,
    recognized_lines,
)
from trustmart.models.relations import RELATIONS
from trustmart.models.staging import (
    ORDER_TIEBREAKERS,
    validate_and_price_orders,
    clean_orders,
)
from trustmart.operators.dedupe import keep_first, latest_first
from trustmart.sources.warehouse import Warehouse


def backfill_daily_revenue(
    warehouse: Warehouse,
    orders: DataFrame,
    fx_rates: DataFrame,
    first_day: date,
    last_day: date,
) -> DataFrame:
    """Restate a date range of the published daily mart at daily exchange rates and return the updated mart.

    ``rate_basis`` identifies the restated days; all other days are carried over unchanged. The
    update is atomic, so an interrupted backfill can safely be rerun.
    """
    if last_day < first_day:
        raise ValueError(
            f"The range ends on {last_day}, before it starts on {first_day}."
        )
    mart = RELATIONS["mart_daily_revenue"]
    existing_df = mart.table(warehouse).read()
    metadata = mart.table(warehouse).version().notes
    if "rate_basis" not in existing_df.columns:
        existing_df = existing_df.withColumn("rate_basis", F.lit("static"))
    date_range = (day_of(first_day), day_of(last_day))
    lines = with_line_revenue_at_daily_rates(
        orders.filter(day_of("created_at").between(*date_range)), fx_rates
    )
    restated_df = decimals_to_doubles(marts.mart_daily_revenue(lines)).withColumn(
        "rate_basis", F.lit("daily")
    )
    unchanged_df = existing_df.filter(~F.col("date_day").between(*date_range))
    return mart.publish(
        warehouse,
        unchanged_df.unionByName(restated_df, allowMissingColumns=True),
        **metadata,
    )


def revenue_restatements(raw_orders: DataFrame) -> DataFrame:
    """Compare revenue reported at each month end with final revenue, counting added, withdrawn and changed lines.

    The feed is staged once rather than once per month. Events are deduplicated per order line and delivery
    month, and each is valid from its delivery until the first month with a higher-ranked event.
    """
    event_order = latest_first("created_at", ORDER_TIEBREAKERS)
    events = clean_orders(raw_orders).withColumn("delivered", month_of("extract_date"))
    monthly_latest = keep_first(events, ["order_line_id", "delivered"], event_order)
    higher_ranked_window = (
        Window.partitionBy("order_line_id")
        .orderBy(*event_order, "delivered")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    line_versions = monthly_latest.withColumn(
        "beaten", F.min("delivered").over(higher_ranked_window)
    )
    sales = recognized_lines(
        with_line_revenue(
            validate_and_price_orders(line_versions, keep=["delivered", "beaten"])
        )
    )

    month = month_of("order_date")
    revenue = F.col("line_revenue_usd")
    is_final = F.isnull("beaten")
    is_reported = (F.col("delivered") <= month) & ~is_true(F.col("beaten") <= month)
    line_comparison = (
        sales.filter(is_reported | is_final)
        .groupBy("order_line_id", month.alias("order_month"))
        .agg(
            F.max(is_reported).alias("was_reported"),
            F.max(is_final).alias("is_final"),
            F.max(F.when(is_reported, revenue)).alias("reported"),
            F.max(F.when(is_final, revenue)).alias("final"),
        )
    )
    in_report = F.col("was_reported")
    in_final = F.col("is_final")
    return line_comparison.groupBy("order_month").agg(
        sum_or_zero("reported").alias("reported_usd"),
        sum_or_zero("final").alias("final_usd"),
        (sum_or_zero("final") - sum_or_zero("reported")).alias("restated_usd"),
        F.count_if(in_final & ~in_report).alias("added_lines"),
        F.count_if(in_report & ~in_final).alias("withdrawn_lines"),
        F.count_if(
            in_report & in_final & ~F.col("reported").eqNullSafe(F.col("final"))
        ).alias("changed_lines"),
    )
