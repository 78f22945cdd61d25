"""Monitor the order feed for timeliness and distribution drift."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmart.functions.dates import days_between, month_of
from trustmart.functions.money import ratio
from trustmart.functions.parsing import FEED_TIMESTAMP_FORMATS, read_timestamp
from trustmart.models.staging import clean_orders
from trustmart.operators.series import fill_missing_days

DRIFT_COLUMNS = ("currency", "status", "quantity", "product_id")


def _first_deliveries(raw_orders: DataFrame) -> DataFrame:
    """Count the rows in each extract whose line ID appears in no earlier extract."""
    return (
        raw_orders.filter(F.isnotnull("order_line_id"))
        .groupBy("order_line_id", "extract_date")
        .count()
        .groupBy("order_line_id")
        .agg(
            F.min("extract_date").alias("first_seen"),
            F.min_by("count", "extract_date").alias("rows"),
        )
        .groupBy(F.col("first_seen").alias("extract_date"))
        .agg(F.sum("rows").alias("first_time_rows"))
    )


def delivery_report(raw_orders: DataFrame) -> DataFrame:
    """Count the rows delivered per calendar day, by timestamp format, along with resent and late rows."""
    format_names = [fmt.name for fmt in FEED_TIMESTAMP_FORMATS]
    parsed_df = raw_orders.withColumns(
        {
            fmt.name: read_timestamp("created_at", [fmt])
            for fmt in FEED_TIMESTAMP_FORMATS
        }
    )
    delay = days_between(F.coalesce(*format_names), "extract_date")
    daily_df = parsed_df.groupBy("extract_date").agg(
        F.count("*").alias("row_count"),
        *[F.count(name).alias(f"{name}_rows") for name in format_names],
        F.count_if(delay.isNull()).alias("unreadable_rows"),
        F.count("order_line_id").alias("identified_rows"),
        F.count_if(delay > 0).alias("late_rows"),
        F.max(F.when(delay > 0, delay)).alias("max_delay_days"),
    )
    report_df = daily_df.join(
        _first_deliveries(raw_orders), "extract_date", "left"
    ).withColumn(
        "resent_rows",
        F.col("identified_rows") - F.coalesce("first_time_rows", F.lit(0)),
    )
    count_columns = [
        "row_count",
        *[f"{name}_rows" for name in format_names],
        "unreadable_rows",
        "resent_rows",
        "late_rows",
    ]
    return fill_missing_days(
        report_df.select("extract_date", *count_columns, "max_delay_days"),
        "extract_date",
    ).fillna(0, count_columns)


def _with_previous_month(
    counts_df: DataFrame, keys: Sequence[str], name: str
) -> DataFrame:
    """Return the current and previous month's ``count`` per key as ``name`` and ``<name>_before``, 0 if missing."""
    month = F.col("extract_month")
    count = F.col("count")
    zero = F.lit(0).cast("long")
    stacked = F.stack(F.lit(2), month, count, zero, F.add_months(month, 1), zero, count)
    return (
        counts_df.select(*keys, stacked.alias("month", "now", "before"))
        .groupBy(F.col("month").alias("extract_month"), *keys)
        .agg(F.sum("now").alias(name), F.sum("before").alias(f"{name}_before"))
    )


def feed_drift(
    raw_orders: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute the month-over-month total variation distance of each column's distribution of cleaned values."""
    cleaned_df = clean_orders(raw_orders).select(
        month_of("extract_date").alias("extract_month"),
        *[F.col(name).cast("string") for name in columns],
    )
    unpivoted_df = cleaned_df.unpivot(
        "extract_month", list(columns), "column_name", "value"
    )
    value_counts_df = _with_previous_month(
        unpivoted_df.groupBy(*unpivoted_df.columns).count(),
        ["column_name", "value"],
        "rows",
    )
    monthly_totals_df = _with_previous_month(
        cleaned_df.groupBy("extract_month").count(), [], "total"
    )

    # Use a common denominator for the proportions so that the sum is over integers and stays exact.
    total, previous_total = (
        F.col(name).cast("decimal(18,0)") for name in ("total", "total_before")
    )
    abs_diff = F.abs(F.col("rows") * previous_total - F.col("rows_before") * total)
    comparable_months_df = monthly_totals_df.filter("total > 0 AND total_before > 0")
    return (
        value_counts_df.join(F.broadcast(comparable_months_df), "extract_month")
        .groupBy("extract_month", "column_name")
        .agg(
            ratio(F.sum(abs_diff), F.max(total * previous_total) * 2).alias("distance"),
            F.count_if(F.col("rows_before") == 0).alias("new_values"),
            F.count_if(F.col("rows") == 0).alias("gone_values"),
        )
    )
