"""Monitor the order stream for days whose on-time volume deviates from the trailing average."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trustmart.functions.dates import day_of, days_between
from trustmart.functions.money import ratio
from trustmart.incremental.ledger import LAYER, day_label
from trustmart.models.lines import recognized_lines
from trustmart.models.staging import clean_orders, order_validation_rules
from trustmart.operators.cleaning import filter_valid_rows
from trustmart.operators.series import fill_missing_days
from trustmart.quality.health import VOLUME, trailing_average
from trustmart.sources.tables import Table
from trustmart.sources.warehouse import Warehouse
from trustmart.streaming.landing import LandingZone

MAX_DELIVERY_LAG_DAYS = 2


def filter_on_time_sales(raw_orders: DataFrame) -> DataFrame:
    """Return the date and line id of each valid, completed event delivered within ``MAX_DELIVERY_LAG_DAYS``."""
    sales = recognized_lines(
        filter_valid_rows(clean_orders(raw_orders), order_validation_rules())
    )
    is_on_time = days_between("created_at", "extract_date").between(
        0, MAX_DELIVERY_LAG_DAYS
    )
    on_time_sales = sales.filter(is_on_time & F.isnotnull("order_line_id"))
    return on_time_sales.select(day_of("created_at").alias("date_day"), "order_line_id")


def classify_daily_volume(daily_counts: DataFrame) -> DataFrame:
    """Assign a volume status to every day in the date range from its ``order_lines``; missing days count as 0."""
    return (
        fill_missing_days(daily_counts, "date_day")
        .withColumn("trailing_avg", trailing_average("order_lines"))
        .fillna({"order_lines": 0})
        .withColumn("ratio", ratio("order_lines", "trailing_avg"))
        .withColumn("status", VOLUME.status(F.col("ratio")))
    )


def get_volume_status_table(warehouse: Warehouse) -> Table:
    """Return the table of daily volume statuses."""
    return warehouse.table("audit", "volume_alerts")


def _count_in(warehouse: Warehouse, sales: DataFrame, batch: str) -> None:
    """Append new lines, deduplicated per day, then recount the affected days and refresh the status table."""
    seen_lines = warehouse.table(
        LAYER, "timely_lines", day_label("date_day"), shared=True
    )
    days = seen_lines.partitions_of(sales)
    status_table = get_volume_status_table(warehouse)
    seen_lines.append(
        (
            sales.subtract(seen_lines.read(days))
            if seen_lines.exists()
            else sales.distinct()
        ),
        batch,
    )
    counts = (
        seen_lines.read(days).groupBy("date_day").agg(F.count("*").alias("order_lines"))
    )
    if status_table.exists():
        counts = (
            status_table.read()
            .filter("order_lines > 0")
            .select(*counts.columns)
            .unionByName(counts)
        )
    daily_counts = counts.groupBy("date_day").agg(
        F.max("order_lines").alias("order_lines")
    )
    status_table.replace(classify_daily_volume(daily_counts), batch=batch)


def monitor_order_volume(landing: LandingZone, warehouse: Warehouse) -> StreamingQuery:
    """Start a stream that updates the daily volume statuses from extracts arriving in any order.

    Files can arrive arbitrarily late, so a watermark cannot safely expire a day's state. Each day's lines are
    stored in a table instead, and a micro-batch reads only the date partitions that it affects.
    """
    sales = filter_on_time_sales(landing.read(warehouse.spark, "raw_orders"))
    return landing.follow(
        sales, warehouse, "volume_alerts", partial(_count_in, warehouse)
    )
