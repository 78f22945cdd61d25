"""Health checks that detect stale, incomplete or null-heavy data even when the job succeeds.

A metric is a single-row DataFrame with ``metric_value`` and ``detail`` columns. To add a check, pass
``[*STANDARD_CHECKS, HealthCheck(...)]``.
"""

import math
import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.dates import day_of, days_between
from trustmart.functions.money import ratio, sum_or_zero
from trustmart.models.lines import recognized_lines, with_customer
from trustmart.models.shop import Shop
from trustmart.operators.joins import union_all
from trustmart.operators.series import day_range_window, fill_missing_days
from trustmart.sources.tables import Table
from trustmart.sources.warehouse import Warehouse

TRAILING_DAYS = 28


@dataclass(frozen=True)
class HealthCheck:
    """A metric and its inclusive bounds. The check fails if the metric is null."""

    name: str
    measure: Callable[[Shop], DataFrame]
    low: float = -math.inf
    high: float = math.inf

    def status(self, value: Column) -> Column:
        return F.when(value.between(self.low, self.high), "PASS").otherwise("FAIL")

    def reason(self, value: Column) -> Column:
        bounds = {"at least": self.low, "at most": self.high}
        allowed_range = " and ".join(
            f"{label} {bound:g}"
            for label, bound in bounds.items()
            if math.isfinite(bound)
        )
        message = F.format_string(f"%.4f, must be {allowed_range or 'known'}", value)
        return F.when(value.isNull(), "nothing to measure").otherwise(message)


def _metric(df: DataFrame, value: Column, detail: Column | str) -> DataFrame:
    return df.agg(
        value.cast("double").alias("metric_value"), F.lit(detail).alias("detail")
    )


def freshness_days_stale(daily_df: DataFrame, today: date) -> DataFrame:
    """Return the number of days since the latest day with revenue."""
    latest_date = F.max("date_day")
    detail = F.concat_ws(
        " ", F.lit("days since the latest revenue day"), latest_date.cast("string")
    )
    return _metric(daily_df, days_between(latest_date, today), detail)


def volume_latest_vs_trailing_avg(
    daily_df: DataFrame, days: int = TRAILING_DAYS
) -> DataFrame:
    """Return the ratio of the latest day's ``order_lines`` to the trailing average, to detect partial extracts."""
    with_age_df = daily_df.withColumn(
        "age", days_between("date_day", daily_df.select(F.max("date_day")).scalar())
    )
    age = F.col("age")
    line_count = F.col("order_lines")
    value = ratio(
        F.max(F.when(age == 0, line_count)),
        F.avg(F.when(age.between(1, days), line_count)),
    )
    return _metric(
        with_age_df, value, f"lines on the latest day over their {days}-day mean"
    )


def null_rate(df: DataFrame, column: str) -> DataFrame:
    """Return the fraction of rows in which ``column`` is null."""
    return _metric(
        df,
        ratio(F.count_if(F.isnull(column)), F.count("*")),
        f"share of rows without {column}",
    )


def orphan_order_rate(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return the fraction of order lines, in any status, with no matching customer."""
    per_customer_df = with_customer(lines.groupBy("customer_id").count(), customers)
    orphan_count = sum_or_zero(F.when(F.col("is_orphan_order"), F.col("count")))
    return _metric(
        per_customer_df,
        ratio(orphan_count, F.sum("count")),
        "share of lines that are orphans",
    )


FRESHNESS = HealthCheck(
    "freshness_days_stale",
    lambda shop: freshness_days_stale(shop.mart_daily_revenue, shop.today),
    high=2,
)
VOLUME = HealthCheck(
    "volume_latest_vs_trailing_avg",
    lambda shop: volume_latest_vs_trailing_avg(shop.mart_daily_revenue),
    0.5,
    2,
)
NULL_REVENUE = HealthCheck(
    "null_rate_revenue",
    lambda shop: null_rate(shop.mart_daily_revenue, "revenue_usd"),
    high=0,
)
NULL_EMAIL = HealthCheck(
    "null_rate_customer_email",
    lambda shop: null_rate(shop.mart_customer_lifetime_value, "email"),
    high=0.15,
)
ORPHANS = HealthCheck(
    "orphan_order_rate",
    lambda shop: orphan_order_rate(shop.priced_lines, shop.stg_customers),
    high=0.05,
)
STANDARD_CHECKS = (FRESHNESS, VOLUME, NULL_REVENUE, NULL_EMAIL, ORPHANS)


def health_report(
    shop: Shop, checks: Iterable[HealthCheck] = STANDARD_CHECKS
) -> DataFrame:
    """Return one result row per check, with the run timestamp."""
    value = F.col("metric_value").cast("double")
    return union_all(
        check.measure(shop).select(
            F.lit(check.name).alias("check_name"),
            F.localtimestamp().alias("checked_at"),
            check.status(value).alias("status"),
            value.alias("metric_value"),
            F.concat_ws(" | ", "detail", check.reason(value)).alias("details"),
        )
        for check in checks
    )


def health_log(warehouse: Warehouse) -> Table:
    """Return the audit table that stores every check result with its ``run_id``."""
    return warehouse.table("audit", "health_report")


def append_health_log(
    warehouse: Warehouse, report_df: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Append a report to the log, creating the table if needed, and return this run's logged rows.

    The append is idempotent per ``run_id``, so a restarted run adds no duplicates.
    """
    run_id = run_id or uuid.uuid4().hex
    log = health_log(warehouse)
    log.append(report_df.withColumn("run_id", F.lit(run_id)), batch=run_id)
    return log.read().filter(F.col("run_id") == run_id).drop("run_id")


def trailing_average(column: Column | str) -> Column:
    """Average a daily series over the four weeks before each ``date_day``, ignoring days without a value."""
    return F.avg(column).over(day_range_window("date_day", -TRAILING_DAYS, -1))


def line_counts() -> list[Column]:
    """Return the order line aggregates used to compute the standard metrics."""
    is_completed = F.col("status") == "completed"
    return [
        F.count("*").alias("lines"),
        F.count_if("is_orphan_order").alias("orphans"),
        F.count_if(is_completed).alias("completed"),
        F.count_if(is_completed & F.isnotnull("line_revenue_usd")).alias("priced"),
    ]


def buyer_counts() -> list[Column]:
    """Return the buyer aggregates used to compute the standard metrics."""
    return [
        F.count("*").alias("buyers"),
        F.count_if(F.isnull("email")).alias("buyers_without_email"),
    ]


def _daily_health_counts(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return daily line and buyer counts. Each buyer is counted on the day of their first purchase."""
    line_counts_df = lines.groupBy(F.col("order_date").alias("date_day")).agg(
        *line_counts()
    )
    buyer_counts_df = (
        recognized_lines(lines)
        .groupBy("customer_id")
        .agg(F.min("order_date").alias("date_day"))
        .join(customers, "customer_id")
        .groupBy("date_day")
        .agg(*buyer_counts())
    )
    return line_counts_df.join(buyer_counts_df, "date_day", "left")


def health_history(
    lines: DataFrame, customers: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Reconstruct the standard check results as of the morning after each day in the range.

    ``lines`` must have ``is_orphan_order``. It is aggregated to daily counts once, and past reports are derived from
    running totals. Each result includes the ``last_sales_day`` to date and its trailing average, ``usual_lines``.
    """
    counts_df = _daily_health_counts(
        lines.filter(F.col("order_date") <= day_of(last_day)), customers
    )
    volume = F.nullif("completed", F.lit(0))
    daily_df = fill_missing_days(
        counts_df, "date_day", covering=(first_day, last_day)
    ).withColumn("usual_lines", trailing_average(volume))
    cumulative_window = day_range_window("date_day")
    has_orders = F.col("completed") > 0
    sales_day = F.when(has_orders, F.struct("date_day", "completed", "usual_lines"))
    latest = F.col("latest")
    unpriced_days = F.count_if(has_orders & (F.col("priced") == 0))
    metrics = {
        FRESHNESS: (days_between(latest["date_day"], "date_day") + 1).cast("double"),
        VOLUME: ratio(latest["completed"], latest["usual_lines"]),
        NULL_REVENUE: ratio(
            unpriced_days.over(cumulative_window),
            F.count_if(has_orders).over(cumulative_window),
        ),
        NULL_EMAIL: ratio(
            F.sum("buyers_without_email").over(cumulative_window),
            F.sum("buyers").over(cumulative_window),
        ),
        ORPHANS: ratio(
            F.sum("orphans").over(cumulative_window),
            F.sum("lines").over(cumulative_window),
        ),
    }
    check_results = [
        F.struct(
            F.lit(check.name).alias("check_name"),
            F.col(check.name).alias("metric_value"),
            check.status(F.col(check.name)).alias("status"),
        )
        for check in metrics
    ]
    context_columns = [
        latest["date_day"].alias("last_sales_day"),
        latest["usual_lines"].alias("usual_lines"),
    ]
    return (
        daily_df.withColumn(
            "latest", F.last(sales_day, ignorenulls=True).over(cumulative_window)
        )
        .withColumns({check.name: value for check, value in metrics.items()})
        .filter(F.col("date_day") >= day_of(first_day))
        .select(
            F.col("date_day").alias("data_day"),
            F.inline(F.array(*check_results)),
            *context_columns,
        )
    )
