"""Customer retention and repeat purchase reports.

Order lines are first aggregated to one row per customer and day or month. This bounds each customer's
window partition by the number of periods, even when a reseller heavily skews the data.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from trustmart.functions.choice import is_true
from trustmart.functions.dates import day_of, days_between, month_of, months_between
from trustmart.functions.money import ratio, sum_or_zero
from trustmart.functions.sketches import distinct_sketch
from trustmart.models.lines import recognized_lines
from trustmart.operators.series import day_range_window, fill_missing_days
from trustmart.session import materialize

DORMANT_MONTHS = 12


def _monthly_buyer_revenue(
    lines: DataFrame, customers: DataFrame, end_date: date
) -> DataFrame:
    """Aggregate ``revenue`` per known customer and purchase ``month``, through ``end_date``."""
    return (
        recognized_lines(lines)
        .filter(F.col("order_date") <= day_of(end_date))
        .groupBy("customer_id", month_of("order_date").alias("month"))
        .agg(sum_or_zero("line_revenue_usd").alias("revenue"))
        .join(customers, "customer_id", "left_semi")
    )


def _purchase_days(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each known customer's purchase dates, with their ``country`` and the ``gap`` in days to the next date."""
    next_order_date = F.lead("order_date").over(
        Window.partitionBy("customer_id").orderBy("order_date")
    )
    return (
        recognized_lines(lines)
        .select("customer_id", "order_date")
        .distinct()
        .join(customers.select("customer_id", "country"), "customer_id")
        .withColumn("gap", days_between("order_date", next_order_date))
    )


def cohort_retention(
    lines: DataFrame, customers: DataFrame, end_date: date
) -> DataFrame:
    """Compute monthly active buyers, retention and revenue for each first-purchase cohort."""
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    activity = (
        _monthly_buyer_revenue(lines, customers, end_date)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", months_between("cohort_month", "month").alias("age"))
        .agg(F.count("*").alias("buyers"), F.sum("revenue").alias("revenue"))
    )
    cohort_window = Window.partitionBy("cohort_month").orderBy("age")
    cumulative_activity = activity.withColumns(
        {
            "cohort_size": F.first("buyers").over(cohort_window),
            "cumulative": F.sum("revenue").over(cohort_window),
            "quiet_until": F.coalesce(
                F.lead("age").over(cohort_window) - 1,
                months_between("cohort_month", end_date),
            ),
        }
    )
    is_active = F.col("months_since") == F.col("age")
    active_buyers = F.when(is_active, F.col("buyers")).otherwise(0)
    return cumulative_activity.withColumn(
        "months_since", F.explode(F.sequence("age", "quiet_until"))
    ).select(
        "cohort_month",
        "months_since",
        "cohort_size",
        active_buyers.alias("active_buyers"),
        ratio(active_buyers, "cohort_size").alias("retention"),
        F.when(is_active, F.col("revenue")).otherwise(0).alias("revenue_usd"),
        ratio("cumulative", "cohort_size").alias("cumulative_value_usd"),
    )


def customer_lifecycle(
    lines: DataFrame, customers: DataFrame, end_date: date
) -> DataFrame:
    """Count new, retained, returned and lapsed customers per month, with current and previous month revenue."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    monthly_revenue = _monthly_buyer_revenue(lines, customers, end_date).withColumns(
        {
            "last_month": F.lag("month").over(customer_window),
            "last_revenue": F.lag("revenue").over(customer_window),
            "next_month": F.lead("month").over(customer_window),
        }
    )
    following_month = F.add_months("month", 1)
    is_retained = F.col("last_month") == F.add_months("month", -1)
    state = (
        F.when(F.isnull("last_month"), "new")
        .when(is_retained, "retained")
        .otherwise("returned")
    )
    active_row = ["month", state, "revenue", F.when(is_retained, F.col("last_revenue"))]
    lapsed_row = [
        following_month,
        F.when(~is_true(F.col("next_month") == following_month), "lapsed"),
        F.lit(None),
        "revenue",
    ]
    return (
        monthly_revenue.select(
            F.stack(F.lit(2), *active_row, *lapsed_row).alias(
                "order_month", "state", "now", "before"
            )
        )
        .filter(F.isnotnull("state") & (F.col("order_month") <= day_of(end_date)))
        .groupBy("order_month", "state")
        .agg(
            F.count("*").alias("customers"),
            sum_or_zero("now").alias("revenue_usd"),
            sum_or_zero("before").alias("previous_revenue_usd"),
        )
    )


def purchase_intervals(
    lines: DataFrame, customers: DataFrame, today: date
) -> DataFrame:
    """Compute purchase interval statistics per customer and flag those inactive beyond their longest interval."""
    return (
        _purchase_days(lines, customers)
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.avg("gap").alias("mean_gap_days"),
            F.median("gap").alias("median_gap_days"),
            F.max("gap").alias("max_gap_days"),
            days_between(F.max("order_date"), today).alias("days_since_last_order"),
        )
        .withColumn(
            "is_overdue", F.col("days_since_last_order") > F.col("max_gap_days")
        )
    )


def repurchase_survival(
    lines: DataFrame, customers: DataFrame, end_date: date
) -> DataFrame:
    """Compute the Kaplan-Meier survival curve of days from first to second purchase date, per country."""
    first_gap = F.min_by("gap", "order_date")
    buyers = (
        _purchase_days(lines.filter(F.col("order_date") <= day_of(end_date)), customers)
        .groupBy("customer_id", "country")
        .agg(
            first_gap.isNotNull().alias("came_back"),
            F.coalesce(first_gap, days_between(F.min("order_date"), end_date)).alias(
                "duration_days"
            ),
        )
    )
    durations = buyers.groupBy(
        F.col("country").alias("customer_country"), "duration_days"
    ).agg(
        F.count_if("came_back").alias("repurchased"),
        F.count_if(~F.col("came_back")).alias("censored"),
    )
    country_window = Window.partitionBy("customer_country")
    at_risk = F.sum(F.col("repurchased") + F.col("censored")).over(
        country_window.orderBy(F.desc("duration_days"))
    )
    return durations.select(
        "customer_country",
        "duration_days",
        at_risk.alias("at_risk"),
        "repurchased",
        "censored",
    ).withColumn(
        "survival",
        F.product(1 - ratio("repurchased", "at_risk")).over(
            country_window.orderBy("duration_days")
        ),
    )


def _solve_state_values(intervals: list[Row], discount: float) -> list[float]:
    """Solve the Markov reward process over the states 0 to ``DORMANT_MONTHS``.

    Each interval starts in a purchase month and lasts ``months`` months. The buyer advances one state
    per month, except that an interval that ``ended`` in a purchase makes its final transition to state 0.
    """
    num_states = DORMANT_MONTHS + 1
    transitions = np.zeros((num_states, num_states))
    rewards = np.zeros(num_states)
    for interval in sorted(intervals):
        from_states = np.minimum(np.arange(interval.months), DORMANT_MONTHS)
        to_states = np.minimum(from_states + 1, DORMANT_MONTHS)
        if interval.ended:
            to_states[-1] = 0
            rewards[from_states[-1]] += float(interval.revenue)
        np.add.at(transitions, (from_states, to_states), interval.spells)
    row_sums = np.maximum(transitions.sum(axis=1), 1)
    return np.linalg.solve(
        np.eye(num_states) - discount * transitions / row_sums[:, None],
        rewards / row_sums,
    ).tolist()


def recency_state_value(
    lines: DataFrame, customers: DataFrame, end_date: date, discount: float
) -> DataFrame:
    """Estimate each buyer's discounted future revenue with a Markov model of months since last purchase."""
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    intervals = materialize(
        _monthly_buyer_revenue(lines, customers, end_date)
        .withColumns(
            {
                "next_month": F.lead("month").over(customer_window),
                "revenue": F.lead("revenue").over(customer_window),
            }
        )
        .select(
            "customer_id",
            months_between("month", F.coalesce("next_month", day_of(end_date))).alias(
                "months"
            ),
            F.isnotnull("next_month").alias("ended"),
            "revenue",
        )
    )
    interval_totals = intervals.groupBy("months", "ended").agg(
        F.count("*").alias("spells"), F.sum("revenue").alias("revenue")
    )
    state_values = F.lit(_solve_state_values(interval_totals.collect(), discount))
    state = F.least("months", F.lit(DORMANT_MONTHS))
    return intervals.filter("NOT ended").select(
        "customer_id",
        state.alias("state"),
        state_values[state].alias("future_value_usd"),
    )


def active_buyers(lines: DataFrame) -> DataFrame:
    """Estimate daily, 7-day, 28-day and cumulative distinct buyers by merging daily HyperLogLog sketches.

    Sketches are merged only within 28 days of a sale, so a date gap caused by a mistyped year adds no merges.
    """
    sketches = (
        recognized_lines(lines)
        .filter(F.isnotnull("customer_id"))
        .groupBy(F.col("order_date").alias("date_day"))
        .agg(distinct_sketch(F.col("customer_id")).alias("sketch"))
    )
    window_offsets = {"buyers_1d": 0, "buyers_7d": -6, "buyers_28d": -27}
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg("sketch").over(day_range_window("date_day", start_offset))
        ).alias(name)
        for name, start_offset in {
            **window_offsets,
            "buyers_to_date": Window.unboundedPreceding,
        }.items()
    ]
    buyer_counts = fill_missing_days(
        sketches, "date_day", reach=-min(window_offsets.values())
    ).select("date_day", *estimates)
    cumulative_buyers = F.last("buyers_to_date", ignorenulls=True).over(
        day_range_window("date_day")
    )
    return (
        fill_missing_days(buyer_counts, "date_day")
        .fillna(0, list(window_offsets))
        .withColumn("buyers_to_date", cumulative_buyers)
    )
