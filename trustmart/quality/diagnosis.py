"""Root cause analysis that attributes failed health checks to business segments.

Every check has a symptom that can be counted per segment, such as orphan lines or lines on the latest day.
A segment explains a failure if its share of that count differs significantly from its baseline share. This
prevents a dominant segment, such as USD, from being flagged for its size alone.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.choice import is_true
from trustmart.functions.dates import day_of
from trustmart.functions.money import ratio, sum_or_zero
from trustmart.functions.parsing import detect_timestamp_format
from trustmart.models import staging
from trustmart.models.lines import recognized_lines, with_product
from trustmart.models.shop import Shop
from trustmart.operators.assertions import is_future_order
from trustmart.operators.dedupe import ascending_nulls_last, top_n_per_key
from trustmart.operators.joins import lookup_join, union_all
from trustmart.operators.series import day_range_window, distinct_days
from trustmart.quality import health
from trustmart.session import materialize, scratch_table

DIMENSIONS = {
    "source_system": "source_system",
    "country": "customer_country",
    "currency": "currency",
    "category": "product_category",
}

# Dozens of segments are tested per failure, and lines within an order are correlated, so z-scores of
# four to five occur by chance.
Z_SCORE_THRESHOLD = 6.0

FUTURE_DATED_CHECK = "future_dated_lines"

_SEGMENT_KEYS = ["dimension", "segment"]


def _segment_lines(shop: Shop) -> DataFrame:
    """Return order lines with all dimension columns. The source system is inferred from the timestamp format."""
    labeled_df = shop["raw_orders"].withColumn(
        "source_system", detect_timestamp_format("created_at")
    )
    staged_df = staging.stg_orders(labeled_df, keep=["source_system"])
    lines = shop.replacing(
        stg_orders=staged_df, stg_customers=shop.stg_customers
    ).customer_lines
    columns = [
        "order_id",
        "customer_id",
        "order_date",
        "status",
        "line_revenue_usd",
        "is_orphan_order",
    ]
    return with_product(lines, shop.stg_products).select(*columns, *DIMENSIONS.values())


def _daily_counts(lines: DataFrame, customers: DataFrame) -> DataFrame:
    """Return counts per day and segment. Buyers are counted at first purchase, when an email would be collected."""
    group_keys = ["order_date", *DIMENSIONS.values()]
    buyer_counts_df = (
        recognized_lines(lines)
        .groupBy("customer_id")
        .agg(F.min(F.struct(*group_keys)).alias("first"))
        .select("customer_id", "first.*")
        .join(customers.select("customer_id", "email"), "customer_id")
        .groupBy(*group_keys)
        .agg(*health.buyer_counts())
    )
    stack_args = [
        value
        for name, column in DIMENSIONS.items()
        for value in (F.lit(name), F.col(column))
    ]
    return (
        union_all(
            [lines.groupBy(*group_keys).agg(*health.line_counts()), buyer_counts_df]
        )
        .select(F.stack(F.lit(len(DIMENSIONS)), *stack_args).alias(*_SEGMENT_KEYS), "*")
        .drop(*DIMENSIONS.values())
    )


def _segment_check_metrics(counts_df: DataFrame, days: Sequence[date]) -> DataFrame:
    """Return the ``observed`` count and its baseline (``base``) per check, segment and date in ``days``."""
    group_keys = [*_SEGMENT_KEYS, "order_date"]
    target_dates = F.lit([day.isoformat() for day in days]).cast("array<date>")
    spine_df = (
        counts_df.select(*_SEGMENT_KEYS)
        .distinct()
        .withColumn("order_date", F.explode(target_dates))
    )
    totals = [
        sum_or_zero(name).alias(name)
        for name in counts_df.columns
        if name not in group_keys
    ]
    series_df = union_all([counts_df, spine_df]).groupBy(*group_keys).agg(*totals)

    def running_total(count: Column | str) -> Column:
        return F.sum(count).over(day_range_window("order_date", within=_SEGMENT_KEYS))

    trailing_total = F.sum("completed").over(
        day_range_window("order_date", -health.TRAILING_DAYS, -1, within=_SEGMENT_KEYS)
    )
    metrics = {
        health.FRESHNESS: ("lines_on_last_day", F.col("completed"), trailing_total),
        health.VOLUME: ("lines_on_last_day", F.col("completed"), trailing_total),
        health.NULL_REVENUE: (
            "unpriced_lines",
            running_total(F.col("completed") - F.col("priced")),
            running_total("completed"),
        ),
        health.NULL_EMAIL: (
            "buyers_without_email",
            running_total("buyers_without_email"),
            running_total("buyers"),
        ),
        health.ORPHANS: (
            "orphan_lines",
            running_total("orphans"),
            running_total("lines"),
        ),
    }
    columns = {
        check.name: F.struct(
            F.lit(check.name).alias("check_name"),
            F.lit(symptom).alias("symptom"),
            observed.alias("observed"),
            F.coalesce(baseline, F.lit(0)).alias("base"),
        )
        for check, (symptom, observed, baseline) in metrics.items()
    }
    # Orphan lines have no country by definition, so that dimension cannot explain them.
    is_orphan_by_country = (F.col("check_name") == health.ORPHANS.name) & (
        F.col("dimension") == "country"
    )
    return (
        series_df.withColumns(columns)
        .filter(F.array_contains(target_dates, F.col("order_date")))
        .select(*group_keys, F.inline(F.array(*columns)))
        .filter(~is_orphan_by_country)
    )


def _get_failed_checks(results_df: DataFrame) -> DataFrame:
    """Return the failed checks, each with the ``order_date`` it evaluated and the direction of the deviation."""
    name = F.col("check_name")
    uses_last_sales_day = name.isin(health.FRESHNESS.name, health.VOLUME.name)
    is_shortfall = (name == health.FRESHNESS.name) | (
        (name == health.VOLUME.name) & (F.col("metric_value") < 1)
    )
    return results_df.filter("status = 'FAIL'").select(
        "data_day",
        "check_name",
        "metric_value",
        F.when(uses_last_sales_day, F.col("last_sales_day"))
        .otherwise(F.col("data_day"))
        .alias("order_date"),
        F.when(uses_last_sales_day, F.col("usual_lines")).alias("usual_lines"),
        F.when(is_shortfall, -1).otherwise(1).alias("direction"),
        is_true(F.col("is_from_future")).alias("is_from_future"),
    )


def _evaluate_checks(
    lines: DataFrame, shop: Shop, first_day: date, last_day: date
) -> DataFrame:
    """Return historical check results plus the current ones, which are dated today and include future-dated lines.

    A current failure is flagged ``is_from_future`` if the check passes without those lines or measured a future date.
    """
    today = day_of(shop.today)
    history_df = materialize(
        health.health_history(
            lines, shop.stg_customers, min(first_day, shop.today), shop.today
        )
    )
    current_df = health.health_report(
        shop.replacing(priced_lines=lines, stg_customers=shop.stg_customers)
    )
    has_future_sales = (
        not recognized_lines(lines).filter(is_future_order(shop.today)).isEmpty()
    )
    is_from_future = (F.col("status") == "PASS") | (
        (F.col("check_name") == health.VOLUME.name) & has_future_sales
    )
    context_df = history_df.filter(F.col("data_day") == today).withColumn(
        "is_from_future", is_from_future
    )
    past_df = history_df.filter(
        (F.col("data_day") <= day_of(last_day)) & (F.col("data_day") < today)
    )
    return union_all(
        [
            past_df,
            context_df.drop("metric_value", "status").join(current_df, "check_name"),
        ]
    )


def _future_dated_metrics(lines: DataFrame, today: date) -> DataFrame:
    """Count future-dated lines per source system, since they indicate clock skew at the source."""
    return (
        lines.filter(is_future_order(today))
        .groupBy(
            F.lit("source_system").alias("dimension"),
            F.col("source_system").alias("segment"),
        )
        .agg(F.count("*").alias("observed"))
        .withColumns(
            {
                "symptom": F.lit(FUTURE_DATED_CHECK),
                "expected": F.lit(0.0),
                "data_day": day_of(today),
            }
        )
    )


def explain_failures(
    shop: Shop, first_day: date, last_day: date, segments: int = 3
) -> DataFrame:
    """Return the top ``segments`` contributors to each standard check failure, today or within the date range.

    ``expected`` is the segment's average daily line count or, for a rate, its count at the rate of all other
    segments. ``z_score`` compares the segment's share of the symptom with its baseline share. If no segment
    ``is_significant``, the failure is shop-wide. A failure with no data to compare has a null segment.
    Future-dated lines are not scored, because their expected count is always zero.
    """
    lines = scratch_table(_segment_lines(shop.keep("stg_customers")))
    all_failures_df = materialize(
        _get_failed_checks(_evaluate_checks(lines, shop, first_day, last_day))
    )
    failures_df = all_failures_df.filter("NOT is_from_future")
    counts_df = materialize(_daily_counts(lines, shop.stg_customers))
    metrics_df = materialize(
        _segment_check_metrics(counts_df, distinct_days(failures_df, "order_date"))
    )
    join_keys = ["check_name", "order_date"]
    totals_df = metrics_df.groupBy(*join_keys, "dimension").agg(
        F.sum("observed").alias("all_observed"), F.sum("base").alias("all_base")
    )

    observed, total_observed, baseline, total_baseline = map(
        F.col, ["observed", "all_observed", "base", "all_base"]
    )
    expected_rate = F.coalesce(
        ratio("usual_lines", total_baseline),
        ratio(total_observed - observed, total_baseline - baseline),
    )
    # The arcsine transform stabilizes the variance of proportions, so rare segments do not get inflated scores.
    arcsine_diff = F.asin(F.sqrt(ratio(observed, total_observed))) - F.asin(
        F.sqrt(ratio(baseline, total_baseline))
    )
    scored_df = (
        lookup_join(
            metrics_df,
            failures_df.join(totals_df, join_keys),
            [*join_keys, "dimension"],
            "inner",
        )
        .withColumns(
            {
                "expected": expected_rate * baseline,
                "z_score": F.col("direction")
                * 2
                * F.sqrt(total_observed)
                * arcsine_diff,
            }
        )
        .filter("z_score > 0")
        .select(
            "data_day",
            "check_name",
            "symptom",
            *_SEGMENT_KEYS,
            "observed",
            "expected",
            "z_score"
        )
    )
    failure_keys = ["data_day", "check_name"]
    future_dated_df = materialize(_future_dated_metrics(lines, shop.today))
    future_dated_failures_df = (
        all_failures_df.filter("is_from_future")
        .select(*failure_keys)
        .join(future_dated_df, "data_day")
    )
    order_by = [
        F.desc("z_score"),
        F.desc("observed"),
        *ascending_nulls_last(_SEGMENT_KEYS),
    ]
    top_segments_df = top_n_per_key(
        union_all([scored_df, future_dated_failures_df]),
        failure_keys,
        order_by,
        segments,
        "position",
    )
    is_significant = (
        (F.col("z_score") >= Z_SCORE_THRESHOLD)
        | (F.col("symptom") == FUTURE_DATED_CHECK)
    ).alias("is_significant")
    return all_failures_df.join(top_segments_df, failure_keys, "left").select(
        *failure_keys,
        "metric_value",
        "position",
        *_SEGMENT_KEYS,
        "symptom",
        "observed",
        "expected",
        "z_score",
        is_significant
    )
