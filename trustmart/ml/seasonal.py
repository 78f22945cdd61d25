"""Seasonal models that decompose a daily time series into a level and a multiplicative weekday factor.

All estimates use medians, so outliers such as promotions and missing extracts do not bias them or widen the bounds.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trustmart.functions.dates import YOY_LAG_DAYS, day_of
from trustmart.functions.money import ratio, sum_or_zero
from trustmart.models.lines import recognized_lines
from trustmart.operators.series import (
    day_range_window,
    distinct_days,
    fill_missing_days,
)
from trustmart.session import materialize

# The models use the full history and zero-fill days without sales. Longer gaps than this are treated as
# non-trading periods, e.g. between a date with a mistyped year and the shop's actual first sale.
_MAX_GAP_DAYS = 182

# Scale factor from median absolute deviation (MAD) to standard deviation for a normal distribution.
_MAD_TO_STDDEV = 1.4826
# Approximate standard deviation of a square-root-transformed Poisson count, independent of its mean.
_COUNTING_NOISE = 0.5


def _rolling_median(column: Column | str, window: WindowSpec) -> Column:
    return F.percentile(column, 0.5).over(window)


def _day_window(start_offset: int, end_offset: int) -> WindowSpec:
    return day_range_window("date_day", start_offset, end_offset)


def _with_weekday_factor(
    series: DataFrame, value_col: str, weekday_window: WindowSpec
) -> DataFrame:
    """Add the weekday ``factor``, estimated over ``weekday_window``, and the seasonally ``adjusted`` value."""
    return (
        series.withColumn(
            "relative", ratio(value_col, _rolling_median(value_col, _day_window(-6, 0)))
        )
        .withColumn("factor", _rolling_median("relative", weekday_window))
        .fillna({"factor": 1.0})
        .withColumn("adjusted", ratio(value_col, "factor"))
    )


def volume_bounds(
    daily_counts: DataFrame, start_date: date, end_date: date, num_stddevs: float = 3.5
) -> DataFrame:
    """Estimate expected daily ``order_lines`` and anomaly bounds, using only prior days for each estimate.

    The level is the median of the last two weeks, extrapolated along the trend since the month before last.
    Bounds are computed on the square-root scale, which stabilises the variance of count data.
    """
    history = daily_counts.filter(F.col("date_day") <= day_of(end_date))
    series = fill_missing_days(
        history, "date_day", (start_date, end_date), _MAX_GAP_DAYS
    ).fillna({"order_lines": 0})
    prior_weekday_window = day_range_window(
        "date_day", last=-1, within=[F.weekday("date_day")]
    )

    recent_offsets = (-14, -1)
    older_offsets = (-56, -29)
    recent_level, older_level = (
        _rolling_median("adjusted", _day_window(*offsets))
        for offsets in (recent_offsets, older_offsets)
    )
    trend_weight = sum(recent_offsets) / (sum(older_offsets) - sum(recent_offsets))
    level = recent_level + trend_weight * F.coalesce(
        recent_level - older_level, F.lit(0.0)
    )

    sqrt_expected = F.sqrt("expected_lines")
    residual_stddev = _MAD_TO_STDDEV * _rolling_median(
        F.abs(F.sqrt("order_lines") - sqrt_expected), _day_window(-56, -1)
    )
    margin = F.col("margin")
    return (
        _with_weekday_factor(series, "order_lines", prior_weekday_window)
        .withColumn("expected_lines", F.greatest(level * F.col("factor"), F.lit(0.0)))
        .withColumn(
            "margin", num_stddevs * F.greatest(residual_stddev, F.lit(_COUNTING_NOISE))
        )
        .filter(F.col("date_day") >= day_of(start_date))
        .select(
            "date_day",
            "order_lines",
            "expected_lines",
            (F.greatest(sqrt_expected - margin, F.lit(0.0)) ** 2).alias("lower_bound"),
            ((sqrt_expected + margin) ** 2).alias("upper_bound"),
        )
        .withColumn(
            "is_anomaly",
            ~F.col("order_lines").between(F.col("lower_bound"), F.col("upper_bound")),
        )
    )


def _forecast_total_revenue(
    history: DataFrame, cutoff: date, end_date: date
) -> DataFrame:
    """Estimate total daily revenue as ``typical``, smoothed up to the cutoff and forecast after it.

    The forecast scales the level of the last four weeks by the prior year's seasonality, when available.
    """
    totals = history.groupBy("date_day").agg(
        F.sum("revenue").cast("double").alias("revenue")
    )
    is_historical = F.col("date_day") <= day_of(cutoff)
    series = fill_missing_days(
        totals, "date_day", (cutoff, end_date), _MAX_GAP_DAYS
    ).withColumn("revenue", F.when(is_historical, F.coalesce("revenue", F.lit(0.0))))

    def get_value_on(day: date, column: str) -> Column:
        return F.max(F.when(F.col("date_day") == day_of(day), F.col(column))).over(
            day_range_window("date_day")
        )

    seasonal_factor = F.coalesce(
        ratio("year_earlier", get_value_on(cutoff - timedelta(14), "year_earlier")),
        F.lit(1.0),
    )
    level = F.when(is_historical, F.col("level")).otherwise(
        get_value_on(cutoff, "closing_level") * seasonal_factor
    )
    level_columns = {
        "level": _rolling_median("adjusted", _day_window(-14, 14)),
        "closing_level": _rolling_median("adjusted", _day_window(-27, 0)),
        "year_earlier": _rolling_median(
            "adjusted", _day_window(-YOY_LAG_DAYS - 28, -YOY_LAG_DAYS + 28)
        ),
    }
    return (
        _with_weekday_factor(
            series, "revenue", Window.partitionBy(F.weekday("date_day"))
        )
        .withColumns(level_columns)
        .select("date_day", (level * F.col("factor")).alias("typical"))
    )


def revenue_forecast(lines: DataFrame, cutoff: date, horizon_days: int) -> DataFrame:
    """Forecast daily revenue per category after the cutoff, alongside actuals and a flat four-week baseline.

    Category-level series are noisy, so the forecast is top-down: total revenue is forecast first, then
    allocated by each category's median share since its first sale.
    """
    end_date = cutoff + timedelta(horizon_days)
    is_historical = F.col("date_day") <= day_of(cutoff)
    daily_revenue = materialize(
        recognized_lines(lines)
        .filter(
            F.isnotnull("product_category") & (F.col("order_date") <= day_of(end_date))
        )
        .groupBy("product_category", F.col("order_date").alias("date_day"))
        .agg(sum_or_zero("line_revenue_usd").alias("revenue"))
    )
    history = daily_revenue.filter(is_historical)
    total_forecast = materialize(_forecast_total_revenue(history, cutoff, end_date))
    dates_csv = ",".join(
        day.isoformat() for day in distinct_days(total_forecast, "date_day")
    )
    category_days = (
        history.groupBy("product_category")
        .agg(F.min("date_day").alias("first_sale"))
        .withColumn(
            "date_day", F.explode(F.split(F.lit(dates_csv), ",").cast("array<date>"))
        )
        .filter("date_day >= first_sale")
        .join(daily_revenue, ["product_category", "date_day"], "left")
        .fillna({"revenue": 0})
        .join(total_forecast, "date_day")
    )
    category_window = Window.partitionBy("product_category")
    in_baseline = is_historical & (F.col("date_day") > day_of(cutoff - timedelta(28)))
    median_share = _rolling_median(
        F.when(is_historical, ratio("revenue", "typical")), category_window
    )
    return category_days.select(
        "product_category",
        "date_day",
        F.col("revenue").alias("actual_usd"),
        ratio(
            F.sum(F.when(in_baseline, F.col("revenue"))).over(category_window),
            F.lit(28),
        ).alias("baseline_usd"),
        F.greatest(median_share * F.col("typical"), F.lit(0.0)).alias("forecast_usd"),
    ).filter(~is_historical)
