"""Operators for daily time series, already aggregated to one row per day.

Row counts are bounded by the date range rather than data volume, so a window can safely span a whole series.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from trustmart.functions.dates import day_of


def day_range_window(
    day: str,
    first: int = Window.unboundedPreceding,
    last: int = 0,
    within: Sequence = (),
) -> WindowSpec:
    """Return a range window from ``first`` to ``last`` calendar days relative to each row, regardless of gaps."""
    return (
        Window.partitionBy(*within).orderBy(F.unix_date(day)).rangeBetween(first, last)
    )


def fill_missing_days(
    series: DataFrame,
    day: str,
    covering: Sequence[date] = (),
    longest_gap: int = 0,
    reach: int | None = None,
) -> DataFrame:
    """Add a row of nulls for each missing day between the first and last dates.

    The series is first extended to include the dates in ``covering``. Before the earliest of those, only gaps of
    up to ``longest_gap`` days are filled, so that one mistyped year cannot generate centuries of rows.
    If ``reach`` is set, only that many days at the start of each gap are filled.
    """
    value_cols = [name for name in series.columns if name != day]
    if covering:
        required_days = series.sparkSession.range(1).select(
            F.explode(F.array(*map(day_of, covering))).alias(day)
        )
        extended = series.unionByName(required_days, allowMissingColumns=True)
        series = extended.groupBy(day).agg(
            *[F.max(name).alias(name) for name in value_cols]
        )
    fill_end = F.coalesce(
        F.date_sub(F.lead(day).over(Window.orderBy(day)), 1), F.col(day)
    )
    if covering:
        skip_gap = (F.col(day) < day_of(min(covering))) & (
            F.datediff(fill_end, day) > longest_gap
        )
        fill_end = F.when(skip_gap, F.col(day)).otherwise(fill_end)
    if reach is not None:
        fill_end = F.least(fill_end, F.date_add(day, reach))
    exploded = series.withColumn("_until", fill_end).withColumn(
        "_day", F.explode(F.sequence(day, "_until"))
    )
    is_original = F.col("_day") == F.col(day)
    return exploded.select(
        F.col("_day").alias(day),
        *[F.when(is_original, F.col(name)).alias(name) for name in value_cols]
    )


def distinct_days(df: DataFrame, day: Column | str) -> list[date]:
    """Collect the distinct non-null dates in ascending order."""
    return sorted(
        row.day
        for row in df.select(day_of(day).alias("day")).dropna().distinct().collect()
    )
