"""Window calculations over groups that may be too large for one task.

A standard window shuffles all rows of a key to one task. These operators range-partition the rows into
similarly sized slices, process each independently, then reconcile the boundaries using a few rows per slice.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustmart.session import materialize

Order = Sequence[Column | str]


def _with_range_slices(df: DataFrame, order_by: Order) -> DataFrame:
    """Add the partition ID ``_slice`` and an increasing ``_position``, materialized as range bounds are sampled."""
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )


def running_totals(
    df: DataFrame,
    order_by: Order,
    totals: Mapping[str, Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum ``<name>`` and a group total ``<name>_overall`` for each entry in ``totals``.

    The values of ``within`` and ``totals`` must not be null. Summing ``lit(1)`` produces row numbers.
    """
    sliced = _with_range_slices(df, [*within, *order_by])
    partition_cols = [*within, "_slice"]
    group_window = Window.partitionBy(*within)
    running_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    prior_sums = {
        f"_{name}_before": F.sum(name).over(group_window.orderBy("_slice"))
        - F.col(name)
        for name in totals
    }
    group_sums = {f"{name}_overall": F.sum(name).over(group_window) for name in totals}
    running_sums = {
        name: F.sum(value).over(running_window) + F.col(f"_{name}_before")
        for name, value in totals.items()
    }
    offsets = (
        sliced.groupBy(*partition_cols)
        .agg(*[F.sum(value).alias(name) for name, value in totals.items()])
        .withColumns(prior_sums | group_sums)
        .drop(*totals)
    )
    return (
        sliced.join(offsets, partition_cols)
        .withColumns(running_sums)
        .select(*df.columns, *running_sums, *group_sums)
    )


def carry_forward(
    df: DataFrame, keys: Sequence[str], order_by: Order, column: str
) -> DataFrame:
    """Forward-fill nulls in ``column`` with the last non-null value for the same keys."""
    sliced = _with_range_slices(df, [*keys, *order_by])
    key = F.struct(*keys)
    non_null_position = F.when(F.isnotnull(column), F.col("_position"))
    prior_slices_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    boundary_values = (
        sliced.groupBy("_slice")
        .agg(
            F.max_by(
                F.struct(key.alias("key"), F.col(column).alias("value")),
                non_null_position,
            ).alias("_last")
        )
        .select(
            "_slice",
            F.last("_last", ignorenulls=True)
            .over(prior_slices_window)
            .alias("_carried"),
        )
    )
    fill_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy("_position")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    carried_value = F.when(F.col("_carried.key") == key, F.col("_carried.value"))
    return (
        sliced.withColumn(column, F.last(column, ignorenulls=True).over(fill_window))
        .join(F.broadcast(boundary_values), "_slice")
        .withColumn(column, F.coalesce(column, carried_value))
        .select(*df.columns)
    )


def _merge_adjacent_periods(periods: DataFrame, key: str) -> DataFrame:
    """Link adjacent periods within each key and slice, and merge consecutive periods with the same value."""
    time_window = Window.partitionBy(key, "_slice").orderBy("valid_from")
    linked = periods.withColumns(
        {
            "previous_value": F.coalesce(
                "previous_value", F.lag("value").over(time_window)
            ),
            "valid_to": F.coalesce("valid_to", F.lead("valid_from").over(time_window)),
        }
    )
    change_count = F.count_if(~F.col("value").eqNullSafe(F.col("previous_value"))).over(
        time_window
    )
    return (
        linked.withColumn("_run", change_count)
        .groupBy(key, "_slice", "_run", "value")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max_by("valid_to", "valid_from").alias("valid_to"),
            F.min_by("previous_value", "valid_from").alias("previous_value"),
            F.sum("readings").alias("readings"),
        )
    )


def build_validity_periods(
    readings: DataFrame, key: str, time: str, value: str
) -> DataFrame:
    """Collapse non-null readings, unique by key and time, into validity periods with a constant value.

    Returns the key, ``valid_from``, ``valid_to``, ``value``, ``previous_value`` and the number of
    ``readings``. Only a key's first and last periods in each slice need merging across slices.
    """
    initial_periods = _with_range_slices(readings, [key, time]).select(
        key,
        "_slice",
        F.col(time).alias("valid_from"),
        F.lit(None).alias("valid_to"),
        F.col(value).alias("value"),
        F.lit(None).alias("previous_value"),
        F.lit(1).alias("readings"),
    )
    is_interior = F.isnotnull("previous_value") & F.isnotnull("valid_to")
    locally_merged = _merge_adjacent_periods(initial_periods, key).withColumn(
        "_slice", F.when(is_interior, F.col("_slice"))
    )
    return _merge_adjacent_periods(locally_merged, key).select(
        key, "valid_from", "valid_to", "value", "previous_value", "readings"
    )
