"""Profile raw tables in a single scan, shuffling only fixed-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.money import sum_or_zero
from trustmart.functions.sketches import distinct_sketch, merge_group_key
from trustmart.operators.joins import union_all
from trustmart.session import create_small_df


def _column_stats(name: str) -> Column:
    value, trimmed = F.col(name), F.trim(name)
    return F.struct(
        F.lit(name).alias("column_name"),
        F.count("*").alias("row_count"),
        F.count_if(value.isNull()).alias("null_count"),
        F.count_if(trimmed == "").alias("blank_count"),
        F.count_if((trimmed != "") & (trimmed != value)).alias("padded_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        distinct_sketch(value).alias("sketch"),
    )


def column_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return exact null, blank and padded counts, min/max and an approximate distinct count per string column."""
    partial_df = (
        df.select(*columns, merge_group_key().alias("_group"))
        .groupBy("_group")
        .agg(F.array(*map(_column_stats, columns)).alias("columns"))
        .select(F.inline("columns"))
    )
    placeholder_df = create_small_df(
        df.sparkSession, zip(columns), "column_name string"
    )
    return (
        union_all([partial_df, placeholder_df])
        .groupBy("column_name")
        .agg(
            *[
                sum_or_zero(name).alias(name)
                for name in partial_df.columns
                if name.endswith("_count")
            ],
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch", True)).alias(
                "distinct_values"
            ),
        )
    )


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.002
) -> DataFrame:
    """Return the values that make up at least ``min_share`` of a column's non-null rows, with ``estimated_rows``.

    There are no false negatives, and no value below half the threshold is reported. A frequent-items sketch
    with ``20 / min_share`` counters overcounts by less than a fifth of ``min_share``.
    """
    num_counters = math.ceil(20 / min_share)
    max_results = math.ceil(2 / min_share)
    partial_df = (
        df.select(
            *[F.col(name).cast("string") for name in columns],
            merge_group_key().alias("group"),
        )
        .unpivot("group", list(columns), "column_name", "value")
        .filter(F.isnotnull("value"))
        .groupBy("column_name", "group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters})").alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged_df = partial_df.groupBy("column_name").agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters})").alias("sketch"),
        F.sum("rows").alias("rows"),
    )
    top_k = F.expr(f"approx_top_k_estimate(sketch, {max_results})")
    return (
        merged_df.select(
            "column_name", "rows", F.inline(top_k).alias("value", "estimated_rows")
        )
        .filter(F.col("estimated_rows") >= 0.75 * min_share * F.col("rows"))
        .drop("rows")
    )
