"""Revenue reports for finance."""

from functools import reduce
from itertools import compress, product
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustmart.functions.dates import YOY_LAG_DAYS, month_of
from trustmart.functions.money import MONEY_TYPE, ratio, sum_or_zero
from trustmart.functions.sketches import uniform_draw
from trustmart.models.lines import with_line_revenue_at_daily_rates, recognized_lines
from trustmart.models.marts import total_revenue
from trustmart.operators.dedupe import top_n_per_key
from trustmart.operators.joins import lookup_join, union_all
from trustmart.operators.series import day_range_window, fill_missing_days

CUBE_DIMENSIONS = ("order_month", "customer_country", "product_category")

# Grouping sets indexed by cube level, a bitmask of the rolled-up dimensions: month = 4, country = 2, category = 1.
CUBE_GROUPING_SETS = [
    list(compress(CUBE_DIMENSIONS, mask))
    for mask in product((True, False), repeat=len(CUBE_DIMENSIONS))
]


def order_month() -> Column:
    return month_of("order_date").alias("order_month")


def _count_distinct_by_level(
    cells: DataFrame, key_col: str, output_col: str, *extra_aggs: Column
) -> DataFrame:
    """Compute additive distinct counts for each cube level, given one row per key and finest-grain cell.

    Each key is counted only at its first occurrence within a level's group, so the per-cell counts can be
    summed. Every grouping set is a prefix of a rotation of the three dimensions, so three sorts find all
    first occurrences, whereas a distinct count would shuffle every row once per level. A window partition
    holds at most one row per cell, regardless of how many order lines the key has.
    """
    rotations = {
        f"previous_{n}": CUBE_DIMENSIONS[n:] + CUBE_DIMENSIONS[:n]
        for n in range(len(CUBE_DIMENSIONS))
    }
    key_window = Window.partitionBy("member_hash", key_col)

    def is_first_occurrence(group_cols: list[str]) -> Column:
        previous = next(
            F.col(name)
            for name, sort_cols in rotations.items()
            if set(sort_cols[: len(group_cols)]) == set(group_cols)
        )
        return reduce(
            or_,
            [~previous[name].eqNullSafe(F.col(name)) for name in group_cols],
            previous.isNull(),
        )

    flags = {
        f"new_at_{level}": is_first_occurrence(group_cols)
        for level, group_cols in enumerate(CUBE_GROUPING_SETS)
    }
    return (
        cells.withColumns(
            {"member_hash": F.xxhash64(key_col), "cell": F.struct(*CUBE_DIMENSIONS)}
        )
        .withColumns(
            {
                name: F.lag("cell").over(key_window.orderBy(*sort_cols))
                for name, sort_cols in rotations.items()
            }
        )
        .withColumns(flags)
        .groupBy(*CUBE_DIMENSIONS)
        .agg(F.array(*map(F.count_if, flags)).alias(output_col), *extra_aggs)
    )


def revenue_cube(lines: DataFrame) -> DataFrame:
    """Aggregate lines, orders, buyers and revenue by month, country and category, with exact subtotals."""
    sales = recognized_lines(lines).select("*", order_month())
    order_cells = sales.groupBy("order_id", *CUBE_DIMENSIONS).agg(
        F.count("*").alias("order_lines"), total_revenue().alias("revenue_usd")
    )
    buyer_cells = (
        sales.filter("NOT is_orphan_order")
        .select("customer_id", *CUBE_DIMENSIONS)
        .distinct()
    )
    order_lines, revenue = (
        F.sum(name).alias(name) for name in ("order_lines", "revenue_usd")
    )
    base_aggregates = [
        _count_distinct_by_level(
            order_cells, "order_id", "orders", order_lines, revenue
        ),
        _count_distinct_by_level(buyer_cells, "customer_id", "buyers"),
    ]
    level = F.col("level")
    dimensions = [
        F.when(
            level.isin(
                [
                    i
                    for i, group_cols in enumerate(CUBE_GROUPING_SETS)
                    if name in group_cols
                ]
            ),
            F.col(name),
        ).alias(name)
        for name in CUBE_DIMENSIONS
    ]
    return (
        union_all(base_aggregates)
        .withColumn("level", F.explode(F.lit(list(range(len(CUBE_GROUPING_SETS))))))
        .groupBy("level", *dimensions)
        .agg(
            order_lines,
            *[
                sum_or_zero(F.col(name)[level]).alias(name)
                for name in ("orders", "buyers")
            ],
            revenue,
        )
    )


def revenue_trend(daily_revenue: DataFrame) -> DataFrame:
    """Fill missing dates in the daily mart and add rolling, month-to-date and prior-year revenue."""
    observed_days = daily_revenue.select(
        "date_day",
        F.lit(True).alias("has_orders"),
        F.col("revenue_usd").cast(MONEY_TYPE),
    )
    series = fill_missing_days(observed_days, "date_day").fillna(
        {"has_orders": False, "revenue_usd": 0}
    )
    revenue = F.sum("revenue_usd")
    yoy_offset = -YOY_LAG_DAYS
    return series.withColumns(
        {
            "revenue_7d_usd": revenue.over(day_range_window("date_day", -6)),
            "revenue_28d_usd": revenue.over(day_range_window("date_day", -27)),
            "month_to_date_usd": revenue.over(
                day_range_window("date_day", within=[month_of("date_day")])
            ),
            "year_earlier_usd": revenue.over(
                day_range_window("date_day", yoy_offset, yoy_offset)
            ),
        }
    ).withColumn(
        "growth",
        ratio(F.col("revenue_usd") - F.col("year_earlier_usd"), "year_earlier_usd"),
    )


def revenue_bridge(
    lines: DataFrame, raw_customers: DataFrame, customers: DataFrame
) -> DataFrame:
    """Break down monthly ordered value by revenue recognition and customer attribution status."""
    surviving_accounts = customers.select(
        "customer_id", F.lit("attributed").alias("standing")
    )
    accounts = raw_customers.select("customer_id").join(
        surviving_accounts, "customer_id", "left"
    )
    status = F.col("status")
    bucket = (
        F.when(status.isin("cancelled", "refunded", "pending"), status)
        .when(~status.eqNullSafe("completed"), "other_status")
        .when(F.isnull("customer_id"), "no_customer")
        .otherwise(F.coalesce("standing", F.lit("unknown_customer")))
    )
    month_total = F.sum("amount_usd").over(Window.partitionBy("order_month"))
    return (
        lookup_join(
            lines, accounts.fillna({"standing": "merged_account"}), ["customer_id"]
        )
        .groupBy(order_month(), bucket.alias("bucket"))
        .agg(
            F.count("*").alias("order_lines"),
            F.count_if(F.isnull("line_revenue_usd")).alias("unpriced_lines"),
            sum_or_zero("line_revenue_usd").alias("amount_usd"),
        )
        .withColumn("share", ratio("amount_usd", month_total))
    )


def fx_variance(lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Compute the monthly revenue variance between static and forward-filled daily exchange rates."""
    sales = recognized_lines(lines).withColumnRenamed("line_revenue_usd", "static_usd")
    static_revenue = F.col("static_usd")
    market_revenue = F.col("line_revenue_usd")
    return (
        with_line_revenue_at_daily_rates(sales, fx_rates, carry=True)
        .groupBy(order_month(), "currency")
        .agg(
            F.count("*").alias("order_lines"),
            F.count_if(F.col("rate_date") < F.col("order_date")).alias("carried_lines"),
            F.count_if(F.isnull("usd_rate")).alias("unrated_lines"),
            F.sum(static_revenue).alias("static_revenue_usd"),
            F.sum(market_revenue).alias("market_revenue_usd"),
            F.sum(market_revenue - static_revenue).alias("variance_usd"),
        )
    )


def audit_sample(lines: DataFrame, per_stratum: int, seed: int) -> DataFrame:
    """Draw a deterministic random sample of recognized lines, stratified by month and currency.

    Selects the lines with the smallest random values, so each input partition contributes only its local top N.
    """
    population = (
        recognized_lines(lines)
        .filter(F.isnotnull("order_line_id"))
        .select(
            "order_line_id",
            F.struct(order_month(), "currency").alias("stratum"),
            "created_at",
            "line_revenue_usd",
        )
    )
    stratum_sizes = population.groupBy("stratum").agg(
        F.count("*").alias("stratum_lines")
    )
    random_order = [
        uniform_draw("order_line_id", seed, "audit"),
        F.col("order_line_id"),
    ]
    weight = ratio("stratum_lines", F.least("stratum_lines", F.lit(per_stratum)))
    return (
        top_n_per_key(population, ["stratum"], random_order, per_stratum, "place")
        .join(stratum_sizes, "stratum")
        .select(
            "order_line_id",
            "stratum.*",
            "created_at",
            "line_revenue_usd",
            "stratum_lines",
            weight.alias("weight"),
        )
    )
