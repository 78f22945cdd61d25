"""Change detection across customer extracts, customer versions and catalog syncs.

Window partitions hold at most one row per customer and extract, regardless of duplicate deliveries.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustmart.functions.choice import is_true
from trustmart.functions.dates import day_of, days_between, month_of
from trustmart.functions.parsing import read_money
from trustmart.models.staging import clean_customers
from trustmart.operators.ordered import build_validity_periods
from trustmart.operators.series import distinct_days
from trustmart.session import create_small_df

COMPARED_COLUMNS = ("first_name", "last_name", "email", "country", "signup_date")


def _event(
    date_col: str,
    change_type: Column,
    changed_columns: Column | None = None,
    is_silent: Column | None = None,
) -> Column:
    return F.struct(
        F.col(date_col).alias("extract_date"),
        "customer_id",
        change_type.alias("change"),
        F.lit(changed_columns).cast("string").alias("changed_columns"),
        F.lit(is_silent).cast("boolean").alias("is_silent"),
    )


def diff_extracts(
    previous_extracts: DataFrame, current_extract: DataFrame, current_date: date
) -> DataFrame:
    """Return the customers added, removed or changed in each extract relative to the previous one.

    ``is_silent`` flags changes where ``updated_at`` did not advance, which the snapshot therefore misses.
    """
    prior_df = previous_extracts.filter(F.col("extract_date") < day_of(current_date))
    extract_dates = [*distinct_days(prior_df, "extract_date"), current_date]
    extract_calendar = create_small_df(
        prior_df.sparkSession,
        zip(
            [None, *extract_dates[:-1]],
            extract_dates,
            [*extract_dates[1:], None],
            strict=True,
        ),
        "previous_dump date, extract_date date, next_dump date",
    )
    extracts = prior_df.distinct().unionByName(
        current_extract.withColumn("extract_date", day_of(current_date))
    )
    customer_window = Window.partitionBy("customer_id").orderBy("extract_date")
    customer_records = (
        clean_customers(extracts)
        .join(extract_calendar, "extract_date")
        .withColumns(
            {
                "before": F.lag(
                    F.struct("extract_date", "updated_at", *COMPARED_COLUMNS)
                ).over(customer_window),
                "seen_next": F.lead("extract_date").over(customer_window),
            }
        )
    )

    in_previous_extract = is_true(
        F.col("before.extract_date") == F.col("previous_dump")
    )
    column_diffs = [
        F.when(~F.col(name).eqNullSafe(F.col(f"before.{name}")), name)
        for name in COMPARED_COLUMNS
    ]
    changed_columns = F.concat_ws(",", *column_diffs)
    is_silent = ~is_true(F.col("updated_at") > F.col("before.updated_at"))
    events = F.array(
        _event(
            "extract_date",
            F.when(F.isnotnull("previous_dump") & ~in_previous_extract, "added"),
        ),
        _event(
            "extract_date",
            F.when(in_previous_extract & (changed_columns != ""), "changed"),
            changed_columns,
            is_silent,
        ),
        _event(
            "next_dump",
            F.when(~F.col("seen_next").eqNullSafe(F.col("next_dump")), "removed"),
        ),
    )
    return customer_records.select(F.inline(events)).filter(F.isnotnull("change"))


def country_moves(history: DataFrame) -> DataFrame:
    """Count monthly moves between countries, with the average stay in the origin country."""
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    country_changes = history.withColumn(
        "from_country", F.lag("country").over(customer_window)
    ).filter(~F.col("from_country").eqNullSafe(F.col("country")))
    return (
        country_changes.withColumn(
            "stay_days",
            days_between(F.lag("valid_from").over(customer_window), "valid_from"),
        )
        .filter(F.isnotnull("from_country"))
        .groupBy(
            month_of("valid_from").alias("move_month"),
            "from_country",
            F.col("country").alias("to_country"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            F.avg("stay_days").alias("avg_stay_days"),
        )
    )


def list_prices(syncs: DataFrame) -> DataFrame:
    """Return the list price per product and sync time, taking the highest when syncs conflict."""
    return (
        syncs.filter(F.isnotnull("product_id"))
        .groupBy("product_id", "synced_at")
        .agg(F.max(read_money("unit_price_raw")).alias("unit_price_usd"))
        .filter(F.isnotnull("unit_price_usd"))
    )


def price_history(syncs: DataFrame) -> DataFrame:
    """Return the validity periods of each product's list prices."""
    return build_validity_periods(
        list_prices(syncs), "product_id", "synced_at", "unit_price_usd"
    ).withColumnsRenamed(
        {
            "value": "unit_price_usd",
            "previous_value": "previous_price_usd",
            "readings": "syncs",
        }
    )
