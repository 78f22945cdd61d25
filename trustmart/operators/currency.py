"""Convert amounts parsed by ``cast_columns`` to USD. Rows without an exchange rate are kept with a null USD amount."""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustmart.functions.money import (
    RATE_TYPE,
    converted_price,
    exact_column_name,
    static_rate,
)
from trustmart.operators.cleaning import normalize_text
from trustmart.operators.dedupe import keep_first
from trustmart.operators.joins import lookup_join
from trustmart.policy import USD_RATES

EXACT_RATE = exact_column_name("rate")


def _apply_exchange_rate(df: DataFrame, amount: str, rate: Column) -> DataFrame:
    """Add ``<amount>_usd`` and retain the rate so that revenue can be computed from the exact source amount."""
    return df.withColumns(
        {
            f"{amount}_usd": converted_price(F.col(exact_column_name(amount)), rate),
            EXACT_RATE: rate,
        }
    )


def convert_currency(
    df: DataFrame,
    amount: str,
    currency: str,
    rates: Mapping[str, Decimal | float] = USD_RATES,
) -> DataFrame:
    """Add an unrounded ``<amount>_usd`` column using static exchange rates."""
    return _apply_exchange_rate(df, amount, static_rate(F.col(currency), rates))


def daily_rates(fx_rates: DataFrame) -> DataFrame:
    """Return the latest published ``usd_rate`` for each non-USD ``currency`` and ``rate_date``."""
    foreign_rates = normalize_text(fx_rates, {"currency": "upper"}).filter(
        "usd_rate IS NOT NULL AND currency <> 'USD'"
    )
    latest_rates = keep_first(
        foreign_rates,
        ["currency", "rate_date"],
        [F.desc("published_at"), F.desc("usd_rate")],
    )
    return latest_rates.select(
        "currency", "rate_date", F.col("usd_rate").cast(RATE_TYPE).alias("usd_rate")
    )


def convert_currency_daily(
    df: DataFrame,
    rates: DataFrame,
    amount: str,
    currency: str,
    date_col: str,
    carry: bool = False,
) -> DataFrame:
    """Add ``usd_rate``, ``rate_date`` and ``<amount>_usd`` using rates from :func:`daily_rates`.

    USD always has a rate of 1 and a null rate date. With ``carry``, missing rates are forward-filled
    per currency. The fill is applied to the rate table, so ``df`` is never sorted.
    """
    quotes = rates.select(F.col("currency").alias(currency), "rate_date", "usd_rate")
    if carry:
        next_rate_date = F.lead("rate_date").over(
            Window.partitionBy(currency).orderBy("rate_date")
        )
        rate_intervals = quotes.withColumn(
            "_until", F.coalesce(F.date_sub(next_rate_date, 1), "rate_date")
        )
        rates_by_day = rate_intervals.withColumn(
            "_day", F.explode(F.sequence("rate_date", "_until"))
        )
        latest_rate_dates = quotes.groupBy(currency).agg(
            F.max("rate_date").alias("_last_quote")
        )
        keyed_df = lookup_join(df, latest_rate_dates, [currency]).withColumn(
            "_day",
            F.when(
                F.col(date_col) > F.col("_last_quote"), F.col("_last_quote")
            ).otherwise(F.col(date_col)),
        )
    else:
        rates_by_day = quotes.withColumn("_day", F.col("rate_date"))
        keyed_df = df.withColumn("_day", F.col(date_col))
    rate = F.when(F.col(currency) == "USD", F.lit(1).cast(RATE_TYPE)).otherwise(
        F.col("usd_rate")
    )
    return (
        lookup_join(keyed_df, rates_by_day, [currency, "_day"])
        .select(*df.columns, "rate_date", rate.alias("usd_rate"))
        .transform(_apply_exchange_rate, amount, F.col("usd_rate"))
    )
