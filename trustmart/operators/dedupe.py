"""Deduplicate rows by key without shuffling all rows of a skewed key to one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustmart.functions.parsing import read_money

Keys = Sequence[Column | str]


def _place(keys: Keys, order_by: Sequence[Column]) -> Column:
    # IDs share long prefixes and are slow to sort; leading with their hash resolves nearly every comparison.
    return F.row_number().over(
        Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    )


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return ascending, nulls-last sort expressions for the columns."""
    return [F.asc_nulls_last(name) for name in columns]


def top_n_per_key(
    df: DataFrame, keys: Keys, order_by: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first ``n`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies a limit of up to 1,000 rows on both sides of the shuffle, so each input
    partition shuffles at most ``n`` rows per key.
    """
    return df.withColumn(rank_col, _place(keys, order_by)).filter(F.col(rank_col) <= n)


def keep_first(df: DataFrame, keys: Keys, order_by: Sequence[Column]) -> DataFrame:
    """Return the first row per key. Null keys form one group."""
    return top_n_per_key(df, keys, order_by, 1, "_place").drop("_place")


def mark_first(
    df: DataFrame, keys: Keys, order_by: Sequence[Column], flag_col: str
) -> DataFrame:
    """Keep every row and set ``flag_col`` on those that :func:`keep_first` would return.

    Rows are ranked within their input partition first, and only the top rows are ranked across partitions.
    ``order_by`` should break all ties except exact duplicates, so that task retries are deterministic.
    """
    salted = df.withColumn("_salt", F.spark_partition_id())
    locally_ranked = salted.withColumn("_won", _place([*keys, "_salt"], order_by) == 1)
    duplicate_salt = F.when(~F.col("_won"), F.col("_salt"))
    is_first = F.col("_won") & (_place([*keys, duplicate_salt], order_by) == 1)
    return locally_ranked.withColumn(flag_col, is_first).drop("_salt", "_won")


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key``, including null, that occur in more than one row."""
    return (
        df.groupBy(key).agg(F.count("*").alias("_rows")).filter("_rows > 1").select(key)
    )


def latest_first(time: str, ties: Sequence[str]) -> list[Column]:
    """Return sort expressions for ``time`` descending, then the tiebreakers ``ties`` ascending, all nulls last."""
    return [F.desc_nulls_last(time), *ascending_nulls_last(ties)]


def dedupe_latest_event(
    df: DataFrame, key: str, time: str, ties: Sequence[str] = ()
) -> DataFrame:
    """Return the latest event for each key."""
    return keep_first(df, [key], latest_first(time, ties))


def latest_event(time: str, ties: Sequence[str]) -> Column:
    """Return an aggregate that selects the first event in :func:`latest_first` order, as a struct of its sort columns.

    Use it to share one shuffle with other aggregates over the same key.
    """
    age = F.lit("1970-01-01").cast("timestamp_ntz") - F.col(time)
    fields = [F.isnull(time).alias("_undated"), age.alias("_age")]
    for name in ties:
        fields += [F.isnull(name).alias(f"_no_{name}"), F.col(name)]
    return F.min(F.struct(*fields, time))


def account_grouping_keys(match_key: str, account_id: str) -> list[Column]:
    """Return keys that group accounts by ``match_key``, or by ``account_id`` where the match key is null."""
    return [F.col(match_key), F.when(F.isnull(match_key), F.col(account_id))]


def dedupe_accounts(
    df: DataFrame,
    match_key: str,
    first_seen: str,
    account_id: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Keep the earliest account per match key, and every account with a null match key."""
    keys = [*within, *account_grouping_keys(match_key, account_id)]
    return keep_first(df, keys, ascending_nulls_last([first_seen, account_id]))


def highest_price_first(
    price_col: str, ties: Sequence[str], compare: str = "text"
) -> list[Column]:
    """Return descending sort expressions for a price string, compared as ``text`` or as a ``numeric`` value.

    As text, ``99.00`` sorts before both ``101.00`` and ``$120.00``.
    """
    if compare not in ("text", "numeric"):
        raise ValueError(f"compare must be 'text' or 'numeric', not {compare!r}")
    numeric_order = (
        [read_money(price_col).desc_nulls_last()] if compare == "numeric" else []
    )
    return [*numeric_order, F.desc_nulls_last(price_col), *ascending_nulls_last(ties)]


def dedupe_catalog(
    df: DataFrame,
    key: str,
    price_col: str,
    ties: Sequence[str] = (),
    compare: str = "text",
) -> DataFrame:
    """Return the highest-priced row for each non-null key."""
    return keep_first(
        df.filter(F.isnotnull(key)),
        [key],
        highest_price_first(price_col, ties, compare),
    )
