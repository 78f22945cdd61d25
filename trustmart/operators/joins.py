"""Skew-tolerant joins from fact tables to dimension and history tables.

A dimension is broadcast only if Spark's estimate or its measured size allows it; a larger one is shuffled.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trustmart.operators.ordered import carry_forward
from trustmart.session import broadcast_budget, scratch_table

_BITMAP_WORDS = 1 << 21
# Per-field memory overhead, in addition to the field's string length.
_FIELD_BYTES = 12


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def _require_same_types(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> None:
    """Raise if the join key types differ, since equal values would hash differently and silently fail to match."""
    left_types = dict(left.dtypes)
    right_types = dict(right.dtypes)
    if any(left_types[name] != right_types[name] for name in keys):
        raise TypeError(
            f"The join keys {list(keys)} must have the same types on both sides."
        )


def lookup_join(
    fact: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an equi-join whose skewed partitions adaptive query execution (AQE) can always split.

    Spark skips skew optimization if a join shares its partitioning with an aggregate or window
    before or after it. Adding the key's hash to the join keys gives the join its own shuffle.
    """
    _require_same_types(fact, dimension, on)
    key_hash = F.xxhash64(*on)
    hashed_fact, hashed_dimension = (
        side.withColumn("_key_hash", key_hash) for side in (fact, dimension)
    )
    return hashed_fact.join(hashed_dimension, ["_key_hash", *on], how).drop("_key_hash")


def filter_by_keys(df: DataFrame, keys: DataFrame, how: str = "left_semi") -> DataFrame:
    """Keep rows whose key is in ``keys``, or exclude them with ``left_anti``. The comparison is null-safe."""
    conditions = [
        F.col(f"rows.{name}").eqNullSafe(F.col(f"keys.{name}")) for name in keys.columns
    ]
    return df.alias("rows").join(keys.alias("keys"), conditions, how)


def prefilter_by_bitmap(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Keep rows whose key may be in ``keys``, without shuffling ``df``. Use ahead of an exact join.

    The keys are hashed into a broadcast bitmap of bounded size. False positives are possible, and become
    more common when the keys far outnumber the bits.
    """
    return _join_bitmap(df, keys, "left_semi")


def split_by_bitmap(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows into :func:`prefilter_by_bitmap` candidates and definite non-matches. Equal keys stay together."""
    return prefilter_by_bitmap(df, keys), _join_bitmap(df, keys, "left_anti")


def flag_by_bitmap(df: DataFrame, keys: DataFrame, flag_col: str) -> DataFrame:
    """Keep every row and set ``flag_col`` on those that :func:`prefilter_by_bitmap` would return."""
    return _join_bitmap(df, keys, "left").select(
        *df.columns, F.isnotnull("_bits").alias(flag_col)
    )


def _join_bitmap(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    _require_same_types(df, keys, keys.columns)
    key_hash = F.xxhash64(F.lit("bitmap"), *keys.columns)
    word_index = F.pmod(key_hash, F.lit(_BITMAP_WORDS))
    bit_mask = F.call_function(
        "shiftleft",
        F.lit(1).cast("long"),
        F.shiftrightunsigned(key_hash, 58).cast("int"),
    )
    bitmap = F.broadcast(
        keys.groupBy(word_index.alias("_word")).agg(F.bit_or(bit_mask).alias("_bits"))
    )
    return df.join(
        bitmap,
        (word_index == F.col("_word")) & (bit_mask.bitwiseAND(F.col("_bits")) != 0),
        how,
    )


def _alias_columns(columns: Mapping[str, str]) -> list[Column]:
    return [F.col(source).alias(target) for source, target in columns.items()]


def _fits_broadcast(df: DataFrame) -> bool:
    max_bytes = broadcast_budget(df.sparkSession)
    field_sizes = [
        F.zeroifnull(F.octet_length(F.col(name).cast("string"))) + _FIELD_BYTES
        for name in df.columns
    ]
    return (
        max_bytes > 0 and (df.agg(F.sum(sum(field_sizes))).first()[0] or 0) <= max_bytes
    )


def lookup_unique(
    fact: DataFrame, dimension: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Perform an inner or left :func:`lookup_join` to a dimension with unique keys, without sorting the fact table.

    The dimension's size is computed eagerly to choose a broadcast join if it fits, or else a shuffled hash join.
    The key hash is not stored as a column, since it would add eight incompressible bytes to every shuffled row.
    """
    _require_same_types(fact, dimension, on)
    key_aliases = {name: f"_lookup_{name}" for name in on}
    conditions = [
        F.xxhash64(*on) == F.xxhash64(*key_aliases.values()),
        *[F.col(name) == F.col(alias) for name, alias in key_aliases.items()],
    ]
    strategy = "broadcast" if _fits_broadcast(dimension) else "shuffle_hash"
    return fact.join(
        dimension.withColumnsRenamed(key_aliases).hint(strategy), conditions, how
    ).drop(*key_aliases.values())


def enrich_with_dimension(
    fact: DataFrame,
    dimension: DataFrame,
    on: str,
    columns: Mapping[str, str],
    unmatched_flag: str | None = None,
) -> DataFrame:
    """Add attributes from a dimension with unique keys; ``columns`` maps source names to output names.

    All fact rows are preserved. Unmatched rows have null attributes and ``unmatched_flag`` set to true.
    """
    attributes = dimension.select(
        on, *_alias_columns(columns), F.lit(True).alias("_matched")
    )
    flag_cols = [F.isnull("_matched").alias(unmatched_flag)] if unmatched_flag else []
    return lookup_unique(fact, attributes, [on]).select(
        *fact.columns, *columns.values(), *flag_cols
    )


def is_valid_at(
    timestamp: Column, valid_from: str = "valid_from", valid_to: str = "valid_to"
) -> Column:
    """Check whether ``timestamp`` is in ``[valid_from, valid_to)``. A null ``valid_to`` is open-ended."""
    return (F.col(valid_from) <= timestamp) & (
        F.isnull(valid_to) | (timestamp < F.col(valid_to))
    )


def point_in_time_join(
    fact: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Mapping[str, str],
) -> DataFrame:
    """Add attributes from the version valid at each fact's timestamp, or nulls if there is none.

    Each fact is compared with all versions of its key, which suits a history that gains at most one
    version per key per run. Use :func:`as_of_join` when the number of versions per key is unbounded.
    """
    _require_same_types(fact, history, keys)
    key_aliases = {name: f"_version_{name}" for name in keys}
    temp_aliases = key_aliases | {"valid_from": "_from", "valid_to": "_to"}
    versions = history.select(*_alias_columns(temp_aliases), *_alias_columns(columns))
    conditions = [
        F.xxhash64(*keys) == F.xxhash64(*key_aliases.values()),
        *[F.col(name) == F.col(alias) for name, alias in key_aliases.items()],
        is_valid_at(F.col(time), "_from", "_to"),
    ]
    return fact.join(versions, conditions, "left").drop(*temp_aliases.values())


def _as_of_by_intervals(
    fact: DataFrame, events: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    time_window = Window.partitionBy(*keys).orderBy(time, F.desc("_event"))
    versions = events.withColumns(
        {"valid_from": F.col(time), "valid_to": F.lead(time).over(time_window)}
    )
    return point_in_time_join(fact, versions, keys, time, {"_event": "_event"})


def _as_of_by_sorting(
    fact: DataFrame, events: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    timeline = union_all(
        [
            fact.withColumn("_is_fact", F.lit(True)),
            events.withColumn("_is_fact", F.lit(False)),
        ]
    )
    tiebreak_salt = F.xxhash64(*fact.columns)
    filled = carry_forward(
        timeline, keys, [time, "_is_fact", F.desc("_event"), tiebreak_salt], "_event"
    )
    return filled.filter("_is_fact").drop("_is_fact")


def as_of_join(
    fact: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    columns: Mapping[str, str],
    hot_key_threshold: int = 64,
) -> DataFrame:
    """Add attributes from the latest event with the same keys at or before each fact's timestamp.

    Both sides must use the same key and time column names. Timestamp ties resolve to the event with the
    smallest attribute values. Null keys and timestamps never match.

    Keys with at most ``hot_key_threshold`` events use an interval join. For hot keys, facts and events are
    sorted together and forward-filled, so the cost stays that of a sort even if one key dominates both sides.
    """
    valid_events = scratch_table(
        events.dropna(subset=[*keys, time]).select(
            *keys, time, F.struct(*_alias_columns(columns)).alias("_event")
        )
    )
    hot_keys = scratch_table(
        valid_events.groupBy(*keys)
        .count()
        .filter(F.col("count") > hot_key_threshold)
        .select(*keys)
    )
    if hot_keys.isEmpty():
        joined = _as_of_by_intervals(fact, valid_events, keys, time)
    else:
        fact = scratch_table(fact)
        strategies = {"left_anti": _as_of_by_intervals, "left_semi": _as_of_by_sorting}
        joined = union_all(
            strategy(
                lookup_join(fact, hot_keys, keys, how),
                lookup_join(valid_events, hot_keys, keys, how),
                keys,
                time,
            )
            for how, strategy in strategies.items()
        )
    return joined.select(*fact.columns, "_event.*")
