"""Hash-based expressions: mergeable sketches and deterministic random values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2 ** 13 registers take 8 KB and give a standard error of about 1%.
_REGISTER_BITS = 13
_NUM_MERGE_GROUPS = 512
_RANDOM_BITS = 53


def distinct_sketch(value: Column) -> Column:
    """Build a HyperLogLog sketch of the non-null values, hashing them first so that empty strings are counted."""
    return F.hll_sketch_agg(
        F.when(value.isNotNull(), F.xxhash64(value)), _REGISTER_BITS
    )


def merge_group_key() -> Column:
    """Return a grouping key for a two-stage merge, so that no single task receives a sketch from every partition."""
    return F.spark_partition_id() % _NUM_MERGE_GROUPS


def uniform_draw(key: Column | str, seed: int, purpose: str) -> Column:
    """Hash the arguments to a uniform value in [0, 1) that is stable across reruns and retries.

    Different ``purpose`` values produce independent draws.
    """
    hash_value = F.xxhash64(F.lit(f"{seed}:{purpose}"), key)
    return F.shiftrightunsigned(hash_value, 64 - _RANDOM_BITS) / float(2**_RANDOM_BITS)
