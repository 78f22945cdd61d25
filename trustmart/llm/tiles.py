"""Tiled pairwise comparison that keeps task size bounded for groups of any size."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from trustmart.llm.tasks import stored
from trustmart.operators.joins import lookup_join


def compare_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    id_column: str,
    row_cost: Column,
    compare: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``compare`` per tile, covering every pair of left and right rows with matching keys exactly once.

    Each side of a group is hash-partitioned by id into blocks whose ``row_cost`` sums to about 1.
    ``compare`` receives one block from each side and should return a summary rather than individual pairs.
    """

    def count_blocks(df: DataFrame, block_column: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.ceil(F.sum(row_cost)).alias(f"{block_column}s"))

    block_counts = stored(
        count_blocks(left, "left_block").join(
            count_blocks(right, "right_block"), list(keys)
        )
    )

    def group_by_tile(
        df: DataFrame, block_column: str, other_block_column: str
    ) -> GroupedData:
        tiles = lookup_join(df, block_counts, keys, "inner").select(
            *[F.col(name).alias(name) for name in df.columns],
            F.pmod(F.xxhash64(id_column), F.col(f"{block_column}s")).alias(
                block_column
            ),
            F.explode(F.sequence(F.lit(0), F.col(f"{other_block_column}s") - 1)).alias(
                other_block_column
            ),
        )
        return tiles.groupBy(*keys, "left_block", "right_block")

    cogrouped = group_by_tile(left, "left_block", "right_block").cogroup(
        group_by_tile(right, "right_block", "left_block")
    )
    return cogrouped.applyInArrow(
        lambda left_rows, right_rows: compare(left_rows, right_rows), schema
    )
