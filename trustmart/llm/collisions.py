"""Self-join on skewed hash keys, where nearly all keys are unique and a few hot keys have many owners.

An entry is one column of an unsigned integer matrix: the key, then its owner, then any payload. Entries are shuffled
as compressed packets, one per batch and shard, and only colliding entries are materialized as rows.
"""

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from trustmart.llm.arrays import row_indices, pack_columns, run_offsets, unpack_all
from trustmart.llm.tasks import group_by_shard

PACKET_SCHEMA = "shard long, entries binary"


def pack_by_shard(entries: np.ndarray, shard_ids: np.ndarray) -> pa.Table:
    """Pack the entries into one packet per non-empty shard."""
    packets = [
        {"shard": shard, "entries": pack_columns(entries.take(idx, axis=1))}
        for shard, idx in group_by_shard(shard_ids)
    ]
    return pa.Table.from_pylist(
        packets, pa.schema({"shard": pa.int64(), "entries": pa.binary()})
    )


def apply_per_shard(
    packets: DataFrame, func: Callable[[np.ndarray], pa.Table], schema: str
) -> DataFrame:
    """Group packets by shard and apply ``func`` to each shard's unpacked entries."""
    return packets.groupBy("shard").applyInArrow(
        lambda group: func(unpack_all(group["entries"], np.uint64)), schema
    )


def duplicate_key_indices(keys: np.ndarray) -> np.ndarray:
    """Return the indices of all keys that occur more than once, sorted by key."""
    order = np.argsort(keys)
    run_lengths = np.diff(run_offsets(keys[order]))
    return order[np.repeat(run_lengths > 1, run_lengths)]


def _resolve_collisions(
    entries: np.ndarray, owner_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of entries whose key has a smaller owner, and those entries with the smallest appended."""
    colliding = duplicate_key_indices(entries[0])
    colliding = colliding[np.lexsort(entries[owner_width::-1, colliding])]
    runs = run_offsets(entries[0, colliding])
    owners = entries[1 : 1 + owner_width, colliding]
    leaders = owners[:, runs[row_indices(runs)]]
    is_follower = (owners != leaders).any(axis=0)
    return colliding[is_follower], np.vstack(
        [entries[:, colliding[is_follower]], leaders[:, is_follower]]
    )


def followers(
    df: DataFrame,
    extract_entries: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
    owner_width: int,
    num_shards: int,
    to_table: Callable[[np.ndarray], pa.Table],
    schema: str,
) -> DataFrame:
    """Return every entry that shares its key with a smaller owner, with one such owner (its leader) appended.

    This links the owners of a key as a tree instead of generating all pairs. ``extract_entries`` yields entries in
    blocks that fit in memory. Collisions within a block are resolved map-side and those followers bypass the key's
    shard, so even a hot key reaches that shard only once per block.
    """

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block_id, entries in enumerate(
            chain.from_iterable(map(extract_entries, batches))
        ):
            follower_indices, follower_entries = _resolve_collisions(
                entries, owner_width
            )
            leader_entries = np.delete(entries, follower_indices, axis=1)
            yield from pack_by_shard(
                leader_entries, leader_entries[0] % num_shards
            ).to_batches()
            passthrough_shard = ~(TaskContext.get().partitionId() << 24 | block_id)
            yield pa.record_batch(
                {
                    "shard": [passthrough_shard],
                    "entries": [pack_columns(follower_entries)],
                }
            )

    def resolve_shard(packets: pa.Table) -> pa.Table:
        entries = unpack_all(packets["entries"], np.uint64)
        return to_table(
            entries
            if packets["shard"][0].as_py() < 0
            else _resolve_collisions(entries, owner_width)[1]
        )

    # Sort so that a retried task produces the same batches regardless of input row order.
    sorted_df = df.sortWithinPartitions(df.columns)
    return (
        sorted_df.mapInArrow(partition_entries, PACKET_SCHEMA)
        .groupBy("shard")
        .applyInArrow(resolve_shard, schema)
    )
