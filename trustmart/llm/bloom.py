"""Blocked Bloom filters, built across executors and used to prune most rows before a shuffle.

Each hash sets a few bits in one 64-bit word. During construction a filter has two bitmaps: bits set by at least one
row, and bits set by more than one. Partial filters can be merged in any order, so each task sends only the words it
modified to the shard that owns them. In this sparse form, the filter's capacity scales with the row count.

Only one final bitmap is broadcast, OR-folded to fit within ``max_bytes``. Because duplicates are detected before
folding, only duplicated values fill the duplicate bitmap. Above roughly one such value per two bytes the false
positive rate rises, which increases shuffle volume but does not affect results.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.llm.arrays import (
    mix64,
    row_indices,
    pack_columns,
    run_offsets,
    unpack_all,
)
from trustmart.llm.tasks import group_by_shard, shard_count, distribute_library

BYTES_PER_ROW = 2
UNFOLDED_WORDS_PER_ROW = 8
NUM_PROBES = 5
MAX_FILTER_BYTES = 128 << 20

Test = Callable[[Column], Column]


def _probe_masks(hashes: np.ndarray, num_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each hash."""
    values = hashes.view(np.uint64)
    mixed = mix64(values)
    return values % num_words, np.bitwise_or.reduce(
        [1 << (mixed >> 6 * probe & 63) for probe in range(NUM_PROBES)]
    )


@dataclass(frozen=True)
class BloomFilter:
    """A broadcast bitmap of ``size`` 64-bit words. ``false_alarms`` is the estimated false positive rate."""

    plane: Broadcast
    size: int
    false_alarms: float

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        word_indices, masks = _probe_masks(hashes, self.size)
        return self.plane.value[word_indices] & masks == masks


def _merge_entries(entries: np.ndarray) -> np.ndarray:
    """Reduce (word index, seen bits, duplicate bits) entries to one per word by merging adjacent pairs."""
    entries = entries[:, np.argsort(entries[0])]
    while len(offsets := run_offsets(entries[0])) <= entries.shape[1]:
        is_right = (
            np.arange(entries.shape[1]) - offsets[row_indices(offsets)]
        ) % 2 == 1
        right = np.flatnonzero(is_right)
        _, seen_bits, duplicate_bits = entries
        duplicate_bits[right - 1] |= duplicate_bits[right] | (
            seen_bits[right - 1] & seen_bits[right]
        )
        seen_bits[right - 1] |= seen_bits[right]
        entries = entries[:, ~is_right]
    return entries


def _build(hashes: DataFrame, duplicates_only: bool, max_bytes: int) -> BloomFilter:
    spark = hashes.sparkSession
    distribute_library(spark)
    num_rows = hashes.count()
    num_words = max(1, min(num_rows * BYTES_PER_ROW, max_bytes) // 8)
    num_unfolded_words = num_words * (
        1 + num_rows * UNFOLDED_WORDS_PER_ROW // num_words
    )
    shard_size = -(-num_words // shard_count(spark, num_rows))

    def build_partial_filters(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            word_indices, masks = _probe_masks(batch[0].to_numpy(), num_unfolded_words)
            entries = _merge_entries(
                np.stack([word_indices, masks, np.zeros_like(masks)])
            )
            shard_groups = group_by_shard(entries[0] % num_words // shard_size)
            yield pa.RecordBatch.from_pylist(
                [
                    {"shard": shard_id, "entries": pack_columns(entries[:, indices])}
                    for shard_id, indices in shard_groups
                ]
            )

    def merge_shard(partials: pa.Table) -> pa.Table:
        word_indices, seen_bits, duplicate_bits = _merge_entries(
            unpack_all(partials["entries"], np.uint64)
        )
        bitmap = np.zeros(shard_size, np.uint64)
        np.bitwise_or.at(
            bitmap,
            word_indices % num_words % shard_size,
            duplicate_bits if duplicates_only else seen_bits,
        )
        return pa.table({"shard": partials["shard"][:1], "bits": [bitmap.tobytes()]})

    partial_filters = hashes.mapInArrow(
        build_partial_filters, "shard long, entries binary"
    )
    full_bitmap = np.zeros((-(-num_words // shard_size), shard_size), np.uint64)
    for shard, bits in (
        partial_filters.groupBy("shard")
        .applyInArrow(merge_shard, "shard long, bits binary")
        .collect()
    ):
        full_bitmap[shard] = np.frombuffer(bits, np.uint64)
    words = full_bitmap.ravel()[:num_words]
    # Bits are uniformly distributed across words, so a prefix is enough to estimate the false positive rate.
    false_positive_rate = float(
        np.mean((np.bitwise_count(words[: 1 << 16]) / 64) ** NUM_PROBES)
    )
    return BloomFilter(
        spark.sparkContext.broadcast(words), num_words, false_positive_rate
    )


def _test(values: DataFrame, duplicates_only: bool, max_bytes: int) -> Test:
    bloom_filter = _build(
        values.select(F.xxhash64(values[0]).alias("hash")), duplicates_only, max_bytes
    )

    @F.arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(bloom_filter.passes(hashes.to_numpy()))

    return lambda value: might_contain(F.xxhash64(value))


def build_duplicate_predicate(
    values: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Test:
    """Build a predicate matching every duplicate in the single-column ``values``, with few false positives."""
    return _test(values, True, max_bytes)


def build_membership_predicate(
    values: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> Test:
    """Build a predicate matching every value in the single-column ``values``, with few false positives."""
    return _test(values, False, max_bytes)


def build_bloom_filter(
    hashes: DataFrame, max_bytes: int = MAX_FILTER_BYTES
) -> BloomFilter:
    """Build a Bloom filter from a single-column DataFrame of 64-bit hashes, for use inside Python tasks."""
    return _build(hashes, False, max_bytes)
