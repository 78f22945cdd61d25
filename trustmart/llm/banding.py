"""Cluster near-duplicate texts using LSH banding, exact candidate verification and connected components.

Buckets are never capped or expanded into all pairs. Each member is first verified against its bucket's leader, which
resolves a cluster of near-duplicates in linear time. Buckets that still span multiple components get an exact pass:
members with too many unique shingles are pruned, and the rest are compared in tiles, skipping pairs within the
bucket's largest component. Two similar texts that share any band are therefore always assigned to the same group.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.llm.arrays import (
    mix64,
    row_indices,
    row_sums,
    run_offsets,
    to_binary_array,
    utf8_buffers,
)
from trustmart.llm.bloom import build_membership_predicate
from trustmart.llm.collisions import (
    PACKET_SCHEMA,
    followers,
    pack_by_shard,
    apply_per_shard,
    duplicate_key_indices,
)
from trustmart.llm.components import components
from trustmart.llm.shingles import Shingles
from trustmart.llm.tasks import (
    CHUNK_BYTES,
    chunk_bounds,
    shard_count,
    distribute_library,
    stored,
)
from trustmart.llm.tiles import compare_in_tiles
from trustmart.operators.joins import lookup_join

_ROUNDING_TOLERANCE = 1e-12
_WEIGHT_SCALE = 1 << 24
_SHINGLE_BATCH_SIZE = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate criteria and target recall: the probability that a pair at the threshold shares an LSH band."""

    sketch: Callable[[Shingles, int], np.ndarray]
    weighted: bool
    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    max_hashes: int = 128
    tile_texts: int = 512

    def bands(self) -> tuple[int, int]:
        """Return the band count and width, choosing the widest (most selective) bands that meet the target recall."""
        for band_width in range(self.max_hashes, 0, -1):
            for num_bands in range(1, self.max_hashes // band_width + 1):
                if 1 - (1 - self.threshold**band_width) ** num_bands >= self.recall:
                    return num_bands, band_width
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}."
        )

    def shingles(self, texts: pa.Array) -> Shingles:
        return Shingles.of(texts, self.shingle_words, self.weighted)

    def holds(self, shingles: Shingles, left_index: int, right_index: int) -> bool:
        return (
            shingles.similarity(left_index, right_index)
            >= self.threshold - _ROUNDING_TOLERANCE
        )


def fingerprint(text: Column) -> Column:
    """Compute a 16-byte fingerprint, prefixed with the text's length so the shortest text becomes the bucket leader."""
    return F.unhex(
        F.concat(
            F.lpad(F.hex(F.octet_length(text)), 8, "0"),
            F.substring(F.sha2(text, 256), 1, 24),
        )
    )


def _split_fingerprints(fingerprints: pa.Array) -> np.ndarray:
    return utf8_buffers(fingerprints)[0].view(">u8").reshape(-1, 2).T.astype(np.uint64)


def _pack_fingerprints(halves: np.ndarray) -> pa.Array:
    data = np.ascontiguousarray(halves.T, ">u8").ravel().view(np.uint8)
    return to_binary_array(data, np.arange(0, len(data) + 1, 16))


def _lsh_candidate_pairs(
    items: DataFrame, num_rows: int, likeness: SimilarityConfig
) -> DataFrame:
    """Return ``bucket``, ``item`` and ``leader`` for each bucket member except the leader (smallest fingerprint)."""
    num_bands, band_width = likeness.bands()

    def compute_band_keys(texts: pa.Array) -> np.ndarray:
        sketches = likeness.sketch(likeness.shingles(texts), num_bands * band_width)
        return (
            mix64(mix64(sketches) + np.arange(num_bands * band_width, dtype=np.uint64))
            .reshape(-1, band_width)
            .sum(axis=1)
        )

    def build_band_entries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        deduplicated = batch.take(run_offsets(*_split_fingerprints(batch["item"]))[:-1])
        keys = [
            compute_band_keys(deduplicated["text"][start:end])
            for start, end in chunk_bounds(deduplicated["text"])
        ]
        yield np.vstack(
            [
                np.concatenate(keys),
                np.repeat(_split_fingerprints(deduplicated["item"]), num_bands, axis=1),
            ]
        )

    def to_table(pairs: np.ndarray) -> pa.Table:
        return pa.table(
            {
                "bucket": pairs[0].view(np.int64),
                "item": _pack_fingerprints(pairs[1:3]),
                "leader": _pack_fingerprints(pairs[3:]),
            }
        )

    num_shards = shard_count(items.sparkSession, num_rows * num_bands)
    return followers(
        items,
        build_band_entries,
        2,
        num_shards,
        to_table,
        "bucket long, item binary, leader binary",
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Flag each ``item`` and ``leader`` pair as ``similar`` if its exact similarity meets the threshold."""

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(batch["text"], batch["leader_text"]):
                chunk = batch[start:end]
                shingles = likeness.shingles(
                    pa.concat_arrays([chunk["text"], chunk["leader_text"]])
                )
                is_similar = [
                    likeness.holds(shingles, row, len(chunk) + row)
                    for row in range(len(chunk))
                ]
                yield chunk.select(["item", "leader"]).append_column(
                    "similar", pa.array(is_similar)
                )

    text_pairs = lookup_join(
        lookup_join(pairs, texts, ["item"]),
        texts.toDF("leader", "leader_text"),
        ["leader"],
    )
    return text_pairs.mapInArrow(
        verify_batches, "item binary, leader binary, similar boolean"
    )


def _find_unmatchable_items(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return items with too much weight on unique shingles to meet the similarity threshold with any other item."""
    bytes_per_word = 6
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = shard_count(texts.sparkSession, total_bytes // bytes_per_word)

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(batch["text"], size=4 * CHUNK_BYTES):
                shingles = likeness.shingles(batch["text"][start:end])
                fingerprints = _split_fingerprints(batch["item"][start:end])[
                    :, row_indices(shingles.offsets)
                ]
                entries = np.vstack(
                    [
                        shingles.hashes,
                        fingerprints,
                        (shingles.shares() * _WEIGHT_SCALE).astype(np.uint64),
                    ]
                )
                # A single zero-weight entry is enough to mark a shingle as shared in its shard.
                shared_indices = duplicate_key_indices(entries[0])
                entries[3, shared_indices] = 0
                entries = np.delete(
                    entries,
                    np.delete(
                        shared_indices, run_offsets(entries[0, shared_indices])[:-1]
                    ),
                    axis=1,
                )
                yield from pack_by_shard(entries, entries[0] % num_shards).to_batches()

    def sum_by_item(item_weights: np.ndarray) -> np.ndarray:
        item_weights = item_weights[:, np.argsort(item_weights[1])]
        offsets = run_offsets(*item_weights[:2])
        return np.vstack(
            [item_weights[:2, offsets[:-1]], row_sums(item_weights[2], offsets)]
        )

    def sum_unique_weights(entries: np.ndarray) -> pa.Table:
        sums = sum_by_item(
            np.delete(entries[1:], duplicate_key_indices(entries[0]), axis=1)
        )
        return pack_by_shard(sums, sums[1] % num_shards)

    def select_unmatchable(item_weights: np.ndarray) -> pa.Table:
        sums = sum_by_item(item_weights)
        return pa.table(
            {
                "item": _pack_fingerprints(
                    sums[
                        :2,
                        sums[2] > math.ceil((1 - likeness.threshold) * _WEIGHT_SCALE),
                    ]
                )
            }
        )

    return apply_per_shard(
        apply_per_shard(
            texts.mapInArrow(partition_shingles, PACKET_SCHEMA),
            sum_unique_weights,
            PACKET_SCHEMA,
        ),
        select_unmatchable,
        "item binary",
    )


def _similarity_upper_bounds(
    shingles: Shingles, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    """Compute pairwise similarity upper bounds from the fraction of each text's weight on shared shingles."""
    shared_indices = duplicate_key_indices(shingles.hashes)
    offsets = run_offsets(shingles.hashes[shared_indices])
    text_indices = row_indices(shingles.offsets)[shared_indices]
    shingle_indices = row_indices(offsets)
    weights = shingles.shares()[shared_indices]
    row_overlap, column_overlap = np.zeros((2, len(rows), len(columns)))
    for start in range(0, len(offsets) - 1, _SHINGLE_BATCH_SIZE):
        batch_size = min(_SHINGLE_BATCH_SIZE, len(offsets) - 1 - start)
        batch_slice = slice(offsets[start], offsets[start + batch_size])
        weight_matrix = np.zeros((len(shingles.offsets) - 1, batch_size), np.float32)
        weight_matrix[
            text_indices[batch_slice], shingle_indices[batch_slice] - start
        ] = weights[batch_slice]
        row_overlap += weight_matrix[rows] @ np.sign(weight_matrix[columns]).T
        column_overlap += np.sign(weight_matrix[rows]) @ weight_matrix[columns].T
    float32_tolerance = 1e-3
    return (
        row_overlap
        * column_overlap
        / np.maximum(
            row_overlap + column_overlap - row_overlap * column_overlap,
            _ROUNDING_TOLERANCE,
        )
        + float32_tolerance
    )


def _tile_spanning_edges(
    likeness: SimilarityConfig, left: pa.Table, right: pa.Table
) -> pa.Table:
    """Return spanning forest edges connecting groups that have similar members across ``left`` and ``right``."""
    combined = pa.concat_tables([left, right], promote_options="default")
    members = combined.take(
        pc.index_in(combined["item"].unique(), combined["item"])
    ).combine_chunks()
    rows, columns = (
        pc.index_in(side["item"], members["item"]).to_numpy() for side in (left, right)
    )
    shingles = likeness.shingles(members["text"])
    group_ids = pc.index_in(members["group"], members["group"]).to_numpy().copy()
    edges = []
    for row, is_candidate in zip(
        rows,
        _similarity_upper_bounds(shingles, rows, columns) >= likeness.threshold,
        strict=True,
    ):
        for column in columns[is_candidate & (group_ids[columns] != group_ids[row])]:
            if group_ids[column] != group_ids[row] and likeness.holds(
                shingles, row, column
            ):
                group_ids[group_ids == group_ids[column]] = group_ids[row]
                edges.append((row, column))
    endpoints = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table(
        {
            "item": members["group"].take(endpoints[0]),
            "leader": members["group"].take(endpoints[1]),
        }
    )


def _cross_group_edges(
    members: DataFrame, texts: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return similarity edges between different groups within each bucket of ``members``."""
    texts = stored(
        lookup_join(texts, members.select("item").distinct(), ["item"], "left_semi")
    )
    members = stored(
        lookup_join(
            members, _find_unmatchable_items(texts, likeness), ["item"], "left_anti"
        )
    )
    largest_group = F.max(F.struct("count", "group"))["group"].alias("largest")
    bucket_stats = (
        members.groupBy("bucket", "group")
        .count()
        .groupBy("bucket")
        .agg(largest_group, F.count("*").alias("groups"))
    )
    members = stored(
        lookup_join(
            members,
            bucket_stats.filter("groups > 1").drop("groups"),
            ["bucket"],
            "inner",
        )
    )
    smaller_group_members, all_members = (
        lookup_join(side, texts, ["item"])
        for side in (members.filter("group <> largest"), members)
    )
    tile_load = F.greatest(
        F.octet_length("text") / CHUNK_BYTES, F.lit(1 / likeness.tile_texts)
    )
    find_edges = partial(_tile_spanning_edges, likeness)
    return compare_in_tiles(
        smaller_group_members,
        all_members,
        ["bucket"],
        "item",
        tile_load,
        find_edges,
        "item binary, leader binary",
    )


def cluster_similar_texts(
    texts: DataFrame, num_rows: int, likeness: SimilarityConfig
) -> DataFrame:
    """Return the fingerprint (``item``) and ``group`` of every text that has a non-identical near-duplicate.

    ``texts`` must have a single non-null column and approximately ``num_rows`` rows. It is scanned twice, and only
    texts that share a bucket with another text are shuffled.
    """
    distribute_library(texts.sparkSession)
    items = texts.select(
        fingerprint(texts[0]).alias("item"), F.make_valid_utf8(texts[0]).alias("text")
    )
    bucket_pairs = stored(_lsh_candidate_pairs(items, num_rows, likeness))
    pairs = stored(bucket_pairs.select("item", "leader").distinct())
    endpoints = F.explode(F.array("item", "leader")).alias("item")
    candidates = stored(
        items.filter(
            build_membership_predicate(pairs.select(endpoints))(F.col("item"))
        ).dropDuplicates(["item"])
    )
    verification_results = stored(_verify_pairs(pairs, candidates, likeness))
    groups = components(verification_results.filter("similar").drop("similar")).toDF(
        "item", "group"
    )

    flagged_pairs = lookup_join(
        bucket_pairs, verification_results.filter("NOT similar"), ["item", "leader"]
    )
    bucket_counts = flagged_pairs.groupBy("bucket").agg(
        F.count("*").alias("led"), F.count("similar").alias("rejected")
    )
    unresolved_buckets = stored(
        bucket_counts.filter("led > 1 AND rejected > 0").select("bucket")
    )
    if not unresolved_buckets.isEmpty():
        members = (
            lookup_join(bucket_pairs, unresolved_buckets, ["bucket"], "left_semi")
            .select("bucket", endpoints)
            .distinct()
        )
        labeled_members = stored(
            lookup_join(members, groups, ["item"]).withColumn(
                "group", F.coalesce("group", "item")
            )
        )
        groups = components(
            groups.union(
                stored(_cross_group_edges(labeled_members, candidates, likeness))
            )
        ).toDF("item", "group")
    return stored(
        groups.union(groups.select(F.col("group").alias("item"), "group").distinct())
    )
