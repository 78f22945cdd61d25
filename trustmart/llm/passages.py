"""Find fixed-length word windows that also occur in an earlier document, without shuffling every window.

A window's anchor (its minimizer) is the minimum hash of the half-length windows inside it. Identical windows share an
anchor, as do most adjacent windows, so there are few distinct anchors. The first pass collects the duplicate anchors.
The second matches only windows with one of those anchors, and merges the matches into spans before emitting rows.
The anchors are held in a Bloom filter of bounded size; saturation admits more candidates but never changes the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmart.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    run_offsets,
)
from trustmart.llm.bloom import MAX_FILTER_BYTES, build_bloom_filter
from trustmart.llm.collisions import (
    PACKET_SCHEMA,
    followers,
    pack_by_shard,
    apply_per_shard,
)
from trustmart.llm.shingles import hash_word_shingles
from trustmart.llm.tasks import chunk_bounds, shard_count, distribute_library, stored

_BYTES_PER_WORD = 6
_WINDOWS_PER_SHARD = 1 << 19
_SIGN_BIT = np.uint64(1 << 63)


def _sliding_min(values: np.ndarray, window_size: int) -> np.ndarray:
    """Return the minimum of each sliding window, computed by repeatedly doubling the covered length."""
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _hash_windows(
    texts: pa.Array, window_size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each word window's hash and anchor, plus per-text offsets. Texts shorter than a window yield none."""
    half_hashes, offsets = hash_word_shingles(texts, window_size - window_size // 2)
    counts = np.maximum(np.diff(offsets) - window_size // 2, 0)
    starts = concat_ranges(offsets[:-1], counts)
    hashes = mix64(half_hashes[starts]) + half_hashes[starts + window_size // 2]
    return (
        hashes,
        _sliding_min(half_hashes, window_size // 2 + 1)[starts],
        lengths_to_offsets(counts),
    )


def _sum_by_key(entries: np.ndarray) -> np.ndarray:
    """Group entries by the key in ``entries[0]`` and sum the remaining fields."""
    entries = entries[:, np.argsort(entries[0])]
    runs = run_offsets(entries[0])
    return np.vstack([entries[0, runs[:-1]], row_sums(entries[1:].T, runs).T])


def _find_duplicate_anchors(
    texts: DataFrame, window_size: int, total_windows: int
) -> DataFrame:
    """Return each ``anchor`` that occurs more than once, with the number of ``windows`` that share it."""
    windows_per_anchor = max(1, window_size // 4)
    num_shards = shard_count(texts.sparkSession, total_windows // windows_per_anchor)

    def extract_anchor_runs(chunk: pa.Array) -> np.ndarray:
        _, anchors, offsets = _hash_windows(chunk, window_size)
        runs = np.union1d(run_offsets(anchors), offsets)
        return np.stack(
            [
                anchors[runs[:-1]],
                np.ones(len(runs) - 1, np.uint64),
                np.diff(runs).view(np.uint64),
            ]
        )

    def partition_anchor_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entries = _sum_by_key(
                np.hstack(
                    [
                        extract_anchor_runs(batch[0][start:end])
                        for start, end in chunk_bounds(batch[0])
                    ]
                )
            )
            yield from pack_by_shard(entries, entries[0] % num_shards).to_batches()

    def select_duplicates(entries: np.ndarray) -> pa.Table:
        anchors, occurrences, window_counts = _sum_by_key(entries).view(np.int64)
        return pa.table(
            {
                "anchor": anchors[occurrences > 1],
                "windows": window_counts[occurrences > 1],
            }
        )

    return apply_per_shard(
        texts.select("text").mapInArrow(partition_anchor_counts, PACKET_SCHEMA),
        select_duplicates,
        "anchor long, windows long",
    )


def _merged(spans: np.ndarray) -> np.ndarray:
    """Merge adjacent or overlapping spans. The fields are id, row, start word and end word (exclusive)."""
    ids, rows, starts, ends = spans[:, np.lexsort(spans[2::-1])]
    text_offsets = run_offsets(ids, rows)
    # Offset each text's positions past those of all preceding texts, so one running maximum covers every text.
    bases = np.repeat(
        np.arange(len(text_offsets) - 1, dtype=np.uint64) << 32, np.diff(text_offsets)
    )
    max_ends = np.maximum.accumulate(ends + bases)
    is_boundary = np.ones(len(ends) + 1, bool)
    is_boundary[1:-1] = (starts + bases)[1:] > max_ends[:-1]
    return np.stack(
        [
            ids[is_boundary[:-1]],
            rows[is_boundary[:-1]],
            starts[is_boundary[:-1]],
            (max_ends - bases)[is_boundary[1:]],
        ]
    )


def find_duplicate_passages(
    texts: DataFrame, window_size: int, max_filter_bytes: int = MAX_FILTER_BYTES
) -> DataFrame:
    """Return the maximal spans covered by windows of ``window_size`` words that also occur under a smaller id.

    ``texts`` has the columns ``id``, ``row`` (which distinguishes texts with the same id) and ``text``. The result has
    ``id``, ``row`` and the half-open word range [``first``, ``after``). Windows are compared by a 64-bit hash.
    """
    if window_size < 2:
        raise ValueError("A passage has at least two words.")
    distribute_library(texts.sparkSession)
    total_windows = (
        texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // _BYTES_PER_WORD
    anchors = stored(_find_duplicate_anchors(texts, window_size, total_windows))
    anchor_filter = build_bloom_filter(anchors.select("anchor"), max_filter_bytes)
    num_candidates = (anchors.agg(F.sum("windows")).first()[0] or 0) + int(
        anchor_filter.false_alarms * total_windows
    )
    num_shards = shard_count(texts.sparkSession, num_candidates, _WINDOWS_PER_SHARD)

    def find_candidate_windows(chunk: pa.RecordBatch) -> np.ndarray:
        hashes, window_anchors, offsets = _hash_windows(chunk["text"], window_size)
        runs = run_offsets(window_anchors)
        candidates = np.flatnonzero(
            np.repeat(anchor_filter.passes(window_anchors[runs[:-1]]), np.diff(runs))
        )
        text_indices = np.searchsorted(offsets, candidates, "right") - 1
        ids, rows = (
            chunk[name].to_numpy()[text_indices].view(np.uint64)
            for name in ("id", "row")
        )
        return np.stack(
            [
                hashes[candidates],
                ids ^ _SIGN_BIT,
                rows,
                (candidates - offsets[text_indices]).view(np.uint64),
            ]
        )

    def iter_candidate_entries(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        parts = []
        for start, end in chunk_bounds(batch["text"]):
            parts.append(find_candidate_windows(batch[start:end]))
            if (
                end == len(batch)
                or sum(part.shape[1] for part in parts) >= _WINDOWS_PER_SHARD
            ):
                yield np.hstack(parts)
                parts = []

    def partition_spans_by_text(duplicate_windows: np.ndarray) -> pa.Table:
        spans = _merged(
            np.vstack(
                [duplicate_windows[1:4], duplicate_windows[3] + np.uint64(window_size)]
            )
        )
        return pack_by_shard(spans, spans[1] % num_shards)

    def to_rows(spans: np.ndarray) -> pa.Table:
        ids, *other_fields = _merged(spans)
        return pa.table(
            [field.view(np.int64) for field in (ids ^ _SIGN_BIT, *other_fields)],
            ["id", "row", "first", "after"],
        )

    matches = followers(
        texts,
        iter_candidate_entries,
        1,
        num_shards,
        partition_spans_by_text,
        PACKET_SCHEMA,
    )
    return apply_per_shard(
        matches, to_rows, "id long, row long, first long, after long"
    )
