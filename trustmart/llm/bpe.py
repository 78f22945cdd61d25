"""Byte-level BPE encoding and decoding using a ranks file. Neither operation requires a shuffle.

Texts are never truncated, and special tokens are encoded as ordinary text. A null text is treated as empty and
produces no tokens; null ids decode to empty bytes. Ties between pairs of equal rank go to the leftmost pair. Rows are
processed independently, so duplicates are preserved and empty input gives empty output. Output columns overwrite
existing columns of the same name; all other columns are preserved.
"""

import base64
import heapq
import os
from collections.abc import Callable
from functools import cached_property
from itertools import pairwise
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    concat_ranges,
    to_binary_array,
    to_list_array,
    utf8_buffers,
)
from trustmart.llm.pretokenize import piece_offsets
from trustmart.llm.tasks import make_chunked_udf, distribute_library, with_struct_fields

DEFAULT_RANKS = "byte_bpe_50k.tiktoken"
CACHED_PIECES = 300_000

# Vectorized merging takes one iteration per merge, so it is only faster for short pieces. Both paths give the same ids.
SHORT_PIECE_BYTES = 64

_NO_MERGE = np.iinfo(np.int32).max
_FIELD_TYPES = {
    "token_ids": "array<int>",
    "token_offsets": "array<int>",
    "decoded": "binary",
}


class Tokenizer:
    """A byte-level BPE tokenizer in which each token's id is also its merge rank."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self._byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._cache: dict[bytes, bytes] = {}

    @classmethod
    def from_file(cls, path: str | None = None) -> "Tokenizer":
        """Load a file with one base64 token and rank per line. Defaults to ``DEFAULT_RANKS`` in ``TOKENIZER_DIR``."""
        lines = (
            Path(path or Path(os.environ["TOKENIZER_DIR"]) / DEFAULT_RANKS)
            .read_bytes()
            .splitlines()
        )
        return cls(
            {
                base64.b64decode(token): int(rank)
                for token, rank in map(bytes.split, filter(None, lines))
            }
        )

    @cached_property
    def _spellings(self) -> tuple[np.ndarray, np.ndarray]:
        tokens = {rank: token for token, rank in self.ranks.items()}
        return utf8_buffers(
            pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)])
        )

    @cached_property
    def _whole_tokens(self) -> dict[bytes, bytes]:
        return {token: rank.to_bytes(4, "little") for token, rank in self.ranks.items()}

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        merges = {
            self.ranks[token[:split]] << 32 | self.ranks[token[split:]]: rank
            for token, rank in self.ranks.items()
            for split in range(1, len(token))
            if token[:split] in self.ranks and token[split:] in self.ranks
        }
        return pd.Index(list(merges), dtype=np.int64), np.array(
            [*merges.values(), _NO_MERGE]
        )

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs, ranks = self._pairs
        return ranks[pairs.get_indexer(left << 32 | right)]

    def _merge_in_step(self, pieces: list[bytes]) -> dict[bytes, bytes]:
        """Encode a batch of equal-length pieces, merging each unfinished piece's lowest-rank pair per iteration."""
        ids = self._byte_ids[np.frombuffer(b"".join(pieces), np.uint8)].reshape(
            len(pieces), -1
        )
        ranks = self._merged(ids.ravel(), np.roll(ids.ravel(), -1)).reshape(ids.shape)
        pending, encoded = np.array(pieces, object), {}
        while len(ids):
            ranks[:, -1] = _NO_MERGE
            best = ranks.argmin(axis=1)
            merged = ranks[np.arange(len(ids)), best]
            can_merge = merged != _NO_MERGE
            finished = (
                ids[~can_merge]
                .astype("<i4")
                .view(f"V{4 * ids.shape[1]}")
                .ravel()
                .tolist()
            )
            encoded.update(zip(pending[~can_merge], finished, strict=True))
            keep_mask = can_merge[:, None] & (
                np.arange(ids.shape[1]) != best[:, None] + 1
            )
            pending = pending[can_merge]
            best = best[can_merge]
            width = ids.shape[1] - 1
            ids = ids[keep_mask].reshape(len(best), width)
            ranks = ranks[keep_mask].reshape(len(best), width)
            rows = np.arange(len(best))
            ids[rows, best] = merged[can_merge]
            for left in (best - 1, best):
                ranks[rows, left] = self._merged(
                    ids[rows, left], ids[rows, np.minimum(left + 1, width - 1)]
                )
        return encoded

    def _merge_by_heap(self, piece: bytes) -> bytes:
        """Encode one long piece in near-linear time using a heap of candidate merges."""
        end_by_start = dict(pairwise(range(len(piece) + 1)))
        prev_start = list(range(-1, len(piece)))
        heap: list[tuple[int, int, int]] = []

        def push_candidate(start: int) -> None:
            if (end := end_by_start.get(end_by_start.get(start))) and (
                rank := self.ranks.get(piece[start:end])
            ) is not None:
                heapq.heappush(heap, (rank, start, end))

        for start in range(len(piece)):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if end_by_start.get(end_by_start.get(start)) == end:
                del end_by_start[end_by_start[start]]
                end_by_start[start], prev_start[end] = end, start
                push_candidate(start)
                push_candidate(prev_start[start])
        return np.array(
            [self.ranks[piece[start:end]] for start, end in end_by_start.items()], "<i4"
        ).tobytes()

    def _encode_pieces(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of distinct pieces and their offsets. Only cache misses are merged."""
        if not 0 < len(self._cache) <= len(self.ranks) + CACHED_PIECES:
            self._cache = dict(self._whole_tokens)
        by_length: dict[int, list[bytes]] = {}
        for piece in pieces:
            if piece not in self._cache and len(piece) <= SHORT_PIECE_BYTES:
                by_length.setdefault(len(piece), []).append(piece)
        for batch in by_length.values():
            self._cache.update(self._merge_in_step(batch))
        encoded = [
            self._cache.get(piece) or self._merge_by_heap(piece) for piece in pieces
        ]
        data, offsets = utf8_buffers(pa.array(encoded, pa.large_binary()))
        return data.view("<i4"), offsets // 4

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and the UTF-8 byte offset at which each token starts."""
        data, text_offsets = utf8_buffers(texts)
        boundaries = piece_offsets(data, text_offsets)
        pieces = to_binary_array(data, boundaries).dictionary_encode()
        dict_ids, dict_offsets = self._encode_pieces(
            pieces.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        dict_indices = pieces.indices.to_numpy()
        counts = np.diff(dict_offsets).take(dict_indices)
        ids = dict_ids.take(concat_ranges(dict_offsets.take(dict_indices), counts))
        offsets = lengths_to_offsets(counts)[np.searchsorted(boundaries, text_offsets)]
        starts = lengths_to_offsets(np.diff(self._spellings[1]).take(ids))[
            :-1
        ] - np.repeat(text_offsets[:-1], np.diff(offsets))
        return to_list_array(ids, offsets), to_list_array(
            starts.astype(np.int32), offsets
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """The bytes that each list of ids spells. An id that is null or not in the vocabulary is an error."""
        ids, offsets = from_lists(token_ids)
        vocab_bytes, starts = self._spellings
        if (
            not ((ids >= 0) & (ids < len(starts) - 1)).all()
            or not (lengths := np.diff(starts).take(ids)).all()
        ):
            raise ValueError("A token id is null or not in the vocabulary.")
        return to_binary_array(
            vocab_bytes.take(concat_ranges(starts.take(ids), lengths)),
            lengths_to_offsets(lengths)[offsets],
        )


def _make_tokenizer_udf(
    df: DataFrame, ranks_file: str | None, func: Callable, result_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as a UDF. Ranks are loaded on the driver and broadcast, so executors do not need the file."""
    distribute_library(df.sparkSession)
    tokenizer = df.sparkSession.sparkContext.broadcast(Tokenizer.from_file(ranks_file))
    return make_chunked_udf(lambda values: func(tokenizer.value, values), result_type)


def encode(
    docs: DataFrame,
    ranks_file: str | None = None,
    text_column: str = "text",
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``token_offsets``, the starting byte offset of each token in the text.

    If ``round_trip`` is set, also decode the ids into a binary ``decoded`` column in the same task.
    """
    field_names = list(_FIELD_TYPES)[: 3 if round_trip else 2]

    def tokenize(tokenizer: Tokenizer, texts: pa.Array) -> pa.Array:
        ids, offsets = tokenizer.encode(texts)
        return pa.StructArray.from_arrays(
            [ids, offsets, *([tokenizer.decode(ids)] if round_trip else [])],
            field_names,
        )

    result_type = ", ".join(f"{name} {_FIELD_TYPES[name]}" for name in field_names)
    return with_struct_fields(
        docs,
        _make_tokenizer_udf(docs, ranks_file, tokenize, result_type)(
            F.make_valid_utf8(text_column)
        ),
    )


def decode(
    encoded: DataFrame, ranks_file: str | None = None, ids_column: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column. It is binary because a slice of token ids may end in the middle of a character."""
    return encoded.withColumn(
        "decoded",
        _make_tokenizer_udf(encoded, ranks_file, Tokenizer.decode, "binary")(
            F.col(ids_column)
        ),
    )
