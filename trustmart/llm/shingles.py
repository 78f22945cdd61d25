"""Vectorised word shingling, MinHash signatures and exact Jaccard similarity."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from trustmart.llm.arrays import (
    GOLDEN_RATIO_64,
    hash_spans,
    is_word_byte,
    mix64,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    run_offsets,
    spans,
    utf8_buffers,
)

_GOLDEN_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_MAX_WORDS_PER_STEP = 32


def hash_word_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the rolling hash of every ``width``-word shingle, and the per-text offsets.

    Texts are lowercased and split on ASCII whitespace. A text with fewer than ``width`` words yields one shingle.
    """
    data, byte_offsets = utf8_buffers(pc.utf8_lower(texts))
    word_starts, word_ends, offsets = spans(is_word_byte(data), byte_offsets)
    word_hashes = hash_spans(data, word_starts, word_ends)
    word_counts = np.diff(offsets)
    powers, inv_powers = (
        np.cumprod(np.full(len(word_hashes) + 1, base))
        for base in (GOLDEN_RATIO_64, _GOLDEN_INVERSE)
    )
    prefix_sums = np.insert(np.cumsum(word_hashes * powers[:-1]), 0, 0)
    shingle_counts = np.maximum(word_counts - width + 1, 1)
    starts = concat_ranges(offsets[:-1], shingle_counts)
    ends = starts + np.repeat(np.minimum(word_counts, width), shingle_counts)
    return mix64(
        (prefix_sums[ends] - prefix_sums[starts]) * inv_powers[starts]
    ), lengths_to_offsets(shingle_counts)


@dataclass(frozen=True)
class Shingles:
    """Distinct shingles and their weights for each text, sorted by hash. Every text has at least one shingle."""

    hashes: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int, weighted: bool) -> "Shingles":
        """Build shingles from ``texts``. Weights are per-text occurrence counts if ``weighted``, otherwise 1."""
        hashes, offsets = hash_word_shingles(texts, width)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        runs = run_offsets(hashes, row_indices(offsets))
        weights = np.diff(runs) if weighted else np.ones(len(runs) - 1, np.int64)
        return cls(hashes[runs[:-1]], weights, np.searchsorted(runs, offsets))

    def shares(self) -> np.ndarray:
        """Return the shingle weights, normalised to sum to 1 within each text."""
        return self.weights / np.repeat(
            row_sums(self.weights, self.offsets), np.diff(self.offsets)
        )

    def similarity(self, left_index: int, right_index: int) -> float:
        """Compute the probability Jaccard similarity of two texts. With equal weights, this is standard Jaccard.

        It is the sum, over shared shingles i, of 1 / sum_j max(x_j / x_i, y_j / y_i). When sorted by descending
        x / y, the first term is the maximum up to i and the second after it, so prefix sums give every denominator.
        """
        left, right = (
            slice(*self.offsets[index : index + 2])
            for index in (left_index, right_index)
        )
        positions = np.searchsorted(self.hashes[right][:-1], self.hashes[left])
        is_shared = self.hashes[right][positions] == self.hashes[left]
        x = self.weights[left][is_shared]
        y = self.weights[right][positions[is_shared]]
        order = np.argsort(y / x)
        x, y = x[order], y[order]
        denoms = (self.weights[left].sum() - x.sum() + x.cumsum()) / x + (
            self.weights[right].sum() - y.cumsum()
        ) / y
        return float((1 / denoms).sum())


def minhash(shingles: Shingles, size: int) -> np.ndarray:
    """Compute MinHash signatures with ``size`` permutations. Per-slot collision probability is Jaccard similarity."""
    hashes = shingles.hashes.astype(np.uint32)
    multipliers = (
        mix64(GOLDEN_RATIO_64 * np.arange(1, size + 1, dtype=np.uint64)).astype(
            np.uint32
        )
        | 1
    )
    min_hashes = [
        np.minimum.reduceat(hashes * multiplier, shingles.offsets[:-1])
        for multiplier in multipliers
    ]
    return np.stack(min_hashes, axis=1).astype(np.uint64)


def probminhash(shingles: Shingles, size: int) -> np.ndarray:
    """Compute ``size``-slot signatures whose per-slot collision probability is the probability Jaccard similarity.

    Follows Ertl, "ProbMinHash" (2020). Each shingle seeds a Poisson process with its weight as the rate. Each arrival
    is assigned a random slot, which keeps the earliest shingle. Sampling stops for a shingle once its time passes the
    largest slot minimum of its text, so a text costs about one draw per shingle plus ``size * log(size)``.
    """
    num_texts = len(shingles.offsets) - 1
    min_times = np.full(num_texts * size, np.inf)
    signatures = np.zeros(num_texts * size, np.uint64)
    text_indices = row_indices(shingles.offsets)
    hashes = shingles.hashes
    rates = shingles.weights
    elapsed, num_draws = np.zeros(len(hashes)), 0
    while len(hashes):
        steps = np.arange(
            num_draws,
            num_draws + min(max(num_draws, 1), _MAX_WORDS_PER_STEP),
            dtype=np.uint64,
        )
        draws = mix64(hashes + GOLDEN_RATIO_64 * (steps[:, None] + 1))
        interarrival_times = -np.log(((draws >> 24).view(np.int64) + 1) / 2**40) / rates
        arrivals = elapsed + np.cumsum(interarrival_times, axis=0)
        slots = text_indices * size + ((draws & 0xFFFFFF) * size >> 24).view(np.int64)
        np.minimum.at(min_times, slots.ravel(), arrivals.ravel())
        is_first = min_times[slots] == arrivals
        signatures[slots[is_first]] = np.broadcast_to(hashes, slots.shape)[is_first]
        active = np.flatnonzero(
            arrivals[-1] < min_times.reshape(num_texts, size).max(axis=1)[text_indices]
        )
        text_indices = text_indices[active]
        hashes = hashes[active]
        rates = rates[active]
        elapsed = arrivals[-1, active]
        num_draws += len(steps)
    return signatures.reshape(num_texts, size)
