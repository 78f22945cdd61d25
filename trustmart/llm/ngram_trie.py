"""One shard of an n-gram trie, based on Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets".

Level k holds the sorted k-grams. Each word id is offset by the last stored value of the previous context, so the level
forms one monotone sequence, as do the pointers from nodes to their children. Both are Elias-Fano encoded. A word is
looked up by a successor search for its id plus the offset of its context. Each node also stores its discounted
probability and its backoff weight, quantised to one byte each.

N-grams are the columns of a matrix of word ids. An n-gram that runs past the end of its text is padded with ``PAD``.
"""

import uuid
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs

from trustmart.llm import elias_fano
from trustmart.llm.arrays import lengths_to_offsets, row_indices, row_sums, run_offsets
from trustmart.llm.elias_fano import EliasFano

PAD = 0

# Maps the 256 byte codes to probabilities, down to 1e-16. Log probability is quadratic in the code, which keeps its
# relative quantisation error at about 1%. All shards share this codebook.
CERTAIN, IMPOSSIBLE = 0, 255
_LOG10_RANGE = 16
PROBABILITY_CODEBOOK = np.append(
    10 ** (-_LOG10_RANGE * np.linspace(0, 1, IMPOSSIBLE) ** 2), 0
)

ContextTotals = Mapping[tuple[int, ...], tuple[int, int]]


def quantise(probabilities: np.ndarray) -> np.ndarray:
    neg_log10 = -np.log10(np.clip(probabilities, 10.0**-_LOG10_RANGE, 1))
    return np.rint(np.sqrt(neg_log10 / _LOG10_RANGE) * (IMPOSSIBLE - 1)).astype(
        np.uint8
    )


def unseen_ngram_codes(order: int, count: int) -> np.ndarray:
    """Return the lookup codes for unseen n-grams: probability 0 and backoff weight 1."""
    return np.tile(np.array([[IMPOSSIBLE], [CERTAIN]], np.uint8), (order, count))


@dataclass
class _TrieLevel:
    """Distinct prefixes of one length, each with its first n-gram index, frequency and child count in this shard."""

    first: np.ndarray
    uses: np.ndarray
    children: np.ndarray


def _build_levels(ngrams: np.ndarray, counts: np.ndarray) -> list[_TrieLevel]:
    levels: list[_TrieLevel] = []
    for length in range(len(ngrams), 0, -1):
        runs = run_offsets(*ngrams[:length])
        prefix_counts = row_sums(counts, runs)
        # A zero-count n-gram is only a placeholder for its contexts, whose other n-grams are in the next shard.
        is_node = (ngrams[length - 1, runs[:-1]] != PAD) & (
            (prefix_counts > 0) | bool(levels)
        )
        child_counts = (
            np.diff(np.searchsorted(levels[0].first, runs))
            if levels
            else np.zeros_like(prefix_counts)
        )
        levels.insert(
            0,
            _TrieLevel(
                runs[:-1][is_node], prefix_counts[is_node], child_counts[is_node]
            ),
        )
    return levels


def _boundary_nodes(
    ngrams: np.ndarray, length: int, nodes: _TrieLevel
) -> dict[tuple[int, ...], int]:
    return {
        tuple(ngrams[:length, nodes.first[node]].tolist()): node
        for node in (0, -1)
        if len(nodes.first)
    }


def boundary_contexts(
    ngrams: np.ndarray, counts: np.ndarray
) -> Iterator[tuple[tuple[int, ...], int, int]]:
    """Yield each context that may span a shard boundary, with its frequency and child count in this shard."""
    for length, nodes in enumerate(_build_levels(ngrams, counts)[:-1], 1):
        for context, node in _boundary_nodes(ngrams, length, nodes).items():
            yield context, int(nodes.uses[node]), int(nodes.children[node])


def build(
    ngrams: np.ndarray,
    counts: np.ndarray,
    totals: ContextTotals,
    discount: float,
    add_one_total: int,
) -> pa.Table:
    """Build a trie shard, with one row per level, from sorted distinct n-grams.

    ``totals`` holds the global frequency and child count of each boundary context. Unigrams use add-one smoothing,
    and higher orders use interpolated absolute discounting.
    """
    levels, rows = _build_levels(ngrams, counts), []
    pointers = lengths_to_offsets([len(levels[0].first)])
    context_counts = None
    for length, nodes in enumerate(levels, 1):
        prefix_counts = nodes.uses
        child_counts = nodes.children.copy()
        for context, node in _boundary_nodes(ngrams, length, nodes).items():
            prefix_counts[node], child_counts[node] = totals.get(
                context, (prefix_counts[node], child_counts[node])
            )
        parents = row_indices(pointers)
        word_ids = ngrams[length - 1, nodes.first]
        deltas = np.where(
            np.diff(parents, prepend=-1) == 0, np.diff(word_ids, prepend=0), word_ids
        )
        probabilities = (
            (prefix_counts + 1) / add_one_total
            if length == 1
            else (prefix_counts - discount) / context_counts[parents]
        )
        backoffs = (
            np.where(child_counts > 0, discount * child_counts / prefix_counts, 1)
            if length < len(levels)
            else np.ones(0)
        )
        rows.append(
            {
                "pointers": elias_fano.encode(pointers),
                "words": elias_fano.encode(np.cumsum(deltas)),
                "probabilities": quantise(probabilities).tobytes(),
                "backoffs": quantise(backoffs).tobytes(),
            }
        )
        pointers = lengths_to_offsets(nodes.children)
        context_counts = prefix_counts
    return pa.Table.from_pylist(rows)


def lookup_ngrams(trie: pa.Table, ngrams: np.ndarray) -> np.ndarray:
    """Look up all n-gram prefixes, returning a row of probability codes and a row of backoff codes per length."""
    result = unseen_ngram_codes(*ngrams.shape)
    # A prefix shared by adjacent n-grams, as in sorted input, is looked up only once.
    node_indices = np.zeros(ngrams.shape[1], np.int64)
    for level in range(len(trie)):
        pointers, words, probabilities, backoffs = (
            column[level].as_buffer() for column in trie.columns
        )
        pointers = EliasFano(pointers)
        words = EliasFano(words)
        if not len(words):
            break
        runs = run_offsets(*ngrams[: level + 1])
        active_runs = np.flatnonzero(
            (node_indices[runs[:-1]] >= 0) & (ngrams[level, runs[:-1]] != PAD)
        )
        contexts = node_indices[runs[active_runs]]
        begin = pointers[contexts]
        end = pointers[contexts + 1]
        targets = (
            np.where(begin > 0, words[np.maximum(begin - 1, 0)], 0)
            + ngrams[level, runs[active_runs]]
        )
        positions = words.successors(targets)
        is_hit = (positions < end) & (
            words[np.minimum(positions, len(words) - 1)] == targets
        )
        nodes = np.full(len(runs) - 1, -1)
        nodes[active_runs[is_hit]] = positions[is_hit]
        node_indices = np.repeat(nodes, np.diff(runs))
        found = np.flatnonzero(node_indices >= 0)
        for row, codes in enumerate((probabilities, backoffs), 2 * level):
            if codes.size:
                result[row, found] = np.frombuffer(codes, np.uint8)[node_indices[found]]
    return result


def _locate(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(quote(uri, safe=":/@"))


def save(trie: pa.Table, uri: str) -> None:
    """Write a shard atomically. The write is idempotent, as a retried task produces the same bytes."""
    filesystem, path = _locate(uri)
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    filesystem.create_dir(path.rpartition("/")[0])
    with filesystem.open_output_stream(temp_path) as stream, pa.ipc.new_file(
        stream, trie.schema
    ) as writer:
        writer.write_table(trie)
    filesystem.move(temp_path, path)


def load(uri: str) -> pa.Table:
    """Memory-map a shard, or read it in full (a few megabytes) if the filesystem is not local."""
    filesystem, path = _locate(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        return pa.ipc.open_file(source).read_all()
