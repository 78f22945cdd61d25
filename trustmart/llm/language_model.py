"""Score documents with an n-gram language model stored as a sharded Elias-Fano trie.

All training n-grams are counted, with no pruning. The sorted n-grams are range-partitioned into similarly sized
shards regardless of context boundaries, so a very frequent context spans many shards and its totals are aggregated
across them. For scoring, each block of documents sends its distinct n-grams to their shards. Each shard is
memory-mapped by the single task that serves its lookups, so no executor holds the whole model. Only the split points
are collected and broadcast, and there are at most about ``MAX_SHARDS`` of them.

Texts are not truncated. A null text is treated as empty and has only the end-of-text token. Duplicate rows are counted
and scored once per occurrence. Ids are only passed through, so they may be null or duplicated. A model with no training
data assigns every token probability one. Empty input produces empty output. Other columns are ignored.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trustmart.llm import ngram_trie
from trustmart.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    pack_columns,
    row_sums,
    unpack_columns,
    whole,
)
from trustmart.llm.ngram_trie import PAD, PROBABILITY_CODEBOOK
from trustmart.llm.tasks import (
    shard_count,
    distribute_library,
    stored,
    stored_meanwhile,
)
from trustmart.llm.vocabulary import START, Vocabulary, count_words, tokenize
from trustmart.operators.joins import lookup_join
from trustmart.session import new_workspace_path
from trustmart.sources.files import Folder

BLOCK_BYTES = 8 << 20
SHARD_TOKENS = 1 << 20
MAX_SHARDS = 1 << 23

_SAMPLES_PER_SHARD = 64
_BLOCKS_PER_VOCABULARY_SHARD = 4
_BOUNDARY_CONTEXTS_TYPE = pa.list_(
    pa.struct(
        {"context": pa.list_(pa.int64()), "uses": pa.int64(), "children": pa.int64()}
    )
)


def _build_ngrams(tokens: np.ndarray, order: int) -> np.ndarray:
    """Build the n-gram starting at each token, padding past the end of its text."""
    grams = np.full((order, len(tokens)), PAD)
    grams[0] = tokens
    has_next = tokens[1:] != START
    for position in range(1, order):
        grams[position, :-1] = np.where(has_next, grams[position - 1, 1:], PAD)
    return grams


def _training_ngrams(
    batches: Iterator[pa.RecordBatch], order: int
) -> Iterator[np.ndarray]:
    for batch in batches:
        for tokens, is_training, lengths in zip(
            batch["tokens"], batch["teaches"], batch["n_tokens"], strict=True
        ):
            training_mask = np.repeat(
                np.asarray(is_training.values), np.asarray(lengths.values) + 1
            )
            if training_mask.any():
                yield _build_ngrams(
                    unpack_columns(tokens.as_py())[0, training_mask], order
                )


def _unique_ngrams(grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct n-grams and the inverse indices that reconstruct the input."""
    base, keys = int(grams.max()) + 1, grams[0]
    for words in grams[1:]:
        if (int(keys.max()) + 1) * base >= 1 << 63:
            keys = np.unique(keys, return_inverse=True)[1]
        keys = keys * base + words
    inverse = np.unique(keys, return_inverse=True)[1]
    unique_indices = np.zeros(inverse.max() + 1, np.int64)
    unique_indices[inverse] = np.arange(len(inverse))
    return grams.take(unique_indices, axis=1), inverse


def _to_sort_keys(grams: np.ndarray) -> np.ndarray:
    """Encode n-grams as byte strings that preserve their sort order."""
    return np.ascontiguousarray(grams.T, ">u8").view(f"S{8 * len(grams)}").ravel()


def _shard_ranges(
    grams: np.ndarray, split_points: np.ndarray, side: str = "left"
) -> Iterator[tuple[int, int, int, int]]:
    """Yield ``(shard, start, end, overlap_end)`` for each shard's slice of the sorted n-grams.

    ``overlap_end`` equals ``end``, except that ``side="right"`` also includes an n-gram equal to the upper split point.
    """
    keys = _to_sort_keys(grams)
    ends, overlap_ends = (
        np.append(np.searchsorted(keys, split_points, search_side), len(keys))
        for search_side in ("left", side)
    )
    starts = np.insert(ends[:-1], 0, 0)
    for shard in np.flatnonzero(overlap_ends > starts).tolist():
        yield shard, starts[shard], ends[shard], overlap_ends[shard]


def _pack_sorted(rows: np.ndarray) -> bytes:
    return pack_columns(np.vstack([np.diff(rows[0], prepend=0), rows[1:]]))


def _unpack_sorted(packed: pa.Scalar) -> np.ndarray:
    rows = unpack_columns(packed.as_py())
    rows[0] = np.cumsum(rows[0])
    return rows


def _choose_split_points(
    training_blocks: DataFrame, order: int, num_tokens: int, shard_tokens: int
) -> DataFrame:
    """Sample split points that partition the training n-grams evenly."""
    num_shards = min(
        shard_count(training_blocks.sparkSession, num_tokens, shard_tokens), MAX_SHARDS
    )
    stride = max(1, num_tokens // (num_shards * _SAMPLES_PER_SHARD))

    def sample_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams in _training_ngrams(batches, order):
            sample = np.random.default_rng(grams.shape[1]).choice(
                grams, math.ceil(grams.shape[1] / stride), axis=1
            )
            yield pa.record_batch({"cut": _to_sort_keys(sample).tolist()})

    sorted_samples = stored(
        training_blocks.mapInArrow(sample_ngrams, "cut binary")
    ).orderBy("cut")
    indexed_samples = sorted_samples.withColumn(
        "place", F.monotonically_increasing_id()
    )
    return indexed_samples.filter(F.col("place") % _SAMPLES_PER_SHARD == 0).select(
        "cut"
    )


def _collect_split_points(split_points_df: DataFrame, order: int) -> np.ndarray:
    return np.array(
        split_points_df.toArrow()["cut"].unique().sort().to_pylist(), f"S{8 * order}"
    )


def _count_ngrams(
    training_blocks: DataFrame, order: int, split_points: np.ndarray
) -> DataFrame:
    """Return one row per ``shard``: sorted ``grams`` with counts, and contexts that may span shards (``edges``)."""
    broadcast_splits = training_blocks.sparkSession.sparkContext.broadcast(split_points)

    def partition_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for grams, inverse in map(_unique_ngrams, _training_ngrams(batches, order)):
            counts, records = np.bincount(inverse), []
            # An unseen n-gram just below a split point shares its contexts, so the preceding shard also gets the
            # split point, with a count of zero.
            for shard, start, end, overlap_end in _shard_ranges(
                grams, broadcast_splits.value, "right"
            ):
                gram_counts = np.vstack(
                    [grams[:, start:overlap_end], counts[start:overlap_end]]
                )
                gram_counts[-1, end - start :] = 0
                records.append({"shard": shard, "grams": _pack_sorted(gram_counts)})
            yield pa.RecordBatch.from_pylist(records)

    def merge_counts(partial_counts: pa.Table) -> pa.Table:
        gram_counts = np.hstack(
            [_unpack_sorted(part) for part in partial_counts["grams"]]
        )
        grams, inverse = _unique_ngrams(gram_counts[:-1])
        counts = np.bincount(inverse, gram_counts[-1]).astype(np.int64)
        boundaries = pa.array(
            [list(ngram_trie.boundary_contexts(grams, counts))], _BOUNDARY_CONTEXTS_TYPE
        )
        packed = _pack_sorted(np.vstack([grams, counts]))
        return pa.table(
            {
                "shard": partial_counts["shard"][:1],
                "grams": [packed],
                "edges": boundaries,
            }
        )

    schema = "shard long, grams binary, edges array<struct<context: array<long>, uses: long, children: long>>"
    return (
        training_blocks.mapInArrow(partition_counts, "shard long, grams binary")
        .groupBy("shard")
        .applyInArrow(merge_counts, schema)
    )


def _boundary_totals(ngram_counts: DataFrame) -> DataFrame:
    """Compute global ``totals`` for the boundary contexts of each ``shard``. A child spanning shards counts once."""
    boundaries = ngram_counts.select("shard", F.inline("edges"))
    sums = boundaries.groupBy("context").agg(
        F.sum("uses").alias("uses"),
        F.sum("children").alias("children"),
        (F.count("*") - 1).alias("repeats"),
    )
    parent = F.slice("context", 1, F.size("context") - 1).alias("context")
    duplicate_children = sums.groupBy(parent).agg(F.sum("repeats").alias("surplus"))
    totals = sums.join(duplicate_children, "context", "left").selectExpr(
        "context",
        "struct(context, uses, children - coalesce(surplus, 0) AS children) AS total",
    )
    boundaries_with_totals = lookup_join(
        boundaries.select("shard", "context"), totals, ["context"]
    )
    return boundaries_with_totals.groupBy("shard").agg(
        F.collect_list("total").alias("totals")
    )


def _shard_file(folder: str, shard: int) -> str:
    return f"{folder}/trie/{shard // 1000:04d}/{shard:07d}.arrow"


def _write_trie(
    ngram_counts: DataFrame, folder: str, discount: float, add_one_total: int
) -> int:
    """Write one trie file per shard and return the total size in bytes."""

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, packed, boundaries in zip(
                batch["shard"], batch["grams"], batch["totals"], strict=True
            ):
                totals = {
                    tuple(entry["context"]): (entry["uses"], entry["children"])
                    for entry in boundaries.as_py()
                }
                gram_counts = _unpack_sorted(packed)
                trie = ngram_trie.build(
                    gram_counts[:-1], gram_counts[-1], totals, discount, add_one_total
                )
                ngram_trie.save(trie, _shard_file(folder, shard.as_py()))
                yield pa.record_batch({"bytes": [trie.nbytes]})

    shards = ngram_counts.drop("edges").join(
        stored(_boundary_totals(ngram_counts)), "shard"
    )
    return (
        shards.mapInArrow(write_shards, "bytes long").agg(F.sum("bytes")).first()[0]
        or 0
    )


def _log_probabilities(
    codes: np.ndarray, inverse: np.ndarray, oov_probability: float
) -> np.ndarray:
    """Compute each token's log10 probability by interpolating the n-grams starting at it and at preceding tokens."""
    probabilities = np.where(
        codes[0] == ngram_trie.IMPOSSIBLE,
        oov_probability,
        PROBABILITY_CODEBOOK[codes[0]],
    )[inverse]
    for lag in range(1, len(codes) // 2):
        backoff_weight, discounted = (
            PROBABILITY_CODEBOOK[codes[row][inverse[:-lag]]]
            for row in (2 * lag - 1, 2 * lag)
        )
        probabilities[lag:] = discounted + backoff_weight * probabilities[lag:]
    return np.log10(probabilities)


def _prepare_documents(
    docs: DataFrame, id_column: str, text_column: str, is_training: Column
) -> DataFrame:
    distribute_library(docs.sparkSession)
    return docs.select(
        id_column, text_column, F.coalesce(is_training, F.lit(False))
    ).toDF("id", "text", "teaches")


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model stored in a folder accessible to all executors."""

    folder: str
    order: int
    vocabulary: Vocabulary
    cuts: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "NgramModel":
        model_dir = Folder(spark, folder)
        metadata = model_dir.read_json("model.json")
        vocabulary = Vocabulary(
            spark.read.parquet(f"{folder}/vocabulary"), **metadata["vocabulary"]
        )
        split_points = _collect_split_points(
            spark.read.parquet(f"{folder}/cuts"), metadata["order"]
        )
        return cls(model_dir.uri, metadata["order"], vocabulary, split_points)

    def score(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return one row per document with its id, ``n_tokens``, ``n_known`` and two log10 probabilities.

        ``base_score`` uses unigrams with add-one smoothing, and ``score`` uses the full n-gram model.
        """
        blocks = tokenize(
            _prepare_documents(docs, id_column, text_column, F.lit(False)),
            self.vocabulary.shards,
            BLOCK_BYTES,
        )
        with stored_meanwhile(blocks) as materialized_blocks:
            return self.score_blocks(
                stored(self.vocabulary.encode(materialized_blocks))
            ).withColumnRenamed("id", id_column)

    def score_blocks(self, encoded: DataFrame) -> DataFrame:
        """Like :meth:`score`, for blocks already encoded with this model's vocabulary."""
        folder = self.folder
        order = self.order
        oov_probability = 1 / self.vocabulary.add_one_total
        broadcast_splits = encoded.sparkSession.sparkContext.broadcast(self.cuts)
        is_empty = not self.vocabulary.tokens

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block, tokens in zip(
                    batch["block"].to_pylist(), batch["tokens"], strict=True
                ):
                    grams, _ = _unique_ngrams(
                        _build_ngrams(unpack_columns(tokens.as_py())[0], order)
                    )
                    yield pa.RecordBatch.from_pylist(
                        [
                            {
                                "block": block,
                                "shard": shard,
                                "grams": _pack_sorted(grams[:, start:end]),
                            }
                            for shard, start, end, _ in _shard_ranges(
                                grams, broadcast_splits.value
                            )
                        ]
                    )

        def query_shard(requests: pa.Table) -> pa.Table:
            trie = (
                pa.table({})
                if is_empty
                else ngram_trie.load(_shard_file(folder, requests["shard"][0].as_py()))
            )
            requested_grams = [_unpack_sorted(part) for part in requests["grams"]]
            ends = np.cumsum([part.shape[1] for part in requested_grams])
            grams, inverse = _unique_ngrams(np.hstack(requested_grams))
            parts = np.split(
                ngram_trie.lookup_ngrams(trie, grams).take(inverse, axis=1),
                ends[:-1],
                axis=1,
            )
            return requests.select(["block", "shard"]).append_column(
                "codes", pa.array([pack_columns(part) for part in parts])
            )

        def aggregate_scores(block: pa.Table, responses: pa.Table) -> pa.Table:
            tokens = unpack_columns(block["tokens"][0].as_py())[0]
            codes = np.hstack(
                [
                    unpack_columns(part.as_py(), np.uint8)
                    for part in responses.sort_by("shard")["codes"]
                ]
            )
            log_probs = _log_probabilities(
                codes, _unique_ngrams(_build_ngrams(tokens, order))[1], oov_probability
            )
            offsets = lengths_to_offsets(from_lists(block["n_tokens"])[0] + 1)
            scores = row_sums(np.where(tokens == START, 0, log_probs), offsets)
            passthrough_columns = [
                whole(block[name]).flatten()
                for name in ("ids", "n_tokens", "n_known", "base_score")
            ]
            return pa.table(
                [*passthrough_columns, scores],
                ["id", "n_tokens", "n_known", "base_score", "score"],
            )

        requests = encoded.select("block", "tokens").mapInArrow(
            build_requests, "block long, shard long, grams binary"
        )
        responses = requests.groupBy("shard").applyInArrow(
            query_shard, "block long, shard long, codes binary"
        )
        id_type = encoded.schema["ids"].dataType.elementType.simpleString()
        schema = f"id {id_type}, n_tokens long, n_known long, base_score double, score double"
        return (
            encoded.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(aggregate_scores, schema)
        )


def train_and_score(
    docs: DataFrame,
    is_training: Column | bool = True,
    folder: str | None = None,
    order: int = 3,
    discount: float = 0.9,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_bytes: int = BLOCK_BYTES,
    shard_tokens: int = SHARD_TOKENS,
) -> tuple[NgramModel, DataFrame]:
    """Train a model on the rows where ``is_training`` is true and save it to ``folder``, which must be unused.

    Return the model and the :meth:`NgramModel.score` output for all rows, without rereading the texts to score them.
    """
    if order < 2 or not 0 < discount < 1:
        raise ValueError(
            "The order must be at least 2, and the discount between 0 and 1."
        )
    spark = docs.sparkSession
    model_dir = Folder(spark, folder or new_workspace_path(spark))
    corpus = _prepare_documents(docs, id_column, text_column, F.lit(is_training))
    corpus_bytes = corpus.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_shards = shard_count(
        spark, corpus_bytes, _BLOCKS_PER_VOCABULARY_SHARD * block_bytes
    )
    with stored_meanwhile(tokenize(corpus, num_shards, block_bytes)) as blocks:
        word_counts = stored(
            count_words(blocks, num_shards), f"{model_dir.uri}/vocabulary"
        )
        vocab_stats = (
            word_counts.selectExpr(
                "coalesce(sum(uses), 0) AS tokens", "count(*) AS words"
            )
            .first()
            .asDict()
        )
        vocabulary = Vocabulary(word_counts, num_shards, **vocab_stats)
        encoded = stored(vocabulary.encode(blocks))
    training_blocks = encoded.select("tokens", "teaches", "n_tokens")
    split_points_df = _choose_split_points(
        training_blocks, order, vocabulary.tokens, shard_tokens
    )
    split_points = _collect_split_points(
        stored(split_points_df, f"{model_dir.uri}/cuts"), order
    )
    with stored_meanwhile(
        _count_ngrams(training_blocks, order, split_points)
    ) as ngram_counts:
        trie_bytes = _write_trie(
            ngram_counts, model_dir.uri, discount, vocabulary.add_one_total
        )
    metadata = {
        "order": order,
        "discount": discount,
        "trie_bytes": trie_bytes,
        "vocabulary": {"shards": num_shards, **vocab_stats},
    }
    model_dir.create_json("model.json", metadata)
    model = NgramModel(model_dir.uri, order, vocabulary, split_points)
    return model, model.score_blocks(encoded).withColumnRenamed("id", id_column)
