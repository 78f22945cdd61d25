"""Encode a corpus as blocks of word ids, using a vocabulary sharded across the cluster.

Texts are split on ASCII whitespace, with A to Z lowercased. An empty word is appended to each text as an end token.
Each block holds a few megabytes of text and looks up its distinct words with one request per vocabulary shard, so
frequent words do not cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmart.llm.arrays import (
    from_lists,
    hash_spans,
    is_word_byte,
    lengths_to_offsets,
    pack_columns,
    row_sums,
    spans,
    to_binary_array,
    to_list_array,
    unpack_all,
    utf8_buffers,
    whole,
)
from trustmart.llm.tasks import group_by_shard, chunk_bounds

START, UNKNOWN, FIRST_WORD = 1, 2, 3

_LOOKUP_REQUESTS_TYPE = pa.list_(
    pa.struct({"shard": pa.int64(), "words": pa.binary(), "uses": pa.binary()})
)


def _tokenize_texts(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded tokens of all texts and the token count per text."""
    data, byte_offsets = utf8_buffers(pc.ascii_lower(texts))
    word_mask = is_word_byte(data)
    starts, ends, offsets = spans(word_mask, byte_offsets)
    token_lengths = np.insert(ends - starts, offsets[1:], 0)
    return (
        to_binary_array(
            data[word_mask], lengths_to_offsets(token_lengths)
        ).dictionary_encode(),
        np.diff(offsets) + 1,
    )


def _to_single_list(values: np.ndarray | pa.Array) -> pa.Array:
    return to_list_array(values, np.array([0, len(values)]))


def _build_token_block(docs: pa.RecordBatch, num_shards: int) -> pa.RecordBatch:
    tokens, doc_lengths = _tokenize_texts(docs["text"])
    words = tokens.dictionary
    codes = tokens.indices.to_numpy()
    word_counts = np.bincount(
        codes[np.repeat(np.asarray(docs["teaches"]), doc_lengths)], minlength=len(words)
    )
    data, offsets = utf8_buffers(words)
    indices_by_shard = dict(
        group_by_shard(hash_spans(data, offsets[:-1], offsets[1:]) % num_shards)
    )
    requests = [
        (
            shard,
            pc.binary_join(_to_single_list(words.take(idx)), b" ")[0].as_py(),
            pack_columns(word_counts[None, idx]),
        )
        for shard, idx in indices_by_shard.items()
    ]
    request_positions = np.argsort(np.concatenate(list(indices_by_shard.values())))
    return pa.record_batch(
        {
            "ids": _to_single_list(docs["id"]),
            "teaches": _to_single_list(docs["teaches"]),
            "n_tokens": _to_single_list(doc_lengths),
            "codes": [pack_columns(request_positions[None, codes])],
            "requests": pa.array([requests], _LOOKUP_REQUESTS_TYPE),
        }
    )


def tokenize(docs: DataFrame, num_shards: int, block_bytes: int) -> DataFrame:
    """Tokenize documents with ``id``, ``text`` and ``teaches`` (training flag) columns into blocks.

    Block ids are nondeterministic, so materialise the result to keep them stable.
    """

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(batch["text"], size=block_bytes):
                yield _build_token_block(batch[start:end], num_shards)

    schema = (
        f"ids array<{dict(docs.dtypes)['id']}>, teaches array<boolean>, n_tokens array<long>, codes binary, "
        "requests array<struct<shard: long, words: binary, uses: binary>>"
    )
    return docs.mapInArrow(build_blocks, schema).withColumn(
        "block", F.monotonically_increasing_id()
    )


def _get_requested_words(requests: pa.Table) -> pa.Array:
    return whole(pc.split_pattern(requests["words"], " "))


def count_words(blocks: DataFrame, num_shards: int) -> DataFrame:
    """Return each training ``word`` with its ``shard``, count (``uses``) and ``id``. Frequent words get small ids."""

    def assign_ids(requests: pa.Table) -> pa.Table:
        counts = pa.table(
            {
                "word": _get_requested_words(requests).flatten(),
                "uses": unpack_all(requests["uses"])[0],
            }
        )
        totals = (
            counts.group_by("word", use_threads=False)
            .aggregate([("uses", "sum")])
            .rename_columns(["word", "uses"])
        )
        ranked = totals.filter(pc.greater(totals["uses"], 0)).sort_by(
            [("uses", "descending"), ("word", "ascending")]
        )
        shard = np.full(len(ranked), requests["shard"][0].as_py())
        ids = FIRST_WORD + shard + num_shards * np.arange(len(ranked))
        return ranked.append_column("shard", pa.array(shard)).append_column(
            "id", pa.array(ids)
        )

    requests = blocks.select(F.inline("requests")).groupBy("shard")
    return requests.applyInArrow(
        assign_ids, "word binary, uses long, shard long, id long"
    )


@dataclass(frozen=True)
class Vocabulary:
    """The materialised output of :func:`count_words`, with its shard, total token and distinct word counts."""

    table: DataFrame
    shards: int
    tokens: int
    words: int

    @property
    def add_one_total(self) -> int:
        """The add-one (Laplace) smoothing denominator: token count + vocabulary size + 1 for the unknown token."""
        return self.tokens + self.words + 1

    def encode(self, blocks: DataFrame) -> DataFrame:
        """Encode ``tokens`` as word ids, prefixing each text with ``START``, and add ``n_known`` and ``base_score``."""
        log_total = math.log10(self.add_one_total)
        passthrough_columns = ["block", "ids", "teaches", "n_tokens"]

        def lookup_words(requests: pa.Table, vocab_shard: pa.Table) -> pa.Table:
            words = _get_requested_words(requests)
            rows = (
                pc.index_in(words.flatten(), whole(vocab_shard["word"]))
                .fill_null(len(vocab_shard))
                .to_numpy()
            )
            entries = np.stack(
                [
                    np.append(vocab_shard["id"], UNKNOWN),
                    np.append(vocab_shard["uses"], 0),
                ]
            ).take(rows, axis=1)
            packed = [
                pack_columns(part)
                for part in np.split(entries, words.offsets.to_numpy()[1:], axis=1)[
                    : len(words)
                ]
            ]
            return requests.select(["block", "shard"]).append_column(
                "facts", pa.array(packed, pa.binary())
            )

        def encode_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            ids, counts = unpack_all(responses.sort_by("shard")["facts"])
            codes = unpack_all(block["codes"])[0]
            offsets = lengths_to_offsets(from_lists(block["n_tokens"])[0])
            return (
                block.select(passthrough_columns)
                .append_column(
                    "n_known", _to_single_list(row_sums((counts > 0)[codes], offsets))
                )
                .append_column(
                    "base_score",
                    _to_single_list(
                        row_sums((np.log10(counts + 1) - log_total)[codes], offsets)
                    ),
                )
                .append_column(
                    "tokens",
                    pa.array(
                        [pack_columns(np.insert(ids[codes], offsets[:-1], START)[None])]
                    ),
                )
            )

        requests = (
            blocks.select("block", F.inline("requests")).drop("uses").groupBy("shard")
        )
        requests_with_vocab = requests.cogroup(self.table.groupBy("shard"))
        responses = requests_with_vocab.applyInArrow(
            lookup_words, "block long, shard long, facts binary"
        )
        blocks_with_responses = (
            blocks.drop("requests").groupBy("block").cogroup(responses.groupBy("block"))
        )
        added_ddl = "n_known array<long>, base_score array<double>, tokens binary"
        return blocks_with_responses.applyInArrow(
            encode_block,
            f"{blocks.select(passthrough_columns).schema.toDDL()}, {added_ddl}",
        )
