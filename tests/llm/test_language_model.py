import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import documents, read_sample_table
from tests.support import data_folder, rows
from trustmart.llm import elias_fano, queries
from trustmart.llm.language_model import NgramModel, train_and_score
from trustmart.llm.ngram_trie import PROBABILITY_CODEBOOK, quantise

NUMBERS = st.integers(0, 40) | st.integers(0, 2**62)


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


class ReferenceModel:
    """Dictionary-based reference n-gram model. ``stored`` maps a probability to its stored (quantised) value."""

    def __init__(
        self,
        texts: list,
        order: int,
        stored=lambda p: PROBABILITY_CODEBOOK[quantise(np.array(p))],
    ):
        padded = [["start", *tokens(text)] for text in texts]
        lengths = range(1, order + 1)
        self.counts = Counter(
            tuple(t[i : i + n])
            for t in padded
            for n in lengths
            for i in range(len(t) - n + 1)
        )
        self.followers = Counter(ngram[:-1] for ngram in self.counts)
        self.total = (
            sum(len(text) - 1 for text in padded)
            + len({word for text in padded for word in text[1:]})
            + 1
        )
        self.order, self.stored = order, stored

    def probability(self, history: list, word) -> float:
        ngram_count = self.counts[(word,)]
        result = (
            self.stored((ngram_count + 1) / self.total)
            if ngram_count
            else 1 / self.total
        )
        for context in (
            tuple(history[-n:]) for n in range(1, min(self.order - 1, len(history)) + 1)
        ):
            if context_count := self.counts[context]:
                ngram_count = self.counts[(*context, word)]
                result *= self.stored(0.9 * self.followers[context] / context_count)
                result += (
                    self.stored((ngram_count - 0.9) / context_count)
                    if ngram_count
                    else 0
                )
        return result

    def row(self, doc_id: int, text: str | None) -> tuple:
        padded = ["start", *tokens(text)]
        counts = [self.counts[(word,)] for word in padded[1:]]
        base_score = sum(math.log10((count + 1) / self.total) for count in counts)
        score = sum(
            math.log10(self.probability(padded[max(i - 4, 0) : i], padded[i]))
            for i in range(1, len(padded))
        )
        return (
            doc_id,
            len(counts),
            np.count_nonzero(counts),
            pytest.approx(base_score),
            pytest.approx(score),
        )


def skewed_text(seed: int, num_words: int) -> str:
    """Generate text in which a single word accounts for about a third of all words."""
    rng = random.Random(seed)
    return " ".join(
        "The" if rng.random() < 1 / 3 else f"w{int(rng.paretovariate(0.5))}"
        for _ in range(num_words)
    )


@given(st.lists(NUMBERS).map(sorted), st.lists(NUMBERS))
@settings(deadline=None)
def test_elias_fano_round_trips_and_finds_successors(values, targets):
    values, targets = np.array(values, np.int64), np.array(
        [*targets, *values], np.int64
    )
    encoded = elias_fano.EliasFano(elias_fano.encode(values))
    assert encoded[np.arange(len(encoded))].tolist() == values.tolist()
    assert (
        encoded.successors(targets).tolist()
        == np.searchsorted(values, targets).tolist()
    )


def test_elias_fano_size_is_within_bound():
    assert len(elias_fano.encode(np.arange(0, 256_000, 256))) * 8 < 1000 * (2 + 8) + 256


def test_smoothed_probabilities_sum_to_one_and_quantisation_error_is_bounded():
    model = ReferenceModel(
        [skewed_text(seed, 30) for seed in range(9)], 3, stored=float
    )
    words = [
        b"unknown",
        *[
            ngram[0]
            for ngram in model.counts
            if len(ngram) == 1 and ngram != ("start",)
        ],
    ]
    for history in (["start"], [b"the", b"w1"], [b"unknown", b"the"]):
        assert sum(model.probability(history, word) for word in words) == pytest.approx(
            1
        )
    exact = np.logspace(-15, -1, 500)
    assert np.log10(PROBABILITY_CODEBOOK[quantise(exact)]) == pytest.approx(
        np.log10(exact), rel=0.016
    )


@pytest.mark.parametrize(
    "order, block_bytes, shard_tokens",
    [(2, 1 << 20, 1 << 20), (3, 1000, 40), (4, 4000, 150)],
)
def test_scores_match_reference_regardless_of_trie_partitioning(
    spark, tmp_path, order, block_bytes, shard_tokens
):
    texts = [
        None,
        "",
        "ÉA\x0bb\xa0c éa",
        *[skewed_text(seed, seed) for seed in range(80)],
        skewed_text(99, 3000),
    ]
    records = [*enumerate(texts), (10, texts[10]), (None, "the the")]
    params = {"order": order, "block_bytes": block_bytes, "shard_tokens": shard_tokens}
    _, scores = train_and_score(
        documents(spark, records),
        F.col("doc_id") < 60,
        str(tmp_path / "a model"),
        **params,
    )
    reference = ReferenceModel([*texts[:60], texts[10]], order)
    assert rows(scores) == [
        reference.row(*record) for record in [*sorted(records[:-1]), records[-1]]
    ]
    if order == 3:
        unseen_records = [(seed, skewed_text(seed, 50)) for seed in range(200, 220)]
        reloaded_scores = NgramModel.load(spark, str(tmp_path / "a model")).score(
            documents(spark, unseen_records)
        )
        assert rows(reloaded_scores) == [
            reference.row(*record) for record in unseen_records
        ]


def test_empty_model_returns_zero_log_probability(spark):
    model, scores = train_and_score(documents(spark, []))
    assert scores.isEmpty() and rows(model.score(documents(spark, [(1, "a b")]))) == [
        (1, 3, 0, 0, 0)
    ]


def test_query_beats_baseline_on_held_out_documents(spark):
    texts = dict(rows(read_sample_table("documents"), "doc_id", "text"))
    train_tokens = sum(
        len(tokens(text))
        for doc_id, text in texts.items()
        if zlib.crc32(str(doc_id).encode()) % 7 != 2
    )
    result = queries.ngram_scores(spark, data_folder("sf0.01")).toPandas()
    held_out = result[result.held_out]
    assert len(result) == len(texts) and set(result.train_tokens) == {train_tokens}
    assert held_out.score.sum() > held_out.base_score.sum()
