"""Word-based language identification with backoff to progressively shorter character n-grams.

Implements Jauhiainen et al., "HeLI, a Word-Based Backoff Method for Language Identification" (2016). A word found in
any language profile is scored by its log frequency in each language. An out-of-vocabulary word is scored by the mean
over its known n-grams, using the longest n-gram length with a match. A feature unseen in a language incurs a penalty.

Texts are not truncated. Null texts and texts without letters are labelled ``und`` with score 0, as are all texts if
there was no training data. Training ignores rows with a null text or label and deduplicates texts. Ties between
languages are broken alphabetically. Empty input produces empty output. The two result columns overwrite existing
columns of the same names, and all other columns are preserved.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmart.llm.arrays import (
    code_points,
    hash_spans,
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    row_sums,
    spans,
    utf8_buffers,
)
from trustmart.llm.pretokenize import Kind, character_kinds
from trustmart.llm.tasks import (
    chunk_bounds,
    make_chunked_udf,
    distribute_library,
    stored,
    with_struct_fields,
)
from trustmart.operators.joins import lookup_join

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 5
WORD_LEVEL = 0

# The log10 frequency assigned to a feature that was never seen in a language.
UNSEEN_PENALTY = -7.5


@cache
def _word_character_mask() -> np.ndarray:
    """Return a mask over code points that is True for letters and combining marks."""
    is_word_char = character_kinds() == Kind.LETTER
    is_word_char[
        [
            point
            for point in range(0x20000)
            if unicodedata.category(chr(point))[0] == "M"
        ]
    ] = True
    return is_word_char


class _WordIndex:
    """Index of the distinct lowercased words in a batch of texts, keyed by hash, and their occurrences per text."""

    def __init__(self, texts: pa.Array):
        data, byte_offsets = utf8_buffers(pc.utf8_lower(texts))
        self._points, positions = code_points(data)
        offsets = np.searchsorted(positions, byte_offsets)
        self.has_letter = (
            row_sums(
                character_kinds().take(self._points) == np.uint8(Kind.LETTER), offsets
            )
            > 0
        )
        starts, ends, self.offsets = spans(
            _word_character_mask().take(self._points), offsets
        )
        self.which, self.hashes = pd.factorize(
            hash_spans(data, positions[starts], positions[ends]).view(np.int64)
        )
        unique_indices = np.zeros(len(self.hashes), np.int64)
        unique_indices[self.which] = np.arange(len(starts))
        self._starts = starts[unique_indices]
        self._lengths = (ends - starts)[unique_indices]

    def ngrams(
        self, word_ids: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return n-gram hashes and offsets for the given distinct words, space-padded except for unigrams."""
        word_lengths = self._lengths[word_ids]
        padding = int(length > 1)
        offsets = lengths_to_offsets(word_lengths + 2 * padding)
        padded = np.full(offsets[-1], ord(" "), np.uint32)
        padded[concat_ranges(offsets[:-1] + padding, word_lengths)] = self._points[
            concat_ranges(self._starts[word_ids], word_lengths)
        ]
        counts = np.maximum(np.diff(offsets) - length + 1, 0)
        starts = 4 * concat_ranges(offsets[:-1], counts)
        return hash_spans(padded.view(np.uint8), starts, starts + 4 * length).view(
            np.int64
        ), lengths_to_offsets(counts)


@dataclass(frozen=True)
class LanguageProfiles:
    """Log10 frequencies with one row per hashed word or n-gram and one column per language."""

    languages: list[str]
    features: pd.Index
    log_frequencies: np.ndarray

    def _word_scores(self, words: _WordIndex) -> np.ndarray:
        """Score each distinct word in each language. An extra last column flags words with any known feature."""
        scores = np.zeros((len(words.hashes), len(self.languages) + 1))
        pending = np.arange(len(scores))
        for level in (WORD_LEVEL, *range(MAX_NGRAM_LENGTH, 0, -1)):
            hashes, offsets = (
                words.ngrams(pending, level)
                if level
                else (words.hashes, np.arange(len(scores) + 1))
            )
            rows = self.features.get_indexer(hashes)
            known_offsets = lengths_to_offsets(rows >= 0)[offsets]
            counts = np.diff(known_offsets)
            sums = row_sums(self.log_frequencies[rows[rows >= 0]], known_offsets)
            matched = counts > 0
            scores[pending[matched], :-1], scores[pending[matched], -1] = (
                sums[matched] / counts[matched, None],
                1,
            )
            pending = pending[~matched]
        return scores

    def predict(self, texts: pa.Array) -> pa.Array:
        words = _WordIndex(texts)
        language_ids = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        if self.languages:
            scorable = words.has_letter
            *totals, known_counts = [
                row_sums(s.take(words.which), words.offsets)[scorable]
                for s in self._word_scores(words).T
            ]
            # Words in a text are not independent, so assume evidence grows with the square root of their count.
            odds = 10 ** (
                (totals - np.max(totals, axis=0)) / np.sqrt(np.maximum(known_counts, 1))
            )
            language_ids[scorable] = np.argmax(totals, axis=0)
            confidence[scorable] = (
                known_counts / np.diff(words.offsets)[scorable] / odds.sum(axis=0)
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(language_ids)
        return pa.StructArray.from_arrays(
            [labels, pa.array(confidence)], ["lang_pred", "score"]
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for start, end in chunk_bounds(texts):
                words = _WordIndex(texts[start:end])
                word_counts = np.bincount(words.which)
                counts_by_level = {WORD_LEVEL: (words.hashes, word_counts)}
                for length in range(1, MAX_NGRAM_LENGTH + 1):
                    hashes, offsets = words.ngrams(np.arange(len(word_counts)), length)
                    inverse, unique_hashes = pd.factorize(hashes)
                    counts_by_level[length] = unique_hashes, np.bincount(
                        inverse, word_counts[row_indices(offsets)]
                    ).astype(np.int64)
                for level, (features, counts) in counts_by_level.items():
                    key_columns = [
                        pa.repeat(language, len(counts)),
                        np.full(len(counts), level),
                    ]
                    yield pa.record_batch(
                        [*key_columns, features, counts],
                        ["lang", "level", "feature", "uses"],
                    )


def train_profiles(
    docs: DataFrame,
    text_column: str = "text",
    label_column: str = "lang",
    documents_per_language: int = 2_000,
    max_cells: int = 2_000_000,
) -> LanguageProfiles:
    """Train language profiles from word and n-gram counts in labelled documents.

    Languages with more than ``documents_per_language`` rows are downsampled by text hash to about that many. Only the
    most frequent features are retained, up to ``max_cells`` frequency entries across all languages, which bounds the
    amount of data collected and broadcast.
    """
    distribute_library(docs.sparkSession)
    labelled = docs.select(
        F.col(label_column).cast("string").alias("lang"),
        F.col(text_column).alias("text"),
    )
    doc_counts = stored(labelled.where(F.isnotnull("lang")).groupBy("lang").count())
    sample = lookup_join(labelled, doc_counts, ["lang"], "inner").where(
        F.pmod(F.xxhash64("text"), F.col("count")) < documents_per_language
    )
    feature_counts = stored(
        sample.select("lang", F.make_valid_utf8("text").alias("text"))
        .distinct()
        .mapInArrow(_count_features, "lang string, level long, feature long, uses long")
        .groupBy("lang", "level", "feature")
        .agg(F.sum("uses").alias("uses"))
    )
    totals = stored(
        feature_counts.groupBy("lang", "level").agg(F.sum("uses").alias("total"))
    )
    frequencies = lookup_join(feature_counts, totals, ["lang", "level"]).withColumn(
        "frequency", F.col("uses") / F.col("total")
    )
    top_features = (
        frequencies.select("feature", "lang", "frequency")
        .orderBy(F.desc("frequency"), "feature", "lang")
        .limit(max_cells // max(1, totals.where(F.col("level") == WORD_LEVEL).count()))
        .toArrow()
    )
    rows, features = pd.factorize(top_features["feature"].to_numpy())
    columns, languages = pd.factorize(top_features["lang"].to_pandas(), sort=True)
    log_frequencies = np.full(
        (len(features), len(languages)), UNSEEN_PENALTY, np.float32
    )
    log_frequencies[rows, columns] = np.maximum(
        np.log10(top_features["frequency"].to_numpy()), UNSEEN_PENALTY
    )
    return LanguageProfiles(list(languages), pd.Index(features), log_frequencies)


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, text_column: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and a confidence ``score`` from 0 to 1, using only the text and without a shuffle.

    The score is the predicted language's normalized odds times the fraction of words with any known feature.
    """
    distribute_library(docs.sparkSession)
    broadcast_profiles = docs.sparkSession.sparkContext.broadcast(profiles)
    predict_udf = make_chunked_udf(
        lambda texts: broadcast_profiles.value.predict(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(docs, predict_udf(F.make_valid_utf8(text_column)))
