import math
import re
from collections import Counter

import pyarrow as pa
import pytest

from tests.llm.corpus import assert_columns_preserved, documents, read_sample_table
from tests.support import data_folder, rows
from trustmart.llm import queries
from trustmart.llm.language_id import UNSEEN_PENALTY, identify_languages, train_profiles

TRAINING_TEXTS = {
    "de": "der Hund und die Katze schlafen unter dem grünen Schrank",
    "en": "the dog and the cat are sleeping with the other things",
    "ru": "собака и кошка спят под зелёным шкафом",
}


@pytest.fixture(scope="module")
def profiles(spark):
    records = [
        (1, None, "fr"),
        (2, "le chien", None),
        *[(3, text, lang) for lang, text in TRAINING_TEXTS.items()],
    ]
    return train_profiles(documents(spark, records, "lang string"))


def features(word: str, n: int) -> list[str]:
    padded = f" {word} " if n > 1 else word
    return (
        [padded[start : start + n] for start in range(len(padded) - n + 1)]
        if n
        else [word]
    )


def word_scores(word: str) -> list[float]:
    for n in (0, 5, 4, 3, 2, 1):
        counts = [
            Counter(f for w in text.lower().split() for f in features(w, n))
            for text in TRAINING_TEXTS.values()
        ]
        if known := [
            feature
            for feature in features(word, n)
            if any(feature in lang_counts for lang_counts in counts)
        ]:
            return [
                sum(
                    math.log10(c[f] / c.total()) if c[f] else UNSEEN_PENALTY
                    for f in known
                )
                / len(known)
                for c in counts
            ]
    raise AssertionError(word)


@pytest.mark.parametrize(
    "text",
    ["The cat", "Schlafende Hunde!", "thinking", "кошками", "der dog", "ez", "nud gni"],
)
def test_words_back_off_to_longest_known_ngrams(profiles, text):
    words = re.findall(r"\w+", text.lower())
    totals = [sum(scores) for scores in zip(*map(word_scores, words), strict=True)]
    normaliser = sum(
        10 ** ((total - max(totals)) / math.sqrt(len(words))) for total in totals
    )
    expected = {
        "lang_pred": list(TRAINING_TEXTS)[totals.index(max(totals))],
        "score": pytest.approx(1 / normaliser, rel=1e-4),
    }
    assert profiles.predict(pa.array([text])).to_pylist() == [expected]


def test_handles_edge_case_rows(spark, profiles):
    texts = [
        None,
        "",
        "12 !? ́",
        "漢字",
        "the " * 100_000 + "der Hund " * 200_000,
        "the",
        "the",
    ]
    docs = documents(
        spark,
        [(min(i, 5), text, "old") for i, text in enumerate(texts)],
        "score string",
    )
    result = identify_languages(docs, profiles).toArrow()
    max_score = pytest.approx(1, abs=1e-3)
    undetermined = [(doc_id, "und", 0) for doc_id in range(3)]
    expected = [
        *undetermined,
        (3, "de", 0),
        (4, "de", max_score),
        (5, "en", max_score),
        (5, "en", max_score),
    ]
    assert rows(result, "doc_id", "lang_pred", "score") == expected
    assert_columns_preserved(result)
    assert (
        profiles.predict(pa.array([None, "1"])).to_pylist()
        == [{"lang_pred": "und", "score": 0}] * 2
    )


def test_predicts_undetermined_without_training_data(spark):
    empty_profiles = train_profiles(documents(spark, [], "lang string"))
    assert rows(
        identify_languages(documents(spark, [(1, "the")]), empty_profiles),
        "lang_pred",
        "score",
    ) == [("und", 0)]
    assert identify_languages(documents(spark, []), empty_profiles).isEmpty()


def test_profile_size_respects_max_cells(spark):
    docs = documents(
        spark, [(1, text, lang) for lang, text in TRAINING_TEXTS.items()], "lang string"
    )
    assert 0 < train_profiles(docs, max_cells=60).log_frequencies.size <= 60


def test_identifies_language_of_held_out_documents(spark):
    labels = dict(rows(read_sample_table("documents"), "doc_id", "lang"))
    result = rows(queries.language_id(spark, data_folder("sf0.01")))
    is_correct = [
        labels[doc_id] == predicted
        for doc_id, held_out, predicted, _ in result
        if held_out
    ]
    assert (
        len(result) == len(labels) and sum(is_correct) >= 0.99 * len(is_correct) > 100
    )
