import random
from itertools import groupby

import pytest

from tests.llm.corpus import random_text
from tests.support import rows
from trustmart.llm.bloom import MAX_FILTER_BYTES
from trustmart.llm.passages import find_duplicate_passages
from trustmart.session import create_small_df

SCHEMA = "id long, row long, text string"


def patchwork(seed: int) -> str:
    """Generate a document that interleaves unique words with excerpts from a few shared texts."""
    rng, words = random.Random(seed), []
    for segment in range(rng.randrange(4)):
        start = rng.randrange(100)
        words += random_text(1_000 + 4 * seed + segment, rng.randrange(4)).split()
        words += random_text(rng.randrange(3), 200).split()[
            start : start + rng.randrange(100)
        ]
    return " ".join(words)


def brute_force_duplicate_spans(records: list[tuple], window_size: int) -> list[tuple]:
    first_doc_by_window, spans = {}, []
    for doc_id, row_id, text in sorted(records):
        words = (text or "").split()
        duplicate_mask = [False] * len(words)
        for start in range(len(words) - window_size + 1):
            if (
                first_doc_by_window.setdefault(
                    tuple(words[start : start + window_size]), doc_id
                )
                < doc_id
            ):
                duplicate_mask[start : start + window_size] = [True] * window_size
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(words)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        spans += [(doc_id, row_id, run[0], run[-1] + 1) for run in runs]
    return spans


@pytest.mark.parametrize(
    "size, filter_bytes",
    [(50, MAX_FILTER_BYTES), (7, MAX_FILTER_BYTES), (50, 8), (2, 8)],
)
def test_duplicate_spans_match_brute_force(spark, size, filter_bytes):
    texts = [None, "", "one", "one", *map(patchwork, range(150)), *[patchwork(5)] * 50]
    records = [(i * 37 % 101 - 50, i - 100, text) for i, text in enumerate(texts)]
    spans_df = find_duplicate_passages(
        create_small_df(spark, records, SCHEMA).coalesce(3), size, filter_bytes
    )
    assert sorted(rows(spans_df)) == brute_force_duplicate_spans(records, size) != []


def test_rejects_single_word_window_size(spark):
    with pytest.raises(ValueError, match="two words"):
        find_duplicate_passages(create_small_df(spark, [], SCHEMA), 1)
