import random
from itertools import combinations

import pytest

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_words,
    reference_component_labels,
    random_text,
    shingle_counts,
)
from tests.support import rows
from trustmart.llm.paragraph_dedup import remove_duplicate_paragraphs

PARAGRAPH = random_text(1, 30)
PASSAGE = random_text(2, 50)
LONG = random_text(3, 200_000)
TEXTS = {
    1: f"Title\n{PARAGRAPH}\n{random_text(4, 80)} {PASSAGE} {random_text(5, 80)}\n{PARAGRAPH}",
    2: f"Title\n{PARAGRAPH.upper()}\nÉnd",
    3: f"{replace_words(PARAGRAPH, 29)}\n{replace_words(PARAGRAPH, 15)}",
    4: f"Ünder {random_text(6, 90)} {PASSAGE} {random_text(7, 90)}",
    5: f"{random_text(8, 90)} {PASSAGE.split(' ', 1)[-1]} {random_text(9, 90)}",
    6: None,
    7: "",
    8: LONG,
    9: f"short\n{LONG}",
    10: PASSAGE.replace(" ", "\n"),
    -1: random_text(10, 60),
    None: random_text(10, 60),
}


@pytest.fixture(scope="module")
def result(spark):
    records = [(*row, "old") for row in [*TEXTS.items(), (1, TEXTS[1])]]
    return remove_duplicate_paragraphs(
        documents(spark, records, "removed_chars string")
    ).toArrow()


@pytest.fixture(scope="module")
def cut(result):
    return dict(rows(result, "doc_id", "text"))


def test_earliest_and_unique_documents_are_unchanged(result, cut):
    assert all(cut[doc_id] == TEXTS[doc_id] for doc_id in (-1, 1, 5, 6, 7, 8))
    assert rows(result, "doc_id", "removed_chars").count((1, 0)) == 2
    assert_columns_preserved(result)


def test_removes_exact_and_near_duplicate_paragraphs_with_their_newline(cut):
    assert [cut[doc_id] for doc_id in (2, 3, 9, None)] == [
        "Title\nÉnd",
        replace_words(PARAGRAPH, 15),
        "short",
        "",
    ]


def test_removes_entire_duplicate_passage(cut):
    assert (cut[4], cut[10]) == (f"Ünder {random_text(6, 90)} {random_text(7, 90)}", "")


def test_removed_spans_match_removed_text(result):
    for row in result.to_pylist():
        text = TEXTS[row["doc_id"]] or ""
        assert len(text) - row["removed_chars"] == len(row["text"] or "")
        for span in reversed(row["removed_spans"]):
            text = text[: span["start"]] + text[span["end"] :]
        assert text == (row["text"] or "")


def test_removals_match_brute_force_connected_components(spark):
    rng = random.Random(1)
    lines = [
        replace_words(
            random_text(rng.randrange(6), 40), *rng.sample([0, 1, 2, 20, 37, 38, 39], 2)
        )
        for _ in range(90)
    ]
    shingles = [set(shingle_counts(line)) for line in lines]
    edges = [
        (a, b)
        for a, b in combinations(range(90), 2)
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b])
    ]
    first_doc = [label // 3 for label in reference_component_labels(90, edges)]
    docs_df = documents(
        spark, [(doc, "\n".join(lines[3 * doc : 3 * doc + 3])) for doc in range(30)]
    )
    expected = [
        (doc, "\n".join(lines[n] for n in range(90) if n // 3 == first_doc[n] == doc))
        for doc in range(30)
    ]
    assert (
        rows(remove_duplicate_paragraphs(docs_df, passage_words=1000), "doc_id", "text")
        == expected
    )


def test_empty_input_returns_empty_result(spark):
    assert remove_duplicate_paragraphs(documents(spark, [])).isEmpty()
