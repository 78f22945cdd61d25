import random
from collections import Counter
from dataclasses import replace
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_words,
    reference_component_labels,
    probability_jaccard,
    random_text,
    shingle_counts,
)
from tests.support import rows
from trustmart.llm.banding import _similarity_upper_bounds
from trustmart.llm.components import components
from trustmart.llm.near_dedup import (
    DOCUMENT_SIMILARITY,
    drop_near_duplicates,
    find_near_duplicates,
)
from trustmart.llm.shingles import Shingles, minhash, probminhash
from trustmart.session import create_small_df

REPETITIVE_TEXTS = st.lists(st.sampled_from(["a", "B"]), max_size=40).map(" ".join)


@given(REPETITIVE_TEXTS, REPETITIVE_TEXTS)
@settings(deadline=None)
def test_similarity_and_upper_bound_are_consistent_with_probability_jaccard(
    text_a, text_b
):
    shingles = Shingles.of(pa.array([text_a, text_b]), 5, weighted=True)
    expected = probability_jaccard(shingle_counts(text_a), shingle_counts(text_b))
    assert shingles.similarity(0, 1) == pytest.approx(expected)
    assert (
        _similarity_upper_bounds(shingles, np.array([0]), np.array([1]))[0, 0]
        >= expected
    )


@pytest.mark.parametrize("sketch, weighted", [(probminhash, True), (minhash, False)])
def test_signature_match_rate_approximates_similarity(sketch, weighted):
    base = random_text(1, 60)
    texts = [
        base,
        replace_words(base, 30),
        base + f" {random_text(2, 5)}" * 30,
        base + f" {random_text(2, 5)}" * 3,
        "short",
    ]
    shingles = Shingles.of(pa.array(texts), 5, weighted)
    signatures = sketch(shingles, 2000)
    for i, j in combinations(range(len(texts)), 2):
        assert np.mean(signatures[i] == signatures[j]) == pytest.approx(
            shingles.similarity(i, j), abs=0.04
        )
    assert (
        sketch(Shingles.of(pa.array([base]), 5, weighted), 2000)[0] == signatures[0]
    ).all()


def test_lsh_uses_widest_bands_that_meet_target_recall():
    assert DOCUMENT_SIMILARITY.bands() == (24, 5)
    with pytest.raises(ValueError, match="cannot reach"):
        replace(DOCUMENT_SIMILARITY, max_hashes=3).bands()


def test_clusters_match_brute_force_with_skewed_buckets(spark):
    rng = random.Random(1)
    base = random_text(1, 100)
    passage = random_text(2, 60)
    texts = [
        replace_words(base, *rng.sample(range(100), 2 + n % 2), mark=rng.choice("xy"))
        for n in range(70)
    ]
    texts += [
        f"{passage} {random_text(100 + n // 2, 12 + n // 4)} own{n}" for n in range(50)
    ]
    texts += [f"{passage} {random_text(200 + n, 20)}" for n in range(20)]
    texts += [
        replace_words(random_text(3, 100), *range(5, 5 + 10 * step, 10))
        for step in range(9)
    ]
    texts += [*texts[:5], *[random_text(300 + n, 30) for n in range(20)]]
    rng.shuffle(texts)
    counts = [shingle_counts(text) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if probability_jaccard(counts[a], counts[b]) > 0.7999999
    ]
    labels = reference_component_labels(len(texts), edges)
    cluster_sizes = Counter(labels)
    clusters_df = find_near_duplicates(
        documents(spark, enumerate(texts)),
        likeness=replace(DOCUMENT_SIMILARITY, tile_texts=16),
    )
    assert rows(clusters_df) == [
        (n, label, cluster_sizes[label], n == label) for n, label in enumerate(labels)
    ]


def test_drop_near_duplicates_keeps_one_row_per_cluster_for_edge_cases(spark):
    long_text = random_text(1, 200_000)
    at_threshold = random_text(2, 14)
    texts = [
        None,
        "",
        " \n",
        "Few words",
        "few\twords",
        "few other",
        long_text,
        replace_words(long_text, 7),
        at_threshold,
    ]
    records = [
        *enumerate(texts),
        (5, "few other"),
        (9, at_threshold.rsplit(" ", 2)[0]),
        (10, "z"),
        (None, "z"),
    ]
    deduplicated = drop_near_duplicates(documents(spark, records)).toArrow()
    assert rows(deduplicated, "doc_id") == [(0,), (3,), (5,), (6,), (8,), (None,)]
    assert_columns_preserved(deduplicated)


def test_empty_input_returns_empty_result(spark):
    assert find_near_duplicates(documents(spark, [])).isEmpty()


def test_connected_components_merge_across_partitions(spark):
    edges = [(node, node + 2) for node in range(58)]
    components_df = components(
        create_small_df(spark, edges, "a long, b long"), links_per_task=20
    )
    assert rows(components_df) == [(node, node % 2) for node in range(2, 60)]
