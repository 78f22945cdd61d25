"""Test queries on the sample tables against reference implementations in plain Python or SQL."""

import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from tests.llm.corpus import (
    reference_component_labels,
    run_sql_on_tables,
    probability_jaccard,
    read_sample_table,
    shingle_counts,
)
from tests.support import assert_same, data_folder, rows
from trustmart.llm import queries
from trustmart.llm.plain_sql import EMBEDDING_DEDUP_SQL
from trustmart.llm.recipes import DOMAIN_WEIGHTS, MAX_EPOCHS, domain_by_length


@pytest.fixture(scope="module")
def texts() -> list[str]:
    """Return the sample texts as a list indexed by document ID."""
    return [text for _, text in rows(read_sample_table("documents"), "doc_id", "text")]


def passage_shingles(text: str) -> set[tuple]:
    words = text.lower().split()
    return {tuple(words[start : start + 50]) for start in range(len(words) - 49)}


def test_near_dedup_matches_reference_connected_components(spark, texts):
    counts = [shingle_counts(text) for text in texts]
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in enumerate(counts):
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair for doc_ids in inverted_index.values() for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if probability_jaccard(counts[a], counts[b]) > 0.7999999
    ]
    clusters_df = queries.near_dedup(spark, data_folder("sf0.01"))
    assert rows(clusters_df, "doc_id", "cluster_id") == list(
        enumerate(reference_component_labels(len(texts), edges))
    )


def test_paragraph_dedup_removes_long_passages_shared_across_documents(spark, texts):
    deduplicated = [
        text
        for _, text in rows(
            queries.paragraph_dedup(spark, data_folder("sf0.01")), "doc_id", "text"
        )
    ]
    before, after = (
        Counter(passage for text in corpus for passage in passage_shingles(text))
        for corpus in (texts, deduplicated)
    )
    assert max(before.values()) > 1 and max(after.values()) == 1
    assert sum(
        old == new for old, new in zip(texts, deduplicated, strict=True)
    ) > 0.85 * len(texts)


def test_pii_surrogates_replace_all_identifiers_and_preserve_other_text(spark, texts):
    pii_pattern = re.compile(
        r"[\w.]+@[\w.]+\w|\d+\.\d+\.\d+\.\d+|\(\d+\) \d+-\d+|\b\d{16}\b|\b[0-9a-fA-F]{40}\b"
    )
    pseudonymized = [
        text
        for _, text in rows(
            queries.pii_surrogates(spark, data_folder("sf0.01")), "doc_id", "text"
        )
    ]
    originals, surrogates = (
        pii_pattern.findall("\n".join(corpus).lower())
        for corpus in (texts, pseudonymized)
    )
    assert (
        len({*originals})
        == len({*surrogates} - {*originals})
        == len({*zip(originals, surrogates, strict=True)})
        > 50
    )
    assert [pii_pattern.sub("", text) for text in pseudonymized] == [
        pii_pattern.sub("", text) for text in texts
    ]


def test_source_mix_upsamples_long_form_and_redistributes_shortfall_by_weight(spark):
    docs_df = spark.read.parquet(f"{data_folder('sf0.1')}/documents.parquet")
    long_form_ids = [
        doc_id
        for (doc_id,) in rows(
            docs_df.where(domain_by_length() == "long_form"), "doc_id"
        )
    ]
    sampled = queries.source_mix(spark, data_folder("sf0.1")).toPandas()
    assert Counter(sampled.doc_id[sampled.domain == "long_form"]) == dict.fromkeys(
        long_form_ids, MAX_EPOCHS
    )
    token_shares = sampled.groupby("domain").n_tokens.sum() / sampled.n_tokens.sum()
    weight_scale = (1 - token_shares.pop("long_form")) / (
        1 - DOMAIN_WEIGHTS["long_form"]
    )
    expected = {
        domain: weight_scale * DOMAIN_WEIGHTS[domain]
        for domain in ("article", "snippet")
    }
    assert weight_scale > 1 and token_shares.to_dict() == pytest.approx(
        expected, abs=0.005
    )


def test_embedding_dedup_matches_reference_sql(spark):
    expected = run_sql_on_tables(
        EMBEDDING_DEDUP_SQL, embeddings=read_sample_table("embeddings")
    )
    assert_same(queries.embedding_dedup(spark, data_folder("sf0.01")), expected)
