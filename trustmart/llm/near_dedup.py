"""Detect near-duplicate documents using ProbMinHash over weighted word shingles, LSH banding and exact verification.

Two documents match if the probability Jaccard similarity of their frequency-weighted five-word shingles is at least
0.8. Clusters are the connected components of the matches, and the document with the smallest id in each is retained.

Full texts are compared, with case and whitespace normalized. A text of fewer than five words is a single shingle, so
null, empty and blank texts form one cluster. Null ids sort first, and if rows tie on the smallest id, exactly one is
retained. Empty input produces empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.llm.banding import SimilarityConfig, fingerprint, cluster_similar_texts
from trustmart.llm.bloom import build_duplicate_predicate
from trustmart.llm.exact_dedup import select_survivors
from trustmart.llm.shingles import probminhash
from trustmart.operators.joins import lookup_join

DOCUMENT_SIMILARITY = SimilarityConfig(probminhash, weighted=True, recall=0.9999)


def _mark_duplicates(
    docs: DataFrame,
    clusters: DataFrame,
    id_column: str,
    text: Column,
    *passthrough_columns: Column
) -> DataFrame:
    members = docs.select(
        F.col(id_column).alias("id"),
        fingerprint(text).alias("item"),
        *passthrough_columns
    )
    return select_survivors(
        lookup_join(members, clusters, ["item"]).withColumn(
            "group", F.coalesce("group", "item")
        ),
        F.min,
    )


def find_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    likeness: SimilarityConfig = DOCUMENT_SIMILARITY,
) -> DataFrame:
    """Return one row per document with its id, ``cluster_id`` (the retained id), ``cluster_size`` and ``kept``.

    Other columns are ignored.
    """
    text = F.coalesce(text_column, F.lit(""))
    marked_docs = _mark_duplicates(
        docs,
        cluster_similar_texts(docs.select(text), docs.count(), likeness),
        id_column,
        text,
    )
    return marked_docs.select("id", "keep_id", "group_size", "kept").toDF(
        id_column, "cluster_id", "cluster_size", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    likeness: SimilarityConfig = DOCUMENT_SIMILARITY,
) -> DataFrame:
    """Drop near-duplicate rows, preserving all columns regardless of name. Rows without duplicates are not shuffled."""
    text = F.coalesce(text_column, F.lit(""))
    clusters = cluster_similar_texts(docs.select(text), docs.count(), likeness)
    is_candidate = build_duplicate_predicate(
        clusters.select("item").union(docs.select(fingerprint(text)))
    )(fingerprint(text))
    marked_docs = _mark_duplicates(
        docs.filter(is_candidate),
        clusters,
        id_column,
        text,
        F.struct("*").alias("document"),
    )
    return docs.filter(~is_candidate).union(
        marked_docs.filter("kept").select("document.*")
    )
