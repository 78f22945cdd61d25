"""Remove paragraphs that are exact or near duplicates of a paragraph in an earlier document.

A paragraph is a line of at least ``min_words`` words; shorter lines recur by chance. Candidate pairs are found with
MinHash LSH and verified by the exact Jaccard similarity of their five-word shingles. The paragraphs of each connected
component are kept only in the document with the smallest id.

Paragraph similarity misses a passage pasted into otherwise different paragraphs, so word sequences are also matched,
across line breaks. Every duplicate passage of at least ``passage_words`` words is removed in full.

Matching is case-insensitive and covers the full text. Null and empty texts are unchanged, and duplicates within a
document are kept. Ids are integers. Rows with the same id count as one document, as do all rows with a null id, which
sort last. Empty input gives empty output. Output columns overwrite columns of the same name; all others are preserved.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmart.llm.arrays import from_lists, is_word_byte, concat_ranges, spans
from trustmart.llm.banding import SimilarityConfig, fingerprint, cluster_similar_texts
from trustmart.llm.bloom import build_membership_predicate
from trustmart.llm.passages import find_duplicate_passages
from trustmart.llm.shingles import minhash
from trustmart.llm.tasks import chunk_bounds, stored
from trustmart.operators.joins import lookup_join

PARAGRAPH_SIMILARITY = SimilarityConfig(minhash, weighted=False)

_MAX_ID = np.iinfo(np.int64).max
_RESULT_SCHEMA = "struct<text: string, spans: array<struct<start: long, end: long>>>"
_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def _find_duplicate_paragraphs(
    texts: DataFrame, min_words: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return the ``id``, ``row`` and ``line`` of each paragraph whose cluster has a member in an earlier document."""
    lines = texts.select(
        "id", "row", F.posexplode(F.split("text", "\n")).alias("line", "paragraph")
    )
    paragraphs = lines.filter(
        F.col("paragraph").rlike(rf"^\s*+(?:\S++\s++){{{min_words - 1}}}\S")
    )
    occurrences = stored(
        paragraphs.select(
            "id", "row", "line", fingerprint(F.col("paragraph")).alias("item")
        )
    )
    clusters = cluster_similar_texts(
        paragraphs.select("paragraph"), occurrences.count(), similarity
    )
    clustered = stored(
        lookup_join(occurrences, clusters, ["item"])
        .withColumn("group", F.coalesce("group", "item"))
        .drop("item")
    )
    id_ranges = clustered.groupBy("group").agg(
        F.min("id").alias("first_id"), F.max("id").alias("last_id")
    )
    cross_doc_paragraphs = lookup_join(
        clustered, id_ranges.filter("first_id < last_id"), ["group"], "inner"
    )
    return cross_doc_paragraphs.filter("id > first_id").select("id", "row", "line")


def _remove_spans(
    text: str, lines: np.ndarray, passages: np.ndarray
) -> tuple[str, list[tuple[int, int]]]:
    """Remove the given lines and passages, returning the remaining text and the removed character spans.

    ``passages`` is a flat array of alternating start (inclusive) and end (exclusive) word indices.
    """
    codepoints = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    starts, ends, offsets = spans(
        is_word_byte(codepoints), np.array([0, len(codepoints)])
    )
    line_numbers = np.searchsorted(np.flatnonzero(codepoints == ord("\n")), starts)
    is_removed = np.isin(line_numbers, lines)
    is_removed[concat_ranges(passages[::2], passages[1::2] - passages[::2])] = True
    removed_spans = []
    for start_word, end_word in zip(*spans(is_removed, offsets)[:2], strict=True):
        # Also remove the whitespace on one side. Keep the trailing side if it ends a line that began before the span.
        if start_word and (
            end_word == len(starts)
            or line_numbers[end_word] > line_numbers[end_word - 1]
        ):
            removed_spans.append((ends[start_word - 1], ends[end_word - 1]))
        else:
            removed_spans.append(
                (
                    starts[start_word],
                    starts[end_word] if end_word < len(starts) else len(text),
                )
            )
    bounds = [0, *np.ravel(removed_spans), len(text)]
    return (
        "".join(
            text[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ),
        removed_spans,
    )


def remove_duplicate_paragraphs(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_words: int = 20,
    passage_words: int = 50,
    similarity: SimilarityConfig = PARAGRAPH_SIMILARITY,
) -> DataFrame:
    """Deduplicate each row's text, adding ``removed_chars`` and ``removed_spans`` (original character offsets)."""

    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, *positions in batches:
            lines, passages = (
                np.split(values, offsets[1:-1])
                for values, offsets in map(from_lists, positions)
            )
            for start, end in chunk_bounds(texts):
                rows = zip(
                    texts[start:end].to_pylist(),
                    lines[start:end],
                    passages[start:end],
                    strict=True,
                )
                results = [
                    _remove_spans(*row) if row[0] else (None, []) for row in rows
                ]
                yield pa.array(
                    results, pa.struct({"text": pa.string(), "spans": _SPANS_TYPE})
                )

    keyed_docs = docs.select(
        F.struct("*").alias("document"),
        F.coalesce(F.col(id_column).cast("long"), F.lit(_MAX_ID)).alias("id"),
        F.xxhash64(id_column, text_column).alias("row"),
    )
    original = F.col("document")[text_column]
    texts = keyed_docs.select("id", "row", F.make_valid_utf8(original).alias("text"))
    duplicates = stored(
        _find_duplicate_paragraphs(texts, min_words, similarity)
    ).unionByName(
        find_duplicate_passages(texts, passage_words), allowMissingColumns=True
    )
    passage = F.when(F.isnotnull("first"), F.array("first", "after"))
    position_aggs = F.collect_set("line").alias("lines"), F.flatten(
        F.collect_set(passage)
    ).alias("words")
    removals = stored(duplicates.groupBy("id", "row").agg(*position_aggs))
    is_candidate = build_membership_predicate(removals.select("row"))(F.col("row"))
    # Materialise here so that no task needs two Python workers, one for the filter and one for span removal.
    candidates = stored(
        lookup_join(keyed_docs.filter(is_candidate), removals, ["id", "row"])
    )
    deduplicated = F.arrow_udf(remove_spans_udf, _RESULT_SCHEMA)(
        F.when(F.isnotnull("lines"), F.make_valid_utf8(original)), "lines", "words"
    )
    unchanged = keyed_docs.filter(~is_candidate).select(
        "document", F.struct(F.lit(None), F.array()).cast(_RESULT_SCHEMA)
    )
    result = (
        F.col("document")
        .withField(text_column, F.coalesce("cut.text", original))
        .withField(
            "removed_chars",
            F.aggregate(
                "cut.spans",
                F.lit(0).cast("long"),
                lambda acc, span: acc + span.end - span.start,
            ),
        )
        .withField("removed_spans", F.col("cut.spans"))
    )
    return (
        candidates.select("document", deduplicated.alias("cut"))
        .union(unchanged)
        .select(result.alias("row"))
        .select("row.*")
    )
