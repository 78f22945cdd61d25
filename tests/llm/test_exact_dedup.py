import hashlib

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    run_sql_on_tables,
    random_text,
    read_sample_table,
)
from tests.support import assert_same, data_folder, rows
from trustmart.llm import queries
from trustmart.llm.bloom import build_membership_predicate, build_duplicate_predicate
from trustmart.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from trustmart.llm.plain_sql import EXACT_DEDUP_SQL

LONG_TEXT = random_text(1, 200_000)
EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (3, "a"),
    (4, "A"),
    (5, "a "),
    (6, "b"),
    (6, "b"),
    (None, "a"),
    (7, LONG_TEXT),
    (8, LONG_TEXT + "!"),
]


def test_query_matches_reference_sql(spark):
    expected = run_sql_on_tables(
        EXACT_DEDUP_SQL, documents=read_sample_table("documents")
    )
    assert_same(queries.exact_dedup(spark, data_folder("sf0.01")), expected)


@pytest.mark.parametrize("filter_bytes", [8, 1 << 20])
def test_edge_case_results_are_independent_of_bloom_filter_size(spark, filter_bytes):
    result = find_exact_duplicates(
        documents(spark, EDGE_CASE_DOCS), max_filter_bytes=filter_bytes
    ).toArrow()
    assert rows(result, "doc_id", "keep_id", "group_size", "kept") == [
        (1, 2, 2, False),
        (2, 2, 2, True),
        (3, 3, 2, True),
        (4, 4, 1, True),
        (5, 5, 1, True),
        (6, 6, 2, False),
        (6, 6, 2, True),
        (7, 7, 1, True),
        (8, 8, 1, True),
        (None, 3, 2, False),
    ]
    assert (
        dict(rows(result, "doc_id", "text_sha256"))[1]
        == hashlib.sha256(b"").hexdigest()
    )


def test_dedup_keeps_one_full_row_per_text(spark):
    deduplicated = drop_exact_duplicates(documents(spark, EDGE_CASE_DOCS)).toArrow()
    assert rows(deduplicated, "doc_id") == [(2,), (3,), (4,), (5,), (6,), (7,), (8,)]
    assert_columns_preserved(deduplicated)


def test_empty_input_returns_empty_output(spark):
    assert (
        find_exact_duplicates(documents(spark, [])).isEmpty()
        and drop_exact_duplicates(documents(spark, [])).isEmpty()
    )


def test_bloom_filters_have_no_false_negatives_and_few_false_positives(spark):
    values_df = spark.range(200_000, numPartitions=3)
    members_df = values_df.filter("id < 2000")
    for predicate in (
        build_duplicate_predicate(values_df.union(members_df), max_bytes=8000),
        build_membership_predicate(members_df),
    ):
        match_counts = (
            values_df.filter(predicate(F.col("id")))
            .agg(F.count_if(F.col("id") < 2000), F.count("*"))
            .first()
        )
        assert match_counts[0] == 2000 and match_counts[1] < 4000
