from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    replace_words,
    random_text,
)
from tests.support import rows

EXTRA_COLUMNS_SCHEMA = "lang string, source string, score string, epoch string"


def run(spark, tmp_path, records: list[tuple]) -> dict:
    docs = documents(
        spark, [(*record, "mine", "mine") for record in records], EXTRA_COLUMNS_SCHEMA
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    corpus_pipeline.run(spark, str(tmp_path), str(tmp_path / "stages"))
    results = {
        name: spark.read.parquet(f"{tmp_path}/stages/{name}").toArrow()
        for name, _ in corpus_pipeline.PIPELINE_STAGES
    }
    assert all(
        result.column_names == docs.columns for result in list(results.values())[:-1]
    )
    return results


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    clean = [
        (doc_id, random_text(doc_id, 200), "en", "hot" if doc_id < 30 else None)
        for doc_id in range(40)
    ]
    rejected = [
        (40, None, "en", "hot"),
        (41, "", "en", "hot"),
        (42, "1234", "en", "hot"),
        (43, "漢字", None, "hot"),
    ]
    duplicates = [
        (44, *clean[0][1:]),
        (45, replace_words(clean[1][1], 9), "en", "hot"),
        clean[2],
    ]
    results = run(
        spark,
        tmp_path,
        [*clean, *rejected, *duplicates, (None, random_text(99, 2_000), None, "hot")],
    )
    id_counts = {
        name: Counter(result["doc_id"].to_pylist()) for name, result in results.items()
    }

    assert id_counts["language_id"] == Counter([*range(40), 44, 45, 2, None])
    assert set(results["language_id"]["lang"].to_pylist()) == {"en"}
    assert id_counts["exact_dedup"] == Counter([*range(1, 40), 44, 45, None])
    assert id_counts["near_dedup"] == Counter([*range(1, 40), 44, None])
    # The long text gets 35/95 of the 10,000-word budget (two epochs), and each article source gets 3,158 words.
    article_counts = Counter(
        source
        for doc_id, source in rows(results["source_mix"], "doc_id", "source")
        if doc_id
    )
    assert id_counts["source_mix"][None] == 2 and article_counts == {
        "hot": 16,
        None: 16,
    }
    assert id_counts["bpe_encoding"] == id_counts["source_mix"]
    assert set(rows(results["bpe_encoding"], "round_trips", "score", "epoch")) == {
        (True, "mine", "mine")
    }
    assert_columns_preserved(results["bpe_encoding"])


def test_empty_input_returns_empty_output(spark, tmp_path):
    assert [result.num_rows for result in run(spark, tmp_path, []).values()] == [0] * 5


def test_language_filter_keeps_texts_with_letters_when_unlabelled(spark):
    docs = documents(
        spark,
        [(1, "1" * 500_000 + "é", None), (2, "12", None), (3, None, None)],
        "lang string",
    )
    assert rows(corpus_pipeline.keep_known_languages(spark, docs, ""), "doc_id") == [
        (1,)
    ]
