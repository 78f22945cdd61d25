import hashlib
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    random_text,
    read_sample_table,
)
from tests.support import data_folder, physical_plan, rows
from trustmart.llm import bpe, queries
from trustmart.llm.arrays import utf8_buffers
from trustmart.llm.pretokenize import piece_offsets

# The pre-tokenization regex published for the BPE rank files.
PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
TOKENIZER = bpe.Tokenizer.from_file()
REFERENCE_ENCODING = tiktoken.Encoding(
    "plain", pat_str=PATTERN, mergeable_ranks=TOKENIZER.ranks, special_tokens={}
)
EDGE_CASE_TEXTS = st.lists(
    st.text("''' \t\n\xa0 stmdrevllSa1²é漢!.́😀\x00", max_size=24), max_size=6
)


@given(EDGE_CASE_TEXTS)
@settings(deadline=None, max_examples=400)
def test_pretokenizer_matches_reference_regex(texts):
    data, offsets = utf8_buffers(pa.array(texts, pa.string()))
    pieces = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(piece_offsets(data, offsets))
    ]
    assert pieces == [piece for text in texts for piece in regex.findall(PATTERN, text)]


@given(EDGE_CASE_TEXTS | st.lists(st.text(), max_size=4))
@settings(deadline=None, max_examples=200)
def test_token_ids_and_byte_offsets_match_tiktoken(texts):
    ids, offsets = TOKENIZER.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [
        REFERENCE_ENCODING.encode_ordinary(text) for text in texts
    ]
    assert TOKENIZER.decode(ids).to_pylist() == [text.encode() for text in texts]
    for text, tokens, starts in zip(
        texts, ids.to_pylist(), offsets.to_pylist(), strict=True
    ):
        assert [
            text.encode()[a:b] for a, b in pairwise([*starts, None])
        ] == REFERENCE_ENCODING.decode_tokens_bytes(tokens)


def test_matches_tiktoken_with_long_pieces_ties_and_full_cache(monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 3)
    texts = [
        *[char * count for char in "a= \n" for count in (3, 63, 64, 65, 5001)],
        random_text(1, 4000).replace(" ", ""),
    ]
    for text in [*texts, "a\x1c\x1cb \x85 c"]:
        assert TOKENIZER.encode(pa.array([text]))[0].to_pylist() == [
            REFERENCE_ENCODING.encode_ordinary(text)
        ]


@pytest.mark.parametrize("ids", [[50256], [-1], [None]])
def test_decode_rejects_unknown_token_id(ids):
    with pytest.raises(ValueError, match="not in the vocabulary"):
        TOKENIZER.decode(pa.array([ids], pa.list_(pa.int32())))


def test_edge_case_rows_round_trip_without_shuffle(spark):
    records = [
        (1, None),
        (2, ""),
        (3, "<|endoftext|>"),
        (3, "<|endoftext|>"),
        (None, random_text(2, 200_000)),
    ]
    decoded_df = bpe.decode(
        bpe.encode(
            documents(spark, [(*row, "old") for row in records], "token_ids string")
        )
    )
    result = decoded_df.toArrow()
    expected = [
        (doc_id, REFERENCE_ENCODING.encode_ordinary(text or ""), (text or "").encode())
        for doc_id, text in records
    ]
    assert rows(result, "doc_id", "token_ids", "decoded") == expected
    assert_columns_preserved(result)
    assert "Exchange" not in physical_plan(
        bpe.decode(bpe.encode(documents(spark, records[:3])))
    )
    assert bpe.decode(bpe.encode(documents(spark, []))).isEmpty()


def test_query_digests_match_tiktoken(spark):
    def compute_digests(text: str) -> tuple:
        ids = REFERENCE_ENCODING.encode_ordinary(text)
        return len(ids), *[
            hashlib.sha256(value.encode()).hexdigest()
            for value in (" ".join(map(str, ids)), text)
        ]

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in rows(read_sample_table("documents"), "doc_id", "text")
    ]
    assert rows(queries.bpe_round_trip(spark, data_folder("sf0.01"))) == expected
