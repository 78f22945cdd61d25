import html
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    assert_columns_preserved,
    documents,
    random_text,
    read_sample_table,
)
from tests.support import rows
from trustmart.llm import lstm
from trustmart.llm.html_blocks import leaf_blocks
from trustmart.llm.html_extraction import (
    extract_main_text,
    train_labeller,
    predict_main_texts,
    labels_from_markup,
)
from trustmart.llm.html_layouts import generate_page

# Synthetic test page.
NEWS_PAGE = """<!DOCTYPE html><html><head><title>Tab</title><style>p{}</style><script>a="<p>no</p>"</script></head>
<body class="nav-open"><div class="cookieBanner">We value your privacy and would like to store a few things.</div>
<header><a href="/">The Daily Example</a><nav><a>World</a> <a>Sport</a></nav></header>
<div class="page has-sidebar"><article><header><h1>Rivers &amp; lakes</h1></header>
<p>The   river <b>rose</b>
 overnight,<br>said the <a href="x">ferry&#x2019;s</a> pilot.<span hidden>unseen</span>
<div class="ad-slot">Buy boots today and get a second pair of boots for nothing at all.</div>
<ul><li>Roads shut<li>Schools open</ul><p>Yes.</p><form><label>Your email</label><input></form>
<section class="comments"><h2>Readers say</h2><p>I have lived here for years and never seen the like.</p></section>
</article><aside><p>Ten other stories that you might like to read next.</p></aside></div>
<footer>&copy; Example</footer></body></html>"""
NEWS_TEXT = "Rivers & lakes\nThe river rose overnight, said the ferry’s pilot.\nRoads shut\nSchools open\nYes."
FRAGMENTS = [
    *"<p> </p> <li> <td> <tr> <svg> </div> ' > <!-- <![x &# x".split(),
    "<a ",
    "9" * 5000,
]


@pytest.fixture(scope="module")
def labeller(spark):
    return train_labeller(
        spark.createDataFrame(read_sample_table("pages")).filter("page_id % 2 = 0")
    )


def test_extracts_article_from_held_out_pages(labeller):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", " ", b)).split())
                    for b in blocks
                ),
            )
        )

    pages = [
        page
        for page_id, page in rows(read_sample_table("pages"), "page_id", "html")
        if page_id % 2
    ]
    assert predict_main_texts(labeller, pa.array(pages)).to_pylist() == [
        extract_article(page) for page in pages
    ]


def test_extracts_article_without_semantic_markup(labeller):
    rng = random.Random(1)
    sentences = [random_text(seed, 15 + seed % 60) for seed in range(3000)]
    pages = [generate_page(sentences, rng) for _ in range(100)]
    tag_pattern = r"(?<=[</])(?:article|main|nav|aside|header|footer|form|button)\b"
    stripped_pages = [
        re.sub(
            r" (?:class|id|role)='\w+'| hidden", "", re.sub(tag_pattern, "div", page)
        )
        for page in pages
    ]
    is_correct = [
        (block.text in text.split("\n")) == is_main
        for blocks, text in zip(
            map(leaf_blocks, pages),
            predict_main_texts(labeller, pa.array(stripped_pages)).to_pylist(),
            strict=True,
        )
        for block, is_main in zip(blocks, labels_from_markup(blocks), strict=True)
    ]
    assert np.mean(is_correct) > 0.9


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [random_text(seed, 60) for seed in range(4000)]
    long_page = "<nav><a>Home</a></nav><article><p>" + "<p>".join(paragraphs)
    pages = [
        (1, None),
        (2, ""),
        (3, "<nav><a>Home</a></nav>"),
        (4, NEWS_PAGE),
        (4, NEWS_PAGE),
        (None, long_page),
    ]
    df = documents(
        spark, [(doc_id, "old", page) for doc_id, page in pages], "html string"
    )
    result = extract_main_text(df, labeller).toArrow()
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, NEWS_TEXT),
        (4, NEWS_TEXT),
        (None, "\n".join(paragraphs)),
    ]
    assert rows(result, "doc_id", "text") == expected
    assert_columns_preserved(result)


def test_empty_input_returns_empty_output_and_trains_on_synthetic_layouts(spark):
    empty_df = documents(spark, [], "html string")
    labeller = train_labeller(empty_df, steps=80)
    assert extract_main_text(empty_df, labeller).isEmpty()
    assert predict_main_texts(labeller, pa.array([NEWS_PAGE])).to_pylist() == [
        NEWS_TEXT
    ]


@given(st.lists(st.sampled_from(FRAGMENTS)).map("".join))
@settings(deadline=None)
def test_malformed_html_yields_normalised_non_empty_blocks(page):
    assert all(
        block.text == " ".join(block.text.split()) != "" for block in leaf_blocks(page)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: values.astype(float)
        for name, values in lstm.init_weights(5, 3, seed=1).items()
    }
    features = rng.normal(size=(9, 5))
    offsets = np.array([0, 2, 2, 8, 9])
    labels = rng.integers(2, size=9)

    def compute_loss(overrides: lstm.Weights) -> float:
        logits = lstm.logits(weights | overrides, features, offsets)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in lstm.gradients(weights, features, offsets, labels).items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        central_diff = (
            compute_loss({name: weights[name] + delta})
            - compute_loss({name: weights[name] - delta})
        ) / 2
        assert central_diff == pytest.approx((gradient * delta).sum(), rel=1e-4)
