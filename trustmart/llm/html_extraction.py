"""Extract the main text of web pages by classifying their leaf blocks with a sequence labeling model.

The method follows Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling Model" (2020). Each block is
a feature vector of its tag path and hashed words, and a bidirectional LSTM labels it using the whole page as context.

Training is weakly supervised: labels come from existing article and boilerplate markup, so no manual annotation is
needed. The data is augmented by rendering page text in synthetic layouts, and markers are masked in half of the
examples so that the model learns not to depend on them.

Pages are parsed in full, even if long or malformed. Null pages, empty pages and pages without main text produce an
empty string. Blocks with a probability of exactly 0.5 are excluded. Rows are processed independently, so duplicates
are preserved and empty input gives empty output. Any existing ``text`` column is overwritten; all other columns are
preserved.
"""

import random
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmart.llm import lstm
from trustmart.llm.arrays import lengths_to_offsets, row_indices, concat_ranges
from trustmart.llm.html_blocks import (
    BLOCK_TAGS,
    BOILERPLATE_MARKERS,
    CONTENT_MARKERS,
    MARKER_KEYWORDS,
    MARKER_BITS,
    PATH_BITS,
    Block,
    leaf_blocks,
)
from trustmart.llm.html_layouts import generate_page
from trustmart.llm.shingles import hash_word_shingles
from trustmart.llm.tasks import make_chunked_udf, distribute_library

WORD_BUCKETS = 64
HIDDEN_SIZE = 24

_NESTING_STEPS = 4
_WORD_FEATURES_OFFSET = PATH_BITS + len(BLOCK_TAGS)
_NUM_FEATURES = _WORD_FEATURES_OFFSET + WORD_BUCKETS + 2 * _NESTING_STEPS + 3
_MARKER_GROUPS = (CONTENT_MARKERS, BOILERPLATE_MARKERS)
_SUMMARY_WEIGHT = 4
_FALLBACK_SENTENCES = [
    "Some words stand in for text where no page has any to learn from."
]


def _featurize_blocks(blocks: Sequence[Block]) -> np.ndarray:
    """Return one feature row per block: path, tag, hashed words, nesting, length and link density."""
    if not blocks:
        return np.zeros((0, _NUM_FEATURES), np.float32)
    texts, paths, tags, link_densities, closed, opened = zip(*blocks, strict=True)
    path_bytes = np.frombuffer(
        b"".join(path.to_bytes(PATH_BITS // 8 + 1, "little") for path in paths),
        np.uint8,
    )
    hashes, offsets = hash_word_shingles(pa.array(texts), 1)
    flat_indices = row_indices(offsets) * WORD_BUCKETS + (hashes % WORD_BUCKETS).astype(
        np.int64
    )
    word_counts = np.bincount(
        flat_indices, minlength=len(blocks) * WORD_BUCKETS
    ).reshape(-1, WORD_BUCKETS)
    feature_groups = [
        np.unpackbits(
            path_bytes.reshape(len(blocks), -1),
            axis=1,
            count=PATH_BITS,
            bitorder="little",
        ),
        np.equal.outer(tags, range(len(BLOCK_TAGS))),
        word_counts / np.diff(offsets)[:, None],
        *[
            np.greater.outer(counts, range(_NESTING_STEPS))
            for counts in (closed, opened)
        ],
        np.column_stack(
            [
                np.tanh(np.log10(np.diff(offsets)) - 1),
                link_densities,
                np.ones(len(blocks)),
            ]
        ),
    ]
    return np.hstack(feature_groups, dtype=np.float32)


def _with_summary_features(features: np.ndarray) -> np.ndarray:
    """Append any-content and any-boilerplate indicators so that rare markers share signal with common ones."""
    group_columns = [
        [index for index, marker in enumerate(MARKER_BITS.values()) if marker & mask]
        for mask in _MARKER_GROUPS
    ]
    return np.column_stack(
        [
            features,
            *[
                _SUMMARY_WEIGHT * features[:, columns].max(axis=1)
                for columns in group_columns
            ],
        ]
    )


def labels_from_markup(blocks: Sequence[Block]) -> list[bool] | None:
    """Derive a main-text label for each block from the markup, or return ``None`` if it identifies no main text."""
    for marker in (MARKER_BITS["article"], MARKER_BITS["content"]):
        if any(
            labels := [
                bool(block.path & marker) and not block.path & BOILERPLATE_MARKERS
                for block in blocks
            ]
        ):
            return labels
    return None


def _training_examples(
    html: str | None, num_layouts: int, max_blocks: int
) -> Iterator[bytes]:
    """Yield serialized feature matrices for a page and its synthetic layouts, with labels in the last column.

    Long pages are truncated to their first and last ``max_blocks // 2`` blocks.
    """
    original_blocks = leaf_blocks(html)
    rng = random.Random(html or "")
    sentences = [
        block.text for block in original_blocks if not block.link_share
    ] or _FALLBACK_SENTENCES
    for blocks in [
        original_blocks,
        *[leaf_blocks(generate_page(sentences, rng)) for _ in range(num_layouts)],
    ]:
        if labels := labels_from_markup(blocks):
            indices = [
                index
                for index in range(len(blocks))
                if min(index, len(blocks) - 1 - index) < max_blocks // 2
            ]
            columns = [
                _featurize_blocks([blocks[index] for index in indices]),
                np.array(labels)[indices],
            ]
            yield np.column_stack(columns).astype(np.float16).tobytes()


def _mask_markers(features: np.ndarray, markers: Sequence[str]) -> np.ndarray:
    """Return a copy of the features with the given markers cleared and their block tags replaced by ``div``."""
    masked = features.copy()
    masked[:, [list(MARKER_BITS).index(name) for name in markers]] = 0
    tags = np.array(
        [
            BLOCK_TAGS.index(w)
            for name in markers
            for w in MARKER_KEYWORDS[name].split()
            if w in BLOCK_TAGS
        ]
    )
    for start in (len(MARKER_BITS), PATH_BITS):
        div_column = start + BLOCK_TAGS.index("div")
        masked[:, div_column] = features[:, [div_column, *start + tags]].max(axis=1)
        masked[:, start + tags] = 0
    return masked


def _training_batches(
    examples: Sequence[bytes], seed: int, batch_size: int = 48
) -> Iterator[lstm.Batch]:
    rng = np.random.default_rng(seed)
    matrix = np.frombuffer(b"".join(examples), np.float16).reshape(
        -1, _NUM_FEATURES + 1
    )
    offsets = lengths_to_offsets(
        [len(example) // matrix[0].nbytes for example in examples]
    )
    while True:
        indices = rng.integers(len(examples), size=batch_size)
        lengths = np.diff(offsets)[indices]
        rows = matrix[concat_ranges(offsets[indices], lengths)].astype(np.float32)
        batch_offsets = lengths_to_offsets(lengths)
        features = rows[:, :-1]
        quarter = batch_offsets[batch_size // 4]
        half = batch_offsets[batch_size // 2]
        features[:quarter] = _mask_markers(features[:quarter], list(MARKER_BITS))
        features[quarter:half] = _mask_markers(
            features[quarter:half], ["article", "content"]
        )
        yield _with_summary_features(features), batch_offsets, rows[:, -1]


def train_labeller(
    pages: DataFrame,
    html_column: str = "html",
    sample_size: int = 300,
    layouts_per_page: int = 3,
    blocks_per_page: int = 48,
    steps: int = 250,
    seed: int = 0,
) -> lstm.Weights:
    """Train the model on up to ``sample_size`` hash-sampled pages, using up to ``blocks_per_page`` blocks from each."""
    distribute_library(pages.sparkSession)

    def build_examples(htmls: pa.Array) -> pa.Array:
        page_examples = [
            list(_training_examples(html, layouts_per_page, blocks_per_page))
            for html in htmls.to_pylist()
        ]
        return pa.array(page_examples, pa.list_(pa.binary()))

    html = F.make_valid_utf8(html_column)
    hashed = pages.select(
        html.alias("html"), F.xxhash64(html, F.lit(seed)).alias("lot")
    )
    candidates = hashed.filter(
        F.pmod("lot", F.lit(max(pages.count(), 1))) < 2 * sample_size
    )
    sample = candidates.orderBy("lot").limit(sample_size)
    examples_df = sample.select(
        F.explode(make_chunked_udf(build_examples, "array<binary>")(F.col("html")))
    )
    examples = sorted(examples_df.toArrow()[0].to_pylist())
    examples += _training_examples(
        None, max(0, sample_size - len(examples)), blocks_per_page
    )
    initial_weights = lstm.init_weights(
        _NUM_FEATURES + len(_MARKER_GROUPS), HIDDEN_SIZE, seed
    )
    return lstm.fit(initial_weights, _training_batches(examples, seed), steps)


def predict_main_texts(model: lstm.Weights, htmls: pa.Array) -> pa.Array:
    pages = [leaf_blocks(html) for html in htmls.to_pylist()]
    features = _with_summary_features(
        _featurize_blocks([block for page in pages for block in page])
    )
    is_main = iter(
        lstm.logits(model, features, lengths_to_offsets([len(page) for page in pages]))
        > 0
    )
    return pa.array(
        ["\n".join([block.text for block in page if next(is_main)]) for page in pages],
        pa.string(),
    )


def extract_main_text(
    pages: DataFrame, model: lstm.Weights, html_column: str = "html"
) -> DataFrame:
    """Add ``text``: the predicted main-text blocks in document order, one per line. Requires no shuffle."""
    distribute_library(pages.sparkSession)
    extract_udf = make_chunked_udf(
        lambda htmls: predict_main_texts(model, htmls), "string"
    )
    return pages.withColumn("text", extract_udf(F.make_valid_utf8(html_column)))
