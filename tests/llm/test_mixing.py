import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import assert_columns_preserved, documents, random_text
from tests.support import physical_plan, rows
from trustmart.llm.mixing import MixLevel, MixConfig, leaf_budgets, mix_corpus
from trustmart.operators import ordered
from trustmart.session import materialize, create_small_df


def compute_budgets(spark, sizes: dict[str, int], config: MixConfig) -> dict[str, int]:
    df = create_small_df(
        spark,
        [(list(path), n) for path, n in sizes.items()],
        "path array<string>, tokens long",
    )
    return {
        "".join(path): budget
        for path, budget in rows(leaf_budgets(df, config), "path", "budget")
    }


def reference_budgets(
    leaf_capacities: dict[str, int],
    weights: dict[str, float],
    budget: float,
    node: str = "",
) -> dict[str, float]:
    """Allocate a budget by water-filling: repeatedly split the remainder among children with spare capacity."""
    if node in leaf_capacities:
        return {node: budget}
    capacities = Counter()
    for leaf, capacity in leaf_capacities.items():
        capacities[leaf[: len(node) + 1]] += capacity * leaf.startswith(node)
    allocated = dict.fromkeys(+capacities, 0.0)
    for _ in allocated:
        unsaturated, remaining = [
            child for child in allocated if allocated[child] < capacities[child]
        ], budget - sum(allocated.values())
        for child in unsaturated:
            share = weights[child[-1]] / sum(
                weights[sibling[-1]] for sibling in unsaturated
            )
            allocated[child] = min(
                capacities[child], allocated[child] + remaining * share
            )
    return {
        leaf: n
        for child, share in allocated.items()
        for leaf, n in reference_budgets(leaf_capacities, weights, share, child).items()
    }


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    sizes = {
        "Ax": 10,
        "Ay": 1000,
        "Az": 1000,
        "Bx": 20,
        "By": 20,
        "Cx": 1000,
        "Cy": 1000,
        "Dx": 1000,
    }
    config = MixConfig(
        [MixLevel("top", {"D": 0}), MixLevel("leaf", {"z": 0, ("C", "x"): 4})],
        total_tokens=300,
        max_epochs=1,
    )
    assert compute_budgets(spark, sizes, config) == {
        "Ax": 10,
        "Ay": 120,
        "Bx": 20,
        "By": 20,
        "Cx": 104,
        "Cy": 26,
    }


def test_budgets_match_reference_water_filling(spark):
    rng = random.Random(1)
    sizes = {
        a + b + c: int(10 ** rng.uniform(0, 4))
        for a in "ABC"
        for b in "klm"
        for c in "uvwxyz"
    }
    weights = {name: rng.choice([0.5, 1, 3]) for name in "ABCklmuvwxyz"}
    expected = reference_budgets(
        {leaf: 2 * n for leaf, n in sizes.items()}, weights, sum(sizes.values())
    )
    assert compute_budgets(
        spark, sizes, MixConfig([MixLevel("any", weights)] * 3, max_epochs=2)
    ) == pytest.approx(expected, abs=0.51)


def test_each_leaf_samples_full_epochs_then_seeded_partial_epoch(spark):
    sources = ["large"] * 300 + ["small"] * 20
    docs = documents(
        spark,
        [(n, "w " * (1 + n % 9), source) for n, source in enumerate(sources)],
        "source string",
    )
    mixed_df = mix_corpus(
        docs, MixConfig([MixLevel("source")], total_tokens=500, seed=7)
    )
    sort_keys_df = docs.select(
        "doc_id",
        F.array(
            *[F.xxhash64(F.lit(7), F.lit(e).cast("long"), "doc_id") for e in range(4)]
        ),
    )
    expected, token_counts = [], Counter()
    for epoch, _, doc_id in sorted(
        (e, key, doc_id)
        for doc_id, keys in rows(sort_keys_df)
        for e, key in enumerate(keys)
    ):
        if token_counts[sources[doc_id]] < 250:
            token_counts[sources[doc_id]] += 1 + doc_id % 9
            expected.append((doc_id, epoch))
    assert rows(mixed_df, "doc_id", "epoch") == sorted(expected)
    assert "Python" not in physical_plan(mixed_df)


def test_edge_case_rows_are_sampled_up_to_max_epochs(spark):
    records = [
        (1, None, "a"),
        (2, " ", "a"),
        (3, "x", None),
        *[(4, "x", "a")] * 2,
        (None, random_text(1, 10**5), "b"),
    ]
    docs = documents(
        spark, [(*row, "old") for row in records], "source string, epoch string"
    )
    result = mix_corpus(
        docs, MixConfig([MixLevel("source")], total_tokens=10**9, max_epochs=2)
    ).toArrow()
    assert rows(result, "doc_id", "epoch") == [
        (3, 0),
        (3, 1),
        (4, 0),
        (4, 0),
        (4, 1),
        (4, 1),
        (None, 0),
        (None, 1),
    ]
    assert_columns_preserved(result)


@pytest.mark.parametrize("hot_id", [None, 5])
def test_hot_key_is_sorted_across_partitions_and_respects_budget(
    spark, configure, monkeypatch, hot_id
):
    def materialize_spy(df):
        sorted_dfs.append(materialize(df))
        return sorted_dfs[-1]

    sorted_dfs = []
    monkeypatch.setattr(ordered, "materialize", materialize_spy)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    records = [
        *[(hot_id, "w", "a")] * 600,
        *[(hot_id, "w " * n, "a") for n in range(2, 202)],
    ]
    mixed_df = mix_corpus(
        documents(spark, records, "source string"),
        MixConfig([MixLevel("source")], total_tokens=10_000),
    )
    assert (
        10_000 <= sum(len(text.split()) for (text,) in rows(mixed_df, "text")) < 10_600
    )
    assert max(rows(sorted_dfs[-1].groupBy("_slice").count(), "count")) < (300,)


def test_empty_input_returns_empty_output(spark):
    assert mix_corpus(
        documents(spark, [], "source string"), MixConfig([MixLevel("source")])
    ).isEmpty()


def test_rejects_negative_weight():
    with pytest.raises(ValueError, match="negative"):
        MixLevel("source", {"a": -1})
