"""Test the distributed operators against brute-force results, with rows spread over many partitions."""

import random
from collections import Counter
from datetime import date
from itertools import accumulate, combinations, groupby

import pytest
from pyspark.sql import functions as F

from tests.support import account, make_input_df, rows
from trustmart.analytics.namesakes import find_likely_duplicates
from trustmart.models.staging import stg_customers
from trustmart.operators import dedupe, itemsets, joins, ordered
from trustmart.operators.graph import connected_components
from trustmart.operators.series import fill_missing_days
from trustmart.session import create_small_df


@pytest.fixture(autouse=True)
def many_partitions(configure):
    configure(
        {
            "spark.sql.shuffle.partitions": "13",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )


@pytest.fixture
def draw():
    return random.Random(3)


def skewed_key(rng) -> str:
    return rng.choice(["hot"] * 6 + ["a", "b", "x", "y"])


def test_mark_first_flags_one_row_per_key_and_preserves_all_rows(spark, draw):
    data = [
        (draw.choice([None, skewed_key(draw)]), draw.randrange(3, 9))
        for _ in range(300)
    ]
    marked = rows(
        dedupe.mark_first(
            create_small_df(spark, data, "key string, v int"),
            ["key"],
            [F.asc("v")],
            "won",
        )
    )
    assert Counter(row[:2] for row in marked) == Counter(data)
    min_per_key = {
        (key, min(v for other_key, v in data if other_key == key)) for key, _ in data
    }
    assert Counter(row[:2] for row in marked if row[2]) == Counter(min_per_key)


def test_running_totals_accumulate_across_partitions(spark, draw):
    data = sorted((skewed_key(draw), n, draw.randrange(100)) for n in range(400))
    expected = []
    for _, group in groupby(data, key=lambda row: row[0]):
        group = list(group)
        sums = list(accumulate(row[2] for row in group))
        expected += [
            (*row, total, sums[-1]) for row, total in zip(group, sums, strict=True)
        ]
    df = create_small_df(
        spark, draw.sample(data, len(data)), "key string, n int, v int"
    )
    assert (
        rows(ordered.running_totals(df, ["n"], {"total": F.col("v")}, within=["key"]))
        == expected
    )


@pytest.mark.parametrize("change_rate", [0.0, 0.02, 0.6])
def test_validity_periods_merge_across_partitions(spark, draw, change_rate):
    values = accumulate(int(draw.random() < change_rate) for _ in range(600))
    data = sorted(
        (skewed_key(draw), time, value % 3) for time, value in enumerate(values)
    )
    expected = []
    for key, group in groupby(data, key=lambda row: row[0]):
        runs = [list(run) for _, run in groupby(group, key=lambda row: row[2])]
        for prev_run, run, next_run in zip(
            [None, *runs], runs, [*runs[1:], None], strict=False
        ):
            expected.append(
                (
                    key,
                    run[0][1],
                    next_run and next_run[0][1],
                    run[0][2],
                    prev_run and prev_run[0][2],
                    len(run),
                )
            )
    df = create_small_df(spark, data, "key string, time int, price int")
    assert rows(ordered.build_validity_periods(df, "key", "time", "price")) == expected


@pytest.mark.parametrize(
    ("event_count", "few"), [(4, 0), (200, 0), (200, 64), (200, 200)]
)
def test_as_of_join_matches_latest_prior_event_with_either_strategy(
    spark, draw, event_count, few
):
    def make_rows(count: int) -> list[tuple]:
        return [
            (
                n,
                None if n % 17 == 3 else skewed_key(draw),
                draw.choice([None, *range(30)]),
            )
            for n in range(count)
        ]

    facts = make_rows(400)
    events = make_rows(event_count)

    def find_latest(key, time):
        candidates = [
            (-t, n)
            for n, k, t in events
            if None not in (k, t, time) and k == key and t <= time
        ]
        return min(candidates)[1] if candidates else None

    dfs = [
        create_small_df(spark, data, "n int, key string, time int")
        for data in (facts, events)
    ]
    assert rows(joins.as_of_join(*dfs, ["key"], "time", {"n": "event"}, few)) == [
        (*f, find_latest(*f[1:])) for f in facts
    ]


def test_point_in_time_join_matches_new_version_at_boundary(spark):
    history_df = create_small_df(
        spark,
        [("a", 1, 5, "US"), ("a", 5, None, "CA")],
        "id string, valid_from int, valid_to int, country string",
    )
    facts_df = create_small_df(
        spark, [("a", 0), ("a", 1), ("a", 5), ("b", 5), (None, 5)], "id string, at int"
    )
    joined_df = joins.point_in_time_join(
        facts_df, history_df, ["id"], "at", {"country": "then"}
    )
    assert [row[2] for row in rows(joined_df)] == [None, "US", "CA", None, None]


def test_lookup_join_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        joins.lookup_join(
            spark.range(3), spark.range(3).select(F.col("id").cast("int")), ["id"]
        )


def test_fill_missing_days_fills_gaps_and_extends_range(spark):
    series_df = create_small_df(
        spark, [(date(2024, 2, 28), 1), (date(2024, 3, 1), 2)], "day date, n int"
    )
    assert [n for _, n in rows(fill_missing_days(series_df, "day"))] == [1, None, 2]
    extended_df = fill_missing_days(
        series_df, "day", covering=[date(2024, 2, 26), date(2024, 3, 1)]
    )
    assert [n for _, n in rows(extended_df)] == [None, None, 1, None, 2]


def test_connected_components_on_chain_star_and_cycle(spark, draw):
    nodes = draw.sample(range(1000), 700)
    chain = nodes[:300]
    star = nodes[300:690]
    cycle = nodes[690:]
    edges = [
        *zip(chain, chain[1:]),
        *[(star[0], leaf) for leaf in star],
        *zip(cycle, cycle[1:] + cycle[:1]),
    ]
    expected = sorted(
        (node, min(comp))
        for comp in (chain, star, cycle)
        for node in comp
        if node != min(comp)
    )
    assert (
        rows(
            connected_components(
                create_small_df(spark, edges * 2, "a int, b int"), "a", "b"
            )
        )
        == expected
    )


def make_basket_items_df(spark, baskets: list[list[int]]):
    return create_small_df(
        spark,
        [(n, item) for n, basket in enumerate(baskets) for item in basket],
        "basket int, item int",
    )


@pytest.mark.parametrize(
    ("min_baskets", "giant_size", "tile_size"),
    [(3, 512, 128), (3, 8, 4), (4, 1, 7), (1, 8, 4)],
)
def test_frequent_pairs_are_exact_for_any_large_basket_settings(
    spark, draw, min_baskets, giant_size, tile_size
):
    baskets = [
        sorted(draw.sample(range(60), size))
        for size in [60, 45, 30, 20, 12, 12, *draw.choices([1, 2, 3, 5], k=150)]
    ]
    counts = Counter(pair for basket in baskets for pair in combinations(basket, 2))
    result = itemsets.frequent_pairs(
        make_basket_items_df(spark, baskets), min_baskets, giant_size, tile_size
    )
    assert rows(result) == sorted(
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    )


def test_frequent_pairs_avoids_expanding_baskets_containing_all_items(spark):
    all_items = list(range(100_000))
    assert rows(
        itemsets.frequent_pairs(
            make_basket_items_df(spark, [all_items, all_items, [1, 2]]), 3
        )
    ) == [(1, 2, 3)]


def test_frequent_itemsets_of_every_size(spark, draw):
    baskets = [
        sorted(draw.sample(range(11), draw.randint(1, 6))) for _ in range(60)
    ] + [[1, 3, 4, 7, 8, 9]] * 4
    counts = Counter(
        items
        for basket in baskets
        for size in range(2, 7)
        for items in combinations(basket, size)
    )
    expected = sorted(
        (list(items), count) for items, count in counts.items() if count >= 4
    )
    assert (
        rows(itemsets.frequent_itemsets(make_basket_items_df(spark, baskets), 4))
        == expected
    )


def edit_distance(left: str, right: str) -> int:
    if not left or not right:
        return len(left) + len(right)
    if left[0] == right[0]:
        return edit_distance(left[1:], right[1:])
    return 1 + min(
        edit_distance(left[1:], right),
        edit_distance(left, right[1:]),
        edit_distance(left[1:], right[1:]),
    )


def test_likely_duplicates_match_brute_force_pairwise_comparison(spark, draw):
    def make_name() -> str:
        return "".join(draw.choices("aaé😀", k=draw.randint(1, 3)))

    customers = [
        account(
            f"C{n}",
            make_name(),
            make_name(),
            draw.choice([None, f"{n}@x.test"]),
            draw.choice("AAB"),
            draw.choice([None, "2024-01-01"]),
        )
        for n in range(250)
    ]
    expected = []
    for customer_id, first_name, last_name, email, country, *_ in customers:
        candidates = sorted(
            (distance, other[5] is None, other[0], other[3])
            for other in customers
            if email is None and other[0] != customer_id and other[4] == country
            if (
                distance := edit_distance(first_name, other[1])
                + edit_distance(last_name, other[2])
            )
            <= 1
        )
        if candidates:
            distance, _, match_id, match_email = candidates[0]
            expected.append(
                (customer_id, len(candidates), match_id, distance, match_email)
            )
    assert rows(
        find_likely_duplicates(
            stg_customers(make_input_df(spark, "raw_customers", customers))
        )
    ) == sorted(expected)
