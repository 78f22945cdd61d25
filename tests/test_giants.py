"""Large baskets and very long names are processed at roughly linear cost, with exact results."""

import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.support import account, make_input_df, physical_plan, rows
from trustmart.analytics import namesakes
from trustmart.models.staging import stg_customers
from trustmart.operators.itemsets import frequent_pairs
from trustmart.quality.profiles import column_profile


def test_frequent_pairs_avoids_expanding_large_baskets_below_min_support(spark):
    """Expanding even one of the large baskets would generate 200 million pairs."""
    large_df = spark.range(20 * 20_000).select(
        (F.col("id") % 20).alias("basket"), F.expr("id div 20").alias("item")
    )
    small_df = spark.range(100, 105).select(
        "id", F.explode(F.array(F.lit(7), F.lit(9)))
    )
    assert rows(frequent_pairs(large_df.union(small_df), min_baskets=25)) == [
        (7, 9, 25)
    ]


def one_edit_apart(left: str, right: str) -> bool:
    shorter, longer = sorted((left, right), key=len)
    pos = next(
        (
            n
            for n, pair in enumerate(zip(shorter, longer, strict=False))
            if pair[0] != pair[1]
        ),
        len(shorter),
    )
    return (
        shorter != longer
        and longer[pos + 1 :] == shorter[pos + (len(shorter) == len(longer)) :]
    )


@pytest.mark.parametrize("length", [3, 33, 64, 20_000])
def test_finds_likely_duplicates_regardless_of_name_length_and_edit_position(
    spark, length
):
    name = "".join(random.Random(length).choices("abé", k=length))
    positions = sorted({0, length - 1, *([31, 32] if 32 < length < 1000 else [])})
    variants = [
        name[:pos] + replacement + name[pos + 1 :]
        for pos in positions
        for replacement in ("", "x")
    ]
    names = list(dict.fromkeys([name, name + "x", *variants]))
    raw_df = make_input_df(
        spark,
        "raw_customers",
        [account(f"C{n}", "Ann", last) for n, last in enumerate(names)],
    )
    matches = [
        pair
        for pair in combinations(range(len(names)), 2)
        if one_edit_apart(names[pair[0]], names[pair[1]])
    ]
    expected = [
        (f"C{n}", sum(n in pair for pair in matches)) for n in range(len(names))
    ]
    assert (
        rows(
            namesakes.find_likely_duplicates(stg_customers(raw_df)),
            "customer_id",
            "candidates",
        )
        == expected
    )


def test_column_profile_merges_sketches_in_two_stages(spark):
    plan = physical_plan(
        column_profile(spark.range(100).select(F.col("id").cast("string")), ["id"])
    )
    assert (
        plan.count("Exchange hashpartitioning") == 2 and "SinglePartition" not in plan
    )
