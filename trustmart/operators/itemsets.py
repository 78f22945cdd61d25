"""Frequent itemset mining with exact support counts.

``basket_items`` must contain distinct, non-null (``basket``, ``item``) rows and is scanned more than once.
Large baskets are never collected into a single row or task, and are never dropped because of their size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.operators.dedupe import top_n_per_key
from trustmart.operators.joins import lookup_join, union_all
from trustmart.session import materialize

# Performance tuning only; these values do not affect the result.
TILE_SIZE = 128
LARGE_BASKET_SIZE = 512


def item_support(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each ``item`` found in at least ``min_baskets`` baskets, with its support count in ``baskets``."""
    return (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def _count_cooccurrences(sized_items: DataFrame, tile_size: int) -> DataFrame:
    """Count co-occurrences with a tiled self-join, limiting each join key to about two tiles of a basket."""
    num_tiles = F.ceil(F.col("size") / tile_size)
    tiled = sized_items.select(
        "basket",
        "item",
        F.pmod(F.xxhash64("item"), num_tiles).alias("tile"),
        F.explode(F.sequence(F.lit(0), num_tiles - 1)).alias("facing"),
    )
    tile_pairs = tiled.select(
        "basket",
        F.least("tile", "facing").alias("low"),
        F.greatest("tile", "facing").alias("high"),
        "tile",
        "item",
    )
    sides = [
        tile_pairs.withColumnsRenamed({"item": f"item_{side}", "tile": f"tile_{side}"})
        for side in "ab"
    ]
    return (
        sides[0]
        .join(sides[1], ["basket", "low", "high"])
        .filter("item_a < item_b AND (tile_a <> tile_b OR low = high)")
        .groupBy("item_a", "item_b")
        .agg(F.count("*").alias("baskets"))
    )


def _find_deferred_pair_matches(
    pairs: DataFrame, deferred: DataFrame, large_baskets: DataFrame, min_baskets: int
) -> DataFrame:
    """Return one row per candidate pair and basket that contains it but was deferred for either item."""
    deferred_counts = deferred.groupBy("item").count()
    for side in "ab":
        pairs = lookup_join(
            pairs,
            deferred_counts.toDF(f"item_{side}", f"aside_{side}"),
            [f"item_{side}"],
            "inner",
        )
    candidates = pairs.filter(
        F.col("baskets") + F.col("aside_a") + F.col("aside_b") >= min_baskets
    )
    pair_items = candidates.select(
        "item_a", "item_b", F.explode(F.array("item_a", "item_b")).alias("item")
    )
    probes = (
        lookup_join(pair_items, deferred, ["item"], "inner")
        .select("item_a", "item_b", "basket")
        .distinct()
    )
    for item in ("item_a", "item_b"):
        probes = lookup_join(
            probes,
            large_baskets.select("basket", F.col("item").alias(item)),
            ["basket", item],
            "left_semi",
        )
    return probes.select("item_a", "item_b", F.lit(1).alias("baskets"))


def frequent_pairs(
    basket_items: DataFrame,
    min_baskets: int,
    large_basket_size: int = LARGE_BASKET_SIZE,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return pairs ``item_a < item_b`` whose support count, ``baskets``, is at least ``min_baskets``.

    Prefix filtering avoids enumerating all pairs in large baskets. For each item, up to ``min_baskets - 1``
    large baskets are deferred, largest first. The smallest basket containing a frequent pair is deferred for
    neither item, so the pair is still generated. Only these candidates are checked against the large baskets.
    """
    basket_sizes = (
        basket_items.groupBy("basket")
        .agg(F.count("*").alias("size"))
        .filter("size > 1")
    )
    sized_items = materialize(
        lookup_join(basket_items, basket_sizes, ["basket"], "inner")
    )
    large_baskets = sized_items.filter(F.col("size") > large_basket_size)
    if min_baskets < 2 or large_baskets.isEmpty():
        return _count_cooccurrences(sized_items, tile_size).filter(
            F.col("baskets") >= min_baskets
        )

    largest_first = [F.desc("size"), F.asc("basket")]
    deferred = materialize(
        top_n_per_key(large_baskets, ["item"], largest_first, min_baskets - 1, "place")
    )
    pair_counts = _count_cooccurrences(
        sized_items.join(deferred, ["basket", "item"], "left_anti"), tile_size
    )
    return (
        pair_counts.unionByName(
            _find_deferred_pair_matches(
                pair_counts, deferred, large_baskets, min_baskets
            )
        )
        .groupBy("item_a", "item_b")
        .agg(F.sum("baskets").alias("baskets"))
        .filter(F.col("baskets") >= min_baskets)
    )


def _itemset_prefix(size: int) -> Column:
    return F.slice("items", 1, size - 1)


def _generate_candidates(frequent: DataFrame, size: int) -> DataFrame:
    """Generate itemsets of ``size`` whose subsets omitting the first, second or last item are all frequent."""
    heads = frequent.select(
        F.slice("items", 2, size - 2).alias("overlap"), F.col("items").alias("head")
    )
    tails = frequent.select(
        _itemset_prefix(size - 1).alias("overlap"),
        F.element_at("items", -1).alias("last"),
    )
    candidates = lookup_join(heads, tails, ["overlap"], "inner").select(
        F.concat("head", F.array("last")).alias("candidate")
    )
    without_second = F.concat(
        F.slice("candidate", 1, 1), F.slice("candidate", 3, size - 2)
    )
    return candidates.join(
        frequent, without_second == F.col("items"), "left_semi"
    ).toDF("items")


def _find_supporting_baskets(
    itemsets: DataFrame, size: int, prefix_baskets: DataFrame, basket_items: DataFrame
) -> DataFrame:
    """Find the baskets containing each itemset by matching both its prefix and its last item."""
    split_itemsets = itemsets.select(
        _itemset_prefix(size).alias("prefix"),
        F.element_at("items", -1).alias("item"),
        "items",
    )
    probes = lookup_join(
        prefix_baskets.toDF("basket", "prefix"), split_itemsets, ["prefix"], "inner"
    )
    return lookup_join(probes, basket_items, ["basket", "item"], "left_semi").select(
        "basket", "items"
    )


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each sorted set of two or more ``items`` whose support count, ``baskets``, is at least ``min_baskets``.

    Itemsets grow by one item per pass, as in Apriori. They start from their least frequent item, so the
    baskets of a very frequent item are only probed and never fan out across its many co-occurring items.
    """
    frequent_items = lookup_join(
        basket_items, item_support(basket_items, min_baskets), ["item"], "inner"
    )
    ranked = materialize(
        frequent_items.select(
            "basket", F.struct("baskets", F.col("item").alias("id")).alias("item")
        )
    )
    pairs = frequent_pairs(ranked, min_baskets).select(
        F.array("item_a", "item_b").alias("items"), "baskets"
    )
    levels = [materialize(pairs)]
    supporting_baskets = None
    while True:
        size = len(levels) + 2
        candidates = materialize(_generate_candidates(levels[-1], size))
        if candidates.isEmpty():
            return union_all(levels).select(
                F.sort_array("items.id").alias("items"), "baskets"
            )
        if supporting_baskets is None:
            prefixes = candidates.select(
                _itemset_prefix(size).alias("items")
            ).distinct()
            supporting_baskets = _find_supporting_baskets(
                prefixes, 2, ranked.select("basket", F.array("item")), ranked
            )
        supporting_baskets = materialize(
            _find_supporting_baskets(candidates, size, supporting_baskets, ranked)
        )
        support_counts = supporting_baskets.groupBy("items").agg(
            F.count("*").alias("baskets")
        )
        levels.append(support_counts.filter(F.col("baskets") >= min_baskets))
