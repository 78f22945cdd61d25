"""Recommend products by clustering products that the same customers buy.

Groups are found by label propagation between customers and products that maximises bipartite modularity
(Barber, "Modularity and community detection in bipartite networks", 2007). A product's score is its
popularity times the customer's preference for its group, plus a global popularity term. The top scores
are exact without computing product pairs or a customer-product cross join.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trustmart.functions.dates import day_of
from trustmart.models.lines import recognized_lines
from trustmart.operators.dedupe import keep_first, top_n_per_key
from trustmart.operators.joins import lookup_unique
from trustmart.operators.ordered import running_totals
from trustmart.session import scratch_table

# Edge weight of a single purchase. Weights are integers so that sums do not depend on aggregation order.
_PURCHASE_WEIGHT = 100
# Global popularity carries the same weight as ten of the customer's own purchases.
_POPULARITY_WEIGHT = 10 * _PURCHASE_WEIGHT
# Sentinel for the group of all products. Other groups are labelled with a product id, which is never empty.
_GLOBAL_GROUP = ""


def _sum_node_weights(edges: DataFrame, node_col: str) -> DataFrame:
    return scratch_table(
        edges.groupBy(node_col).agg(F.sum("weight").alias(f"{node_col}_weight"))
    )


def _reassign_groups(
    edges: DataFrame, groups: DataFrame, src_col: str, dst_col: str, total_weight: int
) -> DataFrame:
    """Assign each ``dst_col`` node to the neighbouring group with the highest modularity gain."""
    group_volumes = groups.groupBy("group").agg(
        F.sum(f"{src_col}_weight").alias("volume")
    )
    src_groups = scratch_table(
        lookup_unique(
            groups.select(src_col, "group"), group_volumes, ["group"], "inner"
        )
    )
    votes = (
        lookup_unique(edges, src_groups, [src_col], "inner")
        .groupBy(dst_col, f"{dst_col}_weight", "group", "volume")
        .agg(F.sum("weight").alias("votes"))
    )
    gain = F.col("votes") - F.col(f"{dst_col}_weight") * (
        F.col("volume") / total_weight
    )
    return scratch_table(
        keep_first(votes, [dst_col], [gain.desc(), F.xxhash64("group")]).drop(
            "votes", "volume"
        )
    )


def cluster_products(edges: DataFrame, iterations: int) -> DataFrame:
    """Cluster the weighted customer-product graph and return each product's ``group`` and ``popularity``."""
    total_weight = edges.agg(F.sum("weight")).first()[0] or 1
    node_weights = {
        node_col: _sum_node_weights(edges, node_col)
        for node_col in ("customer_id", "product_id")
    }
    product_groups = node_weights["product_id"].withColumn("group", F.col("product_id"))
    enriched_edges = edges
    for node_col, weights in node_weights.items():
        enriched_edges = lookup_unique(enriched_edges, weights, [node_col], "inner")
    enriched_edges = scratch_table(enriched_edges)
    for _ in range(iterations):
        customer_groups = _reassign_groups(
            enriched_edges, product_groups, "product_id", "customer_id", total_weight
        )
        product_groups = _reassign_groups(
            enriched_edges, customer_groups, "customer_id", "product_id", total_weight
        )
    return product_groups.withColumnRenamed("product_id_weight", "popularity")


def _rank_by_popularity(groups: DataFrame) -> DataFrame:
    """Rank each product by popularity, both within its group and globally.

    ``shelf`` holds the group label or ``_GLOBAL_GROUP``, and ``place`` holds the rank within that group.
    """
    exploded = groups.select(
        "product_id",
        "popularity",
        F.explode(F.array("group", F.lit(_GLOBAL_GROUP))).alias("shelf"),
    )
    sum_exprs = {"place": F.lit(1), "volume": F.col("popularity")}
    ranked = running_totals(
        exploded, [F.desc("popularity"), "product_id"], sum_exprs, within=["shelf"]
    )
    return ranked.select(
        "shelf",
        "place",
        "product_id",
        (F.col("popularity") / F.col("volume_overall")).alias("share"),
    )


def top_unpurchased_products(
    edges: DataFrame, groups: DataFrame, count: int
) -> DataFrame:
    """Return the ``count`` highest-scoring products that each customer has not purchased.

    Within a group, a customer's scores decrease with rank, so only the first ``count`` unpurchased products
    can qualify. Each is at most ``count`` ranks after the start of the ranking or a purchased product,
    and its rank is at most ``count`` plus the number of products the customer has purchased from the group.
    """
    rankings = scratch_table(_rank_by_popularity(groups))
    group_keys = ["customer_id", "shelf"]
    purchased = lookup_unique(edges, rankings, ["product_id"], "inner")
    is_global = F.col("shelf") == _GLOBAL_GROUP
    preferences = scratch_table(
        purchased.groupBy(*group_keys)
        .agg(
            F.count("*").alias("owned"),
            F.when(is_global, 0)
            .otherwise(F.sum("weight") - _PURCHASE_WEIGHT)
            .alias("leaning"),
        )
        .filter(is_global | (F.col("leaning") > 0))
    )
    max_rank = F.col("owned") + count
    purchased_ranks = scratch_table(
        lookup_unique(
            purchased.select(*group_keys, "place"), preferences, group_keys, "inner"
        ).filter(F.col("place") <= max_rank)
    )
    next_ranks = F.sequence(
        F.col("place") + 1, F.least(F.col("place") + count, max_rank)
    )
    unpurchased_ranks = (
        purchased_ranks.unionByName(preferences.withColumn("place", F.lit(0)))
        .filter(F.col("place") < max_rank)
        .select(*group_keys, "leaning", F.explode(next_ranks).alias("place"))
        .transform(
            lookup_unique,
            purchased_ranks.select(*group_keys, "place"),
            [*group_keys, "place"],
            "left_anti",
        )
    )
    candidates = (
        lookup_unique(unpurchased_ranks, rankings, ["shelf", "place"], "inner")
        .groupBy("customer_id", "product_id")
        .agg(F.max(F.col("leaning") * F.col("share")).alias("affinity"))
    )
    global_shares = rankings.filter(is_global).select("product_id", "share")
    score = (F.col("affinity") + _POPULARITY_WEIGHT * F.col("share")) / _PURCHASE_WEIGHT
    scored = lookup_unique(candidates, global_shares, ["product_id"], "inner").select(
        "customer_id", "product_id", score.alias("score")
    )
    return top_n_per_key(
        scored,
        ["customer_id"],
        [F.desc("score"), F.asc("product_id")],
        count,
        "position",
    )


def recommend(
    lines: DataFrame, cutoff: date, holdout_end: date, count: int, iterations: int = 3
) -> DataFrame:
    """Recommend products from enriched lines up to ``cutoff`` and flag those purchased by ``holdout_end``."""
    is_training = F.col("order_date") <= day_of(cutoff)
    purchases = scratch_table(
        recognized_lines(lines, attributed_only=True)
        .filter(
            F.isnotnull("product_category")
            & (F.col("order_date") <= day_of(holdout_end))
        )
        .groupBy("customer_id", "product_id")
        .agg(F.count_if(is_training).alias("past_lines"))
    )
    weight = F.floor(_PURCHASE_WEIGHT * (1 + F.log("past_lines")))
    edges = purchases.filter("past_lines > 0").select(
        "customer_id", "product_id", weight.alias("weight")
    )
    return (
        top_unpurchased_products(edges, cluster_products(edges, iterations), count)
        .join(purchases.filter("past_lines = 0"), ["customer_id", "product_id"], "left")
        .select(
            "customer_id",
            "position",
            "product_id",
            "score",
            F.isnotnull("past_lines").alias("was_bought"),
        )
    )
