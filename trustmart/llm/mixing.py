"""Resample a corpus to target weights over a tree of domains, languages and sources, using only Spark SQL functions.

A leaf's capacity is its token count times ``max_epochs``. The token budget is allocated top-down, with siblings
splitting their parent's budget by weight. Any excess over a node's capacity is redistributed to its siblings, and goes
to the parent's siblings only once they are all at capacity. Each leaf then samples its documents in epochs, each with
its own seeded order, up to and including the document that reaches its budget.

A null path component maps to a separate node named ``unknown``. Documents with no tokens, such as null and empty texts,
are never sampled, and long documents are not truncated. Rows in a leaf with the same id (including null) and token
count tie and are sampled together. Empty input produces empty output. The ``epoch`` column overwrites an existing
column of that name, and all other columns are preserved.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.llm.tasks import stored
from trustmart.operators.joins import lookup_join
from trustmart.operators.ordered import running_totals

UNKNOWN = "unknown"


@dataclass(frozen=True)
class MixLevel:
    """One level of the tree: the column that assigns documents to nodes, and the relative weights of siblings.

    Keys of ``weights`` are node names or path tuples starting at the top level. Paths take precedence.
    A node with zero weight is excluded, even if the other nodes cannot fill the budget.
    """

    node: Column | str
    weights: Mapping[str | tuple[str, ...], float] = field(default_factory=dict)
    default_weight: float = 1.0

    def __post_init__(self):
        if min([self.default_weight, *self.weights.values()]) < 0:
            raise ValueError("Weights must not be negative.")

    def weight(self, path: Column) -> Column:
        """Return the weight of the node at ``path`` as a decimal, so that sums do not depend on row order."""
        by_path = [
            F.when(path == F.lit(list(k)), w)
            for k, w in self.weights.items()
            if isinstance(k, tuple)
        ]
        by_name = [
            F.when(F.element_at(path, -1) == k, w)
            for k, w in self.weights.items()
            if isinstance(k, str)
        ]
        return F.coalesce(*by_path, *by_name, F.lit(self.default_weight)).cast(
            "decimal(27,12)"
        )


@dataclass(frozen=True)
class MixConfig:
    """Corpus mixing configuration. ``total_tokens`` defaults to the token count of the corpus."""

    levels: Sequence[MixLevel]
    total_tokens: int | None = None
    max_epochs: float = 4.0
    seed: int = 0


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated words, as a proxy for the token count before tokenization."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _allocate_budgets(nodes: DataFrame, parent_budgets: DataFrame) -> DataFrame:
    """Split each parent's budget among its children by weight, capped at their capacity (water-filling).

    Siblings are sorted by the order in which they reach capacity. Each yields a candidate rate of tokens per unit
    weight, assuming only the preceding siblings are capped. No candidate exceeds the true rate and one equals it, so
    the maximum is the true rate.
    """
    sum_columns = {"supply_through": F.col("supply"), "weight_through": F.col("weight")}
    cumulative = running_totals(
        nodes,
        [F.col("supply") / F.col("weight").cast("double"), "path"],
        sum_columns,
        ["parent"],
    )
    remaining_budget = F.col("budget") - (F.col("supply_through") - F.col("supply"))
    remaining_weight = (
        F.col("weight_through_overall") - F.col("weight_through") + F.col("weight")
    )
    rates = (
        lookup_join(
            cumulative, parent_budgets.withColumnRenamed("path", "parent"), ["parent"]
        )
        .groupBy("parent")
        .agg(F.max(remaining_budget / remaining_weight.cast("double")).alias("rate"))
    )
    budget = F.least(F.col("supply").cast("double"), F.col("rate") * F.col("weight"))
    return lookup_join(nodes, rates, ["parent"]).select("path", budget.alias("budget"))


def leaf_budgets(token_counts: DataFrame, config: MixConfig) -> DataFrame:
    """Return each leaf's ``path``, ``available`` tokens and ``budget``, given rows of ``path`` and ``tokens``.

    The tree is never collected to the driver, so a node may have any number of children.
    """
    leaves = stored(
        token_counts.groupBy("path").agg(F.sum("tokens").alias("available"))
    )
    total_budget = (
        F.sum("available")
        if config.total_tokens is None
        else F.lit(config.total_tokens)
    )
    budgets = leaves.groupBy(F.slice("path", 1, 0).alias("path")).agg(
        total_budget.cast("double").alias("budget")
    )
    for depth, level in enumerate(config.levels, 1):
        leaves = leaves.filter(level.weight(F.slice("path", 1, depth)) > 0)
    for depth, level in enumerate(config.levels, 1):
        nodes = (
            leaves.groupBy(F.slice("path", 1, depth).alias("path"))
            .agg(F.sum(F.floor(F.col("available") * config.max_epochs)).alias("supply"))
            .withColumns(
                {
                    "parent": F.slice("path", 1, depth - 1),
                    "weight": level.weight(F.col("path")),
                }
            )
        )
        budgets = _allocate_budgets(stored(nodes), budgets)
    return lookup_join(leaves, budgets, ["path"]).withColumn(
        "budget", F.round("budget").cast("long")
    )


def _sampling_key(seed: int) -> Column:
    """Build the seeded sort key that orders documents in their leaf's final, partial epoch."""
    id_hash, token_count_hash = (
        F.xxhash64(F.lit(seed), "full_epochs", name) for name in ("id", "tokens")
    )
    return F.struct(id_hash.alias("lot"), "id", token_count_hash.alias("second_lot"))


def _partial_epoch_cutoffs(
    token_counts: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Find the sampling key at which each leaf with a partial epoch reaches its budget.

    Running totals for a large leaf are computed in slices. The ``row`` tiebreaker lets equal keys span slices.
    """
    candidates = lookup_join(
        token_counts, budgets.filter("remainder > 0"), ["path"], "inner"
    )
    keyed = candidates.select(
        "path", "tokens", "remainder", "row", _sampling_key(seed).alias("draw")
    )
    cumulative = running_totals(
        keyed, ["draw", "row"], {"through": F.col("tokens")}, ["path"]
    )
    reaches_budget = F.col("remainder").between(
        F.col("through") - F.col("tokens") + 1, F.col("through")
    )
    return cumulative.filter(reaches_budget).select(
        "path", F.col("draw").alias("last_draw")
    )


def mix_corpus(
    docs: DataFrame,
    config: MixConfig,
    token_count: Column | None = None,
    id_column: str = "doc_id",
    epoch_column: str = "epoch",
) -> DataFrame:
    """Return each sampled document once per zero-based ``epoch``. ``token_count`` defaults to the ``text`` word count.

    Only ids and token counts are sorted. The full documents are just joined to their leaf's cutoff.
    """
    nodes = [
        F.col(level.node) if isinstance(level.node, str) else level.node
        for level in config.levels
    ]
    docs_with_paths = docs.select(
        F.struct("*").alias("document"),
        F.array(
            *[F.coalesce(node.cast("string"), F.lit(UNKNOWN)) for node in nodes]
        ).alias("path"),
        F.col(id_column).alias("id"),
        # A generator is evaluated once, whereas a plain expression would be inlined into the filter below.
        F.explode(
            F.array(
                word_count("text") if token_count is None else token_count.cast("long")
            )
        ).alias("tokens"),
    ).filter("tokens > 0")
    token_counts = stored(
        docs_with_paths.drop("document").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    budgets = stored(
        leaf_budgets(token_counts, config).selectExpr(
            "path",
            "budget div available AS full_epochs",
            "budget % available AS remainder",
        )
    )
    cutoffs = stored(
        lookup_join(
            budgets,
            _partial_epoch_cutoffs(token_counts, budgets, config.seed),
            ["path"],
        )
    )
    num_epochs = F.col("full_epochs") + F.when(
        _sampling_key(config.seed) <= F.col("last_draw"), 1
    ).otherwise(0)
    return (
        lookup_join(docs_with_paths, cutoffs, ["path"], "inner")
        .select(
            "document",
            F.explode(
                F.when(num_epochs > 0, F.sequence(F.lit(0), num_epochs - 1))
            ).alias("epoch"),
        )
        .select(
            F.col("document").withField(epoch_column, F.col("epoch")).alias("drawn")
        )
        .select("drawn.*")
    )
