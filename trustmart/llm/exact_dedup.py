"""Two-pass exact deduplication, where the second pass shuffles only candidate duplicates.

The first pass builds a Bloom filter of hashes seen more than once. In the second, rows not in the filter are unique
and skip the shuffle. The remaining candidates are grouped by SHA-256, which eliminates false positives. Groups are
pre-aggregated before the shuffle and joined back with a join that Spark can split, so they can be arbitrarily large.

Full texts are compared without normalization, and null is treated as empty. Among duplicates, the row with the largest
id is kept, with null ids sorting lowest. If rows tie on that id, exactly one is kept. Empty input gives empty output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.llm.bloom import MAX_FILTER_BYTES, build_duplicate_predicate
from trustmart.llm.tasks import stored
from trustmart.operators.joins import lookup_join


def select_survivors(df: DataFrame, agg_func=F.max) -> DataFrame:
    """Choose one survivor per ``group`` by ``id``, adding ``keep_id``, ``group_size`` and ``kept`` to every row."""
    ranked = stored(
        df.withColumn(
            "rank", F.struct("id", F.monotonically_increasing_id().alias("row"))
        )
    )
    groups = ranked.groupBy("group").agg(
        agg_func("rank").alias("keeper"), F.count("*").alias("group_size")
    )
    return lookup_join(ranked, groups, ["group"], "inner").select(
        *df.columns,
        F.col("keeper.id").alias("keep_id"),
        "group_size",
        (F.col("rank.row") == F.col("keeper.row")).alias("kept"),
    )


def _null_to_empty(column: str) -> Column:
    return F.coalesce(column, F.lit(""))


def find_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return one row per document: its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    The texts are read once; both passes run over their digests. Other columns are ignored.
    """
    digests = stored(
        docs.select(
            F.col(id_column).alias("id"),
            F.sha2(_null_to_empty(text_column), 256).alias("group"),
        )
    )
    is_candidate = build_duplicate_predicate(digests.select("group"), max_filter_bytes)(
        F.col("group")
    )
    singleton_columns = {
        "keep_id": F.col("id"),
        "group_size": F.lit(1).cast("long"),
        "kept": F.lit(True),
    }
    flagged = select_survivors(digests.filter(is_candidate)).unionByName(
        digests.filter(~is_candidate).withColumns(singleton_columns)
    )
    return flagged.select(
        F.col("id").alias(id_column),
        "keep_id",
        "group_size",
        "kept",
        F.col("group").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_filter_bytes: int = MAX_FILTER_BYTES,
) -> DataFrame:
    """Return the deduplicated rows, preserving all input columns regardless of their names."""
    text = _null_to_empty(text_column)
    is_candidate = build_duplicate_predicate(docs.select(text), max_filter_bytes)(text)
    candidates = docs.filter(is_candidate).select(
        F.struct("*").alias("document"),
        F.col(id_column).alias("id"),
        F.sha2(text, 256).alias("group"),
    )
    return docs.filter(~is_candidate).union(
        select_survivors(candidates).filter("kept").select("document.*")
    )
