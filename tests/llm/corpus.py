"""Synthetic test documents and simple reference implementations of the operators."""

import random
from collections import Counter
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import data_folder
from trustmart.session import create_small_df

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "id",
    "row",
    "group",
    "item",
    "path",
    "tokens",
    "document",
    "count",
    "_fields_0",
    "_key_hash",
    "a.b",
)


def random_text(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghij", k=rng.randint(3, 7)))
        for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: str = "x") -> str:
    return " ".join(
        f"{mark}{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


def documents(
    spark: SparkSession, records: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame with ``doc_id``, ``text``, ``extra_schema`` and the conflicting columns."""
    df = create_small_df(
        spark, records, f"doc_id long, text string{extra_schema and ', '}{extra_schema}"
    )
    return df.coalesce(3).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )


def assert_columns_preserved(result: pa.Table) -> None:
    assert {
        value for name in CONFLICTING_COLUMNS for value in result[name].to_pylist()
    } == {"mine"}


def read_sample_table(name: str) -> pa.Table:
    return pq.read_table(f"{data_folder('sf0.01')}/{name}.parquet")


def run_sql_on_tables(sql: str, **tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def shingle_counts(text: str | None) -> Counter:
    words = (text or "").lower().split()
    return Counter(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


def probability_jaccard(x: Counter, y: Counter) -> float:
    count_pairs = Counter((x[j], y[j]) for j in x.keys() | y.keys())
    shared = [(a, b, n) for (a, b), n in count_pairs.items() if a and b]
    return sum(
        n / sum(m * max(c / a, d / b) for (c, d), m in count_pairs.items())
        for a, b, n in shared
    )


def reference_component_labels(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    labels = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            labels
            if low == high
            else [low if label == high else label for label in labels]
        )
    return labels
