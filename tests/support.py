"""Helpers for building small inputs and comparing results."""

import math
import os
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trustmart.plain_sql import build_standalone_sql
from trustmart.session import get_session, create_small_df
from trustmart.sources.inputs import SCHEMAS


def start_session(tmp_dir: Path) -> SparkSession:
    """Start a small local Spark session that writes only under ``tmp_dir``."""
    spark = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.sql.shuffle.partitions": "4",
            "spark.default.parallelism": "3",
            "spark.hadoop.mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
            "spark.ui.showConsoleProgress": "false",
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def data_folder(scale: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        path = Path(data_dir) / f"{name}.parquet"
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a SELECT in DuckDB. It may reference the input tables and the library's SQL files."""
    with connect(data_dir) as connection:
        return pa.table(connection.sql(build_standalone_sql(query)))


def _sort_key(row: tuple) -> list:
    return [(value is None, value) for value in row]


def rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, with nulls last."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    values = [table[name].to_pylist() for name in columns or table.column_names]
    return sorted(zip(*values, strict=True), key=_sort_key)


def _is_close(actual, expected) -> bool:
    both_floats = isinstance(actual, float) and isinstance(expected, float)
    return (
        math.isclose(actual, expected, rel_tol=1e-13)
        if both_floats
        else actual == expected
    )


def _types(table: pa.Table) -> list[tuple]:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def assert_same(actual: DataFrame | pa.Table, expected: DataFrame | pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding error."""
    actual, expected = (
        side.toArrow() if isinstance(side, DataFrame) else side
        for side in (actual, expected)
    )
    assert _types(actual) == _types(expected), f"{_types(actual)} != {_types(expected)}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(rows(actual), rows(expected), strict=True):
        assert actual_row == expected_row or all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def make_input_df(
    spark: SparkSession, table_name: str, records: Iterable[tuple]
) -> DataFrame:
    """Create a DataFrame from ``records`` using the schema of the named input table."""
    return create_small_df(spark, records, SCHEMAS[table_name])


def order(
    order_line_id="L1",
    order_id="O1",
    customer="C1",
    product="P1",
    quantity="1",
    price="10.00",
    currency="USD",
    status="completed",
    at="2024-03-01 10:00:00",
    delivered=date(2024, 3, 1),
) -> tuple:
    return (
        order_line_id,
        order_id,
        customer,
        product,
        quantity,
        price,
        currency,
        status,
        at,
        delivered,
    )


def account(
    customer="C1",
    first="Ann",
    last="Roe",
    email=None,
    country="US",
    signup="2024-01-01",
    updated="2024-01-01 00:00:00",
) -> tuple:
    return (customer, first, last, email, country, signup, updated)


def item(product="P1", sku="K1", name="Lamp", category="Home", price="10.00") -> tuple:
    return (product, sku, name, category, price)


def physical_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
