"""Parse and ingest delivered CSV files, stored as one row per line of text. Each file has its own header.

Lines are parsed independently and joined to their header, so a large file can be processed by many tasks.
"""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.choice import first_match, is_true
from trustmart.functions.csv_fields import split_fields, strip_bom_and_cr
from trustmart.functions.money import decimals_to_doubles
from trustmart.functions.parsing import full_match
from trustmart.operators.cleaning import cast_columns, is_unparseable
from trustmart.operators.joins import lookup_join, union_all
from trustmart.session import materialize
from trustmart.sources.inputs import ORDER_FIELDS, ORDER_NUMERIC_TYPES
from trustmart.sources.tables import Table
from trustmart.sources.warehouse import Warehouse

LINE_KEY = ["file_name", "line_no"]

# One bit flag per type, narrowest first. A value's bitmask has the flag set for every compatible type.
_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4, "timestamp": 8}
_PADDED_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def _split_fields(lines: DataFrame) -> DataFrame:
    """Deduplicate non-empty lines and split each into ``fields``, which is null if the quoting is malformed."""
    is_empty = F.col("line_text").isin("", "\r", "\ufeff", "\ufeff\r")
    return (
        lines.filter(~is_empty)
        .select(*LINE_KEY, "line_text")
        .distinct()
        .withColumn("_content", strip_bom_and_cr("line_text"))
        .select(*LINE_KEY, "line_text", split_fields(F.col("_content")).alias("fields"))
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    return _split_fields(lines.filter("line_no = 1")).select(
        "file_name", F.col("fields").alias("header")
    )


def _parse_records(lines: DataFrame) -> DataFrame:
    return _split_fields(lines.filter("line_no > 1"))


def parse_order_lines(lines: DataFrame) -> DataFrame:
    """Parse each order record, returning its raw text, its ``outcome`` and its nine fields as strings.

    The outcome is ``bad_header`` if the file lacks a valid header with all nine columns, ``bad_record`` for
    malformed quoting or a wrong field count, ``bad_number`` for an unparseable number, and ``loaded`` otherwise.
    """
    positions = F.array(
        *[F.array_position("header", name).cast("int") for name in ORDER_FIELDS]
    )
    layouts = _parse_headers(lines).select(
        "file_name", F.array_size("header").alias("width"), positions.alias("positions")
    )
    values = [
        F.nullif(F.get("fields", F.col("positions")[index] - 1), F.lit("")).alias(name)
        for index, name in enumerate(ORDER_FIELDS)
    ]
    records = lookup_join(_parse_records(lines), layouts, ["file_name"]).select(
        "*", *values
    )
    outcome = (
        F.when(~is_true(F.array_min("positions") > 0), "bad_header")
        .when(~is_true(F.array_size("fields") == F.col("width")), "bad_record")
        .when(
            reduce(
                or_, [is_unparseable(*column) for column in ORDER_NUMERIC_TYPES.items()]
            ),
            "bad_number",
        )
        .otherwise("loaded")
    )
    return records.select(
        *LINE_KEY, "line_text", outcome.alias("outcome"), *ORDER_FIELDS
    )


def _append_new_rows(table: Table, df: DataFrame) -> None:
    table.append(df.join(table.read(), LINE_KEY, "left_anti") if table.exists() else df)


def ingest_order_files(warehouse: Warehouse, lines: DataFrame) -> DataFrame:
    """Load order files into ``raw/order_records`` and quarantine invalid records.

    The load is idempotent: lines that are already stored are skipped, so a file can be redelivered and an
    interrupted load can be rerun. Returns every stored line with its outcome.
    """
    raw_table, quarantine_table = (
        warehouse.table(layer, "order_records") for layer in ("raw", "quarantine")
    )
    parsed = materialize(parse_order_lines(lines))
    is_valid = F.col("outcome") == "loaded"
    typed = decimals_to_doubles(
        cast_columns(parsed.filter(is_valid), ORDER_NUMERIC_TYPES)
    )
    _append_new_rows(raw_table, typed.select(*LINE_KEY, *ORDER_FIELDS))
    _append_new_rows(
        quarantine_table,
        parsed.filter(~is_valid).select(*LINE_KEY, "line_text", "outcome"),
    )
    stored = union_all(
        [
            raw_table.read().withColumn("outcome", F.lit("loaded")),
            quarantine_table.read(),
        ]
    )
    return stored.select(*LINE_KEY, "outcome", *ORDER_FIELDS)


def _compatible_type_mask(value: Column) -> Column:
    is_valid_timestamp = value.try_cast("timestamp_ntz").isNotNull()
    bits = _TYPE_BITS
    return (
        F.when(full_match(value, "-?[0-9]{1,18}"), bits["bigint"] | bits["double"])
        .when(full_match(value, r"-?[0-9]++(?:\.[0-9]++)?"), bits["double"])
        .when(
            full_match(value, _PADDED_DATE) & is_valid_timestamp,
            bits["date"] | bits["timestamp"],
        )
        .when(
            full_match(value, _PADDED_DATE + " [0-9]{2}:[0-9]{2}:[0-9]{2}")
            & is_valid_timestamp,
            bits["timestamp"],
        )
        .otherwise(0)
    )


def infer_column_types(
    lines: DataFrame, overrides: Mapping[str, str] | None = None
) -> DataFrame:
    """Infer the narrowest type compatible with all values, for each column of each file.

    Malformed records are skipped. ``overrides`` maps column names to types that replace the inferred ones.
    """
    headers = _parse_headers(lines)
    column_counts = headers.select("file_name", F.array_size("header").alias("width"))
    valid_fields = F.when(F.array_size("fields") == F.col("width"), F.col("fields"))
    column_stats = (
        lookup_join(_parse_records(lines), column_counts, ["file_name"], "inner")
        .select("file_name", F.posexplode(valid_fields).alias("index", "field"))
        .select("file_name", "index", F.trim("field").alias("value"))
        .filter(F.col("value") != "")
        .groupBy("file_name", "index")
        .agg(
            F.count("*").alias("value_count"),
            F.bit_and(_compatible_type_mask(F.col("value"))).alias("fits"),
        )
    )
    override_cases = [
        (F.col("column_name") == name, type_name)
        for name, type_name in (overrides or {}).items()
    ]
    inferred_cases = [
        (F.col("fits").bitwiseAND(bit) > 0, type_name)
        for type_name, bit in _TYPE_BITS.items()
    ]
    return (
        headers.select(
            "file_name", F.posexplode("header").alias("index", "column_name")
        )
        .join(column_stats, ["file_name", "index"], "left")
        .select(
            "file_name",
            (F.col("index") + 1).alias("position"),
            F.nullif("column_name", F.lit("")).alias("column_name"),
            F.coalesce("value_count", F.lit(0)).alias("value_count"),
            first_match([*override_cases, *inferred_cases], "string").alias(
                "inferred_type"
            ),
        )
    )
