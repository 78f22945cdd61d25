"""Read and write UTF-8 CSV extracts with headers, and load them into the raw layer with values unchanged.

Files of any size are split across tasks, and each record may end in LF or CRLF.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from trustmart.functions.csv_fields import split_fields
from trustmart.functions.money import sum_or_zero
from trustmart.operators.joins import union_all
from trustmart.operators.ordered import running_totals
from trustmart.session import run_concurrently
from trustmart.sources.inputs import EXTRACT_FIELDS, text_schema
from trustmart.sources.warehouse import Warehouse, publish_view

# Embedded quotes are escaped by doubling, backslashes are literal, and surrounding whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def _read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path, lineSep="\n")


def _quote_parity() -> Column:
    """Return the line's quote count modulo 2. An odd count means the line opens or closes a multiline value."""
    return (
        F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"')))
    ) % 2


def _has_multiline_values(spark: SparkSession, path: str) -> bool:
    has_embedded_cr = F.col("value").contains("\r") & F.col("value").rlike(r"\r(?!\z)")
    return (
        _read_lines(spark, path)
        .filter((_quote_parity() == 1) | has_embedded_cr)
        .count()
        > 0
    )


def _schema_mismatch_error(subject: Column | str) -> Column:
    return F.raise_error(
        F.format_string(
            "[FAILED_READ_FILE] %s in %s does not fit the schema.",
            F.lit(subject),
            "file",
        )
    )


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``file``, starting ``line_no`` and text (``value``) of each CSV record.

    A line break is inside a value if an odd number of quotes precede it in its file. This is computed as a running
    total, so no task has to scan a file from the start.
    """
    indexed = _read_lines(spark, path).select(
        "value",
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
    )
    lines = running_totals(
        indexed,
        ["block", "place"],
        {"line_no": F.lit(1), "flips": _quote_parity()},
        ["file"],
    )
    # An unterminated quote would merge the rest of the file into a single record.
    is_fragment = F.when(
        F.col("flips_overall") % 2 == 1,
        _schema_mismatch_error("A quote that never closes"),
    ).otherwise((F.col("flips") % 2 == 1) | (_quote_parity() == 1))
    record_text = F.array_join(
        F.sort_array(F.collect_list(F.struct("line_no", "value")))["value"], "\n"
    )
    grouped_fragments = lines.filter(is_fragment).groupBy(
        "file", F.ceil(F.col("flips") / 2).alias("record")
    )
    multiline_records = grouped_fragments.agg(F.min("line_no"), record_text).drop(
        "record"
    )
    return (
        lines.filter(~is_fragment)
        .select("file", "line_no", "value")
        .union(multiline_records)
    )


def _read_multiline_csv(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    raw_records = _read_records(spark, path).withColumn(
        "value", F.regexp_replace("value", r"\r\z", "")
    )
    records = raw_records.filter("value <> '' OR line_no = 1").withColumn(
        "fields", split_fields(F.col("value"))
    )
    fields = F.col("fields")
    is_header = F.col("line_no") == 1
    is_valid = F.when(is_header, fields == F.lit(schema.names)).otherwise(
        F.array_size(fields) == len(schema)
    )
    values = [
        F.nullif(F.get(fields, i), F.lit("")).cast(field.dataType)
        for i, field in enumerate(schema)
    ]
    validated = records.filter(
        F.when(is_valid, ~is_header).otherwise(
            _schema_mismatch_error(F.format_string("Line %s", "line_no"))
        )
    )
    return validated.select(values).toDF(*schema.names)


def read_extract(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    column_types: Mapping[str, str] | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file or a directory of CSV files. Empty fields, quoted or not, are read as null.

    The read fails on a malformed record or a header that does not match the schema. If ``schema`` is omitted,
    types are inferred at the cost of an extra pass, with ``column_types`` overriding the inferred types.

    Multiline values require a shuffle of the extract. A quick scan detects them unless ``multiline``
    is set explicitly.
    """
    if multiline is None:
        multiline = _has_multiline_values(spark, path)
    options = {**_CSV_OPTIONS, "mode": "FAILFAST", "enforceSchema": False}
    if schema is None:
        overrides = {
            name: StructType.fromDDL(type_name)
            for name, type_name in (column_types or {}).items()
        }
        inferred = spark.read.csv(
            path, inferSchema=True, multiLine=multiline, **options
        ).schema
        schema = StructType(
            [StructField(f.name, overrides.get(f.name, f.dataType)) for f in inferred]
        )
    if multiline:
        return _read_multiline_csv(
            spark,
            path,
            StructType.fromDDL(schema) if isinstance(schema, str) else schema,
        )
    return spark.read.csv(path, schema=schema, **options)


def write_extract(
    df: DataFrame,
    path: str,
    rows_per_file: int = 2_000_000,
    compression: str | None = None,
) -> None:
    """Write ``df`` to a new directory of CSV files readable by :func:`read_extract`."""
    df.write.option("maxRecordsPerFile", rows_per_file).csv(
        path, compression=compression, **_CSV_OPTIONS
    )


def write_compressed_extract(df: DataFrame, path: str) -> None:
    """Like :func:`write_extract`, but gzip-compressed. Gzip is not splittable, so each file holds fewer rows."""
    write_extract(df, path, rows_per_file=500_000, compression="gzip")


def extract_path(extract_dir: str, name: str) -> str:
    """Return the landing path of the extract for a raw table."""
    return f"{extract_dir}/{name}.csv"


def load_extract(
    warehouse: Warehouse, extract_dir: str, name: str, batch: str | None = None
) -> None:
    """Overwrite a raw table with its extract, reading all columns as strings.

    If ``batch`` is already loaded, the extract is not read and need not exist.
    """
    table = warehouse.table("raw", name)
    if not table.has_batch(batch):
        schema = text_schema(EXTRACT_FIELDS[name])
        table.replace(
            read_extract(warehouse.spark, extract_path(extract_dir, name), schema),
            batch=batch,
        )
    publish_view(table.read(), "raw", name)


def load_extracts(
    warehouse: Warehouse, extract_dir: str, batch: str | None = None
) -> None:
    """Overwrite the order, customer and product tables in the raw layer."""
    run_concurrently(
        warehouse.spark,
        lambda name: load_extract(warehouse, extract_dir, name, batch),
        EXTRACT_FIELDS,
    )


def _column_stats(df: DataFrame, table_name: str) -> DataFrame:
    stats_exprs = [
        F.struct(
            F.lit(table_name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.count("*").alias("row_count"),
            F.count_if(F.isnull(name)).alias("null_count"),
            sum_or_zero(F.length(name)).alias("total_chars"),
            F.coalesce(F.max(F.length(name)), F.lit(0)).cast("long").alias("max_chars"),
        )
        for name in df.columns
    ]
    return df.agg(F.array(*stats_exprs).alias("columns")).select(F.inline("columns"))


def load_report(warehouse: Warehouse) -> DataFrame:
    """Return row, null and character counts for each raw column, to reconcile a load against its source."""
    return union_all(
        _column_stats(warehouse.table("raw", name).read(), name)
        for name in EXTRACT_FIELDS
    )
