"""Row-level cleaning operators. Spark collapses chained operators into a single projection over the scan."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trustmart.functions.choice import first_match, is_true
from trustmart.functions.money import exact_column_name
from trustmart.functions.parsing import (
    EXACT_PARSERS,
    FEED_TIMESTAMP_FORMATS,
    PARSERS,
    TimestampFormat,
    read_timestamp,
)
from trustmart.functions.text import email_key, nonblank

_CASE_CONVERTERS = {"upper": F.upper, "lower": F.lower, "keep": lambda text: text}


class UnparseableValueError(ValueError):
    """Raised when a non-blank value cannot be parsed as its column's type."""


def blank_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Trim the columns and replace empty strings with null."""
    return df.withColumns({name: nonblank(name) for name in columns})


def normalize_text(df: DataFrame, cases: Mapping[str, str]) -> DataFrame:
    """Trim each column and apply its case rule: ``upper``, ``lower`` or ``keep``. Empty strings are preserved."""
    return df.withColumns(
        {name: _CASE_CONVERTERS[case](F.trim(name)) for name, case in cases.items()}
    )


def normalize_email(df: DataFrame, column: str = "email") -> DataFrame:
    """Normalise an email column for use as a match key: trimmed, lower-cased and null if blank."""
    return df.withColumn(column, email_key(column))


def fill_missing_labels(df: DataFrame, defaults: Mapping[str, str]) -> DataFrame:
    """Trim each column and replace null or blank values with its default label."""
    return df.withColumns(
        {
            name: F.coalesce(nonblank(name), F.lit(label))
            for name, label in defaults.items()
        }
    )


def is_unparseable(column: Column | str, type_name: str) -> Column:
    """Return whether the value is non-blank and cannot be parsed as ``type_name``."""
    return nonblank(column).isNotNull() & PARSERS[type_name](column).isNull()


def require_parseable(df: DataFrame, types: Mapping[str, str]) -> None:
    """Raise :class:`UnparseableValueError` if any row contains an unparseable value.

    The columns are scanned eagerly, because an error expression inside the query plan would not be
    evaluated if Spark pruned the column or a downstream step filtered out the row.
    """
    error_message = first_match(
        (
            is_unparseable(name, type_name),
            F.format_string(f"{name} holds '%s', which is no {type_name}", name),
        )
        for name, type_name in types.items()
    )
    first_error = df.select(error_message.alias("complaint")).dropna().first()
    if first_error:
        raise UnparseableValueError(first_error.complaint)


def cast_columns(
    df: DataFrame, types: Mapping[str, str], strict: bool = False
) -> DataFrame:
    """Parse string columns as ``int``, ``decimal``, ``money``, ``date`` or ``timestamp``.

    Blank values become null. Unparseable values become null too, or raise an error if ``strict`` is set.
    Decimal and money columns become doubles, each with an additional column holding the exact value.
    """
    if strict:
        require_parseable(df, types)
    exact_columns = {
        exact_column_name(name): EXACT_PARSERS[type_name](name)
        for name, type_name in types.items()
        if type_name in EXACT_PARSERS
    }
    return df.withColumns(
        {name: PARSERS[type_name](name) for name, type_name in types.items()}
        | exact_columns
    )


def parse_timestamps(
    df: DataFrame,
    column: str,
    layouts: Sequence[TimestampFormat] = FEED_TIMESTAMP_FORMATS,
) -> DataFrame:
    """Parse a column with mixed timestamp formats. Values that match no format become null."""
    return df.withColumn(column, read_timestamp(column, layouts))


def parse_money(df: DataFrame, column: str, strict: bool = False) -> DataFrame:
    """Parse price strings such as ``$1,234.50`` as doubles, adding a column with the exact value."""
    return cast_columns(df, {column: "money"}, strict)


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op step that blocks predicate pushdown.

    Spark would otherwise inline the parsing expressions into downstream filters and parse each retained row twice.
    """
    return df.select(F.inline(F.array(F.struct(*df.columns))))


def filter_valid_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Keep the rows that pass every rule. A rule that evaluates to null rejects the row."""
    return df.filter(reduce(and_, rules.values(), F.lit(True)))


def first_failed_rule(rules: Mapping[str, Column]) -> Column:
    """Return the name of the first rule a row fails, or null for a valid row."""
    return first_match((~is_true(rule), name) for name, rule in rules.items()).cast(
        "string"
    )
