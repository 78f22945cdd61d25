"""Parse typed values from raw feed strings. Blank or invalid values become null.

Spark's casts accept formats that feeds do not allow (``1e3``, ``NaN``, time zone suffixes, a bare year), so
each parser validates the format first. No parser depends on the session time zone or ANSI mode.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trustmart.functions.choice import first_match

_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_DATETIME_PART_PATTERN = "[0-9]{1,2}"
_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def full_match(text: Column, pattern: str) -> Column:
    """Check whether ``pattern`` matches the entire string. Unlike ``$``, this rejects a trailing line break."""
    return text.rlike(rf"^(?:{pattern})\z")


@dataclass(frozen=True)
class TimestampFormat:
    """A source system's timestamp format; ``as_iso`` is a regex replacement that puts capture groups in ISO order."""

    name: str
    pattern: str
    as_iso: str | None = None

    def to_iso(self, text: Column) -> Column:
        return (
            F.regexp_replace(text, f"^{self.pattern}", self.as_iso)
            if self.as_iso
            else text
        )


ISO = TimestampFormat(
    "iso",
    f"{_YEAR_PATTERN}-{_DATETIME_PART_PATTERN}-{_DATETIME_PART_PATTERN} {_DATETIME_PART_PATTERN}:{_DATETIME_PART_PATTERN}:{_DATETIME_PART_PATTERN}",
)
US = TimestampFormat(
    "us",
    f"({_DATETIME_PART_PATTERN})/({_DATETIME_PART_PATTERN})/({_YEAR_PATTERN}) ({_DATETIME_PART_PATTERN}:{_DATETIME_PART_PATTERN})",
    "$3-$1-$2 $4:00",
)
DATE_ONLY = TimestampFormat(
    "date_only", f"{_YEAR_PATTERN}-{_DATETIME_PART_PATTERN}-{_DATETIME_PART_PATTERN}"
)
FEED_TIMESTAMP_FORMATS = (ISO, US, DATE_ONLY)


def _cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    trimmed = F.trim(text)
    return F.when(full_match(trimmed, pattern), trimmed).try_cast(data_type)


def read_int(text: Column | str) -> Column:
    """Parse a 32-bit integer."""
    return _cast_if_matches(text, "[+-]?[0-9]++", "int")


def read_decimal(text: Column | str) -> Column:
    """Parse a decimal of any length (no exponent or thousands separators) to the nearest double. -0.0 becomes 0.0."""
    return _cast_if_matches(text, _DECIMAL_PATTERN, "double") + 0.0


def decimal_digits(text: Column | str) -> Column:
    """Normalize a plain decimal to its shortest exact string, such as ``12.5``, ``-.25`` or ``0``."""
    validated = _cast_if_matches(text, _DECIMAL_PATTERN, "string")
    with_decimal_point = F.concat(
        validated, F.when(F.contains(text, F.lit(".")), "").otherwise(".")
    )
    unsigned = F.rtrim(F.trim(with_decimal_point, F.lit("+-0")), F.lit("."))
    is_zero = F.trim(text, F.lit(" +-0.")) == ""
    return F.concat(
        F.when(is_zero, "0").when(F.contains(text, F.lit("-")), "-").otherwise(""),
        unsigned,
    )


def _strip_currency_formatting(text: Column | str) -> Column:
    return F.translate(text, "$,", "")


def read_money(text: Column | str) -> Column:
    """Parse a decimal that may contain dollar signs and thousands separators, such as ``$1,234.50``."""
    return read_decimal(_strip_currency_formatting(text))


def money_digits(text: Column | str) -> Column:
    """Like :func:`decimal_digits`, but accepts the same formats as :func:`read_money`."""
    return decimal_digits(_strip_currency_formatting(text))


def read_date(text: Column | str) -> Column:
    """Parse a valid calendar date in year-month-day format."""
    return _cast_if_matches(text, DATE_ONLY.pattern, "date")


def read_timestamp(
    text: Column | str, layouts: Sequence[TimestampFormat] = (ISO,)
) -> Column:
    """Parse a ``timestamp_ntz`` using the first matching format in ``layouts``."""
    trimmed = F.trim(text)
    iso_text = first_match(
        (full_match(trimmed, fmt.pattern), fmt.to_iso(trimmed)) for fmt in layouts
    )
    return iso_text.try_cast("timestamp_ntz")


def detect_timestamp_format(
    text: Column | str, layouts: Sequence[TimestampFormat] = FEED_TIMESTAMP_FORMATS
) -> Column:
    """Return the name of the first matching format, without checking that the timestamp is valid."""
    trimmed = F.trim(text)
    return first_match((full_match(trimmed, fmt.pattern), fmt.name) for fmt in layouts)


PARSERS = {
    "int": read_int,
    "decimal": read_decimal,
    "money": read_money,
    "date": read_date,
    "timestamp": read_timestamp,
}
EXACT_PARSERS = {"decimal": decimal_digits, "money": money_digits}
