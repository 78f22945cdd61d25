"""Parse individual CSV lines without a predefined schema.

``from_csv`` requires a fixed schema and silently repairs malformed quoting, but each input line must
be validated against its own file's header. The patterns never backtrack, so long lines are safe.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from trustmart.functions.parsing import full_match

_FIELD_PATTERN = '(?:(?:"[^"]*+")++|[^",]*+)'


def strip_bom_and_cr(line: Column | str) -> Column:
    """Remove a leading byte order mark and a trailing carriage return."""
    return F.regexp_replace(line, r"^\ufeff|\r\z", "")


def _unquote(field: Column) -> Column:
    inner = F.substr(field, F.lit(2), F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def split_fields(line: Column) -> Column:
    """Split a CSV line into an array of fields, or return null if its quoting is malformed."""
    quoted_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        full_match(line, f"{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"),
        F.transform(quoted_fields, _unquote),
    )
