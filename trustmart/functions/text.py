"""String expressions. Trimming strips only spaces (U+0020), so data tests can still detect tabs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def nonblank(text: Column | str) -> Column:
    """Trim the string, returning null if the result is empty."""
    return F.nullif(F.trim(text), F.lit(""))


def email_key(text: Column | str) -> Column:
    """Normalize an email for matching: trim, lowercase and convert blanks to null."""
    return F.lower(nonblank(text))


def capitalized(text: Column | str) -> Column:
    """Uppercase the first character and lowercase the rest."""
    return F.concat(F.upper(F.substring(text, 1, 1)), F.lower(F.substr(text, F.lit(2))))
