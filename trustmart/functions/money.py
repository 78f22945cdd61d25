"""Exact money arithmetic.

Amounts are decimals internally, so totals do not depend on the order in which tasks aggregate
them. They are cast to doubles only in published output; see :func:`decimals_to_doubles`.

A price may exceed the precision of any decimal type, so it is stored as a double alongside a string
column holding its exact value. Amounts are computed from the exact-value column.
"""

from collections.abc import Mapping
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from trustmart.functions.choice import first_match

RATE_TYPE = "decimal(12,6)"
MONEY_TYPE = "decimal(28,2)"

# With this price type, quantity * rate * price has precision 38, the maximum Spark supports without rounding.
_NARROW_PRICE_TYPE = "decimal(14,6)"
_NARROW_PRICE_SCALE = 6
_WIDE_INTEGER_TYPE = "decimal(36,0)"
_EXACT_PREFIX = "exact_"


def exact_column_name(column: str) -> str:
    """Return the name of the corresponding exact-value column, which is stored but never published."""
    return _EXACT_PREFIX + column


def static_rate(currency: Column, rates: Mapping[str, Decimal | float]) -> Column:
    """Look up the currency's exchange rate, or return null if it is not in ``rates``."""
    return first_match(
        (currency == code, Decimal(str(rate))) for code, rate in rates.items()
    ).cast(RATE_TYPE)


def _fractional_digits(price_str: Column) -> Column:
    return F.substring_index(
        F.concat(price_str, F.when(price_str.contains("."), "").otherwise(".")), ".", -1
    )


def _try_narrow_price(price_str: Column) -> Column:
    """Cast a price string to a decimal, or return null on overflow or precision loss."""
    return F.when(
        F.length(_fractional_digits(price_str)) <= _NARROW_PRICE_SCALE, price_str
    ).try_cast(_NARROW_PRICE_TYPE)


def _drop_last_digits(number: Column, num_digits: int) -> Column:
    return F.try_divide(
        number - number % 10**num_digits, F.lit(10**num_digits)
    ).try_cast(_WIDE_INTEGER_TYPE)


def _long_multiply(factor: Column, price_str: Column) -> Column:
    """Compute factor * price by long multiplication, rounded to cents. Return null on overflow.

    The fractional part is multiplied digit by digit from right to left. Only the carry is kept, since
    digits beyond the sixth decimal place cannot affect rounding to cents.
    """
    factor_micros = F.abs(factor * 1_000_000).cast("decimal(22,0)")
    abs_price = F.ltrim(price_str, F.lit("-"))
    integer_part = F.concat(F.lit("0"), F.substring_index(abs_price, ".", 1)).try_cast(
        _WIDE_INTEGER_TYPE
    )
    fractional_product = F.aggregate(
        F.regexp_extract_all(F.reverse(_fractional_digits(price_str)), F.lit("."), 0),
        F.lit(0).cast(_WIDE_INTEGER_TYPE),
        lambda carry, digit: _drop_last_digits(
            factor_micros * digit.cast("int") + carry, 1
        ),
    )
    cents = _drop_last_digits(
        F.try_multiply(factor_micros, integer_part).try_cast(_WIDE_INTEGER_TYPE)
        + fractional_product
        + 5000,
        4,
    )
    signed_cents = F.when(price_str.startswith("-") == (factor < 0), cents).otherwise(
        -cents
    )
    return F.try_divide(signed_cents, F.lit(100)).try_cast(MONEY_TYPE)


def line_amount(quantity: Column, price_str: Column, rate: Column | int = 1) -> Column:
    """Compute quantity * price * rate, rounded once to cents (half away from zero).

    Raises an error if the amount exceeds 26 integer digits, which would overflow ``MONEY_TYPE``.
    """
    factor = quantity * F.lit(rate).cast(RATE_TYPE)
    overflow_error = F.raise_error(
        F.format_string(
            "The amount of a line with the price %s is too large to hold.", price_str
        )
    )
    amount = F.coalesce(
        F.round(factor * _try_narrow_price(price_str), 2).cast(MONEY_TYPE),
        _long_multiply(factor, price_str),
        overflow_error,
    )
    return F.when(factor.isNotNull() & price_str.isNotNull(), amount)


def converted_price(price_str: Column, rate: Column) -> Column:
    """Return price * rate as a double, with no rounding beyond floating-point precision."""
    return F.coalesce(
        (_try_narrow_price(price_str) * rate).cast("double"),
        price_str.cast("double") * rate,
    )


def sum_of_products(quantity: Column, price: Column) -> Column:
    """Sum quantity * price for double prices, defaulting to 0. The part that fits a decimal is summed exactly."""
    decimal_price = F.coalesce(price.try_cast("decimal(25,9)"), F.lit(0))
    return sum_or_zero(quantity * decimal_price).cast("double") + sum_or_zero(
        quantity * (price - decimal_price)
    )


def average_amount(total: Column, count: Column) -> Column:
    """Divide ``total`` by a positive ``count``, rounding once to cents (half away from zero).

    Spark rounds high-precision quotients to six decimal places, which can push a value up to a half cent.
    Subtracting the remainder first truncates the quotient to three decimal places and avoids double rounding.
    """
    remainder = total % (count * F.lit(Decimal("0.001")))
    return F.round((total - remainder) / count, 2)


def sum_or_zero(amount: Column | str) -> Column:
    """Return the sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null if the denominator is 0."""
    operands = [
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    ]
    return F.try_divide(*[operand.cast("double") for operand in operands])


def decimals_to_doubles(df: DataFrame, keep_exact: bool = False) -> DataFrame:
    """Cast decimal columns to doubles for publishing, and drop exact-value columns unless ``keep_exact`` is set."""
    exact_cols = [name for name in df.columns if name.startswith(_EXACT_PREFIX)]
    decimal_cols = [
        f.name
        for f in df.schema
        if isinstance(f.dataType, DecimalType) and f.name not in exact_cols
    ]
    converted = df.withColumns(
        {name: F.col(name).cast("double") for name in decimal_cols}
    )
    return converted if keep_exact or not exact_cols else converted.drop(*exact_cols)
