"""Amount parsing and exact decimal arithmetic for report metrics.

Sums stay decimal until the last step. Decimals are rounded half away from zero, and only the
rounded result is cast to double.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    lit,
    raise_error,
    regexp_extract,
    replace,
    translate,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

from outlay.functions.columns import ColumnOrName, column
from outlay.schema import MONEY

# The sign, the exponent and the digits on one side of the decimal point are optional.
DECIMAL_NUMBER = r"[+-]?(?:[0-9]++(?:\.[0-9]*+)?|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

# Thousands separator and currency symbol to strip from amounts before parsing.
AMOUNT_SYMBOLS = ",£"

_CREDIT = (
    rf"^\s*+(?:\((?![+-])({DECIMAL_NUMBER})\)|(?![+-])({DECIMAL_NUMBER}) CR)\s*+\z"
)

# Matches zero with any exponent, or any number with an exponent of -100000 or less.
_UNDERFLOW_PATTERN = r"^\s*+[+-]?[0.]++[eE]|[eE]-0*+[0-9]{6}"
_OVERFLOW_PATTERN = r"[eE]\+?0*+[0-9]{6}"

# Enough precision for any sum of amounts, with headroom to keep multiplication exact.
_SUM_TYPE = DecimalType(28, 2)


def parse_money(
    text: ColumnOrName, strip: str = AMOUNT_SYMBOLS, strict: bool = False
) -> Column:
    """Parse ``text`` as an amount rounded to pennies, after removing the characters in ``strip``.

    Non-numeric text and magnitudes of 10^16 or more return null; with ``strict`` they fail the
    job when the column is evaluated. Null input returns null in both modes.
    """
    text = number = column(text)
    for symbol in strip:
        number = replace(number, lit(symbol))
    # Handle extreme exponents with a regex, since a cast would overflow or expand them.
    has_exponent = text.contains("e") | text.contains("E")
    amount = (
        when(~number.rlike(rf"^\s*+{DECIMAL_NUMBER}\s*+\z"), lit(None))
        .when(has_exponent & number.rlike(_UNDERFLOW_PATTERN), lit(0).cast(MONEY))
        .when(has_exponent & number.rlike(_OVERFLOW_PATTERN), lit(None))
        .otherwise(number.try_cast(MONEY))
    )
    if not strict:
        return amount
    parse_error = raise_error(concat(lit("Unreadable amount: "), text))
    return when(text.isNotNull(), coalesce(amount, parse_error))


def parse_credit(text: ColumnOrName) -> Column:
    """Parse accounting credit notation, ``(N)`` or ``N CR``, as a negative amount."""
    stripped = translate(column(text), AMOUNT_SYMBOLS, "")
    magnitude = concat(*[regexp_extract(stripped, _CREDIT, group) for group in (1, 2)])
    return -parse_money(magnitude, strip="")


def decimal_literal(number: float) -> Column:
    """Convert a threshold or factor to a decimal literal for exact comparison with sums."""
    return lit(Decimal(str(number)))


def to_pounds(spend: ColumnOrName) -> Column:
    """Cast a decimal sum to double for reporting."""
    return column(spend).cast("double")


def to_pounds_or_zero(spend: ColumnOrName) -> Column:
    """Like :func:`to_pounds`, but return 0 for a null sum."""
    return coalesce(to_pounds(spend), lit(0.0))


def millions(spend: ColumnOrName) -> Column:
    """Return spend in millions, rounded to one decimal place."""
    return F.round(column(spend), -5).cast("double") / 1e6


def billions(spend: ColumnOrName) -> Column:
    """Return spend in billions, rounded to two decimal places."""
    return F.round(column(spend), -7).cast("double") / 1e9


def rounded_ratio(dividend: ColumnOrName, divisor: ColumnOrName, places: int) -> Column:
    """Round ``dividend / divisor`` to ``places`` decimals; null if the divisor is zero or null."""
    return _divide_and_round(dividend, divisor, 10**places) / 10.0**places


def percentage(
    part: ColumnOrName, total: ColumnOrName, places: int | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``, optionally rounded; null if the total is 0."""
    if places is None:
        return try_divide(to_pounds(part), to_pounds(total)) * 100
    return _divide_and_round(part, total, 100 * 10**places) / 10.0**places


def _divide_and_round(
    dividend: ColumnOrName, divisor: ColumnOrName, scale: int
) -> Column:
    """Round ``scale * dividend / divisor`` to an integer, avoiding double rounding.

    Decimal division rounds its own result, which can push a value over the halfway point.
    Subtracting the remainder first makes the division exact.
    """
    dividend = column(dividend).cast(_SUM_TYPE)
    divisor = column(divisor).cast(_SUM_TYPE)
    rounding_offset = when(dividend < 0, -F.abs(divisor)).otherwise(F.abs(divisor))
    numerator = dividend * (2 * scale) + rounding_offset
    denominator = divisor * 2
    return try_divide(numerator - try_mod(numerator, denominator), denominator).cast(
        "double"
    )
