"""Parse price and quantity strings into exact decimals."""

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace, when

from tillcast.functions.text import strip

PRICE_TYPE = "decimal(18,4)"
QUANTITY_TYPE = "decimal(12,3)"

# Matches a comma between a digit and a group of exactly three digits, in any script. The first digit is
# captured because a Java lookbehind misses digits outside the Basic Multilingual Plane.
_THOUSANDS_SEPARATOR_PATTERN = r"(\p{Nd}),(?=\p{Nd}{3}(?![\p{L}\p{Nd}_]))"
_PLAIN_NUMBER_PATTERN = r"\A-?\d++(?:\.\d++)?\z"
_ANY_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"
# Matches exponent digits that cannot affect the result: all of them for a zero mantissa, otherwise any after
# the fifth. They are removed because a decimal cast rejects 0e99 and tries to fully expand 1e-999999999.
_REDUNDANT_EXPONENT_PATTERN = r"(\A[+-]?[0.]++)[eE].*|([eE][+-]?)0*+(\d{5})\d++"


def remove_thousands_commas(text: Column) -> Column:
    """Remove thousands separators: ``1,234,567.50`` becomes ``1234567.50``; ``1,25`` and ``2,2024`` are unchanged."""
    return regexp_replace(text, _THOUSANDS_SEPARATOR_PATTERN, "$1")


def parse_amount(text: Column, decimal_type: str) -> Column:
    """Parse a number as ``decimal_type``, rounding half away from zero. Return null if invalid or on overflow.

    Supports surrounding whitespace, thousands separators, a sign and an exponent. Currency symbols,
    decimal commas and words are rejected, since guessing their meaning would misstate revenue.
    """
    cleaned = remove_thousands_commas(strip(text))
    normalized = regexp_replace(cleaned, _REDUNDANT_EXPONENT_PATTERN, "$1$2$3")
    number = when(text.rlike(_PLAIN_NUMBER_PATTERN), text).when(
        cleaned.rlike(_ANY_NUMBER_PATTERN), normalized
    )
    return number.try_cast(decimal_type)
