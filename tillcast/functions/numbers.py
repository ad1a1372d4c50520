"""Division and rounding helpers that are robust to floating-point error.

Adding 0 to each result normalizes negative zero to positive zero.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import rint, signum, try_divide, when

# Enough precision for any difference of totals, with headroom to multiply by three without losing scale.
_EXACT_DECIMAL_TYPE = "decimal(36,7)"


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, since Spark reduces a decimal quotient to six places. Return null for a zero divisor."""
    return try_divide(numerator.cast("double"), denominator) + 0.0


def rounded_ratio(numerator: Column, denominator: Column, factor: int = 1) -> Column:
    """Return ``factor * numerator / denominator`` rounded half to even to 2 places, or null for a zero divisor.

    Monetary averages often fall exactly on half a cent, where the nearest double may lie on either
    side. Near such a tie, the exact decimal remainder determines the rounding direction.
    """
    hundredths = try_divide(numerator.cast("double") * (100 * factor), denominator)
    magnitude = F.abs(hundredths)
    floored = magnitude - magnitude % 1

    divisor = F.abs(denominator.cast(_EXACT_DECIMAL_TYPE))
    remainder = F.abs(numerator.cast(_EXACT_DECIMAL_TYPE)) * (100 * factor) % divisor
    rounding_direction = signum(remainder - (divisor - remainder))

    is_near_tie = F.abs(magnitude % 1 - 0.5) < 0.01
    adjusted = when(is_near_tie, floored + 0.5 + rounding_direction / 4).otherwise(
        magnitude
    )
    return signum(hundredths) * rint(adjusted) / 100 + 0.0


def rounded_percent(part: Column, whole: Column) -> Column:
    """Return the exact amount ``part`` as a percentage of ``whole``, rounded as in :func:`rounded_ratio`."""
    return rounded_ratio(part, whole, factor=100)
