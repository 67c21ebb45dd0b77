"""Integer ratios: rounding and comparison without floating-point error, and confidence bounds."""

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitlens.functions.columns import ColumnOrName, as_column


def exact_fraction(value: float) -> Fraction:
    """Convert a decimal value to an exact fraction: 0.12 becomes 3/25 rather than the nearest double."""
    return Fraction(str(value))


def decimal_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two 64-bit integers as decimals wide enough to prevent overflow."""
    return as_column(left).cast("decimal(19,0)") * as_column(right).cast(
        "decimal(19,0)"
    )


def share_margin(part: ColumnOrName, total: ColumnOrName, threshold: float) -> Column:
    """Return a positive, zero or negative value when ``part`` is above, at or below ``threshold * total``."""
    fraction = exact_fraction(threshold)
    return decimal_product(part, F.lit(fraction.denominator)) - decimal_product(
        total, F.lit(fraction.numerator)
    )


def rounded_ratio(
    numerator: ColumnOrName, denominator: ColumnOrName, digits: int
) -> Column:
    """Round the exact ratio to ``digits`` decimals, half away from zero; return null for a zero denominator.

    Floating-point division would round some exact ties in the wrong direction.
    """
    scale = 10**digits
    divisor = F.abs(F.nullif(denominator, F.lit(0)))
    dividend = decimal_product(F.abs(numerator), F.lit(2 * scale)) + divisor
    quotient = F.call_function("div", dividend, decimal_product(divisor, F.lit(2)))
    return (
        F.when(decimal_product(numerator, denominator) < 0, -quotient).otherwise(
            quotient
        )
        / scale
    )


def lowest_plausible_rate(
    successes: ColumnOrName, trials: ColumnOrName, z_score: float
) -> Column:
    """Return the lower bound of the Wilson (1927) score interval, which is conservative for small samples."""
    successes = as_column(successes)
    trials = as_column(trials)
    z_squared = z_score**2
    margin = z_score * F.sqrt(successes * (1 - successes / trials) + z_squared / 4)
    return (successes + z_squared / 2 - margin) / (trials + z_squared)
