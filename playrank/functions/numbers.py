"""Strict number parsing and conversion of play counts to ratings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted number formats: ASCII digits only. Unlike a cast, these reject special values and type suffixes.
INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"


def is_finite(number: Column) -> Column:
    """Check whether a number is neither NaN nor infinite. Return null for null input."""
    return F.abs(number) < float("inf")


def finite_or_null(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def parse_long(text: Column) -> Column:
    """Parse optionally signed ASCII digits as a 64-bit integer, or null if invalid. Allows surrounding spaces."""
    return F.when(text.rlike(rf"\A *+{INTEGER_PATTERN} *+\z"), text.try_cast("long"))


def parse_finite(text: Column) -> Column:
    """Parse a decimal with an optional exponent as a finite double, or null if invalid. Allows surrounding spaces."""
    return finite_or_null(
        F.when(text.rlike(rf"\A *+{DECIMAL_PATTERN} *+\z"), text.try_cast("double"))
    )


def round_hundredths(number: Column) -> Column:
    """Round the exact binary value of a double to two decimals, ties to even, never returning negative zero.

    This matches C's `%.2f`. Spark's `round` and `bround` use the shortest decimal representation instead, so they
    round 2.675, which is stored as 2.67499..., to 2.68.
    """
    scaled = number * 100
    # Dekker's exact product recovers the multiplication's rounding error, which is used to break apparent ties.
    split_product = number * (2.0**27 + 1)
    high = split_product - (split_product - number)
    rounding_error = (high * 100 - scaled) + (number - high) * 100
    is_halfway = F.abs(scaled - F.rint(scaled)) == 0.5
    hundredths = F.rint(
        F.when(is_halfway, scaled + F.signum(rounding_error) * 0.5).otherwise(scaled)
    )
    # At magnitudes of 2^46 and above, doubles are more than 0.01 apart, so rounding is a no-op.
    return F.when(F.abs(number) >= 2.0**46, number).otherwise(hundredths / 100 + 0.0)


def scale_rating(plays: Column, baseline: Column) -> Column:
    """Scale play counts so `baseline` maps to 10, rounded to two decimals. Return null for a null or zero baseline."""
    return round_hundredths(
        F.try_divide(plays.cast("double") * 10, baseline.cast("double"))
    )
