"""Numeric helpers that safely handle null, non-finite and malformed input."""

import sys
from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F

# Limits the relative rank error of a quantile sketch to 1/10,000.
SKETCH_ACCURACY = 10_000

# Spark's cast also accepts strings such as "1f", "0x1p3" and "NaN", so validate the format before casting.
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?\d++)?+"


def is_finite(value: Column) -> Column:
    """Return whether the value is neither NaN nor infinite; null for null. Supports Parquet predicate pushdown."""
    return value.between(-sys.float_info.max, sys.float_info.max)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double, ignoring surrounding whitespace. Return null if invalid or non-finite."""
    return finite_or_null(
        F.when(text.rlike(rf"^\s*+{_DECIMAL_PATTERN}\s*+\z"), text.try_cast("double"))
    )


def is_probability(value: Column) -> Column:
    """Return whether the value is in [0, 1]. False for NaN and null."""
    return value.isNotNull() & value.between(0.0, 1.0)


def is_binary(label: Column) -> Column:
    """Return whether the label is 0 or 1. False for null."""
    return label.isNotNull() & label.isin(0, 1)


def require_probability(value: float, name: str) -> float:
    """Return a job argument as a float, raising ``ValueError`` if it is not in [0, 1]."""
    if not 0 <= value <= 1:
        raise ValueError(f"{name} must lie between 0 and 1, got {value}")
    return float(value)


def to_exact_fraction(value: float, name: str) -> Fraction:
    """Convert a probability to a fraction, exact to six decimal places, to compare counts in integer arithmetic."""
    return Fraction(require_probability(value, name)).limit_denominator(1_000_000)


def sigmoid(log_odds: Column) -> Column:
    """Convert log odds to a probability."""
    return 1.0 / (1.0 + F.exp(-log_odds))


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0.0 if the denominator is zero or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def decimal_ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two counts in decimal arithmetic, rounding half up to four places. A zero denominator yields null."""
    return F.try_divide(
        numerator.cast("decimal(19,0)"), denominator.cast("decimal(19,0)")
    ).cast("decimal(6,4)")


def decimal_percent(numerator: Column, denominator: Column) -> Column:
    """Return the ratio of two counts as a percentage, rounded half up to two decimal places."""
    return (decimal_ratio(numerator, denominator) * 100).cast("decimal(5,2)")
