"""Column expressions for validating and transforming borrower fields."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite_or_null
from riskloom.schemas.credit import AGE_BANDS, MAX_AGE, MIN_AGE


def is_usable_age(age: Column) -> Column:
    """Return whether the age is in the valid range for a borrower. False for null."""
    return age.isNotNull() & age.between(MIN_AGE, MAX_AGE)


def age_band(age: Column) -> Column:
    """Return the age band label, or null if no band matches."""
    band = F.when(age <= MIN_AGE - 1, F.lit(None))
    for name, upper_bound in AGE_BANDS.items():
        band = band.when(age <= upper_bound, name)
    return band


def is_missing(value: Column) -> Column:
    """Return whether the value is null, NaN or infinite."""
    return finite_or_null(value).isNull()


def clamp(
    value: Column, lower: float | None, upper: float | None, keep_nulls: bool = False
) -> Column:
    """Clamp the value to the given bounds. Null becomes the lower bound unless ``keep_nulls`` is set."""
    clamped = F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
    return F.when(value.isNotNull(), clamped) if keep_nulls else clamped


def log_feature(value: Column) -> Column:
    """Return ``ln(1 + value)``, treating negative and null values as 0."""
    return F.log1p(F.greatest(value, F.lit(0.0)))
