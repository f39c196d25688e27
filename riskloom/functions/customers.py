"""Validation rules and derived features for e-commerce customers.

These expressions expect lowercase column names, with NaN and infinite values already replaced by null.
``fields`` lists the available service fields; all others are treated as missing.
"""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite_or_null
from riskloom.schemas.service import DECLARED_FIELDS, DEFAULT_THRESHOLD, FIELD_RANGES

UNDEFINED_RATIO_ERROR = "SatisfactionComplainRatio has no value when Complain is -1"


def field_column(field: str) -> Column:
    """Return the typed column for a service field."""
    return F.col(field.lower())


def finite_fields(fields: Sequence[str]) -> dict[str, Column]:
    """Return the field columns keyed by column name, with NaN and infinite values replaced by null."""
    return {field.lower(): finite_or_null(field_column(field)) for field in fields}


def requested_threshold() -> Column:
    """Return the request's threshold, or the default if it is null."""
    return F.coalesce("threshold", F.lit(DEFAULT_THRESHOLD))


def is_acceptable(field: str) -> Column:
    """Return whether a declared field is non-null and within its range, if one is defined. Never null."""
    value = field_column(field)
    return (
        value.isNotNull() & value.between(*FIELD_RANGES[field])
        if field in FIELD_RANGES
        else value.isNotNull()
    )


def is_valid() -> Column:
    """Return whether all declared fields pass validation. Never null."""
    return reduce(and_, map(is_acceptable, DECLARED_FIELDS))


def feature_values(fields: Sequence[str]) -> dict[str, Column]:
    """Return the input fields and four optional features, derived unless supplied. Missing operands default to 0."""
    input_columns = {field: field_column(field) for field in fields}
    zero = F.lit(0.0)

    def coalesce_field(field: str, fallback: Column = zero) -> Column:
        return (
            F.coalesce(input_columns[field], fallback)
            if field in input_columns
            else fallback
        )

    def safe_divide(numerator: Column, denominator: Column) -> Column:
        return F.when(denominator > 0, numerator / denominator).otherwise(zero)

    order_count = coalesce_field("OrderCount")
    derived_features = {
        "AvgOrdersPerMonth": safe_divide(order_count, coalesce_field("Tenure")),
        "AvgCashbackPerOrder": safe_divide(
            coalesce_field("CashbackAmount"), order_count
        ),
        "EngagementScore": coalesce_field("HourSpendOnApp") * order_count,
        "SatisfactionComplainRatio": F.try_divide(
            coalesce_field("SatisfactionScore"), coalesce_field("Complain") + 1
        ),
    }
    return {
        **input_columns,
        **{
            field: coalesce_field(field, expr)
            for field, expr in derived_features.items()
        },
    }


def fails_derivation(fields: Sequence[str]) -> Column:
    """Return whether the satisfaction ratio must be derived but would divide by zero. Never null."""
    has_zero_divisor = field_column("Complain").eqNullSafe(-1.0)
    ratio_field = "SatisfactionComplainRatio"
    return (
        has_zero_divisor & field_column(ratio_field).isNull()
        if ratio_field in fields
        else has_zero_divisor
    )
