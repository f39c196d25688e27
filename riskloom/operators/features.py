"""Borrower feature engineering: age bands, outlier clipping and log transforms."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.borrowers import age_band, clamp, log_feature
from riskloom.functions.numeric import finite_or_null
from riskloom.operators.cleaning import (
    fill_missing,
    fit_fill_medians,
    flag_missing,
    filter_trainable,
)
from riskloom.operators.layout import create_local_df
from riskloom.operators.quantiles import exact_quantiles
from riskloom.schemas.credit import (
    BOUND_PREFIXES,
    CLIP_BOUNDS_SCHEMA,
    CLIP_QUANTILES,
    FEATURES,
    LOG_FEATURES,
    MISSING_FLAGS,
)

ENGINEERED_FEATURES = (*FEATURES, *LOG_FEATURES.values(), *MISSING_FLAGS.values())

Bounds = Mapping[str, Sequence[float | None]]
"""The lower and upper clip bounds of each long-tailed column."""


def with_age_group(records: DataFrame) -> DataFrame:
    """Add ``age_group``, the age band used to group fairness metrics."""
    return records.withColumn("age_group", age_band(F.col("age")))


def fit_clip_bounds(train: DataFrame) -> Bounds:
    """Compute the exact 0.5% and 99.5% quantiles of utilization, debt ratio and income."""
    return exact_quantiles(train, list(BOUND_PREFIXES), CLIP_QUANTILES)


def create_bounds_df(spark: SparkSession, bounds: Bounds) -> DataFrame:
    """Return the six clip bounds as a single-row DataFrame."""
    return create_local_df(
        spark,
        [[bound for column in BOUND_PREFIXES for bound in bounds[column]]],
        CLIP_BOUNDS_SCHEMA,
    )


def clip_outliers(
    records: DataFrame, bounds: Bounds, keep_nulls: bool = False
) -> DataFrame:
    """Clamp each column to its bounds. A missing value becomes the lower bound unless ``keep_nulls`` is set."""
    return records.withColumns(
        {
            name: clamp(finite_or_null(F.col(name)), *limits, keep_nulls)
            for name, limits in bounds.items()
        }
    )


def with_log_features(records: DataFrame) -> DataFrame:
    """Add log transforms of the long-tailed columns."""
    return records.withColumns(
        {feature: log_feature(F.col(name)) for name, feature in LOG_FEATURES.items()}
    )


@dataclass(frozen=True)
class Engineering:
    """The warehouse's imputation values and clip bounds, fitted on historical data and applicable to any records."""

    fills: Mapping[str, float | None]
    bounds: Bounds

    @classmethod
    def fit(cls, raw: DataFrame) -> "Engineering":
        """Fit imputation values on all raw rows, then clip bounds on the imputed trainable rows."""
        fill_values = fit_fill_medians(raw)
        return cls(
            fill_values,
            fit_clip_bounds(fill_missing(filter_trainable(raw), fill_values)),
        )

    def apply(self, records: DataFrame) -> DataFrame:
        """Flag missing values, then impute, clip and log-transform long-tailed columns. Other columns are unchanged."""
        fill_values = {
            name: value for name, value in self.fills.items() if name in self.bounds
        }
        return with_log_features(
            clip_outliers(fill_missing(flag_missing(records), fill_values), self.bounds)
        )
