"""Preprocessing fitted on the training data: imputation, scaling and class weights."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.numeric import finite_or_null
from riskloom.models.errors import TrainingDataError
from riskloom.operators.quantiles import exact_medians
from riskloom.schemas.credit import FEATURES, LABEL


@dataclass(frozen=True)
class ModelInput:
    """A feature's column name and the training statistics used to impute and scale it."""

    name: str
    fill: float
    mean: float = 0.0
    scale: float = 1.0

    def column(self) -> Column:
        """Return the imputed and scaled feature, which is never null."""
        imputed = F.coalesce(
            finite_or_null(F.col(self.name).try_cast("double")), F.lit(self.fill)
        )
        return (imputed - self.mean) / self.scale


def fit_imputation(
    train: DataFrame, features: Sequence[str] = FEATURES
) -> list[ModelInput]:
    """Fit each feature's fill value as its exact training median, falling back to 0 if it has none."""
    return [
        ModelInput(name, median or 0.0)
        for name, median in exact_medians(train, features).items()
    ]


def fit_imputation_and_scaling(
    train: DataFrame, features: Sequence[str] = FEATURES
) -> list[ModelInput]:
    """Fit imputation, then standardisation by the mean and population standard deviation (1 for constant features)."""
    inputs = fit_imputation(train, features)
    return _with_scaling(inputs, _compute_moments(train, inputs))


def fit_scaling_and_count_labels(
    train: DataFrame, features: Sequence[str] = FEATURES, label: str = LABEL
) -> tuple[list[ModelInput], dict[int, int]]:
    """Combine ``fit_imputation_and_scaling`` and ``require_both_labels`` so that they share a scan."""
    inputs = fit_imputation(train, features)
    *moments, raw_counts = _compute_moments(train, inputs, _label_count_expr(label))
    counts = _check_both_labels(_parse_label_counts(raw_counts, label))
    return _with_scaling(inputs, moments), counts


def apply_inputs(df: DataFrame, inputs: Sequence[ModelInput]) -> DataFrame:
    """Replace each feature column with its imputed and scaled value."""
    return df.withColumns({feature.name: feature.column() for feature in inputs})


def input_vector(inputs: Sequence[ModelInput]) -> Column:
    """Assemble the inputs, in order, into a Spark ML feature vector."""
    return array_to_vector(F.array(*(feature.column() for feature in inputs)))


def training_examples(
    train: DataFrame, inputs: Sequence[ModelInput], label: str = LABEL
) -> DataFrame:
    """Select the ``features`` and ``label`` columns that Spark ML estimators expect."""
    return train.select(
        input_vector(inputs).alias("features"), F.col(label).cast("int").alias("label")
    )


def count_labels(train: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Count the rows for each label present. Raises ``TrainingDataError`` for a label other than 0 or 1."""
    return _parse_label_counts(train.agg(_label_count_expr(label)).first()[0], label)


def require_both_labels(train: DataFrame, label: str = LABEL) -> dict[int, int]:
    """Like ``count_labels``, but also raises unless both labels are present."""
    return _check_both_labels(count_labels(train, label))


def balanced_weight(counts: Mapping[int, int], label: str = LABEL) -> Column:
    """Return a sample weight column that gives each class half of the total weight."""
    weights = [
        sum(counts.values()) / (2 * counts[value]) if value in counts else 0.0
        for value in (0, 1)
    ]
    return F.get(F.lit(weights), F.col(label))


def _compute_moments(
    train: DataFrame, inputs: Sequence[ModelInput], *extra_aggs: Column
) -> Row:
    def moments_expr(value: Column) -> Column:
        # Detect constant features from min and max, since summing a constant can introduce rounding error.
        constant_stats = F.struct(F.min(value).alias("mean"), F.lit(1.0).alias("scale"))
        varying_stats = F.struct(
            F.avg(value).alias("mean"), F.stddev_pop(value).alias("scale")
        )
        return F.when(F.min(value) < F.max(value), varying_stats).otherwise(
            constant_stats
        )

    return (
        apply_inputs(train, inputs)
        .agg(
            *(
                moments_expr(F.col(feature.name)).alias(feature.name)
                for feature in inputs
            ),
            *extra_aggs,
        )
        .first()
    )


def _with_scaling(
    inputs: Sequence[ModelInput], moments: Sequence[Row]
) -> list[ModelInput]:
    if moments[0].mean is None:
        raise TrainingDataError("There are no training rows")
    return [
        replace(feature, mean=mean, scale=scale or 1.0)
        for feature, (mean, scale) in zip(inputs, moments)
    ]


def _label_count_expr(label: str) -> Column:
    return F.array(
        F.count("*"), *(F.count_if(F.col(label) == value) for value in (0, 1))
    )


def _parse_label_counts(raw_counts: Sequence[int], label: str) -> dict[int, int]:
    n_rows, *counts = raw_counts
    if sum(counts) != n_rows:
        raise TrainingDataError(
            f"{n_rows - sum(counts)} training rows have a {label} that is neither 0 nor 1"
        )
    return {value: count for value, count in enumerate(counts) if count}


def _check_both_labels(counts: dict[int, int]) -> dict[int, int]:
    if len(counts) < 2:
        raise TrainingDataError(
            f"Training needs rows of both labels, but the rows per label are {counts}"
        )
    return counts
