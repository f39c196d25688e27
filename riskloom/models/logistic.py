"""Class-balanced, L2-regularised logistic regression for predicting credit default."""

import math
import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import map_concurrently
from riskloom.functions.numeric import sigmoid
from riskloom.models import INTERCEPT
from riskloom.models.errors import ConvergenceWarning
from riskloom.models.inputs import (
    ModelInput,
    balanced_weight,
    fit_scaling_and_count_labels,
    training_examples,
)
from riskloom.operators.layout import evaluate_once, create_local_df
from riskloom.schemas.credit import FEATURES, LABEL

MAX_ITERATIONS = 1000
# Tighter than Spark's default: outliers hundreds of standard deviations from the mean amplify coefficient errors.
TOLERANCE = 1e-7


@dataclass(frozen=True)
class LogisticModel:
    """A logistic model with standardised coefficients. Scores batch or streaming data with one column expression."""

    kind: ClassVar[str] = "logistic_regression"
    inputs: Sequence[ModelInput]
    coefficients: Sequence[float]
    intercept: float

    def predict(self, rows: DataFrame, output: str = "probability") -> DataFrame:
        """Add the predicted probability of label 1."""
        terms = (
            feature.column() * coefficient
            for feature, coefficient in zip(self.inputs, self.coefficients)
        )
        return evaluate_once(
            rows, **{output: sigmoid(sum(terms, F.lit(self.intercept)))}
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        """Return one row per ``term``, with its ``coefficient`` and ``odds_ratio``."""
        named_coefficients = [
            (INTERCEPT, self.intercept),
            *zip((feature.name for feature in self.inputs), self.coefficients),
        ]
        schema = {"term": "string", "coefficient": "double", "odds_ratio": "double"}
        return create_local_df(
            spark,
            [(term, value, math.exp(value)) for term, value in named_coefficients],
            schema,
        )


def fit_logistic(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    c: float = 1.0,
) -> LogisticModel:
    """Fit on standardised inputs, minimising class-weighted log loss plus the L2 penalty ``||w||^2 / (2c)``."""
    return fit_logistic_for_penalties(train, [c], features, label)[c]


def fit_logistic_for_penalties(
    train: DataFrame,
    c_values: Sequence[float],
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
) -> dict[float, LogisticModel]:
    """Fit one ``fit_logistic`` model per value of C, sharing the imputation, scaling and class weights."""
    if min(c_values) <= 0:
        raise ValueError(f"C must be positive, got {min(c_values)}")
    inputs, counts = fit_scaling_and_count_labels(train, features, label)
    n_rows = sum(counts.values())
    examples = training_examples(train, inputs, label).withColumn(
        "weight", balanced_weight(counts, "label")
    )

    def fit(c: float) -> LogisticModel:
        # Spark divides the loss by the total weight, which equals the row count.
        reg_param = 1 / (c * n_rows)
        model = LogisticRegression(
            weightCol="weight",
            regParam=reg_param,
            standardization=False,
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
        ).fit(examples)
        if model.summary.totalIterations >= MAX_ITERATIONS:
            warnings.warn(
                f"The fit for C={c} did not converge in {MAX_ITERATIONS} iterations",
                ConvergenceWarning,
            )
        return LogisticModel(
            inputs, model.coefficients.toArray().tolist(), model.intercept
        )

    return map_concurrently(train.sparkSession, fit, c_values)
