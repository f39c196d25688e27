"""The service's logistic regression churn models, stored in a model terms table."""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.functions.customers import feature_values
from riskloom.functions.numeric import sigmoid
from riskloom.models import INTERCEPT
from riskloom.models.errors import ModelNotFoundError
from riskloom.schemas.service import SERVING_MODEL_VERSION

MODEL_NAME = "Customer Churn Predictor"
MODEL_TYPE = "logistic_regression"
MAX_TERMS = 100_000


@dataclass(frozen=True)
class ChurnModel:
    """A model version's weights, in feature order. They are inlined as query plan literals, so scoring needs no join."""

    version: str
    intercept: float
    features: Sequence[str]
    weights: Sequence[float]

    def log_odds(self, columns: Sequence[str]) -> Column:
        """Compute the log-odds from ``columns`` and their derived features. Missing or null features count as 0."""
        values = feature_values(columns)
        terms = [
            (values[name], weight)
            for name, weight in zip(self.features, self.weights)
            if name in values
        ]
        return sum(
            (F.coalesce(value, F.lit(0.0)) * weight for value, weight in terms),
            F.lit(self.intercept),
        )

    def probability(self, columns: Sequence[str]) -> Column:
        """Compute the churn probability from ``columns``. Finite inputs never produce NaN."""
        # Terms that overflow in opposite directions would sum to NaN. Scaling by a power of two loses no precision.
        scale = 2.0 ** math.frexp(sum(map(abs, self.weights)) + 1)[1]
        scaled_model = replace(
            self,
            intercept=self.intercept / scale,
            weights=[weight / scale for weight in self.weights],
        )
        return sigmoid(scaled_model.log_odds(columns) * scale)

    def stamp(self, predictions: DataFrame) -> DataFrame:
        """Add ``model_version`` and a ``scored_at`` timestamp to the predictions."""
        return predictions.withColumns(
            {"model_version": F.lit(self.version), "scored_at": F.current_timestamp()}
        )


def load_churn_models(terms: DataFrame) -> list[ChurnModel]:
    """Load every model version from a model terms table."""
    rows = (
        terms.select("model_version", "term_no", "feature_name", "weight")
        .limit(MAX_TERMS + 1)
        .collect()
    )
    if len(rows) > MAX_TERMS:
        raise ValueError(f"A table of model terms may have at most {MAX_TERMS} rows")
    versions = groupby(sorted(rows), key=lambda term: term.model_version)
    return [
        _build_model(version, list(version_terms))
        for version, version_terms in versions
    ]


def load_churn_model(
    terms: DataFrame, version: str = SERVING_MODEL_VERSION
) -> ChurnModel:
    """Load one model version from a model terms table. Raises ``ModelNotFoundError`` if it does not exist."""
    models = load_churn_models(terms.filter(F.col("model_version") == version))
    if not models:
        raise ModelNotFoundError(f"The table of model terms has no version {version}")
    return models[0]


def describe_versions(
    terms: DataFrame, serving_version: str = SERVING_MODEL_VERSION
) -> DataFrame:
    """Return one model card per version, with its features in order.

    The training date and metrics are placeholders because the terms table does not record them.
    """
    term = F.when(
        F.col("feature_name") != INTERCEPT, F.struct("term_no", "feature_name")
    )
    versions = terms.groupBy("model_version").agg(
        F.sort_array(F.collect_set(term)).alias("terms")
    )
    return versions.select(
        F.lit(MODEL_NAME).alias("model_name"),
        "model_version",
        (F.col("model_version") == serving_version).alias("in_service"),
        F.lit(MODEL_TYPE).alias("model_type"),
        F.lit("unknown").alias("training_date"),
        F.size("terms").alias("feature_count"),
        F.col("terms.feature_name").alias("feature_names"),
        F.create_map().cast("map<string, double>").alias("performance"),
    )


def _build_model(version: str, terms: Sequence[Row]) -> ChurnModel:
    weights = {term.feature_name: term.weight for term in terms}
    intercept = weights.pop(INTERCEPT, 0.0)
    return ChurnModel(version, intercept, tuple(weights), tuple(weights.values()))
