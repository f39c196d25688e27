"""Scoring of stored customer profiles using the full feature set."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.customers import (
    UNDEFINED_RATIO_ERROR,
    fails_derivation,
    feature_values,
    finite_fields,
    is_acceptable,
    is_valid,
)
from riskloom.functions.decisions import exceeds_threshold
from riskloom.functions.numeric import (
    is_finite,
    require_probability,
    ratio_or_zero,
    sigmoid,
)
from riskloom.models.churn import ChurnModel
from riskloom.operators.layout import evaluate_once
from riskloom.schemas.service import (
    DECLARED_FIELDS,
    DEFAULT_THRESHOLD,
    FIELDS,
    INVALID,
    OK,
    OPTIONAL_FIELDS,
    SCORING_ERROR,
)


def derive_features(profiles: DataFrame) -> DataFrame:
    """Return each customer's four optional features, supplied or derived, and whether any derivation ``failed``."""
    values = feature_values(FIELDS)
    features = [values[field].alias(field.lower()) for field in OPTIONAL_FIELDS]
    failed = fails_derivation(FIELDS).alias("failed")
    return profiles.withColumns(finite_fields(FIELDS)).select(
        "customer_id", *features, failed
    )


def align_features_to_models(
    profiles: DataFrame, models: Sequence[ChurnModel]
) -> DataFrame:
    """Arrange each customer's stored fields in each model's feature order.

    Missing values are filled with 0.0 and counted in ``n_filled``.
    """
    field_index = {field: index for index, field in enumerate(FIELDS)}
    feature_mappings = F.array(
        *(
            F.struct(
                F.lit(model.version),
                F.lit([field_index.get(name) for name in model.features]),
            )
            for model in models
        )
    ).cast("array<struct<model_version: string, places: array<int>>>")
    profile_vectors = profiles.select(
        "customer_id", F.array(*finite_fields(FIELDS).values()).alias("stored")
    )
    aligned_values = F.transform("places", lambda index: F.get("stored", index))
    return (
        profile_vectors.select("*", F.inline(feature_mappings))
        .withColumn("found", aligned_values)
        .select(
            "customer_id",
            "model_version",
            F.transform("found", lambda value: F.coalesce(value, F.lit(0.0))).alias(
                "feature_values"
            ),
            F.array_size(F.filter("found", F.isnull)).alias("n_filled"),
        )
    )


def score_profiles(
    profiles: DataFrame, model: ChurnModel, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Add ``status`` and ``threshold``, plus the probability and prediction for rows with ``OK`` status."""
    threshold = require_probability(threshold, "threshold")
    log_odds = F.col("log_odds")
    status = (
        F.when(~is_valid(), INVALID)
        .when(fails_derivation(FIELDS) | ~is_finite(log_odds), SCORING_ERROR)
        .otherwise(OK)
    )
    with_log_odds = evaluate_once(profiles, **finite_fields(FIELDS)).withColumn(
        "log_odds", model.log_odds(FIELDS)
    )
    scored = evaluate_once(
        with_log_odds,
        status=status,
        churn_probability=F.when(status == OK, sigmoid(log_odds)),
    )
    decision = {
        "prediction": exceeds_threshold(F.col("churn_probability"), threshold),
        "threshold": F.lit(threshold),
    }
    return scored.withColumns(decision).drop("log_odds")


def with_failure_reason(scored: DataFrame) -> DataFrame:
    """Add a ``reason`` column explaining why a profile failed validation or scoring."""
    invalid_fields = F.concat_ws(
        ", ", *(F.when(~is_acceptable(field), field) for field in DECLARED_FIELDS)
    )
    reason = (
        F.when(
            F.col("status") == INVALID,
            F.concat(F.lit("Missing or out of range: "), invalid_fields),
        )
        .when(fails_derivation(FIELDS), UNDEFINED_RATIO_ERROR)
        .when(
            F.col("status") == SCORING_ERROR,
            "The weighted sum of the features is not finite",
        )
    )
    return scored.withColumn("reason", reason)


def compare_with_declared_only(scored: DataFrame, model: ChurnModel) -> DataFrame:
    """Rescore ``OK`` profiles using only the declared request fields, and flag predictions that ``flipped``."""
    probabilities = scored.filter(~fails_derivation(DECLARED_FIELDS)).withColumns(
        {
            "full_probability": F.col("churn_probability"),
            "declared_probability": model.probability(DECLARED_FIELDS),
        }
    )
    flipped = F.col("prediction") != exceeds_threshold(
        F.col("declared_probability"), F.col("threshold")
    )
    return probabilities.select(
        "customer_id",
        "full_probability",
        "declared_probability",
        flipped.alias("flipped"),
    )


def compare_models(scored: DataFrame, models: Sequence[ChurnModel]) -> DataFrame:
    """Score ``OK`` profiles with every model in a single scan, and count the predictions that would change."""
    baseline_flagged = F.col("prediction")
    customer_count = F.count("*")
    probability_cols = [f"probability_{index}" for index in range(len(models))]
    for name, model in zip(probability_cols, models):
        scored = evaluate_once(scored, **{name: model.probability(FIELDS)})

    def build_summary(model: ChurnModel, probability_col: str) -> Column:
        flagged = exceeds_threshold(F.col(probability_col), F.col("threshold"))
        return F.struct(
            F.lit(model.version).alias("model_version"),
            customer_count.alias("total_customers"),
            ratio_or_zero(F.count_if(flagged), customer_count).alias("churn_rate"),
            ratio_or_zero(F.sum(probability_col), customer_count).alias(
                "avg_probability"
            ),
            F.count_if(flagged & ~baseline_flagged).alias("n_newly_flagged"),
            F.count_if(~flagged & baseline_flagged).alias("n_newly_cleared"),
        )

    return scored.agg(
        F.array(*map(build_summary, models, probability_cols)).alias("lines")
    ).select(F.inline("lines"))
