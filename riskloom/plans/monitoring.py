"""Monitoring queries for the churn service: predictions, input features, errors and latency."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.decisions import exceeds_threshold
from riskloom.models.churn import ChurnModel, load_churn_models
from riskloom.operators.batches import filter_accepted_batches, predict_batches
from riskloom.operators.joins import find_skewed_keys, join_salted
from riskloom.operators.predictions import filter_successful, sweep_thresholds
from riskloom.operators.profiles import (
    compare_models,
    compare_with_declared_only,
    score_profiles,
)
from riskloom.operators.requests import (
    count_statuses,
    compute_feature_coverage,
    once_per_request,
    score_requests,
)
from riskloom.operators.statistics import (
    compute_correlations,
    describe_scores,
    estimate_daily_latency,
    summarize_latency,
)
from riskloom.plans.datasets import load_batch_log, load_serving_model, load_request_log
from riskloom.schemas.service import DECLARED_FIELDS, EXTRA_FIELDS
from riskloom.sources.inputs import read_input


def join_predictions_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batch predictions with selected input features, passed through scoring to keep them aligned."""
    passthrough_fields = ("Tenure", "SatisfactionScore", "Complain")
    scored_df = predict_batches(
        load_batch_log(spark, data_dir),
        load_serving_model(spark, data_dir),
        echo=passthrough_fields,
    )
    return filter_accepted_batches(scored_df).select("batch_id", F.inline("answers"))


def score_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics of the churn probabilities returned for batch requests."""
    scored_df = predict_batches(
        load_batch_log(spark, data_dir), load_serving_model(spark, data_dir)
    )
    return describe_scores(
        filter_accepted_batches(scored_df).select(F.inline("answers")),
        "churn_probability",
    )


def feature_score_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each stored customer feature and the predicted probability."""
    features = [
        *(field.lower() for field in DECLARED_FIELDS + EXTRA_FIELDS),
        "threshold",
    ]
    return compute_correlations(
        _load_scored_profiles(spark, data_dir, load_serving_model(spark, data_dir)),
        features,
        "churn_probability",
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's prediction at thresholds from 0.3 to 0.7."""
    sweep_df = sweep_thresholds(
        _load_scored_profiles(spark, data_dir, load_serving_model(spark, data_dir))
    )
    return sweep_df.select(
        "customer_id", "threshold", "churn_probability", "prediction"
    )


def declared_only_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each customer's churn probability with and without undeclared fields."""
    model = load_serving_model(spark, data_dir)
    return compare_with_declared_only(
        _load_scored_profiles(spark, data_dir, model), model
    )


def model_version_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each model version's predictions on all customers and count differences from the serving model."""
    models = load_churn_models(read_input(spark, data_dir, "model_terms"))
    return compare_models(
        _load_scored_profiles(spark, data_dir, load_serving_model(spark, data_dir)),
        models,
    )


def request_profile_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each successful request's probability and prediction with those of the customer's stored profile.

    The join is salted because both tables keep growing and a shared guest account skews the join key.
    """
    log_df = load_request_log(spark, data_dir)
    model = load_serving_model(spark, data_dir)
    probability = F.col("churn_probability")
    threshold = F.col("threshold")
    scored_df = filter_successful(score_requests(log_df, model)).withColumn(
        "request_probability", probability
    )
    requests = once_per_request(
        scored_df.select("request_id", "customer_id", "request_probability", threshold)
    )
    profiles = _load_scored_profiles(spark, data_dir, model).select(
        "customer_id", probability.alias("profile_probability")
    )
    joined_df = join_salted(
        requests,
        profiles,
        "customer_id",
        find_skewed_keys(log_df, "customer_id"),
        F.col("request_id"),
    )
    request_prob = F.col("request_probability")
    profile_prob = F.col("profile_probability")
    predictions_match = exceeds_threshold(request_prob, threshold) == exceeds_threshold(
        profile_prob, threshold
    )
    return joined_df.select(
        "request_id",
        "customer_id",
        request_prob,
        profile_prob,
        predictions_match.alias("agrees"),
    )


def feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the features listed by the service, used by the model and present in requests."""
    return compute_feature_coverage(
        load_request_log(spark, data_dir), load_serving_model(spark, data_dir)
    )


def request_error_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count successful, rejected and failed single requests by caller and day."""
    return count_statuses(load_request_log(spark, data_dir))


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize scoring latency by model version and batch size, including the exact p95."""
    return summarize_latency(read_input(spark, data_dir, "inference_timings"))


def approx_latency_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate daily p95 scoring latency for each model version."""
    return estimate_daily_latency(read_input(spark, data_dir, "inference_timings"))


def _load_scored_profiles(
    spark: SparkSession, data_dir: str, model: ChurnModel
) -> DataFrame:
    return filter_successful(
        score_profiles(read_input(spark, data_dir, "customer_features"), model)
    )
