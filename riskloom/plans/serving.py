"""Churn scoring pipelines for tables of stored profiles, single requests and batch requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.churn import (
    ChurnModel,
    describe_versions,
    load_churn_model,
    load_churn_models,
)
from riskloom.operators import batches
from riskloom.operators.predictions import filter_failed, filter_successful
from riskloom.operators.profiles import (
    align_features_to_models,
    derive_features,
    score_profiles,
    with_failure_reason,
)
from riskloom.operators.requests import (
    list_validation_errors,
    once_per_request,
    parse_bodies,
    score_requests,
)
from riskloom.plans.datasets import load_batch_log, load_serving_model, load_request_log
from riskloom.schemas.service import DEFAULT_THRESHOLD, SERVING_MODEL_VERSION
from riskloom.sources.inputs import read_input
from riskloom.sources.scratch import cached, make_scratch_folder
from riskloom.sources.table import overwrite_table

_RESPONSE_COLUMNS = ("status", "churn_probability", "prediction", "threshold")


def score_customer_table(
    profiles: DataFrame,
    terms: DataFrame,
    output: str,
    model_version: str = SERVING_MODEL_VERSION,
    threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Score profiles, overwrite ``predictions`` and ``quarantine`` under ``output``, and return their union.

    Nothing is written if the model version is missing from ``terms`` or the threshold is outside [0, 1].
    """
    model = load_churn_model(terms, model_version)
    scored_df = with_failure_reason(score_profiles(profiles, model, threshold)).select(
        "customer_id", *_RESPONSE_COLUMNS, "reason"
    )
    with cached(model.stamp(scored_df)) as results_df:
        predictions = overwrite_table(
            filter_successful(results_df).drop("reason"), f"{output}/predictions"
        )
        failed_df = filter_failed(results_df).drop("churn_probability", "prediction")
        return predictions.unionByName(
            overwrite_table(failed_df, f"{output}/quarantine"), allowMissingColumns=True
        )


def score_request_log(requests: DataFrame, model: ChurnModel) -> DataFrame:
    """Return one response with scoring metadata per distinct single request, regardless of status."""
    return model.stamp(
        once_per_request(
            score_requests(requests, model).select(
                "request_id", "customer_id", *_RESPONSE_COLUMNS
            )
        )
    )


def score_batch_log(log_df: DataFrame, model: ChurnModel, output: str) -> DataFrame:
    """Overwrite ``responses``, ``rejected_batches`` and ``failed_members`` under ``output``; return the responses."""
    with cached(
        batches.predict_batches(batches.zip_members_with_ids(log_df), model)
    ) as scored_df:
        overwrite_table(
            batches.rejected_batches(scored_df).select(*batches.VERDICT_SCHEMA),
            f"{output}/rejected_batches",
        )
        overwrite_table(
            batches.failed_members(scored_df).select(*batches.FAILED_MEMBER_SCHEMA),
            f"{output}/failed_members",
        )
        responses = batches.filter_accepted_batches(scored_df).select(
            "batch_id", "threshold", "answers", *batches.SUMMARY_SCHEMA
        )
        return overwrite_table(model.stamp(responses), f"{output}/responses")


def batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the full customer table using all fields and return each customer's status and prediction."""
    profiles = read_input(spark, data_dir, "customer_features")
    terms = read_input(spark, data_dir, "model_terms")
    return score_customer_table(profiles, terms, make_scratch_folder(spark)).drop(
        "reason"
    )


def derived_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's four optional features, deriving any that are missing."""
    return derive_features(read_input(spark, data_dir, "customer_features"))


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's stored features in the order expected by each model version."""
    models = load_churn_models(read_input(spark, data_dir, "model_terms"))
    return align_features_to_models(
        read_input(spark, data_dir, "customer_features"), models
    )


def churn_model_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata, serving status and ordered feature names of each churn model version."""
    return describe_versions(read_input(spark, data_dir, "model_terms"))


def json_request_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct request's JSON body into typed columns."""
    return once_per_request(
        parse_bodies(
            load_request_log(spark, data_dir).select("request_id", "body_text")
        )
    )


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all single-request validation errors: malformed bodies, missing fields, wrong types, out-of-range values."""
    return list_validation_errors(load_request_log(spark, data_dir))


def request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every logged single request using its declared fields."""
    return score_request_log(
        load_request_log(spark, data_dir), load_serving_model(spark, data_dir)
    )


def validate_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each batch request's all-or-nothing validation result and its first invalid member."""
    return batches.check_batches(load_batch_log(spark, data_dir)).select(
        *batches.VERDICT_SCHEMA
    )


def explode_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode batch requests into one row per member, matched to its customer ID by position."""
    return batches.flatten_members(load_batch_log(spark, data_dir))


def quarantine_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the members of accepted batches that pass validation but cannot be scored."""
    failed_df = batches.failed_members(
        batches.check_batches(load_batch_log(spark, data_dir))
    ).select(*batches.FAILED_MEMBER_SCHEMA)
    return overwrite_table(failed_df, f"{make_scratch_folder(spark)}/failed_members")


def batch_request_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every logged batch request and return one row per successfully scored member."""
    log_df = read_input(spark, data_dir, "batch_requests")
    model = load_serving_model(spark, data_dir)
    responses = score_batch_log(log_df, model, make_scratch_folder(spark))
    return responses.select(
        "batch_id", F.inline("answers"), "threshold", "model_version", "scored_at"
    )


def batch_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored customer count, predicted churn rate and mean probability for each accepted batch."""
    scored_df = batches.predict_batches(
        load_batch_log(spark, data_dir), load_serving_model(spark, data_dir)
    )
    return batches.filter_accepted_batches(scored_df).select(
        "batch_id", *batches.SUMMARY_SCHEMA
    )
