"""Validate and score batch requests. Each batch is accepted or rejected as a whole.

Deduplicating batches requires the only shuffle, which carries just the declared fields. Each batch's members are
then exploded, validated, scored and aggregated within the same task. Using higher-order functions on the array
instead takes five times as long, because Spark has no code generation for them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.customers import (
    UNDEFINED_RATIO_ERROR,
    fails_derivation,
    finite_fields,
    is_valid,
    requested_threshold,
)
from riskloom.functions.decisions import exceeds_threshold
from riskloom.functions.numeric import is_probability
from riskloom.models.churn import ChurnModel
from riskloom.operators.predictions import prediction_summary_aggs
from riskloom.schemas.service import (
    BAD_THRESHOLD,
    DECLARED_FIELDS,
    ID_MISMATCH,
    INVALID_BODY,
    OK,
)

VERDICT_SCHEMA = {
    "batch_id": "bigint",
    "verdict": "string",
    "n_customers": "int",
    "n_invalid": "int",
    "first_invalid": "int",
}
FAILED_MEMBER_SCHEMA = {
    "batch_id": "bigint",
    "position": "int",
    "customer_id": "bigint",
    "n_scored": "int",
    "error": "string",
}
SUMMARY_SCHEMA = {
    "total_customers": "bigint",
    "churn_rate": "double",
    "avg_probability": "double",
}
RESPONSE_SCHEMA = {
    "batch_id": "bigint",
    "threshold": "double",
    "predictions": "array<struct<customer_id: bigint, churn_probability: double, prediction: boolean>>",
    **SUMMARY_SCHEMA,
}

_BATCH_COLUMNS = ("batch_id", "sent_at", "threshold", "n_ids", "is_malformed")


def zip_members_with_ids(request_log: DataFrame) -> DataFrame:
    """Project logged batches to the input schema of this module's operators. Supports streaming DataFrames.

    ``members`` pairs each member's declared fields with the id at the same position. Other fields are not read.
    """
    field_arrays = {
        field.lower(): F.col("customers")[field.lower()] for field in DECLARED_FIELDS
    }
    n_customers = F.array_size(field_arrays["tenure"])
    ids = F.slice(F.coalesce("customer_ids", F.array()), 1, n_customers).alias(
        "customer_id"
    )
    return request_log.select(
        "batch_id",
        "sent_at",
        requested_threshold().alias("threshold"),
        F.array_size("customer_ids").alias("n_ids"),
        (n_customers.isNull() | F.exists("customer_ids", F.isnull)).alias(
            "is_malformed"
        ),
        F.arrays_zip(
            ids, *(values.alias(name) for name, values in field_arrays.items())
        ).alias("members"),
    )


def flatten_members(batches: DataFrame) -> DataFrame:
    """Return one unvalidated row per member of each distinct batch, with its position, id and declared fields."""
    members = _explode_members(batches).filter(F.col("position").isNotNull())
    return members.select(
        "batch_id", "position", "customer_id", *map(str.lower, DECLARED_FIELDS)
    )


def check_batches(batches: DataFrame) -> DataFrame:
    """Validate each distinct batch, returning its ``VERDICT_SCHEMA`` columns and expected scoring ``failures``."""
    return _aggregate_by_batch(_explode_members(batches))


def predict_batches(
    batches: DataFrame, model: ChurnModel, echo: Sequence[str] = ()
) -> DataFrame:
    """Like ``check_batches``, but add the ordered ``answers`` and ``SUMMARY_SCHEMA`` columns returned on acceptance.

    Each entry in ``answers`` has the member's position, id, probability, prediction and the declared fields
    listed in ``echo``. Members that cannot be scored are omitted.
    """
    probability = F.col("churn_probability")
    is_scorable = is_valid() & ~fails_derivation(DECLARED_FIELDS)
    scored = (
        _explode_members(batches)
        .withColumn(
            "churn_probability", F.when(is_scorable, model.probability(DECLARED_FIELDS))
        )
        .withColumn("prediction", exceeds_threshold(probability, F.col("threshold")))
    )
    result_struct = F.struct(
        "position", "customer_id", *map(str.lower, echo), probability, "prediction"
    )
    sorted_results = F.sort_array(
        F.collect_list(F.when(probability.isNotNull(), result_struct))
    )
    return _aggregate_by_batch(
        scored,
        sorted_results.alias("answers"),
        *prediction_summary_aggs("total_customers"),
    )


def filter_accepted_batches(validated_batches: DataFrame) -> DataFrame:
    """Return the batches that passed validation."""
    return validated_batches.filter(F.col("verdict") == OK)


def rejected_batches(validated_batches: DataFrame) -> DataFrame:
    """Return the batches that failed validation."""
    return validated_batches.filter(F.col("verdict") != OK)


def failed_members(validated_batches: DataFrame) -> DataFrame:
    """Return one row per unscorable member of an accepted batch, including the ``FAILED_MEMBER_SCHEMA`` columns."""
    error_columns = {
        "n_scored": F.col("n_customers") - F.array_size("failures"),
        "error": F.lit(UNDEFINED_RATIO_ERROR),
    }
    return (
        filter_accepted_batches(validated_batches)
        .withColumns(error_columns)
        .select("*", F.inline("failures"))
    )


def responses(scored_batches: DataFrame) -> DataFrame:
    """Return the accepted batches, including the ``RESPONSE_SCHEMA`` columns sent back to callers."""
    predictions = F.transform("answers", lambda result: result.dropFields("position"))
    return filter_accepted_batches(scored_batches).withColumn(
        "predictions", predictions
    )


def _explode_members(batches: DataFrame) -> DataFrame:
    """Deduplicate batches and explode to one row per member. An empty batch yields one row with a null position."""
    return (
        batches.dropDuplicates(["batch_id"])
        .select(
            *_BATCH_COLUMNS, F.posexplode_outer("members").alias("position", "member")
        )
        .select(*_BATCH_COLUMNS, "position", "member.*")
        .withColumns(finite_fields(DECLARED_FIELDS))
    )


def _aggregate_by_batch(members: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate members to one row per batch. Collected lists are bounded by the original batch size."""
    invalid_position = F.when(~is_valid(), F.col("position"))
    failure = F.when(
        fails_derivation(DECLARED_FIELDS), F.struct("position", "customer_id")
    )
    aggregated = members.groupBy(*_BATCH_COLUMNS).agg(
        F.count("position").cast("int").alias("n_customers"),
        F.count(invalid_position).cast("int").alias("n_invalid"),
        F.min(invalid_position).alias("first_invalid"),
        F.collect_list(failure).alias("failures"),
        *extra_aggs,
    )
    verdict = (
        F.when(F.col("is_malformed") | (F.col("n_invalid") > 0), INVALID_BODY)
        .when(~is_probability(F.col("threshold")), BAD_THRESHOLD)
        .when(
            (F.col("n_ids") > 0) & (F.col("n_ids") != F.col("n_customers")), ID_MISMATCH
        )
        .otherwise(OK)
    )
    return aggregated.withColumn("verdict", verdict).drop("n_ids", "is_malformed")
