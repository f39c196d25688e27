"""Single scoring requests: parsing, validation and scoring.

The log may contain exact duplicates of a request. Bodies are parsed during the scan, and requests are
deduplicated afterwards on only the required columns, so deduplication never shuffles a request body.
"""

from collections.abc import Mapping, Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.customers import (
    fails_derivation,
    is_acceptable,
    is_valid,
    requested_threshold,
)
from riskloom.functions.decisions import exceeds_threshold
from riskloom.functions.numeric import is_probability, parse_decimal
from riskloom.functions.times import utc_date
from riskloom.models.churn import ChurnModel
from riskloom.operators.json_bodies import parse_json_fields
from riskloom.operators.layout import evaluate_once
from riskloom.schemas.service import (
    BAD_THRESHOLD,
    DECLARED_FIELDS,
    EXTRA_FIELDS,
    FIELDS,
    INVALID_BODY,
    OK,
    OPTIONAL_FIELDS,
    SCORING_ERROR,
)

STATUSES = (OK, INVALID_BODY, BAD_THRESHOLD, SCORING_ERROR)

# Converting many more fields in one step generates a method too large for the JVM to compile.
_FIELDS_PER_STEP = 9


def once_per_request(rows: DataFrame) -> DataFrame:
    """Deduplicate requests. String columns are part of the key so Spark uses hash rather than sort aggregation."""
    return rows.dropDuplicates(
        [
            "request_id",
            *(name for name, data_type in rows.dtypes if data_type == "string"),
        ]
    )


def parse_bodies(requests: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Replace ``body_text`` with ``is_object`` and one double column per field (null unless a finite number)."""
    parsed, raw_fields = parse_json_fields(requests, "body_text", fields)
    columns = [
        *requests.drop("body_text").columns,
        "is_object",
        *map(str.lower, fields),
    ]
    return _with_numeric_fields(parsed, raw_fields).select(columns)


def check_requests(requests: DataFrame) -> DataFrame:
    """Parse the declared fields, fill in the default threshold and add ``status``. Supports streaming DataFrames."""
    status = (
        F.when(~is_valid(), INVALID_BODY)
        .when(~is_probability(requested_threshold()), BAD_THRESHOLD)
        .when(fails_derivation(DECLARED_FIELDS), SCORING_ERROR)
        .otherwise(OK)
    )
    return evaluate_once(
        parse_bodies(requests, DECLARED_FIELDS),
        status=status,
        threshold=requested_threshold(),
    )


def score_requests(requests: DataFrame, model: ChurnModel) -> DataFrame:
    """Validate and score each logged row. Probability, prediction and threshold are null unless status is ``OK``."""
    is_ok = F.col("status") == OK
    response_cols = {
        "churn_probability": F.when(is_ok, model.probability(DECLARED_FIELDS)),
        "threshold": F.when(is_ok, F.col("threshold")),
    }
    prediction = exceeds_threshold(F.col("churn_probability"), F.col("threshold"))
    return (
        check_requests(requests)
        .withColumns(response_cols)
        .withColumn("prediction", prediction)
    )


def list_validation_errors(requests: DataFrame) -> DataFrame:
    """Return one row per request and invalid ``field``, with its ``error``."""
    parsed, raw_fields = parse_json_fields(requests, "body_text", DECLARED_FIELDS)
    typed_requests = _with_numeric_fields(parsed, raw_fields)

    def get_field_error(field: str) -> Column:
        error = (
            F.when(raw_fields[field].isNull(), "missing")
            .when(F.isnull(field.lower()), "not_a_number")
            .when(~is_acceptable(field), "out_of_range")
        )
        return F.when(F.col("is_object"), error)

    errors = {
        "body": F.when(~F.col("is_object"), "malformed"),
        **{field: get_field_error(field) for field in DECLARED_FIELDS},
        "threshold": F.when(~is_probability(requested_threshold()), "out_of_range"),
    }
    checks = typed_requests.select(
        "request_id", *(error.alias(field) for field, error in errors.items())
    )
    return (
        checks.unpivot("request_id", list(errors), "field", "error")
        .filter(F.col("error").isNotNull())
        .distinct()
    )


def count_statuses(requests: DataFrame) -> DataFrame:
    """Count distinct requests by status for each caller and UTC date."""
    by = ["caller_name", "sent_on"]
    validated = check_requests(requests).withColumn("sent_on", utc_date("sent_at"))
    counts = [
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in STATUSES
    ]
    deduplicated = once_per_request(validated.select("request_id", *by, "status"))
    return deduplicated.groupBy(*by).agg(F.count("*").alias("n_requests"), *counts)


def compute_feature_coverage(requests: DataFrame, model: ChurnModel) -> DataFrame:
    """Count the request bodies missing each feature that the service defines or the model uses."""
    roles = {
        **dict.fromkeys(model.features, "unlisted"),
        **dict.fromkeys(DECLARED_FIELDS + EXTRA_FIELDS, "required"),
        **dict.fromkeys(OPTIONAL_FIELDS, "optional"),
    }
    parsed, raw_fields = parse_json_fields(requests, "body_text", list(roles))
    missing_flags = {feature: f"lacks_{index}" for index, feature in enumerate(roles)}
    bodies = parsed.filter("is_object").select(
        "request_id", *(raw_fields[f].isNull().alias(missing_flags[f]) for f in roles)
    )

    def build_summary(feature: str) -> Column:
        return F.struct(
            F.lit(feature).alias("feature"),
            F.lit(roles[feature]).alias("role"),
            F.lit(feature in model.features).alias("in_model"),
            F.count("*").alias("n_requests"),
            F.count_if(missing_flags[feature]).alias("n_lacking"),
        )

    return (
        once_per_request(bodies)
        .agg(F.array(*map(build_summary, roles)).alias("lines"))
        .select(F.inline("lines"))
    )


def _with_numeric_fields(
    parsed: DataFrame, raw_fields: Mapping[str, Column]
) -> DataFrame:
    for fields in batched(raw_fields, _FIELDS_PER_STEP):
        parsed = evaluate_once(
            parsed,
            **{field.lower(): parse_decimal(raw_fields[field]) for field in fields},
        )
    return parsed
