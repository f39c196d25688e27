"""Fields, statuses and log schemas for the churn scoring service.

JSON bodies and model terms use the field names as written here; typed columns use lowercase names.
"""

# Required request fields, additional stored profile fields, and optional fields that are derived if missing.
DECLARED_FIELDS = (
    "Tenure",
    "CityTier",
    "WarehouseToHome",
    "HourSpendOnApp",
    "NumberOfDeviceRegistered",
    "SatisfactionScore",
    "NumberOfAddress",
    "Complain",
)
EXTRA_FIELDS = (
    "OrderAmountHikeFromlastYear",
    "CouponUsed",
    "OrderCount",
    "DaySinceLastOrder",
    "CashbackAmount",
)
OPTIONAL_FIELDS = (
    "AvgOrdersPerMonth",
    "AvgCashbackPerOrder",
    "EngagementScore",
    "SatisfactionComplainRatio",
)
FIELDS = DECLARED_FIELDS + EXTRA_FIELDS + OPTIONAL_FIELDS

# Valid ranges (inclusive). Other fields have no range constraint.
FIELD_RANGES = {"CityTier": (1, 3), "SatisfactionScore": (1, 5)}

SERVING_MODEL_VERSION = "1.0.0"
DEFAULT_THRESHOLD = 0.5
SWEEP_THRESHOLDS = (0.3, 0.4, 0.5, 0.6, 0.7)

OK = "ok"
INVALID = "invalid"
INVALID_BODY = "invalid_body"
BAD_THRESHOLD = "bad_threshold"
ID_MISMATCH = "id_mismatch"
SCORING_ERROR = "scoring_error"

_FIELD_TYPES = {field.lower(): "double" for field in FIELDS}

PROFILES_SCHEMA = {"customer_id": "bigint", **_FIELD_TYPES}
REQUESTS_SCHEMA = {
    "request_id": "bigint",
    "sent_at": "timestamp",
    "caller_name": "string",
    "customer_id": "bigint",
    "threshold": "double",
    "body_text": "string",
}
BATCHES_SCHEMA = {
    "batch_id": "bigint",
    "sent_at": "timestamp",
    "caller_name": "string",
    "threshold": "double",
    "customers": f"array<struct<{', '.join(f'{name}: double' for name in _FIELD_TYPES)}>>",
    "customer_ids": "array<bigint>",
}
TIMINGS_SCHEMA = {
    "call_id": "bigint",
    "started_at": "timestamp",
    "model_version": "string",
    "batch_size": "int",
    "duration_ms": "double",
}
MODEL_TERMS_SCHEMA = {
    "model_version": "string",
    "term_no": "int",
    "feature_name": "string",
    "weight": "double",
}
