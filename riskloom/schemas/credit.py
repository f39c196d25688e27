"""Schemas for borrower records, the warehouse layers built from them, and external model scores."""

LABEL = "seriousdlqin2yrs"
UTILIZATION = "revolvingutilizationofunsecuredlines"
DEBT_RATIO = "debtratio"
INCOME = "monthlyincome"
DEPENDENTS = "numberofdependents"

# The ten model features, in source CSV column order.
FEATURE_TYPES = {
    UTILIZATION: "double",
    "age": "int",
    "numberoftime30_59dayspastduenotworse": "int",
    DEBT_RATIO: "double",
    INCOME: "double",
    "numberofopencreditlinesandloans": "int",
    "numberoftimes90dayslate": "int",
    "numberrealestateloansorlines": "int",
    "numberoftime60_89dayspastduenotworse": "int",
    DEPENDENTS: "double",
}
FEATURES = tuple(FEATURE_TYPES)

# Valid age range and the upper bound of each age band. All bounds are inclusive.
MIN_AGE, MAX_AGE = 18, 120
AGE_BANDS = {
    "18-24": 24,
    "25-34": 34,
    "35-44": 44,
    "45-54": 54,
    "55-64": 64,
    "65+": 200,
}

# Frequently null columns, mapped to their missing-value flags.
MISSING_FLAGS = {
    INCOME: "is_missing_monthlyincome",
    DEPENDENTS: "is_missing_numberofdependents",
}

# Clipping quantiles, bound column prefixes and log feature names for the long-tailed columns.
CLIP_QUANTILES = (0.005, 0.995)
BOUND_PREFIXES = {UTILIZATION: "ru", DEBT_RATIO: "dr", INCOME: "mi"}
LOG_FEATURES = {
    UTILIZATION: "log_revolvingutilization",
    DEBT_RATIO: "log_debtratio",
    INCOME: "log_monthlyincome",
}

# Source file and line number. Ids may be null or duplicated, so this is a record's only unique key.
LINEAGE_TYPES = {"file_name": "string", "line_no": "bigint"}
LINEAGE_COLUMNS = tuple(LINEAGE_TYPES)

_FLAG_TYPES = dict.fromkeys(MISSING_FLAGS.values(), "int")

HEADER_LINE = 1
LINES_SCHEMA = {**LINEAGE_TYPES, "delivered_at": "timestamp", "line_text": "string"}
REJECTED_LINES_SCHEMA = {
    **LINEAGE_TYPES,
    "reason": "string",
    "column_name": "string",
    "line_text": "string",
}
RECORD_SCHEMA = {"id": "bigint", LABEL: "int", **FEATURE_TYPES}
RAW_LAYER_SCHEMA = {**LINEAGE_TYPES, "delivered_at": "timestamp", **RECORD_SCHEMA}
CLEANED_LAYER_SCHEMA = {**RECORD_SCHEMA, **_FLAG_TYPES, "split": "string"}
CLIP_BOUNDS_SCHEMA = {
    f"{prefix}_{suffix}": "double"
    for prefix in BOUND_PREFIXES.values()
    for suffix in ("lo", "hi")
}
FEATURES_LAYER_SCHEMA = {
    "id": "bigint",
    "split": "string",
    LABEL: "int",
    "age_group": "string",
    "age": "int",
    **FEATURE_TYPES,
    **_FLAG_TYPES,
    LOG_FEATURES[INCOME]: "double",
    LOG_FEATURES[DEBT_RATIO]: "double",
    LOG_FEATURES[UTILIZATION]: "double",
}
PREPARED_DATA_SCHEMA = {
    LABEL: "int",
    **FEATURE_TYPES,
    "age_group": "string",
    **_FLAG_TYPES,
    "split": "string",
}

APPLICATION_KEY = ("application_id",)
APPLICATIONS_SCHEMA = {
    "application_id": "bigint",
    "submitted_at": "timestamp",
    LABEL: "int",
    **FEATURE_TYPES,
}
BUREAU_SCORES_SCHEMA = {
    "case_id": "bigint",
    "model_name": "string",
    "holdout": "string",
    "age_group": "string",
    "defaulted": "int",
    "score": "double",
}
