"""DuckDB SQL equivalents of the ``steps`` queries."""

from riskloom.plans.common_sql import (
    AGE_GROUP_EXPR,
    FINITE_RAW_CTE,
    MISSING_FLAG_COLUMNS,
    TRAINING_ROWS_CTE,
    format_each,
)
from riskloom.schemas.credit import MISSING_FLAGS

VALID_AGE_RECORDS = (
    f"WITH {FINITE_RAW_CTE} SELECT * FROM records WHERE age >= 18 AND age <= 120"
)

LABELLED_RECORDS = (
    f"WITH {FINITE_RAW_CTE} SELECT * FROM records WHERE seriousdlqin2yrs IN (0, 1)"
)

FEATURES_AND_LABEL = (
    f"WITH {FINITE_RAW_CTE}, {TRAINING_ROWS_CTE} SELECT * EXCLUDE (id) FROM kept"
)

MISSING_VALUE_FLAGS = (
    f"WITH {FINITE_RAW_CTE} SELECT id, {MISSING_FLAG_COLUMNS} FROM records"
)

IMPUTED_VALUES = f"""
    WITH {FINITE_RAW_CTE} SELECT id, {format_each("coalesce({0}, median({0}) OVER ()) AS {0}", MISSING_FLAGS)} FROM records
"""

AGE_BANDS = f"SELECT id, age, {AGE_GROUP_EXPR} AS age_group FROM credit_raw"
