"""DuckDB SQL equivalents of the ``preprocessing`` queries."""

from riskloom.plans.common_sql import (
    FINITE_FEATURES,
    FINITE_RAW_CTE,
    TRAINING_ROWS_CTE,
    format_each,
)
from riskloom.schemas.credit import BOUND_PREFIXES, FEATURES, LOG_FEATURES

_INPUT_TABLES_CTE = f"{FINITE_RAW_CTE}, {TRAINING_ROWS_CTE}, applications AS (SELECT {FINITE_FEATURES} FROM credit_applications)"

_IMPUTED_INCOME = "* REPLACE (coalesce(monthlyincome, (SELECT median(monthlyincome) FROM records)) AS monthlyincome)"
_QUANTILES = ", ".join(
    f"quantile_cont({name}, 0.005) AS {prefix}_lo, quantile_cont({name}, 0.995) AS {prefix}_hi"
    for name, prefix in BOUND_PREFIXES.items()
)
_BOUNDS_CTE = (
    f"bounds AS (SELECT {_QUANTILES} FROM (SELECT {_IMPUTED_INCOME} FROM kept))"
)
_CLIPPED_COLUMNS = ", ".join(
    f"""CASE WHEN {name} IS NULL OR {name} < b.{prefix}_lo THEN b.{prefix}_lo
             WHEN {name} > b.{prefix}_hi THEN b.{prefix}_hi ELSE {name} END AS {name}"""
    for name, prefix in BOUND_PREFIXES.items()
)
_LOG_COLUMNS = ", ".join(
    f"if({name} > 0, ln(1 + {name}), 0) AS {feature}"
    for name, feature in LOG_FEATURES.items()
)
_IMPUTED_FEATURES = format_each(
    "coalesce(CAST({0} AS DOUBLE), (SELECT median({0}) FROM kept), 0) AS {0}", FEATURES
)
_SCALED_FEATURES = format_each(
    "({0} - (SELECT avg({0}) FROM filled)) / (SELECT if(min({0}) < max({0}), stddev_pop({0}), 1) FROM filled) AS {0}",
    FEATURES,
)

COLUMN_MEDIANS = f"""
    WITH {FINITE_RAW_CTE} SELECT median(monthlyincome) AS med_income, median(numberofdependents) AS med_dep FROM records
"""

CLIP_BOUNDS = f"WITH {_INPUT_TABLES_CTE}, {_BOUNDS_CTE} SELECT * FROM bounds"

CLIPPED_APPLICATIONS = f"""
    WITH {_INPUT_TABLES_CTE}, {_BOUNDS_CTE},
    bounded AS (SELECT {_IMPUTED_INCOME}, (SELECT bounds FROM bounds) AS b FROM applications)
    SELECT *, {_LOG_COLUMNS} FROM (SELECT application_id, {_CLIPPED_COLUMNS} FROM bounded)
"""

IMPUTED_APPLICATIONS = f"WITH {_INPUT_TABLES_CTE} SELECT application_id, {_IMPUTED_FEATURES} FROM applications"

SCALED_APPLICATIONS = f"""
    WITH {_INPUT_TABLES_CTE}, filled AS (SELECT {_IMPUTED_FEATURES} FROM kept)
    SELECT application_id, {_SCALED_FEATURES} FROM (SELECT application_id, {_IMPUTED_FEATURES} FROM applications)
"""

BALANCED_WEIGHTS = f"""
    WITH {FINITE_RAW_CTE}, {TRAINING_ROWS_CTE}
    SELECT id, seriousdlqin2yrs, count(*) OVER () / (2 * count(*) OVER (PARTITION BY seriousdlqin2yrs)) AS weight
    FROM kept
"""
