"""Shared DuckDB SQL fragments."""

from collections.abc import Iterable

from riskloom.schemas.credit import FEATURE_TYPES

DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format a SQL template with each name in place of ``{0}`` and join the results."""
    return separator.join(template.format(name) for name in names)


def finite_columns(columns: Iterable[str]) -> str:
    """Build a select list that replaces NaN and infinite values in the given columns with null."""
    return format_each("CASE WHEN isfinite({0}) THEN {0} END AS {0}", columns)


AGE_GROUP_EXPR = """
    CASE WHEN age BETWEEN 18 AND 24 THEN '18-24'
         WHEN age BETWEEN 25 AND 34 THEN '25-34'
         WHEN age BETWEEN 35 AND 44 THEN '35-44'
         WHEN age BETWEEN 45 AND 54 THEN '45-54'
         WHEN age BETWEEN 55 AND 64 THEN '55-64'
         WHEN age BETWEEN 65 AND 200 THEN '65+'
    END"""

MISSING_FLAG_COLUMNS = format_each(
    "CAST({0} IS NULL AS INT) AS is_missing_{0}",
    ["monthlyincome", "numberofdependents"],
)

FINITE_FEATURES = f"* REPLACE ({finite_columns(name for name, data_type in FEATURE_TYPES.items() if data_type == 'double')})"

FINITE_RAW_CTE = f"records AS (SELECT {FINITE_FEATURES} FROM credit_raw)"

TRAINING_ROWS_CTE = "kept AS (SELECT * FROM records WHERE age >= 18 AND age <= 120 AND seriousdlqin2yrs IN (0, 1))"

SWEEP_THRESHOLDS_EXPR = "unnest([0.3, 0.4, 0.5, 0.6, 0.7]::DOUBLE[])"
