"""DuckDB SQL equivalents of the ``warehouse`` results. Split sizes are derived from the label counts alone."""

from riskloom.plans.common_sql import (
    AGE_GROUP_EXPR,
    FINITE_RAW_CTE,
    MISSING_FLAG_COLUMNS,
    TRAINING_ROWS_CTE,
)
from riskloom.plans.ingest_sql import PARSED_LINES_CTE


def _basis_points_sql(numerator: str, denominator: str) -> str:
    return f"CAST((20000 * {numerator} + {denominator}) // (2 * nullif({denominator}, 0)) AS INT)"


_VALID_RECORDS_CTE = f"{FINITE_RAW_CTE}, {TRAINING_ROWS_CTE}"

_SPLIT_COUNTS_CTE = """
    label_counts AS (SELECT seriousdlqin2yrs, count(*) AS c FROM kept GROUP BY ALL),
    quotas AS (
        SELECT unnest(['train', 'valid', 'test']) AS split, seriousdlqin2yrs,
               unnest([70 * c // 100, 85 * c // 100 - 70 * c // 100, c - 85 * c // 100]) AS n
        FROM label_counts
    ),
    split_counts AS (SELECT * FROM quotas WHERE n > 0)"""

_TOTAL_COUNT = "(SELECT count(*) FROM kept)"

CLEANED_VALUES = f"""
    WITH {_VALID_RECORDS_CTE}
    SELECT * EXCLUDE (id) REPLACE (
        coalesce(monthlyincome, (SELECT median(monthlyincome) FROM records)) AS monthlyincome,
        coalesce(numberofdependents, (SELECT median(numberofdependents) FROM records)) AS numberofdependents)
    FROM (SELECT *, {MISSING_FLAG_COLUMNS} FROM kept)
"""

CLEANING_OUTCOMES = f"""
    WITH {FINITE_RAW_CTE}
    SELECT CASE WHEN age IS NULL THEN 'age_missing'
                WHEN age < 18 OR age > 120 THEN 'age_out_of_range'
                WHEN seriousdlqin2yrs IS NULL THEN 'label_missing'
                WHEN seriousdlqin2yrs NOT IN (0, 1) THEN 'label_not_binary'
                ELSE 'kept' END AS outcome,
           count(*) AS n, count(*) - count(id) AS n_null_id, count(*) - count(monthlyincome) AS n_missing_income,
           count(*) - count(numberofdependents) AS n_missing_dependents
    FROM records GROUP BY outcome
"""

CLASS_BALANCE = f"""
    WITH {_VALID_RECORDS_CTE}, {_SPLIT_COUNTS_CTE}
    SELECT seriousdlqin2yrs, c AS n, CAST({_basis_points_sql("c", _TOTAL_COUNT)} * 0.01 AS DECIMAL(5, 2)) AS pct,
           CAST(row_number() OVER (ORDER BY seriousdlqin2yrs) AS INT) AS position
    FROM label_counts
"""

SPLIT_SIZES = f"""
    WITH {_VALID_RECORDS_CTE}, {_SPLIT_COUNTS_CTE}
    SELECT split, CAST(sum(n) AS BIGINT) AS n, CAST(row_number() OVER (ORDER BY split) AS INT) AS position
    FROM split_counts GROUP BY split
"""

SPLIT_CLASS_BALANCE = f"""
    WITH {_VALID_RECORDS_CTE}, {_SPLIT_COUNTS_CTE}
    SELECT *, CAST(row_number() OVER (ORDER BY split, seriousdlqin2yrs) AS INT) AS position FROM split_counts
"""

MISSING_RATES = f"""
    WITH {_VALID_RECORDS_CTE},
    gaps AS (SELECT count(*) AS n, n - count(monthlyincome) AS income, n - count(numberofdependents) AS dep FROM kept)
    SELECT CAST({_basis_points_sql("income", "n")} * 0.0001 AS DECIMAL(6, 4)) AS miss_income_rate,
           CAST({_basis_points_sql("dep", "n")} * 0.0001 AS DECIMAL(6, 4)) AS miss_dep_rate
    FROM gaps
"""

AGE_DISTRIBUTION = f"""
    WITH {_VALID_RECORDS_CTE}
    SELECT *, CAST(row_number() OVER (ORDER BY n DESC, age_group) AS INT) AS position
    FROM (SELECT {AGE_GROUP_EXPR} AS age_group, count(*) AS n FROM kept GROUP BY ALL)
"""

LOOKUP_COUNTS = f"""
    WITH {_VALID_RECORDS_CTE}, {_SPLIT_COUNTS_CTE}
    SELECT 'by_split' AS lookup, CAST(coalesce(sum(n), 0) AS BIGINT) AS n,
           CAST(coalesce(sum(n * seriousdlqin2yrs), 0) AS BIGINT) AS n_pos
    FROM split_counts WHERE split = 'train'
    UNION ALL SELECT 'by_label', count(*), count(*) FROM kept WHERE seriousdlqin2yrs = 1
    UNION ALL SELECT 'by_age_group', count(*), count(*) FILTER (seriousdlqin2yrs = 1) FROM kept WHERE age <= 24
"""

QUALITY_REPORTS = f"""
    WITH {PARSED_LINES_CTE}, {TRAINING_ROWS_CTE}, {_SPLIT_COUNTS_CTE},
    report_lines (report, item, n) AS (
        SELECT 'class_balance', CAST(seriousdlqin2yrs AS VARCHAR), c FROM label_counts
        UNION ALL SELECT 'split_sizes', split, CAST(sum(n) AS BIGINT) FROM split_counts GROUP BY split
        UNION ALL SELECT 'split_class_balance', split || '/' || seriousdlqin2yrs, n FROM split_counts
        UNION ALL SELECT 'age_distribution', {AGE_GROUP_EXPR}, count(*) FROM kept GROUP BY ALL
        UNION ALL SELECT 'missing_rates', 'monthlyincome', count(*) - count(monthlyincome) FROM kept
        UNION ALL SELECT 'missing_rates', 'numberofdependents', count(*) - count(numberofdependents) FROM kept
    )
    SELECT *, CAST({_basis_points_sql("n", _TOTAL_COUNT)}
                   * CASE report WHEN 'class_balance' THEN 0.01 WHEN 'missing_rates' THEN 0.0001 END
                   AS DECIMAL(7, 4)) AS measure
    FROM report_lines WHERE {_TOTAL_COUNT} > 0
"""
