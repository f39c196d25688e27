"""DuckDB SQL equivalents of the ``preparation`` queries, excluding the random split."""

from riskloom.plans.common_sql import AGE_GROUP_EXPR, MISSING_FLAG_COLUMNS
from riskloom.plans.ingest_sql import PARSED_LINES_CTE

_PREPARED_CTE = f"""{PARSED_LINES_CTE},
    prepared AS (
        SELECT * EXCLUDE (id, delivered_at), {AGE_GROUP_EXPR} AS age_group, {MISSING_FLAG_COLUMNS}
        FROM records WHERE age >= 18 AND age <= 120
    )"""

PREPARED_VALUES = (
    f"WITH {_PREPARED_CTE} SELECT * EXCLUDE (file_name, line_no) FROM prepared"
)

FIRST_FIVE_RECORDS = f"""
    WITH {_PREPARED_CTE}
    SELECT CAST(row_number() OVER (ORDER BY file_name, line_no) AS INT) AS position, * FROM prepared
    QUALIFY position <= 5
"""
