"""DuckDB SQL equivalents of the ``training`` results that do not require a fitted model."""

from riskloom.plans.common_sql import (
    FINITE_FEATURES,
    FINITE_RAW_CTE,
    TRAINING_ROWS_CTE,
    format_each,
)
from riskloom.schemas.credit import FEATURES

_FEATURE_AND_VALUE = f"unnest({list(FEATURES)}) AS feature, unnest([{format_each('{0}::DOUBLE', FEATURES)}]) AS value"

WEEKLY_STABILITY = f"""
    WITH {FINITE_RAW_CTE}, {TRAINING_ROWS_CTE},
    past AS (SELECT {_FEATURE_AND_VALUE} FROM kept),
    recent AS (
        SELECT CAST(date_trunc('week', submitted_at AT TIME ZONE 'UTC') AS DATE) AS week_start, {_FEATURE_AND_VALUE}
        FROM (SELECT {FINITE_FEATURES} FROM credit_applications WHERE age BETWEEN 18 AND 120)
    ),
    ranked AS (
        SELECT feature, value AS cut, row_number() OVER (PARTITION BY feature ORDER BY value) AS rank,
            count(*) OVER (PARTITION BY feature) AS m
        FROM past WHERE value IS NOT NULL
    ),
    cuts AS (SELECT feature, list(cut) AS cuts FROM ranked, range(1, 10) t(k) WHERE rank = ceil(k * m / 10) GROUP BY 1),
    binned AS (
        SELECT feature, week_start,
            CASE WHEN value IS NULL THEN -1 ELSE coalesce(len([cut FOR cut IN cuts IF cut < value]), 0) END AS bin,
            count(*) AS n, n / sum(n) OVER (PARTITION BY feature, week_start) AS share
        FROM (FROM past UNION ALL BY NAME FROM recent) LEFT JOIN cuts USING (feature)
        GROUP BY feature, week_start, bin
    ),
    cells AS (SELECT DISTINCT feature, week_start, unnest(range(-1, 10)) AS bin FROM binned WHERE week_start NOTNULL),
    compared AS (
        SELECT feature, week_start, bin, coalesce(n, 0) AS n, greatest(share, 0.0001) AS a, greatest(usual, 0.0001) AS t
        FROM cells LEFT JOIN binned USING (feature, week_start, bin)
        LEFT JOIN (SELECT feature, bin, share AS usual FROM binned WHERE week_start IS NULL) USING (feature, bin)
    )
    SELECT feature, week_start, sum(n)::BIGINT AS n, (sum(n) FILTER (bin = -1))::BIGINT AS n_missing,
        CASE WHEN EXISTS (FROM kept) THEN sum((a - t) * ln(a / t)) END AS psi
    FROM compared GROUP BY feature, week_start
"""
