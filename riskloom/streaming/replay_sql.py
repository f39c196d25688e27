"""DuckDB SQL equivalents of the ``replay`` module's output tables, computed in batch over the full logs."""

from riskloom.plans.ingest_sql import PARSED_LINES_CTE
from riskloom.plans.serving_sql import (
    MODELS_CTE,
    SCORED_BATCHES_CTE,
    SCORED_REQUESTS_CTE,
)

PREDICTIONS_SQL = f"WITH {MODELS_CTE}, {SCORED_REQUESTS_CTE} SELECT * EXCLUDE (sent_at, status) FROM answers WHERE status = 'ok'"

BATCH_RESPONSES_SQL = f"WITH {SCORED_BATCHES_CTE} SELECT * FROM responses"

LATEST_PREDICTIONS_SQL = f"""
    WITH {MODELS_CTE}, {SCORED_REQUESTS_CTE}
    SELECT customer_id, request_id, sent_at AT TIME ZONE 'UTC' AS sent_at, churn_probability, prediction, threshold
    FROM answers WHERE status = 'ok' AND customer_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sent_at DESC, request_id DESC) = 1
"""

HOURLY_SUMMARY_SQL = f"""
    WITH {MODELS_CTE}, {SCORED_REQUESTS_CTE}
    SELECT date_trunc('hour', sent_at AT TIME ZONE 'UTC') AS hour_start, count(*) AS n_requests,
           count(*) FILTER (status = 'ok') AS n_scored, coalesce(avg(CAST(prediction AS INT)), 0) AS churn_rate,
           coalesce(avg(churn_probability), 0) AS avg_probability
    FROM answers GROUP BY hour_start
"""

INGESTED_RECORDS_SQL = (
    f"WITH {PARSED_LINES_CTE} SELECT * EXCLUDE (line_no, delivered_at) FROM records"
)
