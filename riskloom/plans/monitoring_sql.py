"""DuckDB SQL equivalents of the ``monitoring`` queries."""

from riskloom.plans.common_sql import SWEEP_THRESHOLDS_EXPR
from riskloom.plans.serving_sql import (
    REQUEST_BODIES_CTE,
    VALIDATED_REQUESTS_CTE,
    DECLARED_PROBABILITY,
    MODELS_CTE,
    SCORED_BATCHES_CTE,
    SCORED_PROFILES_CTE,
    SCORED_REQUESTS_CTE,
    log_odds,
)
from riskloom.schemas.service import DECLARED_FIELDS, EXTRA_FIELDS, OPTIONAL_FIELDS

_OK_PROFILES_CTE = f"{MODELS_CTE}, {SCORED_PROFILES_CTE}, ok AS (SELECT * FROM profiles WHERE status = 'ok')"

_CORRELATION_COLUMNS = [
    *(field.lower() for field in DECLARED_FIELDS + EXTRA_FIELDS),
    "threshold",
]

PREDICTIONS_WITH_INPUTS = f"""
    WITH {SCORED_BATCHES_CTE}
    SELECT batch_id, position, customer_id, tenure, satisfactionscore, complain, churn_probability, prediction
    FROM scored
"""

SCORE_DISTRIBUTION = f"""
    WITH {SCORED_BATCHES_CTE}
    SELECT count(*) AS n, avg(p) AS mean_score, median(p) AS median_score, min(p) AS min_score, max(p) AS max_score,
           stddev_samp(p) AS std_score
    FROM (SELECT churn_probability AS p FROM scored)
"""

FEATURE_CORRELATIONS = f"""
    WITH {_OK_PROFILES_CTE},
    pairs AS (
        SELECT unnest({_CORRELATION_COLUMNS}) AS feature, unnest([{", ".join(_CORRELATION_COLUMNS)}]) AS x, churn_probability
        FROM (SELECT *, CAST(0.5 AS DOUBLE) AS threshold FROM ok)
    )
    SELECT feature, count(x) AS n, nullif(corr(x, churn_probability), 'NaN') AS correlation
    FROM (SELECT unnest({_CORRELATION_COLUMNS}) AS feature) LEFT JOIN pairs USING (feature) GROUP BY feature
"""

DECISIONS_BY_THRESHOLD = f"""
    WITH {_OK_PROFILES_CTE}
    SELECT *, churn_probability > threshold AS prediction
    FROM (SELECT customer_id, {SWEEP_THRESHOLDS_EXPR} AS threshold, churn_probability FROM ok)
"""

DECLARED_ONLY_GAP = f"""
    WITH {_OK_PROFILES_CTE}
    SELECT customer_id, churn_probability AS full_probability, {DECLARED_PROBABILITY} AS declared_probability,
           (full_probability > 0.5) <> (declared_probability > 0.5) AS flipped
    FROM ok WHERE complain <> -1
"""

VERSION_COMPARISON = f"""
    WITH {_OK_PROFILES_CTE},
    rescored AS (
        SELECT model.model_version, churn_probability AS now, 1 / (1 + exp(-({log_odds("model.weights")}))) AS p
        FROM (SELECT *, unnest((SELECT list(models) FROM models)) AS model FROM ok)
    )
    SELECT model_version, count(p) AS total_customers, coalesce(avg(CAST(p > 0.5 AS INT)), 0) AS churn_rate,
           coalesce(avg(p), 0) AS avg_probability, count(*) FILTER (p > 0.5 AND now <= 0.5) AS n_newly_flagged,
           count(*) FILTER (p <= 0.5 AND now > 0.5) AS n_newly_cleared
    FROM models LEFT JOIN rescored USING (model_version) GROUP BY model_version
"""

REQUEST_PROFILE_COMPARISON = f"""
    WITH {_OK_PROFILES_CTE}, {SCORED_REQUESTS_CTE}
    SELECT request_id, customer_id, answers.churn_probability AS request_probability,
           ok.churn_probability AS profile_probability,
           (request_probability > threshold) = (profile_probability > threshold) AS agrees
    FROM answers LEFT JOIN ok USING (customer_id) WHERE answers.status = 'ok'
"""

FEATURE_COVERAGE = f"""
    WITH {REQUEST_BODIES_CTE},
    advertised (name, role) AS (
        SELECT unnest({list(DECLARED_FIELDS + EXTRA_FIELDS)}), 'required'
        UNION ALL SELECT unnest({list(OPTIONAL_FIELDS)}), 'optional'
    ),
    used AS (
        SELECT feature_name AS name, weight FROM model_terms
        WHERE model_version = '1.0.0' AND feature_name <> '(intercept)'
    ),
    carried AS (SELECT name, count(content) AS n FROM members GROUP BY name),
    objects AS (SELECT count(*) FROM requests WHERE is_object)
    SELECT name AS feature, coalesce(role, 'unlisted') AS role, weight IS NOT NULL AS in_model,
           (FROM objects) AS n_requests, (FROM objects) - coalesce(n, 0) AS n_lacking
    FROM advertised FULL JOIN used USING (name) LEFT JOIN carried USING (name)
"""

STATUS_COUNTS = f"""
    WITH {VALIDATED_REQUESTS_CTE}
    SELECT caller_name, CAST(sent_at AT TIME ZONE 'UTC' AS DATE) AS sent_on, count(*) AS n_requests,
           count(*) FILTER (status = 'ok') AS n_ok, count(*) FILTER (status = 'invalid_body') AS n_invalid_body,
           count(*) FILTER (status = 'bad_threshold') AS n_bad_threshold,
           count(*) FILTER (status = 'scoring_error') AS n_scoring_error
    FROM checked GROUP BY ALL
"""

LATENCY_SUMMARY = """
    SELECT model_version, batch_size, count(*) AS n, avg(duration_ms) AS mean_ms,
           quantile_cont(duration_ms, 0.95) AS p95_ms, min(duration_ms) AS min_ms, max(duration_ms) AS max_ms
    FROM (SELECT DISTINCT * FROM inference_timings WHERE isfinite(duration_ms)) GROUP BY ALL
"""
