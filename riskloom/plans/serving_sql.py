"""DuckDB SQL equivalents of the ``serving`` queries, excluding the scoring timestamp."""

from riskloom.functions.customers import UNDEFINED_RATIO_ERROR
from riskloom.plans.common_sql import DECIMAL_PATTERN, format_each, finite_columns
from riskloom.schemas.service import DECLARED_FIELDS, FIELDS, OPTIONAL_FIELDS

_COLUMNS = [field.lower() for field in FIELDS]
_DECLARED_COLUMNS = [field.lower() for field in DECLARED_FIELDS]

_IS_VALID = f"""({format_each("{0} IS NOT NULL", _DECLARED_COLUMNS, " AND ")}
    AND satisfactionscore BETWEEN 1 AND 5 AND citytier BETWEEN 1 AND 3)"""


def log_odds(weights: str) -> str:
    """Build the SQL log-odds expression over all fields, given a SQL map from feature name to weight."""
    return f"coalesce({weights}['(intercept)'], 0) + " + format_each(
        f"coalesce({weights}['{{0}}'] * {{0}}, 0)", FIELDS, " + "
    )


MODELS_CTE = """
    models AS (SELECT model_version, map(list(feature_name), list(weight)) AS weights FROM model_terms GROUP BY ALL)"""

_SERVING_WEIGHTS = "(SELECT weights FROM models WHERE model_version = '1.0.0') AS w"

DECLARED_PROBABILITY = f"""1 / (1 + exp(-(
    coalesce(w['(intercept)'], 0) + {format_each("coalesce(w['{0}'], 0) * {0}", DECLARED_FIELDS, " + ")}
    + coalesce(w['SatisfactionComplainRatio'], 0) * satisfactionscore / nullif(complain + 1, 0))))"""

_STORED_FEATURES_CTE = (
    f"stored AS (SELECT customer_id, {finite_columns(_COLUMNS)} FROM customer_features)"
)

_DERIVED_FEATURES_CTE = f"""{_STORED_FEATURES_CTE},
    derived AS (
        SELECT * REPLACE (
            coalesce(avgorderspermonth, ordercount / if(tenure > 0, tenure, NULL), 0) AS avgorderspermonth,
            coalesce(avgcashbackperorder, cashbackamount / if(ordercount > 0, ordercount, NULL), 0)
                AS avgcashbackperorder,
            coalesce(engagementscore, hourspendonapp * ordercount, 0) AS engagementscore,
            coalesce(satisfactioncomplainratio, coalesce(satisfactionscore, 0) / nullif(coalesce(complain, 0) + 1, 0))
                AS satisfactioncomplainratio)
        FROM stored
    )"""

SCORED_PROFILES_CTE = f"""{_DERIVED_FEATURES_CTE},
    profiles AS (
        SELECT *, {log_odds("w")} AS z,
               CASE WHEN NOT {_IS_VALID} THEN 'invalid'
                    WHEN satisfactioncomplainratio IS NULL OR NOT isfinite(z) THEN 'scoring_error'
                    ELSE 'ok' END AS status,
               CASE WHEN status = 'ok' THEN 1 / (1 + exp(-z)) END AS churn_probability
        FROM (SELECT *, {_SERVING_WEIGHTS} FROM derived)
    )"""

# DuckDB's JSON parser accepts NaN, Infinity and trailing commas, so check for them outside string literals.
REQUEST_BODIES_CTE = r"""
    requests AS (
        SELECT DISTINCT *,
               coalesce(json_valid(body_text) AND regexp_matches(body_text, '^\s*\{') AND NOT regexp_matches(
                   regexp_replace(body_text, '"([^"\\]|\\.)*"', '0', 'g'), '(?i)nan|inf|,\s*[\]}]'), false) AS is_object
        FROM predict_requests
    ),
    members AS (
        SELECT request_id, member.key AS name, last(member.value ->> '$' ORDER BY member.id) AS content
        FROM requests, json_each(if(is_object, body_text, NULL)) AS member GROUP BY ALL
    )"""

_PARSE_NUMBER_EXPR = rf"""
    CASE WHEN regexp_full_match(content, '\s*{DECIMAL_PATTERN}\s*') AND isfinite(try_cast(content AS DOUBLE))
         THEN try_cast(content AS DOUBLE) END"""

_JSON_FIELD_COLUMNS = ", ".join(
    f"max({_PARSE_NUMBER_EXPR}) FILTER (name = '{field}') AS {field.lower()}"
    for field in FIELDS
)

_PARSED_REQUESTS_CTE = f"""{REQUEST_BODIES_CTE},
    parsed AS (
        SELECT * FROM requests
        LEFT JOIN (SELECT request_id, {_JSON_FIELD_COLUMNS} FROM members GROUP BY request_id) USING (request_id)
    )"""

VALIDATED_REQUESTS_CTE = f"""{_PARSED_REQUESTS_CTE},
    checked AS (
        SELECT *, CASE WHEN NOT {_IS_VALID} THEN 'invalid_body'
                       WHEN threshold NOT BETWEEN 0 AND 1 THEN 'bad_threshold'
                       WHEN complain = -1 THEN 'scoring_error'
                       ELSE 'ok' END AS status
        FROM parsed
    )"""

SCORED_REQUESTS_CTE = f"""{VALIDATED_REQUESTS_CTE},
    answers AS (
        SELECT request_id, customer_id, sent_at, status,
               CASE WHEN status = 'ok' THEN {DECLARED_PROBABILITY} END AS churn_probability,
               churn_probability > coalesce(threshold, 0.5) AS prediction,
               CASE WHEN status = 'ok' THEN coalesce(threshold, 0.5) END AS threshold, '1.0.0' AS model_version
        FROM (SELECT *, {_SERVING_WEIGHTS} FROM checked)
    )"""

_BATCH_MEMBERS_CTE = f"""
    batches AS (SELECT DISTINCT ON (batch_id) * FROM batch_requests),
    listed AS (
        SELECT batch_id, generate_subscripts(customers, 1) - 1 AS position, unnest(customers, recursive := true),
               unnest(customer_ids[1 : len(customers)]) AS customer_id
        FROM batches
    ),
    members AS (
        SELECT batch_id, CAST(position AS INT) AS position, customer_id, {finite_columns(_DECLARED_COLUMNS)} FROM listed
    )"""

_BATCH_VALIDATION_CTE = f"""{_BATCH_MEMBERS_CTE},
    invalid AS (SELECT batch_id, count(*) AS n, min(position) AS first FROM members WHERE NOT {_IS_VALID} GROUP BY ALL),
    verdicts AS (
        SELECT batch_id,
               CASE WHEN customers IS NULL OR n > 0 OR list_count(customer_ids) < len(customer_ids) THEN 'invalid_body'
                    WHEN threshold NOT BETWEEN 0 AND 1 THEN 'bad_threshold'
                    WHEN len(customer_ids) NOT IN (0, len(customers)) THEN 'id_mismatch'
                    ELSE 'ok' END AS verdict,
               CAST(coalesce(len(customers), 0) AS INT) AS n_customers, CAST(coalesce(n, 0) AS INT) AS n_invalid,
               first AS first_invalid, coalesce(threshold, 0.5) AS threshold
        FROM batches LEFT JOIN invalid USING (batch_id)
    ),
    accepted AS (SELECT batch_id, threshold FROM verdicts WHERE verdict = 'ok')"""

SCORED_BATCHES_CTE = f"""{MODELS_CTE}, {_BATCH_VALIDATION_CTE},
    scored AS (
        SELECT * EXCLUDE (w), {DECLARED_PROBABILITY} AS churn_probability, churn_probability > threshold AS prediction
        FROM (SELECT *, {_SERVING_WEIGHTS} FROM members JOIN accepted USING (batch_id) WHERE complain <> -1)
    ),
    responses AS (
        SELECT batch_id, threshold,
               coalesce(list(struct_pack(customer_id, churn_probability, prediction) ORDER BY position)
                        FILTER (position IS NOT NULL), []) AS predictions,
               count(position) AS total_customers, coalesce(avg(CAST(prediction AS INT)), 0) AS churn_rate,
               coalesce(avg(churn_probability), 0) AS avg_probability
        FROM accepted LEFT JOIN scored USING (batch_id, threshold) GROUP BY batch_id, threshold
    )"""

PROFILE_PREDICTIONS = f"""
    WITH {MODELS_CTE}, {SCORED_PROFILES_CTE}
    SELECT customer_id, status, churn_probability, churn_probability > 0.5 AS prediction,
           CAST(0.5 AS DOUBLE) AS threshold, '1.0.0' AS model_version
    FROM profiles
"""

DERIVED_FEATURES = f"""
    WITH {_DERIVED_FEATURES_CTE}
    SELECT customer_id, {format_each("{0}", OPTIONAL_FIELDS).lower()}, satisfactioncomplainratio IS NULL AS failed FROM derived
"""

ALIGNED_FEATURES = f"""
    WITH {_STORED_FEATURES_CTE},
    layouts AS (
        SELECT model_version, coalesce(list(feature_name ORDER BY term_no, feature_name)
                                       FILTER (feature_name <> '(intercept)'), []) AS names
        FROM model_terms GROUP BY model_version
    ),
    aligned AS (
        SELECT customer_id, layout.model_version, list_transform(
            layout.names, lambda name: CASE name {format_each("WHEN '{0}' THEN {0}", FIELDS, " ")} END) AS found
        FROM (SELECT *, unnest((SELECT list(layouts) FROM layouts)) AS layout FROM stored)
    )
    SELECT customer_id, model_version, list_transform(found, lambda x: coalesce(x, 0)) AS feature_values,
           CAST(len(found) - list_count(found) AS INT) AS n_filled
    FROM aligned
"""

TYPED_BODIES = f"WITH {_PARSED_REQUESTS_CTE} SELECT request_id, is_object, {', '.join(_COLUMNS)} FROM parsed"

REQUEST_VALIDATION_ERRORS = f"""
    WITH {REQUEST_BODIES_CTE},
    expected AS (SELECT request_id, unnest({list(DECLARED_FIELDS)}) AS name FROM requests WHERE is_object),
    found AS (SELECT *, {_PARSE_NUMBER_EXPR} AS number FROM expected LEFT JOIN members USING (request_id, name))
    SELECT request_id, name AS field,
           CASE WHEN content IS NULL THEN 'missing'
                WHEN number IS NULL THEN 'not_a_number'
                WHEN name = 'CityTier' AND number NOT BETWEEN 1 AND 3 THEN 'out_of_range'
                WHEN name = 'SatisfactionScore' AND number NOT BETWEEN 1 AND 5 THEN 'out_of_range' END AS error
    FROM found WHERE error IS NOT NULL
    UNION ALL SELECT request_id, 'body', 'malformed' FROM requests WHERE NOT is_object
    UNION ALL SELECT request_id, 'threshold', 'out_of_range' FROM requests WHERE threshold NOT BETWEEN 0 AND 1
"""

REQUEST_RESPONSES = (
    f"WITH {MODELS_CTE}, {SCORED_REQUESTS_CTE} SELECT * EXCLUDE (sent_at) FROM answers"
)

BATCH_VALIDATION_RESULTS = (
    f"WITH {_BATCH_VALIDATION_CTE} SELECT * EXCLUDE (threshold) FROM verdicts"
)

BATCH_MEMBERS = f"WITH {_BATCH_MEMBERS_CTE} SELECT * FROM members"

FAILED_MEMBERS = f"""
    WITH {_BATCH_VALIDATION_CTE}
    SELECT batch_id, position, customer_id,
           CAST(count(*) FILTER (complain <> -1) OVER (PARTITION BY batch_id) AS INT) AS n_scored,
           '{UNDEFINED_RATIO_ERROR}' AS error
    FROM members JOIN accepted USING (batch_id) QUALIFY complain = -1
"""

MEMBER_PREDICTIONS = f"""
    WITH {SCORED_BATCHES_CTE}
    SELECT batch_id, position, customer_id, churn_probability, prediction, threshold, '1.0.0' AS model_version
    FROM scored
"""

BATCH_SUMMARIES = f"WITH {SCORED_BATCHES_CTE} SELECT * EXCLUDE (threshold, predictions) FROM responses"

MODEL_CARDS = """
    SELECT 'Customer Churn Predictor' AS model_name, model_version, model_version = '1.0.0' AS in_service,
           'logistic_regression' AS model_type, 'unknown' AS training_date,
           CAST(count(*) FILTER (feature_name <> '(intercept)') AS INT) AS feature_count,
           coalesce(list(feature_name ORDER BY term_no, feature_name) FILTER (feature_name <> '(intercept)'), [])
               AS feature_names,
           CAST(map() AS MAP(VARCHAR, DOUBLE)) AS performance
    FROM model_terms GROUP BY model_version
"""
