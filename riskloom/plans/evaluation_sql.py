"""DuckDB reference queries for ``evaluation``. Metrics are computed from row-level ranks rather than a score curve."""

from riskloom.plans.common_sql import SWEEP_THRESHOLDS_EXPR

_VALID_SCORES_CTE = "usable AS (SELECT * FROM bureau_scores WHERE defaulted IN (0, 1) AND score BETWEEN 0 AND 1)"

_CONFUSION_COUNTS = """
    count(*) FILTER (score < threshold AND defaulted = 0) AS tn,
    count(*) FILTER (score >= threshold AND defaulted = 0) AS fp,
    count(*) FILTER (score < threshold AND defaulted = 1) AS fn,
    count(*) FILTER (score >= threshold AND defaulted = 1) AS tp"""

_PRECISION = "coalesce(tp / nullif(tp + fp, 0), 0)"
_RECALL = "coalesce(tp / nullif(tp + fn, 0), 0)"
_FPR = "coalesce(fp / nullif(fp + tn, 0), 0)"

_DEFAULT_THRESHOLD_CTE = (
    "decided AS (SELECT *, CAST(0.5 AS DOUBLE) AS threshold FROM usable)"
)

_DECISION_METRICS_CTE = f"""
    confusion AS (SELECT model_name, threshold, {_CONFUSION_COUNTS} FROM decided GROUP BY model_name, threshold),
    rates AS (
        SELECT model_name, threshold, age_group, count(*) AS n,
               count(*) FILTER (defaulted = 1) AS n_pos, count(*) FILTER (defaulted = 0) AS n_neg,
               avg(CAST(score >= threshold AS INT)) AS selection_rate,
               avg(CAST(score >= threshold AS INT)) FILTER (defaulted = 1) AS tpr,
               avg(CAST(score >= threshold AS INT)) FILTER (defaulted = 0) AS fpr
        FROM decided GROUP BY model_name, threshold, age_group
    ),
    gaps AS (
        SELECT model_name, threshold, max(selection_rate) - min(selection_rate) AS selection_rate_diff,
               min(selection_rate) / nullif(max(selection_rate), 0) AS selection_rate_ratio,
               max(tpr) - min(tpr) AS tpr_diff, max(fpr) - min(fpr) AS fpr_diff
        FROM rates GROUP BY model_name, threshold
    )"""

_RECALL_THRESHOLDS_CTE = """
    cutoffs AS (
        SELECT model_name, count(*) FILTER (defaulted = 1) AS n_pos,
               coalesce((list(score ORDER BY score DESC) FILTER (defaulted = 1))[(4 * n_pos + 4) // 5], 1) AS cutoff
        FROM usable WHERE holdout = 'valid' GROUP BY model_name
    )"""


def _build_decisions_cte(holdout: str) -> str:
    return f"""
    decided AS (
        SELECT *, coalesce(cutoff, 1) AS threshold
        FROM usable LEFT JOIN cutoffs USING (model_name) WHERE holdout = '{holdout}'
    )"""


def _build_metrics_cte(by: str) -> str:
    return f"""
    ranked AS (
        SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mid_rank, avg(defaulted) OVER falling AS hit_rate
        FROM usable
        WINDOW rising AS (PARTITION BY {by} ORDER BY score), falling AS (PARTITION BY {by} ORDER BY score DESC)
    ),
    metrics AS (
        SELECT {by}, count(*) FILTER (defaulted = 1) AS n_pos, count(*) FILTER (defaulted = 0) AS n_neg,
               (sum(mid_rank * defaulted) - n_pos * (n_pos + 1) / 2) / nullif(n_pos * n_neg, 0) AS roc_auc,
               avg(hit_rate) FILTER (defaulted = 1) AS pr_auc, avg((score - defaulted) ** 2) AS brier
        FROM ranked GROUP BY {by}
    )"""


INVALID_SCORES = """
    SELECT case_id, model_name,
           CASE WHEN score IS NULL OR isnan(score) THEN 'missing_score'
                WHEN score < 0 OR score > 1 THEN 'score_out_of_range'
                WHEN defaulted IS NULL THEN 'missing_label'
                WHEN defaulted NOT IN (0, 1) THEN 'bad_label' END AS reason
    FROM bureau_scores WHERE reason IS NOT NULL
"""

PRECISION_RECALL_CURVE = f"""
    WITH {_VALID_SCORES_CTE}
    SELECT DISTINCT model_name, score AS threshold,
           count(*) FILTER (defaulted = 1) OVER falling AS tp, count(*) FILTER (defaulted = 0) OVER falling AS fp,
           tp / (tp + fp) AS "precision",
           coalesce(tp / nullif(sum(defaulted) OVER (PARTITION BY model_name), 0), 0) AS recall
    FROM usable WINDOW falling AS (PARTITION BY model_name ORDER BY score DESC)
"""

RANKED_ROC_AUC = f"""
    WITH {_VALID_SCORES_CTE}, {_build_metrics_cte("holdout, model_name")}
    SELECT * EXCLUDE (pr_auc, brier), CAST(row_number() OVER best_first AS INT) AS position
    FROM metrics WINDOW best_first AS (PARTITION BY holdout ORDER BY roc_auc DESC NULLS LAST, model_name)
"""

AVERAGE_PRECISION = f"""
    WITH {_VALID_SCORES_CTE}, {_build_metrics_cte("holdout, model_name")}
    SELECT holdout, model_name, pr_auc AS average_precision, n_pos / (n_pos + n_neg) AS default_rate FROM metrics
"""

BRIER_SCORE = f"""
    WITH {_VALID_SCORES_CTE}, {_build_metrics_cte("holdout, model_name")} SELECT holdout, model_name, brier AS brier_score FROM metrics
"""

CONFUSION_MATRIX = f"""
    WITH {_VALID_SCORES_CTE}, {_DEFAULT_THRESHOLD_CTE} SELECT holdout, model_name, {_CONFUSION_COUNTS} FROM decided GROUP BY holdout, model_name
"""

DEFAULT_THRESHOLD_DECISIONS = f"""
    WITH {_VALID_SCORES_CTE}
    SELECT case_id, model_name, score, score >= 0.5 AS flagged_in_evaluation, score > 0.5 AS flagged_in_service
    FROM usable
"""

FULL_EVALUATION = f"""
    WITH {_VALID_SCORES_CTE}, {_build_metrics_cte("model_name")}, {_DEFAULT_THRESHOLD_CTE}, {_DECISION_METRICS_CTE}
    SELECT model_name, roc_auc, pr_auc, brier, threshold, tn, fp, fn, tp,
           {_PRECISION} AS "precision", {_RECALL} AS recall, {_FPR} AS fpr, coalesce(tn / nullif(n_neg, 0), 0) AS tnr,
           (tp + tn) / (n_pos + n_neg) AS accuracy, (recall + tnr) / 2 AS balanced_acc
    FROM metrics JOIN confusion USING (model_name)
"""

METRICS_BY_AGE_GROUP = f"""
    WITH {_VALID_SCORES_CTE}, {_build_metrics_cte("model_name, age_group")}
    SELECT model_name, age_group, n_pos + n_neg AS n, n_pos, roc_auc, pr_auc AS average_precision, brier AS brier_score
    FROM metrics
"""

RECALL_THRESHOLDS = f"""
    WITH {_VALID_SCORES_CTE}, {_RECALL_THRESHOLDS_CTE}, {_build_decisions_cte("valid")}, {_DECISION_METRICS_CTE}
    SELECT model_name, tp + fn AS n_pos, threshold, {_RECALL} AS recall, {_PRECISION} AS "precision" FROM confusion
"""

LEGACY_THRESHOLDS = f"""
    WITH {_VALID_SCORES_CTE},
    cases AS (SELECT *, min(score) OVER (PARTITION BY model_name) AS lowest FROM usable WHERE holdout = 'valid'),
    picked AS (
        SELECT model_name,
               if(5 * sum(defaulted) FILTER (score > lowest) >= 4 * nullif(sum(defaulted), 0), min(score), 1) AS helper
        FROM cases GROUP BY model_name
    )
    SELECT model_name, helper AS helper_threshold, CAST(1 AS DOUBLE) AS notebook_threshold,
           avg(CAST(score >= helper AS INT)) AS helper_selection_rate,
           avg(CAST(score >= 1 AS INT)) AS notebook_selection_rate
    FROM cases JOIN picked USING (model_name) GROUP BY model_name, helper
"""

GROUP_RATES = f"WITH {_VALID_SCORES_CTE}, {_DEFAULT_THRESHOLD_CTE}, {_DECISION_METRICS_CTE} SELECT * EXCLUDE (threshold) FROM rates"

RANKED_GROUP_RATES = f"""
    SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY n DESC, age_group NULLS LAST) AS INT) AS position
    FROM ({GROUP_RATES})
"""

FAIRNESS_GAPS = f"WITH {_VALID_SCORES_CTE}, {_DEFAULT_THRESHOLD_CTE}, {_DECISION_METRICS_CTE} SELECT * EXCLUDE (threshold) FROM gaps"

FAIRNESS_BY_THRESHOLD = f"""
    WITH {_VALID_SCORES_CTE}, decided AS (SELECT *, {SWEEP_THRESHOLDS_EXPR} AS threshold FROM usable), {_DECISION_METRICS_CTE}
    SELECT model_name, threshold, (tp + fp) / (tn + fp + fn + tp) AS selection_rate, {_RECALL} AS recall,
           selection_rate_diff, selection_rate_ratio, tpr_diff, fpr_diff
    FROM confusion JOIN gaps USING (model_name, threshold)
"""

FAIRNESS_AUDIT = f"""
    WITH {_VALID_SCORES_CTE}, {_RECALL_THRESHOLDS_CTE}, {_build_decisions_cte("test")}, {_DECISION_METRICS_CTE}
    SELECT model_name, threshold, tn + fp + fn + tp AS n_test, {_PRECISION} AS "precision", {_RECALL} AS recall,
           {_FPR} AS fpr, selection_rate_diff, selection_rate_ratio, tpr_diff, fpr_diff
    FROM confusion JOIN gaps USING (model_name, threshold)
"""
