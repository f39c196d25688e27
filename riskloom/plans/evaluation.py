"""Evaluate the performance, thresholds and age fairness of external models from their scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.decisions import exceeds_threshold, meets_threshold
from riskloom.operators.fairness import (
    DISPARITY_METRICS,
    GROUP_RATE_TYPES,
    compare_groups,
    count_decisions,
    count_decisions_by_threshold,
    with_group_rates,
)
from riskloom.operators.ordering import with_row_number
from riskloom.operators.ranking import (
    estimate_ranking_metrics,
    evaluate,
    compute_brier_score,
    precision_recall_curve,
    ranking_metrics,
    filter_invalid_scores,
)
from riskloom.operators.thresholds import (
    estimate_threshold,
    compute_legacy_thresholds,
    pick_threshold,
    evaluate_thresholds,
    with_threshold,
)
from riskloom.plans.datasets import bureau_scores
from riskloom.schemas.service import DEFAULT_THRESHOLD, SWEEP_THRESHOLDS
from riskloom.sources.inputs import read_input

BY_MODEL = ("model_name",)
BY_MODEL_AND_AGE = ("model_name", "age_group")
BY_HOLDOUT_AND_MODEL = ("holdout", "model_name")


def validate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions with a missing or invalid probability or label. All metrics exclude these rows."""
    invalid_scores = filter_invalid_scores(
        read_input(spark, data_dir, "bureau_scores"), label="defaulted"
    )
    return invalid_scores.select("case_id", "model_name", "reason")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's precision and recall at every distinct score."""
    return precision_recall_curve(bureau_scores(spark, data_dir), BY_MODEL)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact ROC-AUC per model and holdout set, and rank the models within each set."""
    metrics = ranking_metrics(
        bureau_scores(spark, data_dir), BY_HOLDOUT_AND_MODEL
    ).drop("pr_auc", "brier")
    return with_row_number(
        metrics, F.desc_nulls_last("roc_auc"), "model_name", within=["holdout"]
    )


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact average precision per model and holdout set, with the default rate as the random baseline."""
    default_rate = F.col("n_pos") / (F.col("n_pos") + F.col("n_neg"))
    return ranking_metrics(bureau_scores(spark, data_dir), BY_HOLDOUT_AND_MODEL).select(
        *BY_HOLDOUT_AND_MODEL,
        F.col("pr_auc").alias("average_precision"),
        default_rate.alias("default_rate"),
    )


def brier_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Brier score (mean squared error of the probabilities) per model and holdout set."""
    return compute_brier_score(bureau_scores(spark, data_dir), BY_HOLDOUT_AND_MODEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix per model and holdout set at threshold 0.5."""
    return count_decisions(bureau_scores(spark, data_dir), BY_HOLDOUT_AND_MODEL)


def threshold_decision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each score's evaluation and serving decisions at threshold 0.5. They differ only at exactly 0.5."""
    score = F.col("score")
    return bureau_scores(spark, data_dir).select(
        "case_id",
        "model_name",
        score,
        meets_threshold(score, DEFAULT_THRESHOLD).alias("flagged_in_evaluation"),
        exceeds_threshold(score, DEFAULT_THRESHOLD).alias("flagged_in_service"),
    )


def evaluate_at_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's ranking metrics, plus its confusion matrix and derived rates at threshold 0.5."""
    return evaluate(bureau_scores(spark, data_dir), by=BY_MODEL)


def metrics_by_age_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranking and calibration metrics per model and age group."""
    return ranking_metrics(bureau_scores(spark, data_dir), BY_MODEL_AND_AGE).select(
        *BY_MODEL_AND_AGE,
        (F.col("n_pos") + F.col("n_neg")).alias("n"),
        "n_pos",
        "roc_auc",
        F.col("pr_auc").alias("average_precision"),
        F.col("brier").alias("brier_score"),
    )


def approx_ranking_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC-AUC within 0.001 and average precision within 0.005, without the exact curve."""
    return estimate_ranking_metrics(bureau_scores(spark, data_dir), BY_MODEL)


def threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each model's highest threshold that achieves 80% recall on the validation set."""
    validation_scores = bureau_scores(spark, data_dir, "valid")
    return evaluate_thresholds(
        validation_scores, pick_threshold(validation_scores, by=BY_MODEL), BY_MODEL
    )


def approx_threshold_for_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cheaply estimate each model's 80%-recall threshold. Approximation error can only increase recall."""
    validation_scores = bureau_scores(spark, data_dir, "valid")
    return evaluate_thresholds(
        validation_scores, estimate_threshold(validation_scores, by=BY_MODEL), BY_MODEL
    ).drop("precision")


def threshold_for_recall_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reproduce each model's thresholds from the two legacy implementations, to reconcile old reports."""
    return compute_legacy_thresholds(
        bureau_scores(spark, data_dir, "valid"), by=BY_MODEL
    )


def group_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute selection, true positive and false positive rates per model and age group, ranked largest group first."""
    rates = with_group_rates(
        count_decisions(bureau_scores(spark, data_dir), BY_MODEL_AND_AGE)
    )
    report = rates.select(*BY_MODEL_AND_AGE, *GROUP_RATE_TYPES)
    return with_row_number(
        report, F.desc("n"), F.asc_nulls_last("age_group"), within=BY_MODEL
    )


def disparity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's four disparity metrics across age groups at threshold 0.5."""
    counts = count_decisions(bureau_scores(spark, data_dir), BY_MODEL_AND_AGE)
    return compare_groups(counts, BY_MODEL).select("model_name", *DISPARITY_METRICS)


def fairness_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sweep thresholds to show each model's trade-off between recall and the disparity metrics."""
    counts = count_decisions_by_threshold(
        bureau_scores(spark, data_dir), BY_MODEL_AND_AGE, SWEEP_THRESHOLDS
    )
    by = ["model_name", "threshold"]
    return compare_groups(counts, by).select(
        *by, "selection_rate", "recall", *DISPARITY_METRICS
    )


def threshold_fairness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each model's test performance and age fairness at the 80%-recall threshold from its validation set."""
    thresholds = pick_threshold(bureau_scores(spark, data_dir, "valid"), by=BY_MODEL)
    test_scores = with_threshold(
        bureau_scores(spark, data_dir, "test"), thresholds, BY_MODEL
    )
    by = ["model_name", "threshold"]
    counts = count_decisions(test_scores, [*by, "age_group"], F.col("threshold"))
    return compare_groups(counts, by).select(
        *by,
        F.col("n").alias("n_test"),
        "precision",
        "recall",
        "fpr",
        *DISPARITY_METRICS,
    )
