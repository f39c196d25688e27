"""End-to-end model training and evaluation pipelines, from source CSV files to reports."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import run_concurrently
from riskloom.functions.borrowers import is_usable_age
from riskloom.functions.decisions import CONFUSION_COUNTS, meets_threshold
from riskloom.models.logistic import LogisticModel, fit_logistic
from riskloom.models.selection import to_scores, compare_candidates
from riskloom.models.store import load_model, load_threshold, save_model
from riskloom.models.trees import fit_gradient_boosting, fit_random_forest
from riskloom.operators.cleaning import flag_missing, filter_labelled
from riskloom.operators.fairness import (
    DISPARITY_METRICS,
    GROUP_RATE_TYPES,
    compare_groups,
    count_decisions,
    with_group_rates,
)
from riskloom.operators.ordering import with_row_number
from riskloom.operators.ranking import (
    curve_metric_aggs,
    evaluate_curve,
    build_score_curve,
)
from riskloom.operators.splitting import SEED, hold_out
from riskloom.operators.thresholds import (
    FALLBACK_THRESHOLD,
    TARGET_RECALL,
    recall_threshold_aggs,
)
from riskloom.plans.datasets import load_applications, load_delivered_lines
from riskloom.plans.preparation import modelling_records, split_for_modelling
from riskloom.schemas.credit import FEATURES, LABEL, MISSING_FLAGS, LINEAGE_COLUMNS
from riskloom.sources.scratch import materialize, make_scratch_folder, scratch_scope
from riskloom.sources.table import overwrite_table

BASELINE_FEATURES = (*FEATURES, *MISSING_FLAGS.values())


class FinalReport(NamedTuple):
    """Final model test results: an ``evaluation`` row, rates for the ``age_groups`` and a row of fairness ``gaps``."""

    evaluation: DataFrame
    age_groups: DataFrame
    gaps: DataFrame


def train_baseline(
    lines: DataFrame,
    model_folder: str,
    target_recall: float = TARGET_RECALL,
    seed: int = SEED,
) -> DataFrame:
    """Fit and save a logistic model with missing-value flags. Return its metrics and target-recall threshold."""
    labelled_df = _prepare_labelled_data(lines, seed)
    train_df = _filter_splits(labelled_df, "train")
    model = fit_logistic(train_df, BASELINE_FEATURES)
    save_model(lines.sparkSession, model, model_folder)

    holdout_scores = _score_holdout(model, labelled_df)
    split_metrics = (
        build_score_curve(holdout_scores, ["split"])
        .groupBy("split")
        .agg(*curve_metric_aggs(), *recall_threshold_aggs(target_recall))
    )

    def get_metric(split: str, metric: Column) -> Column:
        return F.max(F.when(F.col("split") == split, metric))

    row_count = F.col("n_pos") + F.col("n_neg")
    roc_auc = F.col("roc_auc")
    return split_metrics.agg(
        F.lit(train_df.count()).cast("bigint").alias("n_train"),
        F.zeroifnull(get_metric("valid", row_count)).alias("n_valid"),
        F.zeroifnull(get_metric("test", row_count)).alias("n_test"),
        F.lit(len(BASELINE_FEATURES)).alias("feature_count"),
        get_metric("valid", roc_auc).alias("roc_auc_valid"),
        get_metric("test", roc_auc).alias("roc_auc_test"),
        get_metric("test", F.when(roc_auc.isNotNull(), F.col("pr_auc"))).alias(
            "pr_auc_test"
        ),
        get_metric("test", F.col("brier")).alias("brier_test"),
        F.coalesce(
            get_metric("valid", F.col("threshold")), F.lit(FALLBACK_THRESHOLD)
        ).alias("threshold"),
        F.zeroifnull(get_metric("valid", F.col("recall"))).alias("recall_valid"),
    )


def rank_models(lines: DataFrame, seed: int = SEED) -> DataFrame:
    """Fit logistic regression, random forest and gradient boosting on one 80/20 split and rank by test ROC-AUC."""
    labelled_df = hold_out(
        materialize(filter_labelled(modelling_records(lines))),
        LABEL,
        LINEAGE_COLUMNS,
        seed=seed,
    )
    train_df = _filter_splits(labelled_df, "train")
    test_df = _filter_splits(labelled_df, "test")
    models = run_concurrently(
        lines.sparkSession,
        lambda: fit_logistic(train_df),
        lambda: fit_random_forest(train_df, seed=seed),
        lambda: fit_gradient_boosting(train_df, seed=seed),
    )
    report = compare_candidates(
        {model.kind: model.predict(test_df) for model in models}, "model"
    ).select(
        "model",
        F.lit(train_df.count()).cast("bigint").alias("n_train"),
        F.col("n").alias("n_test"),
        "roc_auc",
    )
    return with_row_number(report, F.desc_nulls_last("roc_auc"), "model")


def evaluate_final_model(
    lines: DataFrame,
    output: str,
    target_recall: float = TARGET_RECALL,
    seed: int = SEED,
) -> FinalReport:
    """Fit on the training set, tune the threshold on the validation set, and evaluate test performance and fairness.

    The ``model``, its threshold and the three report tables are written under ``output``.
    """
    with scratch_scope(lines.sparkSession):
        holdout_scores, curve, threshold = _fit_and_save_final_model(
            lines, f"{output}/model", target_recall, seed
        )
        decision_counts = count_decisions(
            _filter_splits(holdout_scores, "test"), ["age_group"], threshold
        )
        evaluation, age_groups = run_concurrently(
            lines.sparkSession,
            lambda: overwrite_table(
                evaluate_curve(_filter_splits(curve, "test"), threshold),
                f"{output}/evaluation",
            ),
            lambda: overwrite_table(
                with_group_rates(decision_counts), f"{output}/age_groups"
            ),
        )
    return FinalReport(
        evaluation=evaluation,
        age_groups=age_groups.select("age_group", *GROUP_RATE_TYPES).orderBy(
            F.desc("n"), "age_group"
        ),
        gaps=overwrite_table(
            compare_groups(age_groups).select(*DISPARITY_METRICS), f"{output}/gaps"
        ),
    )


def train_final_model(
    lines: DataFrame,
    model_folder: str,
    target_recall: float = TARGET_RECALL,
    seed: int = SEED,
) -> None:
    """Fit and save the same model and threshold as ``evaluate_final_model`` without generating a report."""
    with scratch_scope(lines.sparkSession):
        _fit_and_save_final_model(lines, model_folder, target_recall, seed)


def decide_applications(
    applications: DataFrame, model_folder: str, output: str
) -> DataFrame:
    """Flag applications scoring at or above the saved threshold and overwrite ``decisions`` under ``output``.

    Applications with a missing or invalid age get the status ``bad_age`` and a null decision.
    """
    spark = applications.sparkSession
    model = load_model(spark, model_folder)
    threshold = load_threshold(spark, model_folder)
    has_valid_age = is_usable_age(F.col("age"))
    probability = F.when(has_valid_age, F.col("probability"))
    decisions = model.predict(flag_missing(applications)).select(
        "application_id",
        F.when(has_valid_age, "ok").otherwise("bad_age").alias("status"),
        probability.alias("probability"),
        F.lit(threshold).alias("threshold"),
        meets_threshold(probability, threshold).alias("flagged"),
    )
    return overwrite_table(decisions, f"{output}/decisions")


def baseline_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the baseline model on the source files, save it, and report its metrics and 80%-recall threshold."""
    return train_baseline(
        load_delivered_lines(spark, data_dir), make_scratch_folder(spark)
    )


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three model types on the same split of the source data and rank them by test ROC-AUC."""
    return rank_models(load_delivered_lines(spark, data_dir))


def fairness_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's rates by age group, with overall test metrics and fairness gaps on every row."""
    evaluation, age_groups, gaps = evaluate_final_model(
        load_delivered_lines(spark, data_dir), make_scratch_folder(spark)
    )
    test_metrics = F.struct(
        _n_test(), "threshold", "roc_auc", "pr_auc", "brier", "precision", "recall"
    )
    summary_columns = {
        "quality": evaluation.select(test_metrics).scalar(),
        "gaps": gaps.select(F.struct(*DISPARITY_METRICS)).scalar(),
    }
    return age_groups.withColumns(summary_columns).select(
        *age_groups.columns, "quality.*", "gaps.*"
    )


def final_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final model's test metrics and confusion counts at the threshold tuned on the validation set."""
    report = evaluate_final_model(
        load_delivered_lines(spark, data_dir), make_scratch_folder(spark)
    )
    return report.evaluation.select(_n_test(), "*")


def application_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the final model on the source files, save it with its 80%-recall threshold, and flag new applications."""
    scratch_dir = make_scratch_folder(spark)
    train_final_model(load_delivered_lines(spark, data_dir), f"{scratch_dir}/model")
    return decide_applications(
        load_applications(spark, data_dir), f"{scratch_dir}/model", scratch_dir
    )


def _fit_and_save_final_model(
    lines: DataFrame, model_folder: str, target_recall: float, seed: int
) -> tuple[DataFrame, DataFrame, float]:
    """Fit and save the final model. Return the materialized holdout scores, per-split score curve and threshold."""
    labelled_df = _prepare_labelled_data(lines, seed)
    model = fit_logistic(_filter_splits(labelled_df, "train"))
    holdout_scores = _score_holdout(model, labelled_df)
    curve = materialize(build_score_curve(holdout_scores, ["split"]))
    threshold = (
        _filter_splits(curve, "valid")
        .agg(*recall_threshold_aggs(target_recall))
        .first()["threshold"]
    )
    save_model(lines.sparkSession, model, model_folder, threshold)
    return holdout_scores, curve, threshold


def _prepare_labelled_data(lines: DataFrame, seed: int) -> DataFrame:
    labelled_df = split_for_modelling(filter_labelled(modelling_records(lines)), seed)
    return materialize(labelled_df.drop(*LINEAGE_COLUMNS), partition_by=["split"])


def _score_holdout(model: LogisticModel, df: DataFrame) -> DataFrame:
    scores = to_scores(model.predict(_filter_splits(df, "valid", "test")))
    return materialize(scores.select("split", "age_group", "label", "score"))


def _n_test() -> Column:
    return sum(map(F.col, CONFUSION_COUNTS)).alias("n_test")


def _filter_splits(df: DataFrame, *splits: str) -> DataFrame:
    return df.filter(F.col("split").isin(*splits))
