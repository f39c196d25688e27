"""Feature selection and hyperparameter tuning experiments for the credit default models."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.concurrency import map_concurrently
from riskloom.models.logistic import fit_logistic, fit_logistic_for_penalties
from riskloom.models.selection import (
    to_scores,
    compare_candidates,
    mark_best,
    evaluate_predictions,
    predict_out_of_fold,
    union_predictions,
)
from riskloom.models.trees import fit_gradient_boosting, fit_partitions
from riskloom.operators.cleaning import filter_labelled, filter_trainable
from riskloom.operators.features import ENGINEERED_FEATURES, Engineering
from riskloom.operators.ranking import ranking_metrics
from riskloom.operators.splitting import assign_folds
from riskloom.plans.datasets import (
    load_applications,
    load_keyed_raw_records,
    load_raw_records,
    load_training_rows,
)
from riskloom.schemas.credit import APPLICATION_KEY, FEATURES, LABEL, LINEAGE_COLUMNS
from riskloom.sources.scratch import materialize, make_scratch_folder
from riskloom.sources.table import overwrite_table

C_VALUES = (0.000001, 0.0001, 0.01, 1.0)
LOGISTIC_FOLDS = 5
BOOSTING_DEPTHS = (2, 4, 6)
BOOSTING_FOLDS = 3


def cross_validate(
    labelled_df: DataFrame, output: str, folds: int = LOGISTIC_FOLDS
) -> tuple[DataFrame, DataFrame]:
    """Write and return out-of-fold logistic predictions for the applications, and the ROC-AUC per fold."""
    out_of_fold_df = predict_out_of_fold(
        assign_folds(labelled_df, LABEL, APPLICATION_KEY, folds), folds, fit_logistic
    )
    predictions = overwrite_table(
        out_of_fold_df.select(*APPLICATION_KEY, LABEL, "fold_no", "probability"),
        f"{output}/predictions",
    )
    mean_roc_auc = F.avg("roc_auc").over(Window.partitionBy()).alias("mean_roc_auc")
    report = ranking_metrics(to_scores(predictions), ["fold_no"]).select(
        "fold_no", "n_pos", "n_neg", "roc_auc", mean_roc_auc
    )
    return predictions, overwrite_table(report, f"{output}/folds")


def cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each labelled application's out-of-fold probability from five-fold logistic cross-validation."""
    predictions, _ = cross_validate(
        filter_trainable(load_applications(spark, data_dir)), make_scratch_folder(spark)
    )
    return predictions


def fold_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the logistic model's per-fold and mean ROC-AUC from five-fold cross-validation on the applications."""
    _, fold_metrics = cross_validate(
        filter_trainable(load_applications(spark, data_dir)), make_scratch_folder(spark)
    )
    return fold_metrics


def penalty_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute logistic ROC-AUC on the labelled applications for each regularization strength and flag the best."""
    models = fit_logistic_for_penalties(load_training_rows(spark, data_dir), C_VALUES)
    labelled_df = filter_labelled(load_applications(spark, data_dir))
    report = compare_candidates(
        {c: model.predict(labelled_df) for c, model in models.items()}, "c_value"
    )
    return mark_best(
        report.select("c_value", F.col("n").alias("n_eval"), "roc_auc"),
        "roc_auc",
        "c_value",
    )


def boosting_depth_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The boosting model's cross-validated ROC-AUC at each tree depth, and the best one.

    All depths share their folds, and every fit grows all its trees on all rows of the other folds.
    """
    folds_df = assign_folds(
        filter_trainable(load_keyed_raw_records(spark, data_dir)),
        LABEL,
        LINEAGE_COLUMNS,
        BOOSTING_FOLDS,
    )
    # Each fit scans its input several times, so materialize it to avoid recomputing the fold assignments.
    folds_df = materialize(
        folds_df.select(*FEATURES, LABEL, "fold_no"), partition_by=["fold_no"]
    )
    partitions = fit_partitions(
        spark, fits_at_once=BOOSTING_FOLDS * len(BOOSTING_DEPTHS)
    )

    def predict(depth: int) -> DataFrame:
        fit = partial(fit_gradient_boosting, max_depth=depth, partitions=partitions)
        return predict_out_of_fold(folds_df, BOOSTING_FOLDS, fit)

    predictions = union_predictions(
        map_concurrently(spark, predict, BOOSTING_DEPTHS),
        "max_depth",
        "fold_no",
        LABEL,
        "probability",
    )
    fold_metrics = evaluate_predictions(predictions, ["max_depth", "fold_no"])
    report = fold_metrics.groupBy("max_depth").agg(
        F.sum("n").alias("n"),
        F.avg("roc_auc").alias("mean_roc_auc"),
        F.min("roc_auc").alias("min_roc_auc"),
        F.max("roc_auc").alias("max_roc_auc"),
    )
    return mark_best(report, "mean_roc_auc", "max_depth")


def engineered_feature_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the logistic model on the labelled applications with and without clipping, log features and flags."""
    train_df = load_training_rows(spark, data_dir)
    labelled_df = filter_labelled(load_applications(spark, data_dir))

    def predict(feature_set: str) -> DataFrame:
        if feature_set == "raw":
            return fit_logistic(train_df).predict(labelled_df)
        engineering = Engineering.fit(load_raw_records(spark, data_dir))
        return fit_logistic(engineering.apply(train_df), ENGINEERED_FEATURES).predict(
            engineering.apply(labelled_df)
        )

    report = compare_candidates(
        map_concurrently(spark, predict, ["raw", "engineered"]), "feature_set"
    )
    feature_count = F.when(F.col("feature_set") == "raw", len(FEATURES)).otherwise(
        len(ENGINEERED_FEATURES)
    )
    return report.select(
        "feature_set",
        feature_count.alias("feature_count"),
        F.col("n").alias("n_eval"),
        "roc_auc",
        "brier",
    )
