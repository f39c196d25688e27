"""End-to-end tests for the modelling studies."""

import math

import pytest
from riskloom.operators.cleaning import filter_labelled
from riskloom.plans import studies
from tests.brute_force import NewtonLogisticRegression
from tests.support import records


def test_models_meet_metric_thresholds_with_enough_positive_examples(spark, medium_dir):
    final_metrics = studies.final_evaluation(spark, medium_dir).first()
    assert (
        final_metrics.tp + final_metrics.fn >= 400
        and final_metrics.roc_auc >= 0.74
        and final_metrics.brier < 0.25
        and 0.7 <= final_metrics.recall <= 0.9
    )
    baseline_metrics = studies.baseline_report(spark, medium_dir).first()
    assert (
        min(baseline_metrics.roc_auc_valid, baseline_metrics.roc_auc_test) >= 0.74
        and baseline_metrics.brier_test < 0.25
    )
    auc_by_model = dict(
        studies.model_leaderboard(spark, medium_dir)
        .select("model", "roc_auc")
        .collect()
    )
    assert (
        auc_by_model["logistic_regression"] >= 0.74
        and min(auc_by_model["random_forest"], auc_by_model["gradient_boosting"])
        >= 0.82
    )
