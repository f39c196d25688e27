from unittest.mock import patch

import numpy as np
import pytest

from riskloom.operators import ranking
from riskloom.operators.fairness import (
    DISPARITY_METRICS,
    compare_groups,
    count_decisions,
    with_group_rates,
)
from riskloom.operators.ranking import (
    estimate_ranking_metrics,
    evaluate,
    ranking_metrics,
)
from riskloom.operators.statistics import compute_correlations, describe_scores
from riskloom.operators.thresholds import (
    estimate_threshold,
    compute_legacy_thresholds,
    pick_threshold,
    evaluate_thresholds,
)
from riskloom.plans import evaluation, evaluation_sql
from tests import brute_force
from tests.support import column, make_df, records, run_sql


def _make_model_scores():
    rng = np.random.default_rng(11)
    risk = rng.beta(1, 6, 12_000)
    labels = (rng.random(len(risk)) < risk).astype(int)
    return {
        "smooth": (labels, risk),
        "tied": (labels, np.round(risk, 1)),
        "constant": (labels, np.full(len(risk), 0.3)),
        "near_zero": (labels, risk**40),
        "near_one": (1 - labels, 1 - risk**4),
        "narrow_at_one": (labels, 1 - (1 - risk) * 1e-9),
        "narrow_at_half": (labels, 0.5 + risk * 1e-9),
        "mostly_defaults": (1 - labels, 1 - risk),
        "few": (np.array([1, 0, 1, 0, 1]), np.array([0.90001, 0.9, 0.2, 0.2, 0.0])),
    }


MODEL_SCORES = _make_model_scores()


@pytest.fixture(scope="module")
def ten_cases(spark):
    labels = [1, 0, 1, 1, 0, 1, 0, 1, 0, 0]
    scores = [0.9, 0.8, 0.7, 0.5, 0.5, 0.4, 0.3, 0.2, 0.2, 0.1]
    return make_df(
        spark,
        zip(labels, scores, [*"AAABBBAB", None, None]),
        label="int",
        score="double",
        group="string",
    )


@pytest.fixture(scope="module")
def scored(spark):
    rows = [
        (name, int(label), score)
        for name, arrays in MODEL_SCORES.items()
        for label, score in zip(*arrays)
    ]
    return make_df(
        spark, rows, model="string", label="int", score="double"
    ).checkpoint()


def test_evaluation_metrics_match_hand_computed_values(ten_cases):
    score_metrics = {"roc_auc": 0.68, "pr_auc": 0.697778, "brier": 0.238}
    counts = {"threshold": 0.4, "tn": 3, "fp": 2, "fn": 1, "tp": 4}
    rates = {
        "precision": 2 / 3,
        "recall": 0.8,
        "fpr": 0.4,
        "tnr": 0.6,
        "accuracy": 0.7,
        "balanced_acc": 0.7,
    }
    assert records(evaluate(ten_cases, 0.4)) == [
        pytest.approx(score_metrics | counts | rates)
    ]


def test_fairness_metrics_match_hand_computed_values(ten_cases):
    counts_df = count_decisions(ten_cases, ["group"])
    rates_df = with_group_rates(counts_df).select(
        "group", "n", "n_pos", "selection_rate", "tpr", "fpr"
    )
    assert set(rates_df.collect()) == {
        ("A", 4, 2, 0.75, 1, 0.5),
        ("B", 4, 3, 0.5, 1 / 3, 1),
        (None, 2, 0, 0, None, 0),
    }
    assert tuple(
        compare_groups(counts_df).select(*DISPARITY_METRICS).first()
    ) == pytest.approx((0.75, 0, 2 / 3, 1))


def test_score_statistics_match_hand_computed_values(ten_cases):
    stats = tuple(describe_scores(ten_cases, "score").first())
    assert stats == pytest.approx((10, 0.46, 0.45, 0.1, 0.9, 0.271621), abs=1e-6)


@pytest.mark.parametrize(
    ("target", "threshold"), [(0.2, 0.9), (0.8, 0.4), (0.81, 0.2), (1.0, 0.2)]
)
def test_target_recall_is_inclusive(ten_cases, target, threshold):
    assert pick_threshold(ten_cases, target).first()["threshold"] == threshold


@pytest.mark.parametrize(
    ("rows", "outcome"),
    [("true", (5, 0.4, 0.8, 2 / 3)), ("label = 0", (0, 1.0, 0.0, 0.0))],
)
def test_recall_and_precision_at_selected_threshold(ten_cases, rows, outcome):
    filtered_df = ten_cases.filter(rows)
    assert evaluate_thresholds(filtered_df, pick_threshold(filtered_df)).collect() == [
        outcome
    ]


def test_legacy_thresholds_flag_all_or_no_rows(ten_cases):
    assert compute_legacy_thresholds(ten_cases).first() == (0.1, 1.0, 1.0, 0.0)


@pytest.mark.parametrize("value", [-0.1, 1.1, float("nan")])
@pytest.mark.parametrize("operator", [evaluate, pick_threshold])
def test_rejects_out_of_range_threshold_or_recall(ten_cases, operator, value):
    with pytest.raises(ValueError, match="between 0 and 1"):
        operator(ten_cases, value)


def test_correlation_is_null_for_constant_column(spark):
    df = make_df(
        spark,
        [(0.1, n, 3.0 - n) for n in range(1000)],
        constant="double",
        rising="int",
        target="double",
    )
    correlations = {
        row.feature: row.correlation
        for row in compute_correlations(df, ["constant", "rising"], "target").collect()
    }
    assert correlations == {"constant": None, "rising": pytest.approx(-1)}


@pytest.mark.parametrize(
    ("measure", "roc_error", "pr_error"),
    [(ranking_metrics, 1e-12, 1e-12), (estimate_ranking_metrics, 0.001, 0.005)],
)
def test_ranking_metrics_match_brute_force(scored, measure, roc_error, pr_error):
    metrics = records(measure(scored, ["model"]))
    assert sorted(row["model"] for row in metrics) == sorted(MODEL_SCORES)
    for row in metrics:
        assert row["roc_auc"] == pytest.approx(
            brute_force.roc_auc(*MODEL_SCORES[row["model"]]), abs=roc_error
        )
        assert row["pr_auc"] == pytest.approx(
            brute_force.average_precision(*MODEL_SCORES[row["model"]]), abs=pr_error
        )


@pytest.mark.parametrize("model", ["smooth", "narrow_at_half"])
def test_estimates_ranking_metrics_without_group_columns(scored, model):
    (estimate,) = records(
        estimate_ranking_metrics(scored.filter(scored["model"] == model))
    )
    assert estimate["roc_auc"] == pytest.approx(
        brute_force.roc_auc(*MODEL_SCORES[model]), abs=0.001
    )


def test_falls_back_to_exact_metrics_only_for_narrow_score_ranges(scored):
    with patch.object(
        ranking, "ranking_metrics", wraps=ranking_metrics
    ) as exact_metrics_spy:
        estimate_ranking_metrics(scored, ["model"])
    assert set(column(exact_metrics_spy.call_args.args[0], "model")) == {
        "narrow_at_one",
        "narrow_at_half",
    }


def test_estimated_thresholds_meet_or_exceed_target_recall(scored):
    estimates = records(
        evaluate_thresholds(scored, estimate_threshold(scored, by=["model"]), ["model"])
    )
    assert len(estimates) == len(MODEL_SCORES)
    for row in estimates:
        labels, scores = MODEL_SCORES[row["model"]]
        low, high = (
            brute_force.recall_threshold(labels, scores, recall)
            for recall in (0.805, 0.8)
        )
        assert low <= row["threshold"] <= high
        assert row["recall"] == pytest.approx(
            np.mean(scores[labels == 1] >= row["threshold"])
        )


def test_estimated_thresholds_are_within_bounds_for_small_positive_counts(spark):
    rows = [(size, 1, index / size) for size in range(1, 301) for index in range(size)]
    for row in records(
        estimate_threshold(
            make_df(spark, rows, size="int", label="int", score="double"), by=["size"]
        )
    ):
        scores = np.arange(row["size"]) / row["size"]
        low, high = (
            brute_force.recall_threshold(np.ones(row["size"]), scores, r)
            for r in (0.805, 0.8)
        )
        assert low <= row["threshold"] <= high


@pytest.mark.parametrize("tables", ["small_dir", "edge_dir", "empty_dir"])
def test_external_model_estimates_are_close_to_exact_queries(spark, request, tables):
    data_dir = request.getfixturevalue(tables)

    def sort_by_model(rows):
        return sorted(records(rows), key=lambda row: row["model_name"])

    exact_rows = sort_by_model(run_sql(data_dir, evaluation_sql.FULL_EVALUATION))
    for row, expected in zip(
        sort_by_model(evaluation.approx_ranking_metrics(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert (row["n_pos"], row["n_neg"]) == (
            expected["tp"] + expected["fn"],
            expected["fp"] + expected["tn"],
        )
        assert row["roc_auc"] == pytest.approx(expected["roc_auc"], abs=0.001)
        assert row["pr_auc"] == pytest.approx(expected["pr_auc"], abs=0.005)

    exact_rows = sort_by_model(run_sql(data_dir, evaluation_sql.RECALL_THRESHOLDS))
    for row, expected in zip(
        sort_by_model(evaluation.approx_threshold_for_recall(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert (
            row["n_pos"] == expected["n_pos"]
            and row["threshold"] <= expected["threshold"]
        )
        assert (
            row["recall"] >= 0.8
            if row["n_pos"]
            else (row["threshold"], row["recall"]) == (1.0, 0.0)
        )
