import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.models import logistic, trees
from riskloom.models.errors import ConvergenceWarning, TrainingDataError
from riskloom.models.logistic import fit_logistic
from riskloom.models.selection import compare_candidates, mark_best
from riskloom.models.trees import fit_gradient_boosting, fit_random_forest
from riskloom.plans import preprocessing, tuning
from riskloom.plans.datasets import (
    load_applications,
    load_raw_records,
    load_training_rows,
)
from riskloom.schemas.credit import (
    BOUND_PREFIXES,
    FEATURES,
    INCOME,
    LABEL,
    LOG_FEATURES,
    MISSING_FLAGS,
)
from riskloom.session import session_settings
from tests import brute_force
from tests.brute_force import NewtonLogisticRegression
from tests.support import records


@pytest.fixture(scope="module")
def train(small_dir):
    return brute_force.filter_trainable(brute_force.read(small_dir, "credit_raw"))


@pytest.fixture(scope="module")
def applicants(small_dir):
    return (
        brute_force.read(small_dir, "credit_applications")
        .set_index("application_id")
        .sort_index()
    )


def index_by_application_id(df):
    return df.toPandas().set_index("application_id").sort_index()


@pytest.mark.parametrize(
    "fit", [fit_logistic, fit_random_forest, fit_gradient_boosting]
)
@pytest.mark.parametrize(
    ("rows", "message"),
    [
        ("false", "both labels"),
        (f"{LABEL} = 0", "both labels"),
        ("true", "neither 0 nor 1"),
    ],
)
def test_fit_rejects_missing_classes_and_non_binary_labels(
    spark, edge_dir, fit, rows, message
):
    with pytest.raises(TrainingDataError, match=message):
        fit(load_raw_records(spark, edge_dir).where(rows))


def test_standardize_rejects_empty_training_set(spark, empty_dir):
    with pytest.raises(TrainingDataError, match="no training rows"):
        preprocessing.standardize(spark, empty_dir)


@pytest.mark.parametrize("fit", [fit_random_forest, fit_gradient_boosting])
def test_tree_models_train_on_all_rows_regardless_of_partitioning(spark, tiny_dir, fit):
    train_df, applications_df = load_training_rows(spark, tiny_dir), load_applications(
        spark, tiny_dir
    )
    train_df = train_df.union(
        spark.createDataFrame([train_df.first()] * 2500, train_df.schema)
    )
    with session_settings(spark, {trees.PARTITIONS_SETTING: "3"}):
        first_model, second_model = (
            fit(df, trees=5) for df in (train_df.coalesce(1), train_df.repartition(11))
        )
    assert first_model.ensemble.getNumTrees == 5
    assert records(
        first_model.predict(applications_df).select("probability")
    ) == records(second_model.predict(applications_df).select("probability"))
    assert (
        trees._repartition_examples(train_df, first_model.inputs, LABEL, 3).count()
        == train_df.count()
    )


def test_logistic_fit_matches_reference_on_multiple_partitions(spark, small_dir, train):
    model = fit_logistic(load_training_rows(spark, small_dir).repartition(7))
    assert [*model.coefficients, model.intercept] == pytest.approx(
        NewtonLogisticRegression(train).coefficients, abs=1e-4
    )


def test_logistic_fit_warns_at_max_iterations(spark, tiny_dir, monkeypatch):
    monkeypatch.setattr(logistic, "MAX_ITERATIONS", 2)
    with pytest.warns(ConvergenceWarning, match="2 iterations"):
        fit_logistic(load_training_rows(spark, tiny_dir))


def test_cross_validation_predictions_are_out_of_fold(spark, small_dir, applicants):
    predictions_pdf = index_by_application_id(tuning.cross_validation(spark, small_dir))
    trainable_pdf = brute_force.filter_trainable(applicants)
    assert predictions_pdf.index.equals(trainable_pdf.index) and sorted(
        set(predictions_pdf["fold_no"])
    ) == [1, 2, 3, 4, 5]
    for _, fold in predictions_pdf.groupby("fold_no"):
        expected = NewtonLogisticRegression(trainable_pdf.drop(fold.index)).predict(
            trainable_pdf.loc[fold.index]
        )
        assert fold["probability"].tolist() == pytest.approx(
            expected, rel=5e-3, abs=1e-12
        )


def test_cross_validation_reports_per_fold_and_mean_roc_auc(spark, tiny_dir, tmp_path):
    labelled_df = load_applications(spark, tiny_dir).where(f"{LABEL} IN (0, 1)")
    predictions_df, report_df = tuning.cross_validate(
        labelled_df, str(tmp_path), folds=2
    )
    folds = predictions_df.toPandas().groupby("fold_no")
    expected = [
        brute_force.roc_auc(fold[LABEL], fold["probability"]) for _, fold in folds
    ]
    report = records(report_df.orderBy("fold_no"))
    assert [row["roc_auc"] for row in report] == pytest.approx(expected)
    assert report[0]["mean_roc_auc"] == pytest.approx(np.mean(expected))


def test_penalty_search_matches_reference_for_each_c_value(
    spark, small_dir, train, applicants
):
    eval_pdf = brute_force.filter_labelled(applicants)
    report = records(tuning.penalty_search(spark, small_dir))
    assert sorted(row["c_value"] for row in report) == [0.000001, 0.0001, 0.01, 1]
    for row in report:
        expected = brute_force.roc_auc(
            eval_pdf[LABEL],
            NewtonLogisticRegression(train, c=row["c_value"]).predict(eval_pdf),
        )
        assert (row["n_eval"], row["roc_auc"]) == (
            len(eval_pdf),
            pytest.approx(expected, rel=1e-3),
        )
    assert [row for row in report if row["is_best"]] == [
        max(report, key=lambda row: row["roc_auc"])
    ]


def test_selects_smallest_candidate_when_no_labelled_rows(spark):
    empty_df = spark.range(0).select(
        F.lit(0).alias(LABEL), F.lit(0.5).alias("probability")
    )
    report_df = mark_best(
        compare_candidates({3: empty_df, 2: empty_df}, "depth"), "roc_auc", "depth"
    )
    assert sorted(report_df.select("depth", "n", "roc_auc", "is_best").collect()) == [
        (2, 0, None, True),
        (3, 0, None, False),
    ]


def test_feature_lift_matches_reference_for_raw_and_engineered_features(
    spark, small_dir, train, applicants
):
    median_income = brute_force.read(small_dir, "credit_raw")[INCOME].median()
    bounds = train.fillna({INCOME: median_income})[list(BOUND_PREFIXES)].quantile(
        [0.005, 0.995]
    )

    def engineer_features(pdf):
        pdf = pdf.assign(
            **{
                flag: pdf[name].isna().astype(int)
                for name, flag in MISSING_FLAGS.items()
            }
        )
        pdf = pdf.fillna({INCOME: median_income})
        for name, (low, high) in bounds.items():
            pdf[name] = pdf[name].fillna(low).clip(low, high)
            pdf[LOG_FEATURES[name]] = np.log1p(pdf[name].clip(lower=0))
        return pdf

    eval_pdf = brute_force.filter_labelled(applicants)
    all_features = [*FEATURES, *LOG_FEATURES.values(), *MISSING_FLAGS.values()]
    scores = {
        ("raw", 10): NewtonLogisticRegression(train).predict(eval_pdf),
        ("engineered", 15): NewtonLogisticRegression(
            engineer_features(train), all_features
        ).predict(engineer_features(eval_pdf)),
    }
    for feature_set, n_features, n_eval, *metrics in tuning.engineered_feature_lift(
        spark, small_dir
    ).collect():
        labels_and_scores = eval_pdf[LABEL], scores.pop((feature_set, n_features))
        assert n_eval == len(eval_pdf)
        assert metrics == pytest.approx(
            [
                brute_force.roc_auc(*labels_and_scores),
                brute_force.brier(*labels_and_scores),
            ],
            rel=1e-3,
        )
    assert not scores


def test_depth_search_selects_best_cross_validated_depth(
    spark, small_dir, train, monkeypatch
):
    fit_calls = []

    def fit_and_record(df, **options):
        model = fit_gradient_boosting(df, **options)
        fit_calls.append((df.count(), model.ensemble.getNumTrees))
        return model

    monkeypatch.setattr(tuning, "fit_gradient_boosting", fit_and_record)
    report = records(tuning.boosting_depth_search(spark, small_dir))
    assert fit_calls == [(pytest.approx(len(train) * 2 / 3, abs=2), 100)] * 9
    assert sorted((row["max_depth"], row["n"]) for row in report) == [
        (depth, len(train)) for depth in (2, 4, 6)
    ]
    assert all(
        0.76 < row["min_roc_auc"] < row["mean_roc_auc"] < row["max_roc_auc"] < 0.92
        for row in report
    )
    assert [row for row in report if row["is_best"]] == [
        max(report, key=lambda row: row["mean_roc_auc"])
    ]
