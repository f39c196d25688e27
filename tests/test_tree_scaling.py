from functools import partial

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from riskloom.models import boosting, histograms, trees
from riskloom.models.inputs import input_vector, training_examples
from riskloom.models.trees import fit_gradient_boosting, fit_random_forest
from riskloom.plans import studies, tuning
from riskloom.session import session_settings

FEATURE_COLUMNS = ["smooth", "mostly_zero", "coarse", "constant"]


def make_training_df(spark, num_rows):
    """Generate rows whose label depends on three of four features, including one with nulls and one mostly zero."""

    def uniform(salt):
        return F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(10**9)) / 10**9

    return spark.range(num_rows, numPartitions=4).select(
        "id",
        F.when(uniform(0) > 0.1, uniform(1) - 0.5).alias("smooth"),
        F.greatest(uniform(2) - 0.6, F.lit(0.0)).alias("mostly_zero"),
        F.floor(uniform(3) * 7).alias("coarse"),
        F.lit(3).alias("constant"),
        (uniform(4) < 0.1 + 0.5 * uniform(1) * uniform(3) + 0.3 * uniform(2))
        .cast("int")
        .alias("label"),
    )


def collect_probabilities(scored_df):
    return scored_df.orderBy("id").select("probability").toArrow()[0].to_numpy()


def test_boosting_matches_spark_gbt_classifier(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_TREES_PER_LINEAGE", 3)
    monkeypatch.setattr(histograms, "_NODES_PER_PASS", 3)
    df = make_training_df(spark, 6000)
    train_df = df.filter("id < 5000")
    model = fit_gradient_boosting(
        train_df, FEATURE_COLUMNS, "label", trees=8, max_depth=4
    )
    estimator = GBTClassifier(
        maxIter=8, maxDepth=4, stepSize=0.1, maxBins=255, minInstancesPerNode=20
    )
    reference_model = estimator.fit(training_examples(train_df, model.inputs, "label"))
    expected_df = reference_model.transform(
        df.withColumn("features", input_vector(model.inputs))
    )
    expected_df = expected_df.withColumn(
        "probability", vector_to_array("probability")[1]
    )
    assert collect_probabilities(model.predict(df)) == pytest.approx(
        collect_probabilities(expected_df), abs=1e-9
    )
    assert model.ensemble.featureImportances.toArray() == pytest.approx(
        reference_model.featureImportances.toArray()
    )


def test_boosting_is_independent_of_partition_count(spark):
    df = make_training_df(spark, 80_000)
    single_partition_model, multi_partition_model = (
        fit_gradient_boosting(
            partitioned_df, FEATURE_COLUMNS, "label", trees=3, partitions=num_partitions
        )
        for partitioned_df, num_partitions in (
            (df.coalesce(1), 1),
            (df.repartition(7), 5),
        )
    )
    assert np.array_equal(
        collect_probabilities(single_partition_model.predict(df)),
        collect_probabilities(multi_partition_model.predict(df)),
    )


def test_boosting_aggregates_all_rows_at_root_and_at_most_half_at_child_level(
    spark, monkeypatch
):
    passes = []

    def sum_residuals_spy(blocks, *args):
        sums = list(histograms.sum_residuals(blocks, *args))
        passes.append((blocks, sum(histogram[0, :, 0].sum() for histogram in sums)))
        return sums

    monkeypatch.setattr(boosting, "sum_residuals", sum_residuals_spy)
    monkeypatch.setattr(boosting, "_MAX_PARTITION_ROWS", 1000)
    fit_gradient_boosting(
        make_training_df(spark, 5000),
        FEATURE_COLUMNS,
        "label",
        trees=3,
        max_depth=2,
        partitions=2,
    )
    assert [num_rows for _, num_rows in passes[::2]] == [5000] * 3
    assert [0 < num_rows <= 2500 for _, num_rows in passes[1::2]] == [True] * 3
    assert {(blocks.getNumPartitions(), blocks.is_cached) for blocks, _ in passes} == {
        (5, False)
    }


def test_boosting_predicts_constant_probability_with_too_few_rows_to_split(spark):
    df = make_training_df(spark, 39)
    model = fit_gradient_boosting(df, FEATURE_COLUMNS, "label", trees=2)
    assert (
        model.ensemble.totalNumNodes == 2
        and len(set(collect_probabilities(model.predict(df)))) == 1
    )


def test_depth_search_reuses_materialized_folds_across_fits(
    spark, edge_dir, monkeypatch
):
    input_files = []

    def fit_spy(df, **kwargs):
        input_files.extend(df.inputFiles())
        return fit_gradient_boosting(df, trees=1, **kwargs)

    monkeypatch.setattr(tuning, "fit_gradient_boosting", fit_spy)
    assert tuning.boosting_depth_search(spark, edge_dir).count() == 3
    assert input_files and not any("credit_raw" in path for path in input_files)


@pytest.fixture
def forest_layouts(monkeypatch):
    """Record the training row count per partition for each random forest fit."""
    partition_sizes = []
    original_checkpoint = trees.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        partition_sizes.append(
            [
                size
                for _, size in checkpointed_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        )
        return checkpointed_df

    monkeypatch.setattr(trees, "checkpoint", checkpoint_spy)
    return partition_sizes


def test_forest_partition_count_scales_with_row_count(
    spark, forest_layouts, monkeypatch
):
    monkeypatch.setattr(trees, "_FOREST_PARTITION_BYTES", 200_000, raising=False)
    for num_rows in (2000, 8000):
        fit_random_forest(
            make_training_df(spark, num_rows),
            FEATURE_COLUMNS,
            "label",
            trees=7,
            max_depth=1,
            partitions=2,
        )
    assert [sum(sizes) for sizes in forest_layouts] == [2000, 8000]
    assert [len(sizes) for sizes in forest_layouts] == [2, 8]
    assert max(map(max, forest_layouts)) < 1200


def test_leaderboard_forest_uses_all_training_rows_in_bounded_partitions(
    spark, tiny_dir, forest_layouts, monkeypatch
):
    monkeypatch.setattr(trees, "_FOREST_PARTITION_BYTES", 250_000, raising=False)
    monkeypatch.setattr(
        studies, "fit_gradient_boosting", partial(fit_gradient_boosting, trees=1)
    )
    with session_settings(spark, {trees.PARTITIONS_SETTING: "2"}):
        n_train = studies.model_leaderboard(spark, tiny_dir).first().n_train
    (sizes,) = forest_layouts
    assert sum(sizes) == n_train and max(sizes) < 150 < n_train / 2
