import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from riskloom.operators import sampling, splitting
from riskloom.operators.sampling import sample_random_batches
from riskloom.operators.splitting import (
    assign_folds,
    hold_out,
    hold_out_twice,
    allocate_train_sizes,
    split_by_rank,
    split_each_stratum,
    with_stratum_rank,
)
from riskloom.plans import preprocessing
from riskloom.schemas.credit import LABEL
from riskloom.session import session_settings
from tests import brute_force
from tests.support import assert_same_rows, column, make_df, records

SIZES = {0: 1501, 1: 90, 2: 1, -1: 2, None: 7}


@pytest.fixture(scope="module")
def rows(spark):
    return make_df(
        spark, enumerate(Counter(SIZES).elements()), id="bigint", label="int"
    )


def count_by_columns(rows, *columns):
    return Counter(tuple(row[name] for name in columns) for row in records(rows))


def is_proportional(count, stratum_size, sample_size, total):
    return (
        math.floor(Fraction(stratum_size * sample_size, total))
        <= count
        <= math.ceil(Fraction(stratum_size * sample_size, total))
    )


def test_ranks_are_consecutive_from_one_per_stratum(rows):
    ranked_rows = records(with_stratum_rank(rows, ["label"], ["id"]))
    for label, size in SIZES.items():
        ranks = sorted(
            (row["rn"], row["cnt"]) for row in ranked_rows if row["label"] == label
        )
        assert ranks == [(rank, size) for rank in range(1, size + 1)]


def test_ranks_are_uncorrelated_with_key_and_across_seeds(rows):
    majority_df = rows.filter("label = 0")
    first_ranks, second_ranks = (
        column(with_stratum_rank(majority_df, [], ["id"], seed).orderBy("id"), "rn")
        for seed in (42, 43)
    )
    correlations = np.corrcoef([first_ranks, second_ranks, range(len(first_ranks))])
    assert np.abs(correlations - np.eye(3)).max() < 0.1


def test_split_boundaries_use_exact_arithmetic(rows):
    sizes = count_by_columns(
        split_each_stratum(rows, "label", ["id"]), "label", "split"
    )
    assert [sizes[1, split] for split in ("train", "valid", "test")] == [63, 13, 14]


def test_shuffle_free_split_matches_rank_based_split(rows):
    expected_df = split_by_rank(with_stratum_rank(rows, ["label"], ["id"])).drop(
        "rn", "cnt"
    )
    assert_same_rows(split_each_stratum(rows, "label", ["id"]), expected_df)


@pytest.mark.parametrize("split", [split_each_stratum, hold_out, hold_out_twice])
def test_split_is_independent_of_row_order_and_partitioning(spark, rows, split):
    expected = records(split(rows, "label", ["id"]))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "97"}):
        assert_same_rows(split(rows.repartition(5), "label", ["id"]), expected)


def test_two_stage_holdout_is_stratified_at_both_stages(rows):
    sizes = count_by_columns(hold_out_twice(rows, "label", ["id"]), "label", "split")
    holdout_sizes = {
        label: sizes[label, "valid"] + sizes[label, "test"] for label in SIZES
    }
    assert (
        sum(SIZES.values()),
        sum(holdout_sizes.values()),
        sum(sizes[label, "test"] for label in SIZES),
    ) == (1601, 481, 241)
    for label, size in SIZES.items():
        assert holdout_sizes[label] + sizes[label, "train"] == size
        assert is_proportional(holdout_sizes[label], size, 481, 1601)
        assert is_proportional(sizes[label, "test"], holdout_sizes[label], 241, 481)


def test_split_sizes_are_exact_with_many_small_strata(rows):
    split_df = hold_out_twice(
        rows.withColumn("label", rows["id"] % 900), "label", ["id"]
    )
    assert count_by_columns(split_df, "split") == {
        ("train",): 1120,
        ("valid",): 240,
        ("test",): 241,
    }


@pytest.mark.parametrize(
    ("sizes", "kept"),
    [
        ({0: 8, 1: 3}, {0: 6, 1: 2}),
        ({1: 2, 0: 2}, {0: 2, 1: 1}),
        ({None: 1, 5: 1}, {5: 1, None: 0}),
        ({0: 10**13 + 1, 1: 4}, {0: 8 * 10**12 + 1, 1: 3}),
        ({}, {}),
    ],
)
def test_allocates_train_sizes_by_largest_remainder_then_lowest_label(sizes, kept):
    assert allocate_train_sizes(sizes, Fraction(1, 5)) == kept


def test_rejects_high_cardinality_label_column(rows, monkeypatch):
    monkeypatch.setattr(splitting, "MAX_BUCKET_COUNTS", 1000)
    with pytest.raises(ValueError, match="too many distinct values"):
        hold_out(rows, "id", ["id"])


def test_fold_sizes_differ_by_at_most_one_per_stratum(rows):
    sizes = count_by_columns(assign_folds(rows, "label", ["id"], 5), "label", "fold_no")
    for label, size in SIZES.items():
        fold_sizes = [sizes[label, fold] for fold in range(1, 6)]
        assert sum(fold_sizes) == size and max(fold_sizes) - min(fold_sizes) <= 1


def test_application_split_and_holdout_have_exact_sizes(spark, small_dir):
    label_counts = brute_force.filter_labelled(
        brute_force.read(small_dir, "credit_applications")
    )[LABEL].value_counts()
    total = int(label_counts.sum())
    split_sizes = count_by_columns(
        preprocessing.stratified_split(spark, small_dir), LABEL, "split"
    )
    holdout_sizes = count_by_columns(
        preprocessing.stratified_holdout(spark, small_dir), LABEL, "split"
    )
    assert split_sizes.total() == holdout_sizes.total() == total
    assert holdout_sizes[0, "test"] + holdout_sizes[1, "test"] == math.ceil(total / 5)
    for label, size in label_counts.items():
        assert (split_sizes[label, "train"], split_sizes[label, "test"]) == (
            70 * size // 100,
            size - 85 * size // 100,
        )
        assert is_proportional(
            holdout_sizes[label, "test"], size, math.ceil(total / 5), total
        )


def test_sampled_batches_are_full_distinct_and_independent(spark, small_dir):
    population = set(
        brute_force.read(small_dir, "credit_applications")["application_id"]
    )
    sampled_rows = records(preprocessing.sample_batches(spark, small_dir))
    assert count_by_columns(sampled_rows, "run_no", "draw_no") == {
        (run, draw): 1 for run in range(1, 31) for draw in range(1, 1001)
    }
    ids_by_run = [
        {row["application_id"] for row in sampled_rows if row["run_no"] == run}
        for run in range(1, 31)
    ]
    assert all(len(ids) == 1000 and ids <= population for ids in ids_by_run)
    overlaps = [
        len(ids & next_ids) for ids, next_ids in zip(ids_by_run, ids_by_run[1:])
    ]
    assert overlaps == pytest.approx([1000 * 1000 / len(population)] * 29, rel=0.25)


def test_low_oversampling_factor_does_not_change_samples(rows, monkeypatch):
    expected = records(sample_random_batches(rows, ["id"], runs=3, batch_size=50))
    monkeypatch.setattr(sampling, "OVERSAMPLING", 0.1)
    assert_same_rows(
        sample_random_batches(rows.repartition(3), ["id"], runs=3, batch_size=50),
        expected,
    )


@pytest.mark.parametrize("size", [0, 7])
def test_samples_all_rows_when_input_is_smaller_than_batch_size(rows, size):
    batches_df = sample_random_batches(rows.filter(rows["id"] < size), ["id"], runs=2)
    assert sorted(column(batches_df, "id")) == sorted([*range(size)] * 2)
