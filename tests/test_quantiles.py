import sys
from math import inf, nan

import numpy as np
import pytest

from riskloom.operators import quantiles
from riskloom.operators.quantiles import (
    estimate_quantiles,
    exact_medians,
    exact_quantiles,
    summarize_groups,
)
from riskloom.operators.running_totals import running_totals
from riskloom.plans import monitoring, preprocessing
from riskloom.schemas.credit import FEATURES
from tests import brute_force
from tests.support import assert_same_rows, column, make_df, records

FRACTIONS = [0.0, 0.005, 0.25, 0.5, 0.995, 1.0]

_rng = np.random.default_rng(7)
SAMPLES = {
    "long_tail": _rng.lognormal(8, 3, 5000),
    "both_signs": _rng.normal(0, 1, 5001),
    "one_value_holds_a_third": np.concatenate(
        [np.zeros(2000), _rng.normal(0, 1e-300, 4000)]
    ),
    "neighbouring_doubles": np.append(
        1 + np.arange(3000) * sys.float_info.epsilon, 1.004
    ),
    "small_integers": _rng.poisson(1, 3000).astype(float),
    "single": np.array([4.5]),
}


def make_values_df(spark, values):
    return make_df(spark, [(value,) for value in values], x="double")


@pytest.mark.parametrize("name", SAMPLES)
@pytest.mark.parametrize("cells", [quantiles.CELLS_PER_RANGE, 32])
def test_exact_quantiles_match_numpy(spark, monkeypatch, name, cells):
    monkeypatch.setattr(quantiles, "CELLS_PER_RANGE", cells)
    actual = exact_quantiles(make_values_df(spark, SAMPLES[name]), ["x"], FRACTIONS)[
        "x"
    ]
    low, high = (
        np.quantile(SAMPLES[name], FRACTIONS, method=method)
        for method in ("lower", "higher")
    )
    assert all(low <= actual) and all(actual <= high)
    assert actual == pytest.approx(
        np.quantile(SAMPLES[name], FRACTIONS), rel=1e-10, abs=0
    )


def test_quantiles_interpolate_and_ignore_null_and_non_finite_values(spark):
    df = make_values_df(spark, [1.0, 2.0, 3.0, 10.0, None, nan, inf, -inf])
    assert exact_quantiles(df, ["x"], [0.005, 0.5, 0.995]) == {"x": [1.015, 2.5, 9.895]}


def test_medians_are_computed_per_column(spark):
    max_float = sys.float_info.max
    df = make_df(
        spark,
        [(1, None, -max_float), (2, None, max_float)],
        count="int",
        blank="double",
        wide="double",
    )
    assert exact_medians(df, df.columns) == {"count": 1.5, "blank": None, "wide": 0.0}


def test_rejects_out_of_range_quantile(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        exact_quantiles(make_values_df(spark, [1.0]), ["x"], [95])


def test_group_summaries_match_numpy(spark):
    groups = {**SAMPLES, None: np.array([1.0, 3.0])}
    df = make_df(
        spark,
        [(name, x) for name in groups for x in [*groups[name], nan]],
        name="string",
        x="double",
    )
    expected = [
        {
            "name": name,
            "n": len(x),
            "mean": x.mean(),
            "quantile": np.quantile(x, 0.95),
            "min": x.min(),
            "max": x.max(),
        }
        for name, x in groups.items()
    ]
    assert_same_rows(summarize_groups(df, ["name"], "x", 0.95), expected)


@pytest.mark.parametrize("descending", [False, True])
def test_running_totals_accumulate_across_buckets(spark, descending):
    values = np.round(SAMPLES["both_signs"], 2)
    df = make_df(spark, [(value, 2) for value in values], x="double", amount="int")
    totals = records(running_totals(df, [], "x", {"n": df["amount"]}, descending))
    assert len(totals) == len(set(values))
    for row in totals:
        in_window = values >= row["x"] if descending else values <= row["x"]
        assert (row["n_so_far"], row["n_total"]) == (
            2 * in_window.sum(),
            2 * len(values),
        )


@pytest.mark.parametrize("name", SAMPLES)
def test_estimated_quantiles_are_monotonic_and_within_rank_error(spark, name):
    estimates = column(
        estimate_quantiles(
            make_values_df(spark, SAMPLES[name]), ["x"], FRACTIONS, 0.05
        ),
        "estimate",
    )
    assert estimates == sorted(estimates)
    for fraction, estimate in zip(FRACTIONS, estimates, strict=True):
        low, high = brute_force.quantile_bounds(
            SAMPLES[name], fraction - 0.05, fraction + 0.05
        )
        assert low <= estimate <= high


def test_estimated_cleaning_quantiles_are_within_rank_error(spark, small_dir):
    train_pdf = brute_force.filter_trainable(brute_force.read(small_dir, "credit_raw"))
    estimates = records(preprocessing.approx_cleaning_quantiles(spark, small_dir))
    assert sorted((row["feature"], row["quantile"]) for row in estimates) == sorted(
        (feature, quantile) for feature in FEATURES for quantile in (0.005, 0.5, 0.995)
    )
    for row in estimates:
        values = train_pdf[row["feature"]].dropna()
        low, high = brute_force.quantile_bounds(
            values, row["quantile"] - 0.0005, row["quantile"] + 0.0005
        )
        assert row["n"] == len(values) and low <= row["estimate"] <= high


@pytest.mark.parametrize("values", [[], [None, nan]])
def test_estimate_is_null_for_column_without_valid_values(spark, values):
    estimates_df = estimate_quantiles(make_values_df(spark, values), ["x"], [0.5])
    assert records(estimates_df) == [
        {"feature": "x", "quantile": 0.5, "n": 0, "estimate": None}
    ]


@pytest.mark.parametrize("tables", ["small_dir", "edge_dir"])
def test_estimated_p95_latency_is_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    calls_pdf = (
        brute_force.read(data_dir, "inference_timings")
        .drop_duplicates("call_id")
        .dropna(subset="duration_ms")
    )
    daily_durations = calls_pdf.groupby(
        [calls_pdf["model_version"].fillna(""), calls_pdf["started_at"].dt.date]
    )["duration_ms"]
    estimates = records(monitoring.approx_latency_p95(spark, data_dir))
    assert len(estimates) == daily_durations.ngroups
    for row in estimates:
        durations = daily_durations.get_group(
            (row["model_version"] or "", row["started_on"])
        )
        low, high = brute_force.quantile_bounds(durations, 0.949, 0.951)
        assert row["n"] == len(durations) and low <= row["p95_ms"] <= high
