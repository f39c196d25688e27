"""Measure feature drift against a baseline using the population stability index (PSI)."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import is_finite
from riskloom.operators.quantiles import equal_frequency_bin_edges

BINS = 10
MIN_BIN_SHARE = 0.0001


def population_stability_index(
    baseline: DataFrame,
    current: DataFrame,
    features: Sequence[str],
    by: Sequence[str] = (),
    bins: int = BINS,
) -> DataFrame:
    """Compute the row count ``n``, ``n_missing`` and ``psi`` for each ``feature`` and group in ``current``.

    The baseline's exact quantiles are the inclusive upper bin edges. Null, NaN and infinite values share a separate
    bin. Bin shares are floored at ``MIN_BIN_SHARE``, and ``psi`` is null if the baseline is empty.
    Only counts are shuffled.
    """
    bin_edges = equal_frequency_bin_edges(baseline, features, bins)
    baseline_shares = _compute_bin_shares(baseline, bin_edges, (), bins).select(
        "feature", F.col("shares").alias("expected")
    )
    terms = F.zip_with(
        "shares",
        "expected",
        lambda actual, expected: (actual - expected) * F.log(actual / expected),
    )
    psi = F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)
    # The baseline shares have one row per feature, so they are small enough to broadcast.
    joined = _compute_bin_shares(current, bin_edges, by, bins).join(
        F.broadcast(baseline_shares), "feature", "left"
    )
    return joined.select("feature", *by, "n", "n_missing", psi.alias("psi"))


def _compute_bin_shares(
    df: DataFrame, bin_edges: Mapping[str, list[float]], by: Sequence[str], bins: int
) -> DataFrame:
    def assign_bin(feature: str) -> Column:
        value = F.col(feature).cast("double")
        return F.when(
            is_finite(value),
            sum(((value > edge).cast("int") for edge in bin_edges[feature]), F.lit(0)),
        )

    binned = df.select(
        *by, *(assign_bin(feature).alias(feature) for feature in bin_edges)
    )
    histogram = (
        binned.unpivot(list(by), list(bin_edges), "feature", "bin")
        .groupBy("feature", *by, "bin")
        .count()
    )
    conditional_counts = (
        F.when(F.col("bin").eqNullSafe(bin_index), F.col("count"))
        for bin_index in (*range(bins), None)
    )
    bin_counts = [F.zeroifnull(F.sum(count)) for count in conditional_counts]
    shares = F.array(
        *(
            F.greatest(count / F.sum("count"), F.lit(MIN_BIN_SHARE))
            for count in bin_counts
        )
    )
    totals = F.sum("count").alias("n"), bin_counts[-1].alias("n_missing")
    return histogram.groupBy("feature", *by).agg(*totals, shares.alias("shares"))
