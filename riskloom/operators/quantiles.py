"""Distributed quantile computation for tables of any size.

Exact quantiles use linear interpolation: for n sorted values, quantile q is at 0-based position q(n-1).
Spark's ``percentile`` returns the same results, but collects every distinct value in a single task.

This implementation does not sort or collect the values. The first scan builds a log-scale histogram, and each
later scan subdivides the buckets that contain a target rank. Scans are shared across columns. Null, NaN and
infinite values are always ignored.
"""

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import to_exact_fraction, is_finite, require_probability
from riskloom.operators.layout import create_local_df
from riskloom.operators.running_totals import running_totals

BUCKETS_PER_DOUBLING = 64
CELLS_PER_RANGE = 16_384

# Search state for the value at a given ``rank`` among a column's ``n`` values. The target is one of the ``size``
# values between ``low`` and ``high``, at offset ``skip`` within that range.
_TARGET_RANK_SCHEMA = {"column": "int", "n": "bigint", "rank": "bigint"}
_SEARCH_SCHEMA = {
    **_TARGET_RANK_SCHEMA,
    "low": "double",
    "high": "double",
    "size": "bigint",
    "skip": "bigint",
}

_ESTIMATES_SCHEMA = {
    "feature": "string",
    "quantile": "double",
    "n": "bigint",
    "estimate": "double",
}


def exact_quantiles(
    rows: DataFrame, columns: Sequence[str], fractions: Sequence[float]
) -> dict[str, list[float | None]]:
    """Return the exact quantiles of each column, using ``None`` for columns with no values.

    Takes two scans for a million rows, three for billions and never more than five.
    """
    searches = _search_ranks(
        rows,
        columns,
        _neighbouring_ranks(fractions),
        BUCKETS_PER_DOUBLING,
        rank_error=0,
    )
    return {
        name: [
            _interpolate_quantile(searches[name], fraction) for fraction in fractions
        ]
        for name in columns
    }


def exact_medians(rows: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each column, using ``None`` for columns with no values."""
    return {
        name: median
        for name, (median,) in exact_quantiles(rows, columns, [0.5]).items()
    }


def equal_frequency_bin_edges(
    rows: DataFrame, columns: Sequence[str], num_bins: int
) -> dict[str, list[float]]:
    """Return exact equal-frequency bin edges for each column, or an empty list for columns with no values.

    The edges are the values at the 1-based ranks ``ceil(k * n / num_bins)``, for ``1 <= k < num_bins``.
    """
    ranks = [F.expr(f"(n * {k} - 1) div {num_bins}") for k in range(1, num_bins)]
    edges = {}
    for name, searches in _search_ranks(
        rows, columns, ranks, BUCKETS_PER_DOUBLING, rank_error=0
    ).items():
        value_by_rank = {search.rank: search.low for search in searches}
        edges[name] = (
            [
                value_by_rank[(searches[0].n * k - 1) // num_bins]
                for k in range(1, num_bins)
            ]
            if searches
            else []
        )
    return edges


def estimate_quantiles(
    rows: DataFrame,
    columns: Sequence[str],
    fractions: Sequence[float],
    rank_error: float = 0.0005,
) -> DataFrame:
    """Return one row per ``feature`` and ``quantile``, with an ``estimate`` accurate to ``rank_error * n`` ranks.

    The initial histogram is fine enough that only small or tightly clustered columns need another scan.
    """
    searches = _search_ranks(
        rows,
        columns,
        _neighbouring_ranks(fractions),
        math.ceil(1 / rank_error),
        rank_error,
    )
    estimates = [
        (
            name,
            fraction,
            searches[name][0].n if searches[name] else 0,
            _interpolate_quantile(searches[name], fraction),
        )
        for name in columns
        for fraction in fractions
    ]
    return create_local_df(rows.sparkSession, estimates, _ESTIMATES_SCHEMA)


def summarize_groups(
    rows: DataFrame, by: Sequence[str], column: str, fraction: float
) -> DataFrame:
    """Compute ``n``, ``mean``, an exact ``quantile``, ``min`` and ``max`` for any number of groups of any size."""
    value = F.col(column)
    ranked = running_totals(
        rows.filter(is_finite(value)), by, column, {"rows": F.lit(1)}
    )
    position = require_probability(fraction, "quantile") * (F.col("rows_total") - 1)
    group_stats = ranked.groupBy(*by).agg(
        F.sum("rows").alias("n"),
        F.sum(value * (F.col("rows") / F.col("rows_total"))).alias("mean"),
        F.min(F.when(F.col("rows_so_far") > F.floor(position), value)).alias("below"),
        F.min(F.when(F.col("rows_so_far") > F.ceil(position), value)).alias("above"),
        F.min(position % 1).alias("weight"),
        F.min(value).alias("min"),
        F.max(value).alias("max"),
    )
    quantile = F.col("below") + (F.col("above") - F.col("below")) * F.col("weight")
    return group_stats.select(
        *by, "n", "mean", quantile.alias("quantile"), "min", "max"
    )


def _neighbouring_ranks(fractions: Sequence[float]) -> list[Column]:
    """Return the floor and ceiling ranks of each quantile among ``n`` values."""
    return [
        F.expr(
            f"((n - 1) * {quantile.numerator} + {rounding_offset}) div {quantile.denominator}"
        )
        for quantile in (
            to_exact_fraction(fraction, "quantile") for fraction in fractions
        )
        for rounding_offset in (0, quantile.denominator - 1)
    ]


def _search_ranks(
    rows: DataFrame,
    columns: Sequence[str],
    ranks: Sequence[Column],
    buckets_per_doubling: int,
    rank_error: float,
) -> dict[str, list[Row]]:
    """Narrow each column's rank searches until every range has one distinct value or is within ``rank_error``."""
    value_array = F.array(*(F.col(name).cast("double") for name in columns))
    values = rows.select(F.posexplode(value_array).alias("column", "value")).filter(
        is_finite(F.col("value"))
    )

    def has_converged(search: Row) -> bool:
        return search.low == search.high or search.size <= rank_error * search.n

    searches = _init_searches(values, ranks, buckets_per_doubling)
    while pending := [search for search in searches if not has_converged(search)]:
        searches = [
            *filter(has_converged, searches),
            *_narrow_searches(values, pending),
        ]
    return {
        name: [search for search in searches if search.column == index]
        for index, name in enumerate(columns)
    }


def _init_searches(
    values: DataFrame, ranks: Sequence[Column], buckets_per_doubling: int
) -> list[Row]:
    """Initialize one search per target rank for each non-empty column."""
    log_bucket = F.floor(F.log2(F.abs("value")) * buckets_per_doubling)
    buckets = (
        _aggregate_buckets(values, "column", F.signum("value"), log_bucket)
        .withColumn("n", F.sum("size").over(Window.partitionBy("column")))
        .withColumn("rank", F.explode(F.array_distinct(F.array(*ranks))))
    )
    return _select_target_buckets(buckets.withColumn("skip", F.col("rank")))


def _narrow_searches(values: DataFrame, searches: Sequence[Row]) -> list[Row]:
    """Narrow each search range using equal-width buckets, or one bucket per distinct value once few rows remain."""
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    ranges = F.broadcast(create_local_df(values.sparkSession, searches, _SEARCH_SCHEMA))
    values_in_range = values.join(ranges, "column").filter(value.between(low, high))
    equal_width_bucket = F.floor((value - low) / (high - low) * CELLS_PER_RANGE)
    bucket = F.when(F.col("size") <= CELLS_PER_RANGE, value).otherwise(
        equal_width_bucket
    )
    return _select_target_buckets(
        _aggregate_buckets(values_in_range, *_TARGET_RANK_SCHEMA, "skip", bucket)
    )


def _aggregate_buckets(values: DataFrame, *bucket_keys: Column | str) -> DataFrame:
    bounds = F.min("value").alias("low"), F.max("value").alias("high")
    return values.groupBy(*bucket_keys).agg(*bounds, F.count("*").alias("size"))


def _select_target_buckets(buckets: DataFrame) -> list[Row]:
    """Collect the bucket containing each target rank. The bucket count is bounded regardless of table size."""
    preceding_count = F.sum("size").over(
        Window.partitionBy(*_TARGET_RANK_SCHEMA).orderBy("low")
    ) - F.col("size")
    with_offsets = buckets.withColumn("skip", F.col("skip") - preceding_count)
    return (
        with_offsets.filter("skip >= 0 AND skip < size")
        .select(*_SEARCH_SCHEMA)
        .collect()
    )


def _interpolate_quantile(searches: Sequence[Row], fraction: float) -> float | None:
    """Linearly interpolate a quantile from one column's converged searches."""
    if not searches:
        return None
    value_by_rank = {search.rank: Fraction(search.low) for search in searches}
    position = to_exact_fraction(fraction, "quantile") * (searches[0].n - 1)
    lower = value_by_rank[math.floor(position)]
    upper = value_by_rank[math.ceil(position)]
    return float(lower + (upper - lower) * (position % 1))
