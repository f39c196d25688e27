"""Cumulative sums over groups too large for one task."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.layout import sample_column, get_num_slices

_SAMPLES_PER_SLICE = 20


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    value_col: str,
    counts: Mapping[str, Column],
    descending: bool = False,
) -> DataFrame:
    """Compute cumulative counts ordered by ``value_col``, with one row per group and distinct value.

    ``value_col`` must contain finite doubles. For each name in ``counts``, the result has the sum at that value
    (``name``), the inclusive running total (``name_so_far``) and the group total (``name_total``).

    A window over a whole group would run in a single task. Instead, ties are aggregated, the values are
    range-partitioned into slices of similar size, and each slice is offset by the totals of the preceding
    slices. Slice boundaries are estimated up front, so ``df`` should be cheap to rescan.
    """
    direction = F.desc if descending else F.asc
    bucketizer = Bucketizer(
        splits=_estimate_slice_boundaries(df, value_col),
        inputCol=value_col,
        outputCol="_slice",
    )
    # Adding zero normalizes -0.0 to 0.0; otherwise the two would fall into different slices.
    sliced = bucketizer.transform(df.withColumn(value_col, F.col(value_col) + 0.0))
    # Both uses of this aggregate share one scan and one shuffle.
    value_counts = sliced.groupBy(*by, "_slice", value_col).agg(
        *(F.sum(count).alias(name) for name, count in counts.items())
    )

    group_window = Window.partitionBy(*by)
    preceding_window = group_window.orderBy(direction("_slice")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_rows = (
        value_counts.groupBy(*by, "_slice")
        .agg(*(F.sum(name).alias(name) for name in counts))
        .select(
            *by,
            "_slice",
            *(F.sum(name).over(preceding_window).alias(name) for name in counts),
            *(F.sum(name).over(group_window).alias(f"{name}_total") for name in counts),
        )
    )

    # Each offset row has a null value and sorts first in its slice, which propagates the totals without a join.
    order_by = (
        F.desc_nulls_first(value_col) if descending else F.asc_nulls_first(value_col)
    )
    running_window = (
        Window.partitionBy(*by, "_slice")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        value_counts.unionByName(offset_rows, allowMissingColumns=True)
        .select(
            *by,
            value_col,
            *counts,
            *(
                F.sum(name).over(running_window).alias(f"{name}_so_far")
                for name in counts
            ),
            *(
                F.first(f"{name}_total").over(running_window).alias(f"{name}_total")
                for name in counts
            ),
        )
        .filter(F.col(value_col).isNotNull())
    )


def _estimate_slice_boundaries(df: DataFrame, value_col: str) -> list[float]:
    """Return approximate quantiles to use as slice boundaries. They affect only load balancing, not the result."""
    num_slices = get_num_slices(df.sparkSession)
    quantiles = F.percentile_approx(
        value_col, F.lit(np.arange(1, num_slices) / num_slices), accuracy=4 * num_slices
    )
    (boundaries,) = (
        sample_column(df, value_col, _SAMPLES_PER_SLICE * num_slices)
        .agg(quantiles)
        .first()
    )
    return [-math.inf, *sorted({0.0, *(boundaries or [])}), math.inf]
