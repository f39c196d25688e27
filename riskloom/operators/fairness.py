"""Group fairness metrics for model decisions, derived from confusion counts computed in a single scan."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.decisions import (
    CONFUSION_COUNTS,
    confusion_counts,
    classification_rates,
    meets_threshold,
)
from riskloom.functions.numeric import require_probability

GROUP_RATE_TYPES = {
    "n": "bigint",
    "n_pos": "bigint",
    "n_neg": "bigint",
    "selection_rate": "double",
    "tpr": "double",
    "fpr": "double",
}
DISPARITY_METRICS = (
    "selection_rate_diff",
    "selection_rate_ratio",
    "tpr_diff",
    "fpr_diff",
)


def count_decisions(
    scored: DataFrame, by: Sequence[str], threshold: Column | float = 0.5
) -> DataFrame:
    """Compute confusion counts per group. Supports streaming DataFrames."""
    return scored.groupBy(*by).agg(*_confusion_counts_at(threshold))


def count_decisions_by_threshold(
    scored: DataFrame, by: Sequence[str], thresholds: Sequence[float]
) -> DataFrame:
    """Compute confusion counts per group and ``threshold`` without duplicating input rows."""
    confusion_matrices = [
        F.struct(F.lit(threshold).alias("threshold"), *_confusion_counts_at(threshold))
        for threshold in thresholds
    ]
    return (
        scored.groupBy(*by)
        .agg(F.array(*confusion_matrices).alias("tables"))
        .select(*by, F.inline("tables"))
    )


def with_group_rates(counts: DataFrame) -> DataFrame:
    """Add each group's row counts, selection rate, TPR and FPR. A rate is null if its denominator is zero."""
    tn, fp, fn, tp = map(F.col, CONFUSION_COUNTS)
    positives, negatives = tp + fn, fp + tn
    return counts.withColumns(
        {
            "n": positives + negatives,
            "n_pos": positives,
            "n_neg": negatives,
            "selection_rate": F.try_divide(tp + fp, positives + negatives),
            "tpr": F.try_divide(tp, positives),
            "fpr": F.try_divide(fp, negatives),
        }
    )


def compare_groups(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate per-group confusion counts into overall rates and between-group ``DISPARITY_METRICS``.

    Each difference is a rate's maximum minus its minimum, over the groups in which the rate is defined.
    The ratio is the minimum selection rate divided by the maximum.
    """
    disparities = {
        f"{rate}_diff": F.max(rate) - F.min(rate)
        for rate in ("selection_rate", "tpr", "fpr")
    }
    disparities["selection_rate_ratio"] = F.try_divide(
        F.min("selection_rate"), F.max("selection_rate")
    )
    pooled = (
        with_group_rates(counts)
        .groupBy(*by)
        .agg(
            *(F.sum(count).alias(count) for count in CONFUSION_COUNTS),
            *(disparities[name].alias(name) for name in DISPARITY_METRICS),
        )
    )
    return with_group_rates(pooled).withColumns(classification_rates())


def _confusion_counts_at(threshold: Column | float) -> list[Column]:
    if not isinstance(threshold, Column):
        require_probability(threshold, "threshold")
    return confusion_counts(
        meets_threshold(F.col("score"), threshold), F.col("label"), 1 - F.col("label")
    )
