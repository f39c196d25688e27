"""Decision thresholds that achieve a target recall on loan defaults.

A threshold depends only on positive-class scores, so the much larger negative class is only ever counted.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.decisions import classification_rates, meets_threshold
from riskloom.functions.numeric import (
    SKETCH_ACCURACY,
    to_exact_fraction,
    require_probability,
    ratio_or_zero,
)
from riskloom.operators.fairness import count_decisions
from riskloom.operators.joins import join_lookup
from riskloom.operators.layout import get_num_slices
from riskloom.operators.ranking import build_score_curve

TARGET_RECALL = 0.80
FALLBACK_THRESHOLD = 1.0
RECALL_SLACK = 0.005


def recall_threshold_aggs(target_recall: float = TARGET_RECALL) -> list[Column]:
    """Return aggregates over ``build_score_curve`` output: the highest ``threshold`` meeting the target, and its ``recall``."""
    true_positives = F.col("pos_so_far")
    total_positives = F.col("pos_total")
    candidate = F.when(
        _meets_target_recall(true_positives, total_positives, target_recall),
        F.col("score"),
    )
    return [
        F.coalesce(F.max(candidate), F.lit(FALLBACK_THRESHOLD)).alias("threshold"),
        ratio_or_zero(
            F.max_by(true_positives, candidate), F.max(total_positives)
        ).alias("recall"),
    ]


def pick_threshold(
    scored: DataFrame, target_recall: float = TARGET_RECALL, by: Sequence[str] = ()
) -> DataFrame:
    """Return the highest threshold that meets the target recall for each group with positive labels."""
    curve = build_score_curve(scored.filter("label = 1"), by)
    return (
        curve.groupBy(*by)
        .agg(*recall_threshold_aggs(target_recall))
        .select(*by, "threshold")
    )


def estimate_threshold(
    scored: DataFrame, target_recall: float = TARGET_RECALL, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate a threshold in one scan, between the exact ones for the target recall and the target plus ``RECALL_SLACK``.

    A quantile sketch of positive-class scores targets the midpoint of that range, so recall never falls below the target.
    """
    adjusted_recall = min(
        require_probability(target_recall, "target_recall") + RECALL_SLACK / 2, 1.0
    )
    approx_threshold = -F.percentile_approx(
        -F.col("score"), adjusted_recall, SKETCH_ACCURACY
    )
    # One task merges all of a group's sketches, so coalesce to stop the sketch count growing with the file count.
    positives = scored.filter("label = 1").coalesce(get_num_slices(scored.sparkSession))
    return positives.groupBy(*by).agg(approx_threshold.alias("threshold"))


def with_threshold(
    scored: DataFrame, thresholds: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Join each row to its group's ``threshold``, defaulting to 1.0 if the group has none."""
    return join_lookup(scored, thresholds, by).fillna({"threshold": FALLBACK_THRESHOLD})


def evaluate_thresholds(
    scored: DataFrame, thresholds: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Return each group's ``n_pos`` and ``threshold``, with the exact ``recall`` and ``precision`` at that threshold."""
    counts = count_decisions(
        with_threshold(scored, thresholds, by), [*by, "threshold"], F.col("threshold")
    )
    n_pos = (F.col("tp") + F.col("fn")).alias("n_pos")
    return counts.withColumns(classification_rates()).select(
        *by, n_pos, "threshold", "recall", "precision"
    )


def compute_legacy_thresholds(
    scored: DataFrame, target_recall: float = TARGET_RECALL, by: Sequence[str] = ()
) -> DataFrame:
    """Reproduce the thresholds and selection rates of two legacy implementations, to reconcile their reports.

    Both search the curve from the wrong end. The helper returns the minimum score if the positives
    strictly above it meet the target recall, and 1.0 otherwise. The notebook always returns 1.0.
    """
    score = F.col("score")
    is_positive = F.col("label") == 1
    use_min_score = _meets_target_recall(
        F.count_if(is_positive & (score > F.col("lowest"))),
        F.count_if(is_positive),
        target_recall,
    )
    fallback_rate = ratio_or_zero(
        F.count_if(meets_threshold(score, FALLBACK_THRESHOLD)), F.count("*")
    )
    with_min_score = join_lookup(
        scored, scored.groupBy(*by).agg(F.min(score).alias("lowest")), by
    )
    return with_min_score.groupBy(*by).agg(
        F.when(use_min_score, F.min(score))
        .otherwise(FALLBACK_THRESHOLD)
        .alias("helper_threshold"),
        F.lit(FALLBACK_THRESHOLD).alias("notebook_threshold"),
        F.when(use_min_score, 1.0)
        .otherwise(fallback_rate)
        .alias("helper_selection_rate"),
        fallback_rate.alias("notebook_selection_rate"),
    )


def _meets_target_recall(
    true_positives: Column, total_positives: Column, target_recall: float
) -> Column:
    """Check recall against the target using integer arithmetic, so that an exact match passes."""
    target = to_exact_fraction(target_recall, "target_recall")
    return (total_positives > 0) & (
        true_positives * target.denominator >= total_positives * target.numerator
    )
