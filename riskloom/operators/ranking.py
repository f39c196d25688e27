"""Ranking and classification metrics for binary outcomes.

The operators here and in ``thresholds`` and ``fairness`` expect a 0/1 ``label`` and a ``score`` in [0, 1],
as returned by ``filter_valid_scores``. Metrics are computed per group, using the grouping columns in ``by``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.decisions import (
    confusion_counts,
    classification_rates,
    meets_threshold,
)
from riskloom.functions.numeric import (
    is_binary,
    is_probability,
    require_probability,
    ratio_or_zero,
)
from riskloom.operators.joins import join_lookup
from riskloom.operators.running_totals import running_totals
from riskloom.sources.scratch import materialize

BINS_PER_LOGIT = 512


def filter_valid_scores(
    rows: DataFrame, label: str = "label", score: str = "score"
) -> DataFrame:
    """Return rows with a binary outcome and a valid probability, exposed as ``label`` and ``score``."""
    valid_rows = rows.filter(is_binary(F.col(label)) & is_probability(F.col(score)))
    return valid_rows.withColumns(
        {"label": F.col(label).cast("int"), "score": F.col(score).cast("double")}
    )


def filter_invalid_scores(
    rows: DataFrame, label: str = "label", score: str = "score"
) -> DataFrame:
    """Return the rows rejected by ``filter_valid_scores``, each with the first applicable ``reason``."""
    reason = (
        F.when(F.isnull(score) | F.isnan(score), "missing_score")
        .when(~is_probability(F.col(score)), "score_out_of_range")
        .when(F.isnull(label), "missing_label")
        .when(~is_binary(F.col(label)), "bad_label")
    )
    return rows.withColumn("reason", reason).filter(F.col("reason").isNotNull())


def build_score_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``pos`` and ``neg`` counts per distinct score, with running totals in descending score order."""
    return running_totals(
        scored,
        by,
        "score",
        {"pos": F.col("label"), "neg": 1 - F.col("label")},
        descending=True,
    )


def curve_metric_aggs() -> list[Column]:
    """Return aggregates for ``n_pos``, ``n_neg`` and the exact ``roc_auc``, ``pr_auc`` and ``brier``.

    Apply these to the output of ``build_score_curve``. ROC-AUC counts tied pairs as half and is null unless both
    classes are present. PR-AUC is average precision (a step-wise sum, not the trapezoidal rule) and is null if
    there are no positives.
    """
    pos, neg, tp, fp, score = map(
        F.col, ("pos", "neg", "pos_so_far", "neg_so_far", "score")
    )
    return [
        F.zeroifnull(F.sum(pos)).alias("n_pos"),
        F.zeroifnull(F.sum(neg)).alias("n_neg"),
        _pair_fraction(neg * (tp - pos / 2)).alias("roc_auc"),
        _mean_over_positives(tp / (tp + fp)).alias("pr_auc"),
        F.try_divide(
            F.sum(pos * (1 - score) * (1 - score) + neg * score * score),
            F.sum(pos + neg),
        ).alias("brier"),
    ]


def ranking_metrics(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the metrics defined by ``curve_metric_aggs`` for each group."""
    return build_score_curve(scored, by).groupBy(*by).agg(*curve_metric_aggs())


def compute_brier_score(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``brier_score`` in a single scan, without building a score curve."""
    return scored.groupBy(*by).agg(
        F.avg(F.pow(F.col("score") - F.col("label"), 2)).alias("brier_score")
    )


def precision_recall_curve(scored: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute precision and recall using each distinct score as the ``threshold``."""
    tp, fp = F.col("pos_so_far"), F.col("neg_so_far")
    return build_score_curve(scored, by).select(
        *by,
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (tp / (tp + fp)).alias("precision"),
        ratio_or_zero(tp, F.col("pos_total")).alias("recall"),
    )


def evaluate(
    scored: DataFrame, threshold: float = 0.5, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ranking metrics, confusion counts and rates, predicting positive when ``score >= threshold``."""
    return evaluate_curve(build_score_curve(scored, by), threshold, by)


def evaluate_curve(
    curve: DataFrame, threshold: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the same metrics as ``evaluate`` from an existing ``build_score_curve`` result."""
    threshold = require_probability(threshold, "threshold")
    confusion_aggs = confusion_counts(
        meets_threshold(F.col("score"), threshold), F.col("pos"), F.col("neg")
    )
    metrics = curve.groupBy(*by).agg(
        *curve_metric_aggs(), F.lit(threshold).alias("threshold"), *confusion_aggs
    )
    return metrics.drop("n_pos", "n_neg").withColumns(classification_rates())


def estimate_ranking_metrics(
    scored: DataFrame,
    by: Sequence[str] = (),
    roc_tolerance: float = 0.001,
    pr_tolerance: float = 0.005,
) -> DataFrame:
    """Estimate ``roc_auc`` and ``pr_auc`` within the tolerances, usually in one scan without shuffling raw scores.

    Scores are counted in equal-width bins on the logit scale, which are finest near 0 and 1. Only the order
    within a bin is lost, which bounds the error. Groups whose bound exceeds a tolerance are computed exactly.
    """
    estimates = _estimate_binned_metrics(scored, by)
    within_tolerance = (F.zeroifnull("roc_error") <= roc_tolerance) & (
        F.zeroifnull("pr_error") <= pr_tolerance
    )
    estimates = materialize(estimates.withColumn("is_close", within_tolerance))
    columns = [*by, "n_pos", "n_neg", "roc_auc", "pr_auc"]
    accepted = estimates.filter("is_close").select(columns)
    rejected = estimates.filter("NOT is_close")
    if rejected.isEmpty():
        return accepted
    fallback_rows = join_lookup(scored, rejected.select(*by, "is_close"), by).filter(
        "NOT is_close"
    )
    return accepted.unionByName(ranking_metrics(fallback_rows, by).select(columns))


def _estimate_binned_metrics(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    pos, neg, tp, fp, score = map(F.col, ("pos", "neg", "tp", "fp", "score"))
    logit_bin = F.floor(F.log(F.try_divide(score, 1 - score)) * BINS_PER_LOGIT)
    # Scores of 0 and 1 both have a null logit, so also group by is_one to keep them in separate bins.
    bins = scored.groupBy(
        *by, logit_bin.alias("bin"), (score == 1).alias("is_one")
    ).agg(
        F.sum("label").alias("pos"),
        F.sum(1 - F.col("label")).alias("neg"),
        F.max(score).alias("top"),
        (F.min(score) < F.max(score)).alias("is_mixed"),
    )
    score_window = Window.partitionBy(*by).orderBy(F.desc("top"))
    curve = bins.withColumns(
        {"tp": F.sum(pos).over(score_window), "fp": F.sum(neg).over(score_window)}
    )

    has_mixed_scores = F.col("is_mixed")
    tied_precision = tp / (tp + fp)
    best_precision = F.when(
        has_mixed_scores, F.try_divide(tp, tp + fp - neg)
    ).otherwise(tied_precision)
    worst_precision = F.when(
        has_mixed_scores, (tp - pos + 1) / (tp - pos + 1 + fp)
    ).otherwise(tied_precision)
    return curve.groupBy(*by).agg(
        F.zeroifnull(F.sum(pos)).alias("n_pos"),
        F.zeroifnull(F.sum(neg)).alias("n_neg"),
        _pair_fraction(neg * (tp - pos / 2)).alias("roc_auc"),
        _pair_fraction(F.when(has_mixed_scores, neg * (pos / 2))).alias("roc_error"),
        _mean_over_positives((best_precision + worst_precision) / 2).alias("pr_auc"),
        _mean_over_positives((best_precision - worst_precision) / 2).alias("pr_error"),
    )


def _pair_fraction(pair_count: Column) -> Column:
    """Return the fraction of all positive-negative pairs, using doubles to avoid 64-bit overflow on large tables."""
    return F.try_divide(F.sum(pair_count), F.sum("pos").cast("double") * F.sum("neg"))


def _mean_over_positives(value: Column) -> Column:
    return F.try_divide(F.sum(F.col("pos") * value), F.sum("pos"))
