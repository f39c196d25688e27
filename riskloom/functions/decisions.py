"""Column expressions for decision thresholds, confusion matrix counts and classification metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.functions.numeric import ratio_or_zero

CONFUSION_COUNTS = ("tn", "fp", "fn", "tp")


def meets_threshold(score: Column, threshold: Column | float) -> Column:
    """Return whether the score is at or above the threshold. Used for model evaluation."""
    return score >= threshold


def exceeds_threshold(probability: Column, threshold: Column | float) -> Column:
    """Return whether the probability is strictly above the threshold. Used by the scoring service."""
    return probability > threshold


def confusion_counts(
    flagged: Column, positives: Column, negatives: Column
) -> list[Column]:
    """Return ``tn``, ``fp``, ``fn`` and ``tp`` aggregates over per-row positive and negative counts."""
    count_exprs = {
        "tn": F.when(~flagged, negatives),
        "fp": F.when(flagged, negatives),
        "fn": F.when(~flagged, positives),
        "tp": F.when(flagged, positives),
    }
    return [
        F.coalesce(F.sum(count), F.lit(0)).alias(name)
        for name, count in count_exprs.items()
    ]


def classification_rates() -> dict[str, Column]:
    """Compute classification rates from each row's confusion matrix counts. A zero denominator yields 0.0."""
    tn, fp, fn, tp = map(F.col, CONFUSION_COUNTS)
    positives, negatives = tp + fn, fp + tn
    fractions = {
        "precision": (tp, tp + fp),
        "recall": (tp, positives),
        "fpr": (fp, negatives),
        "tnr": (tn, negatives),
        "accuracy": (tp + tn, positives + negatives),
    }
    rates = {name: ratio_or_zero(*fraction) for name, fraction in fractions.items()}
    return {**rates, "balanced_acc": (rates["recall"] + rates["tnr"]) / 2}
