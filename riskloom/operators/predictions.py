"""Shared post-processing for churn predictions from profiles, single requests and batches."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.decisions import exceeds_threshold
from riskloom.functions.numeric import require_probability, ratio_or_zero
from riskloom.schemas.service import OK, SWEEP_THRESHOLDS


def filter_successful(scored: DataFrame) -> DataFrame:
    """Return the rows that were scored successfully."""
    return scored.filter(F.col("status") == OK)


def filter_failed(scored: DataFrame) -> DataFrame:
    """Return the rows that failed validation or scoring."""
    return scored.filter(F.col("status") != OK)


def prediction_summary_aggs(count_alias: str) -> list[Column]:
    """Return aggregates for prediction count, ``churn_rate`` and ``avg_probability``, all 0 without predictions."""
    count = F.count("churn_probability")
    return [
        count.alias(count_alias),
        ratio_or_zero(F.count_if("prediction"), count).alias("churn_rate"),
        ratio_or_zero(F.sum("churn_probability"), count).alias("avg_probability"),
    ]


def sweep_thresholds(
    scored: DataFrame, thresholds: Sequence[float] = SWEEP_THRESHOLDS
) -> DataFrame:
    """Explode each scored row into one row per ``threshold``, with the corresponding ``prediction``."""
    exploded = scored.withColumn(
        "threshold",
        F.explode(F.lit([require_probability(t, "threshold") for t in thresholds])),
    )
    return exploded.withColumn(
        "prediction", exceeds_threshold(F.col("churn_probability"), F.col("threshold"))
    )
