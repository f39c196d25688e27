"""Descriptive statistics for scores and latency."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.numeric import SKETCH_ACCURACY, finite_or_null, is_finite
from riskloom.functions.times import utc_date
from riskloom.operators.layout import create_local_df
from riskloom.operators.quantiles import exact_medians, summarize_groups
from riskloom.sources.scratch import materialize

LATENCY_QUANTILE = 0.95


def describe_scores(df: DataFrame, column: str) -> DataFrame:
    """Return one row with the count, mean, exact median, min, max and sample standard deviation of a score column."""
    scores = materialize(df.select(finite_or_null(F.col(column)).alias("score")))
    return scores.agg(
        F.count("score").alias("n"),
        F.avg("score").alias("mean_score"),
        F.lit(exact_medians(scores, ["score"])["score"])
        .cast("double")
        .alias("median_score"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
        F.stddev_samp("score").alias("std_score"),
    )


def compute_correlations(
    df: DataFrame, features: Sequence[str], target: str
) -> DataFrame:
    """Compute each feature's Pearson correlation with the target over the ``n`` rows where both are finite.

    The correlation is null if either column is constant, where Spark's ``corr`` would fail or return rounding noise.
    """
    feature_col = F.col("value")
    target_col = F.col("other")
    feature_values = F.array(*(F.col(feature).cast("double") for feature in features))
    pairs = df.select(
        F.col(target).alias("other"),
        F.posexplode(feature_values).alias("place", "value"),
    )
    both_vary = (F.min(feature_col) < F.max(feature_col)) & (
        F.min(target_col) < F.max(target_col)
    )
    pearson = F.try_divide(
        F.covar_pop(feature_col, target_col),
        F.stddev_pop(feature_col) * F.stddev_pop(target_col),
    )
    correlations = (
        pairs.filter(is_finite(feature_col) & is_finite(target_col))
        .groupBy("place")
        .agg(
            F.count("*").alias("n"),
            F.when(both_vary, finite_or_null(pearson)).alias("correlation"),
        )
    )
    feature_names = create_local_df(
        df.sparkSession,
        list(enumerate(features)),
        {"place": "int", "feature": "string"},
    )
    return feature_names.join(correlations, "place", "left").select(
        "feature", F.zeroifnull("n").alias("n"), "correlation"
    )


def summarize_latency(timings: DataFrame) -> DataFrame:
    """Compute the mean, exact p95, min and max latency per model version and batch size."""
    by = ["model_version", "batch_size"]
    calls = materialize(_deduplicate_timings(timings, by))
    column_mapping = {
        "mean": "mean_ms",
        "quantile": "p95_ms",
        "min": "min_ms",
        "max": "max_ms",
    }
    return summarize_groups(
        calls, by, "duration_ms", LATENCY_QUANTILE
    ).withColumnsRenamed(column_mapping)


def estimate_daily_latency(timings: DataFrame) -> DataFrame:
    """Estimate p95 latency per model version and UTC day, using quantile sketches with 0.01% rank error."""
    by = ["model_version", "started_on"]
    calls = _deduplicate_timings(
        timings.withColumn("started_on", utc_date("started_at")), by
    )
    p95 = F.percentile_approx("duration_ms", LATENCY_QUANTILE, SKETCH_ACCURACY)
    return calls.groupBy(*by).agg(F.count("*").alias("n"), p95.alias("p95_ms"))


def _deduplicate_timings(timings: DataFrame, by: Sequence[str]) -> DataFrame:
    """Keep calls with a finite duration and drop duplicate log entries."""
    valid_timings = timings.filter(is_finite(F.col("duration_ms")))
    return (
        valid_timings.select("call_id", *by, "duration_ms").distinct().drop("call_id")
    )
