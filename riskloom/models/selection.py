"""Model selection using holdout evaluation or cross-validation."""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import map_concurrently
from riskloom.models.store import Model
from riskloom.operators.ordering import with_row_number
from riskloom.operators.ranking import ranking_metrics, filter_valid_scores
from riskloom.schemas.credit import LABEL
from riskloom.sources.scratch import materialize


def to_scores(predictions: DataFrame, label: str = LABEL) -> DataFrame:
    """Convert predictions for labelled rows to the format that the evaluation operators expect."""
    return filter_valid_scores(predictions, label, "probability")


def evaluate_predictions(
    predictions: DataFrame, by: Sequence[str] = (), label: str = LABEL
) -> DataFrame:
    """Compute ranking metrics and the labelled row count ``n``. Materialises predictions so the model runs once."""
    scores = to_scores(
        materialize(predictions.select(*by, label, "probability")), label
    )
    return ranking_metrics(scores, by).withColumn("n", F.col("n_pos") + F.col("n_neg"))


def union_predictions(
    predictions: Mapping[str | int | float, DataFrame],
    candidate_col: str,
    *columns: str
) -> DataFrame:
    """Union the candidates' predictions, identifying each row's candidate in ``candidate_col``."""
    tagged_dfs = (
        df.select(F.lit(candidate).alias(candidate_col), *columns)
        for candidate, df in predictions.items()
    )
    return reduce(DataFrame.unionByName, tagged_dfs)


def compare_candidates(
    predictions: Mapping[str | int | float, DataFrame],
    candidate_col: str,
    label: str = LABEL,
) -> DataFrame:
    """Return one row of ``evaluate_predictions`` metrics per candidate, including those with no labelled rows."""
    metrics = evaluate_predictions(
        union_predictions(predictions, candidate_col, label, "probability"),
        [candidate_col],
        label,
    )
    candidates = metrics.sparkSession.range(0, 1, 1, 1).select(
        F.explode(F.lit(list(predictions))).alias(candidate_col)
    )
    return candidates.join(metrics, candidate_col, "left").fillna(
        0, ["n", "n_pos", "n_neg"]
    )


def predict_out_of_fold(
    df: DataFrame, n_folds: int, fit: Callable[[DataFrame], Model]
) -> DataFrame:
    """Add an out-of-fold ``probability``, scoring each ``fold_no`` with a new model fitted on the other folds."""

    def predict_fold(fold_no: int) -> DataFrame:
        is_held_out = F.col("fold_no") == fold_no
        return fit(df.filter(~is_held_out)).predict(df.filter(is_held_out))

    predictions = map_concurrently(df.sparkSession, predict_fold, range(1, n_folds + 1))
    return reduce(DataFrame.unionByName, predictions.values())


def mark_best(report: DataFrame, metric_col: str, param_col: str) -> DataFrame:
    """Add ``is_best``, true only for the row with the highest metric. Ties go to the smallest ``param_col`` value."""
    ranked = with_row_number(report, F.desc_nulls_last(metric_col), param_col)
    return ranked.withColumn("is_best", F.col("position") == 1).drop("position")
