"""Tree ensembles trained on median-imputed features, without scaling or class weights.

Spark ML samples bootstraps and bin edges per partition, so a forest's training rows are first hash-partitioned
by content and sorted within partitions. ``partitions`` defaults to ``fit_partitions``, and a multiple of it is used
if the partitions would be too large. The same rows, seed and ``partitions`` then produce the same model regardless
of the input layout. Boosted trees depend only on the rows and the seed.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.boosting import fit_boosted_trees
from riskloom.models.inputs import (
    ModelInput,
    fit_imputation,
    input_vector,
    require_both_labels,
)
from riskloom.operators.splitting import SEED
from riskloom.schemas.credit import FEATURES, LABEL
from riskloom.sources.scratch import checkpoint

RANDOM_FOREST = "random_forest"
GRADIENT_BOOSTING = "gradient_boosting"
ENSEMBLE_TYPES = {
    RANDOM_FOREST: RandomForestClassificationModel,
    GRADIENT_BOOSTING: GBTClassificationModel,
}

PARTITIONS_SETTING = "spark.riskloom.fit.partitions"

_DUPLICATES_PER_BUCKET = 1024
_FOREST_PARTITION_BYTES = 128 * 2**20
_ROW_OVERHEAD_BYTES = 128


@dataclass(frozen=True)
class TreeModel:
    """A fitted Spark ML ensemble and the imputation values used to train it."""

    kind: str
    inputs: Sequence[ModelInput]
    ensemble: RandomForestClassificationModel | GBTClassificationModel

    def predict(self, rows: DataFrame, output: str = "probability") -> DataFrame:
        """Add the predicted probability of label 1."""
        scored = self.ensemble.transform(
            rows.withColumn("_features", input_vector(self.inputs))
        )
        temp_columns = set(scored.columns) - set(rows.columns)
        return scored.withColumn(output, vector_to_array("_probabilities")[1]).drop(
            *temp_columns
        )


def fit_partitions(spark: SparkSession, fits_at_once: int = 1) -> int:
    """Return ``spark.riskloom.fit.partitions`` if set, otherwise the cores per concurrent fit (at least 2)."""
    cores_per_fit = max(spark.sparkContext.defaultParallelism // fits_at_once, 2)
    return int(spark.conf.get(PARTITIONS_SETTING, None) or cores_per_fit)


def fit_random_forest(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    trees: int = 300,
    max_depth: int = 6,
    seed: int = SEED,
    partitions: int | None = None,
) -> TreeModel:
    """Fit a random forest on bootstrap samples, considering sqrt(n_features) features at each split."""
    forest = RandomForestClassifier(
        numTrees=trees,
        maxDepth=max_depth,
        featureSubsetStrategy="sqrt",
        cacheNodeIds=True,
        seed=seed,
    )
    n_rows = sum(require_both_labels(train, label).values())
    inputs = fit_imputation(train, features)
    partitions = _forest_partitions(
        n_rows, len(inputs), trees, partitions or fit_partitions(train.sparkSession)
    )
    examples = _repartition_examples(train, inputs, label, partitions)
    # Spark ML pairs rows with their training state by position, so a recovered partition must keep its row order.
    return _build_tree_model(RANDOM_FOREST, inputs, forest.fit(checkpoint(examples)))


def fit_gradient_boosting(
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    label: str = LABEL,
    trees: int = 100,
    max_depth: int = 3,
    learning_rate: float = 0.1,
    seed: int = SEED,
    partitions: int | None = None,
) -> TreeModel:
    """Fit gradient-boosted trees with log loss, 255 bins per feature and at least 20 rows per leaf."""
    n_rows = sum(require_both_labels(train, label).values())
    inputs = fit_imputation(train, features)
    feature_values = (
        feature.column().alias(f"value_{index}") for index, feature in enumerate(inputs)
    )
    examples = train.select(*feature_values, F.col(label).cast("int").alias("label"))
    partitions = partitions or fit_partitions(train.sparkSession)
    ensemble = fit_boosted_trees(
        examples, n_rows, trees, max_depth, learning_rate, seed, partitions
    )
    return _build_tree_model(GRADIENT_BOOSTING, inputs, ensemble)


def _build_tree_model(
    kind: str,
    inputs: Sequence[ModelInput],
    ensemble: RandomForestClassificationModel | GBTClassificationModel,
) -> TreeModel:
    # Spark ML's default column names may collide with columns in the data being scored.
    ensemble.setFeaturesCol("_features").setProbabilityCol("_probabilities")
    return TreeModel(
        kind,
        inputs,
        ensemble.setRawPredictionCol("_margins").setPredictionCol("_prediction"),
    )


def _forest_partitions(
    n_rows: int, features: int, trees: int, min_partitions: int
) -> int:
    """Return the smallest multiple of ``min_partitions`` that keeps each task's training state within the size limit.

    For every row, Spark ML caches one integer per feature and two per tree: a bootstrap count and a node id.
    """
    state_bytes = n_rows * (4 * (features + 2 * trees) + _ROW_OVERHEAD_BYTES)
    return min_partitions * math.ceil(
        state_bytes / (min_partitions * _FOREST_PARTITION_BYTES)
    )


def _repartition_examples(
    train: DataFrame, inputs: Sequence[ModelInput], label: str, partitions: int
) -> DataFrame:
    """Partition and sort all training rows deterministically by content, salting duplicates to limit skew."""
    feature_values = F.array(*(feature.column() for feature in inputs))
    row_counts = train.groupBy(
        feature_values.alias("values"), F.col(label).cast("int").alias("label")
    ).count()
    buckets = row_counts.withColumn(
        "first",
        F.explode(
            F.sequence(F.lit(0), F.col("count") - 1, F.lit(_DUPLICATES_PER_BUCKET))
        ),
    )
    bucket_size = F.least(
        F.col("count") - F.col("first"), F.lit(_DUPLICATES_PER_BUCKET)
    ).cast("int")
    partitioned = buckets.repartition(
        partitions, "values", "label", "first"
    ).sortWithinPartitions("values", "label")
    labels = F.explode(F.array_repeat("label", bucket_size))
    return partitioned.select(
        array_to_vector(F.col("values")).alias("features"), labels.alias("label")
    )
