"""Histogram-based gradient boosting with log loss, aggregated by Spark over all training rows.

The algorithm and resulting model match ``GBTClassifier``, which caches several objects per row and re-aggregates
every row at each level of each tree. This implementation stores one byte per feature plus nine bytes per row and uses
histogram subtraction: below the root, only the smaller child is aggregated and its sibling is derived from the parent.
"""

import json
import math
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass, field
from functools import partial
from uuid import uuid4

import numpy as np
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.models.histograms import (
    BINS,
    ROOT,
    Splits,
    BoostingStep,
    update_margins,
    build_binned_blocks,
    sum_residuals,
)
from riskloom.operators.layout import create_local_df
from riskloom.sources.scratch import make_scratch_folder, scratch_scope

MIN_LEAF_ROWS = 20

_BIN_EDGE_SAMPLE_SIZE = BINS**2
_MIN_PARTITION_ROWS = 2**14
_MAX_PARTITION_ROWS = 2**22
_TREES_PER_LINEAGE = 20

_NODE_SCHEMA = {
    "treeID": "int",
    "id": "int",
    "rows": "double",
    "total": "double",
    "gain": "double",
    "leftChild": "int",
    "rightChild": "int",
    "featureIndex": "int",
    "leftCategoriesOrThreshold": "array<double>",
}


@dataclass
class _Tree:
    """A regression tree over binned features. ``totals`` maps each node to its row count and residual sum."""

    weight: float
    totals: dict[int, list[float]] = field(default_factory=dict)
    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    gains: dict[int, float] = field(default_factory=dict)

    def step(self) -> BoostingStep:
        leaf_means = {
            node: total / n_rows
            for node, (n_rows, total) in self.totals.items()
            if node not in self.splits
        }
        return self.splits, {
            node: self.weight * mean for node, mean in leaf_means.items()
        }


def fit_boosted_trees(
    train_df: DataFrame,
    n_rows: int,
    trees: int,
    max_depth: int,
    learning_rate: float,
    seed: int,
    partitions: int,
) -> GBTClassificationModel:
    """Fit gradient-boosted trees on ``n_rows`` rows with no missing values. The last column must be the label.

    ``partitions`` is adjusted to avoid oversized or tiny partitions. Partitioning does not affect the model.
    """
    if trees < 1 or not 0 <= max_depth <= 30 or not 0 < learning_rate <= 1:
        raise ValueError(
            "Boosting needs at least one tree, a depth from 0 to 30 and a learning rate in (0, 1]"
        )
    edges = _compute_bin_edges(train_df.select(train_df.columns[:-1]), n_rows, seed)
    min_partitions = math.ceil(n_rows / _MAX_PARTITION_ROWS)
    max_partitions = math.ceil(n_rows / _MIN_PARTITION_ROWS)
    initial_blocks = build_binned_blocks(
        train_df, edges, max(min(partitions, max_partitions), min_partitions)
    )
    ensemble, cached = [], [initial_blocks]
    try:
        for iteration in range(trees):
            if iteration % _TREES_PER_LINEAGE:
                cached.append(update_margins(cached[-1], [ensemble[-1].step()]))
            elif iteration:
                # Reapplying all trees from scratch gives the same margins and keeps the lineage short without a checkpoint.
                cached.append(
                    update_margins(initial_blocks, [tree.step() for tree in ensemble])
                )
            compute_histograms = partial(sum_residuals, cached[-1], len(edges), n_rows)
            tree = _grow_tree(compute_histograms, max_depth, learning_rate)
            ensemble.append(tree if iteration else _rescale_first_tree(tree))
            if len(cached) > 2:
                cached.pop(1).unpersist()
    finally:
        for blocks in cached:
            blocks.unpersist()
    settings = {
        "maxIter": trees,
        "maxDepth": max_depth,
        "stepSize": float(learning_rate),
        "seed": seed,
    }
    return _to_spark_model(train_df.sparkSession, ensemble, edges, settings)


def _compute_bin_edges(features: DataFrame, n_rows: int, seed: int) -> list[np.ndarray]:
    """Compute each feature's candidate split thresholds, using the same sample size as ``GBTClassifier``.

    The count of each distinct value is downsampled with hash-based rounding, so the sample is independent of
    partitioning and row order.
    """
    counts = features.select(
        F.posexplode(F.array(*features.columns)).alias("feature", "value")
    )
    counts = counts.groupBy("feature", "value").count()
    jitter = F.pmod(F.xxhash64(F.lit(seed), "feature", "value"), F.lit(2**20)) / 2**20
    downsampled = counts.withColumn(
        "count",
        F.floor(F.col("count") * min(_BIN_EDGE_SAMPLE_SIZE / n_rows, 1.0) + jitter),
    )
    sample = downsampled.filter("count > 0").toArrow().sort_by("value")
    feature, value, count = (column.to_numpy() for column in sample.columns)
    return [
        _equal_frequency_cuts(value[feature == i], count[feature == i])
        for i in range(len(features.columns))
    ]


def _equal_frequency_cuts(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return cut points that split ascending ``values`` into at most ``BINS`` bins of roughly equal frequency."""
    midpoints = values[:-1] / 2 + values[1:] / 2
    if len(values) <= BINS:
        return midpoints
    midranks = (np.cumsum(counts) - counts / 2)[1:]
    nearest_indices = np.searchsorted(
        midranks, np.cumsum(np.full(BINS - 1, counts.sum() / BINS)), side="right"
    )
    # When several cuts land on the same high-frequency value, shift the duplicates to the following values.
    cut_ranks = np.arange(BINS - 1)
    cut_indices = np.maximum.accumulate(nearest_indices - cut_ranks) + cut_ranks
    return midpoints[cut_indices[cut_indices < len(midpoints)]]


def _grow_tree(
    compute_histograms: Callable[[Splits, Sequence[int]], Iterable[np.ndarray]],
    max_depth: int,
    weight: float,
) -> _Tree:
    """Grow a tree on the residuals, with one pass over the data per level."""
    (root_histogram,) = compute_histograms({}, [ROOT])
    tree, level = _Tree(weight, {ROOT: root_histogram[0].sum(axis=0).tolist()}), {
        ROOT: root_histogram
    }
    for depth in range(1, max_depth + 1):
        for node, histogram in level.items():
            _split_leaf(tree, node, histogram)
        if depth < max_depth:
            smaller_children = [
                min(2 * node, 2 * node + 1, key=tree.totals.get)
                for node in level
                if node in tree.splits
            ]
            histograms = dict(
                zip(smaller_children, compute_histograms(tree.splits, smaller_children))
            )
            level = histograms | {
                node ^ 1: level[node // 2] - histogram
                for node, histogram in histograms.items()
            }
    return tree


def _rescale_first_tree(tree: _Tree) -> _Tree:
    """Rescale the first tree to predict -1/+1 labels with weight 1. Residuals at margin 0 are twice those labels."""
    totals = {
        node: [n_rows, total / 2] for node, (n_rows, total) in tree.totals.items()
    }
    return _Tree(
        1.0, totals, tree.splits, {node: gain / 4 for node, gain in tree.gains.items()}
    )


def _split_leaf(tree: _Tree, node: int, histogram: np.ndarray) -> None:
    """Apply the split that most reduces the leaf's residual variance, if any split has positive gain."""
    left = histogram.cumsum(axis=1)
    right = left[:, -1:] - left
    left_count = left[..., 0]
    right_count = right[..., 0]
    mean_diff = left[..., 1] / np.maximum(left_count, 1) - right[..., 1] / np.maximum(
        right_count, 1
    )
    gains = np.where(
        np.minimum(left_count, right_count) >= MIN_LEAF_ROWS,
        left_count * right_count * mean_diff**2,
        0,
    )
    best_split = divmod(int(gains.argmax()), BINS)
    if gains[best_split] > 0:
        tree.splits[node], tree.gains[node] = (
            best_split,
            float(gains[best_split]) / tree.totals[node][0] ** 2,
        )
        tree.totals |= {
            2 * node: left[best_split].tolist(),
            2 * node + 1: right[best_split].tolist(),
        }


def _to_spark_model(
    spark: SparkSession,
    trees: Sequence[_Tree],
    edges: Sequence[np.ndarray],
    settings: dict[str, float],
) -> GBTClassificationModel:
    """Save the trees in Spark ML's model format and load the result. Node impurities are NaN, as scoring ignores them."""

    def build_metadata(
        class_name: str, params: dict[str, float], **extra_fields: int
    ) -> str:
        header = {
            "class": f"org.apache.spark.ml.{class_name}",
            "timestamp": 0,
            "sparkVersion": spark.version,
        }
        params = params | {
            "impurity": "variance",
            "maxBins": BINS,
            "minInstancesPerNode": MIN_LEAF_ROWS,
        }
        return json.dumps(
            header
            | {"uid": uuid4().hex, "paramMap": params, "defaultParamMap": {}}
            | extra_fields
        )

    metadata = build_metadata(
        "classification.GBTClassificationModel",
        settings,
        numFeatures=len(edges),
        numTrees=len(trees),
    )
    build_tree_metadata = partial(
        build_metadata,
        "regression.DecisionTreeRegressionModel",
        {"maxDepth": settings["maxDepth"]},
    )
    tree_rows = [
        (tree_id, build_tree_metadata(), float(tree.weight))
        for tree_id, tree in enumerate(trees)
    ]
    node_rows = [
        (tree_id, *row)
        for tree_id, tree in enumerate(trees)
        for row in _iter_node_rows(tree, edges)
    ]
    node_struct = F.struct(
        "id",
        (F.col("total") / F.col("rows")).alias("prediction"),
        F.lit(math.nan).alias("impurity"),
        F.array("rows", "total", F.lit(math.nan)).alias("impurityStats"),
        F.col("rows").cast("bigint").alias("rawCount"),
        "gain",
        "leftChild",
        "rightChild",
        F.struct(
            "featureIndex",
            "leftCategoriesOrThreshold",
            F.lit(-1).alias("numCategories"),
        ).alias("split"),
    )
    with scratch_scope(spark):
        folder = make_scratch_folder(spark)
        create_local_df(spark, [(metadata,)], {"value": "string"}).write.text(
            f"{folder}/metadata"
        )
        tree_schema = {"treeID": "int", "metadata": "string", "weights": "double"}
        create_local_df(spark, tree_rows, tree_schema).coalesce(1).write.parquet(
            f"{folder}/treesMetadata"
        )
        nodes_df = create_local_df(spark, node_rows, _NODE_SCHEMA).select(
            "treeID", node_struct.alias("nodeData")
        )
        nodes_df.coalesce(1).write.parquet(f"{folder}/data")
        return GBTClassificationModel.load(folder)


def _iter_node_rows(tree: _Tree, edges: Sequence[np.ndarray]) -> Iterable[tuple]:
    ids = {node: node_id for node_id, node in enumerate(sorted(tree.totals))}
    for node, node_id in ids.items():
        split = (-1.0, -1, -1, -1, [])
        if node in tree.splits:
            feature, split_bin = tree.splits[node]
            split = (
                tree.gains[node],
                ids[2 * node],
                ids[2 * node + 1],
                feature,
                [float(edges[feature][split_bin])],
            )
        yield node_id, *tree.totals[node], *split
