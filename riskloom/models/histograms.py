"""Cached blocks of binned training data (one byte per value) and histogram aggregation for gradient boosting.

Nodes are numbered from ``ROOT``, and the children of node k are 2k and 2k + 1.
"""

import math
import sys
from collections.abc import Iterator, Mapping, Sequence
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BINS = 255
ROOT = 1

Block = tuple[np.ndarray, np.ndarray]
"""The bin matrix and margins for a block of examples. The matrix has one row per feature, then a row of labels."""

Splits = Mapping[int, tuple[int, int]]
"""Maps each internal node to its split feature and the highest bin routed to the left child."""

BoostingStep = tuple[Splits, Mapping[int, float]]
"""A tree's splits and each leaf's contribution to the margin."""

_BATCHES_PER_BLOCK = 6
_NODES_PER_PASS = 128
_SUMS_PER_MERGE = 64


def build_binned_blocks(
    examples: DataFrame, edges: Sequence[np.ndarray], partitions: int
) -> RDD[Block]:
    """Bin the examples before shuffling, then cache them as blocks with zero margins. The last column is the label."""
    packed = examples.mapInArrow(partial(_pack, edges), "bins binary").repartition(
        partitions
    )
    return _cache(packed.rdd.mapPartitions(partial(_unpack, len(edges) + 1)))


def update_margins(blocks: RDD[Block], steps: Sequence[BoostingStep]) -> RDD[Block]:
    """Add the new trees' contributions to the margins and cache the updated blocks."""
    return _cache(blocks.map(partial(_update_block_margins, tuple(steps))))


def sum_residuals(
    blocks: RDD[Block], features: int, n_rows: int, splits: Splits, nodes: Sequence[int]
) -> Iterator[np.ndarray]:
    """Yield one histogram per node, holding the row count and log-loss residual sum for each feature and bin.

    Residuals lie in [-4, 4]. They are quantised to the finest power-of-two step at which ``n_rows`` of them sum
    exactly, so the results are independent of row order and partitioning.
    """
    scale = 2.0 ** (51 - n_rows.bit_length())
    depth = max(math.ceil(math.log(blocks.getNumPartitions(), _SUMS_PER_MERGE)), 1)
    for node_batch in batched(nodes, _NODES_PER_PASS):
        histograms = blocks.mapPartitions(
            partial(_compute_partition_histograms, features, scale, splits, node_batch)
        )
        yield from histograms.treeReduce(np.add, depth)


def _cache(blocks: RDD[Block]) -> RDD[Block]:
    # Blocks are already bytes. A serialised storage level would require decompressing them on every pass.
    return blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)


def _pack(
    edges: Sequence[np.ndarray], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        *values, labels = (column.to_numpy() for column in batch.columns)
        bins = np.array([*map(np.searchsorted, edges, values), labels], np.uint8)
        yield pa.record_batch({"bins": [bins.tobytes()]})


def _unpack(lines: int, packed: Iterator[tuple[bytes]]) -> Iterator[Block]:
    for chunk in batched(packed, _BATCHES_PER_BLOCK):
        bins = np.hstack(
            [np.frombuffer(data, np.uint8).reshape(lines, -1) for (data,) in chunk]
        )
        yield bins, np.zeros(bins.shape[1])


def _update_block_margins(steps: Sequence[BoostingStep], block: Block) -> Block:
    bins, margins = block
    for splits, leaves in steps:
        margins = margins + np.take(
            [0.0, *leaves.values()], _route_rows_to_nodes(bins, splits, list(leaves))
        )
    return bins, margins


def _compute_partition_histograms(
    features: int,
    scale: float,
    splits: Splits,
    nodes: Sequence[int],
    blocks: Iterator[Block],
) -> Iterator[np.ndarray]:
    # Store the count in the real part and the residual sum in the imaginary part, so one addition updates both.
    histograms = np.zeros((features, len(nodes) * BINS), complex)
    for bins, margins in blocks:
        offsets = np.intp(0)
        if splits:
            node_indices = _route_rows_to_nodes(bins, splits, nodes)
            row_indices = np.flatnonzero(node_indices > 0)
            bins = bins.take(row_indices, axis=1)
            margins = margins.take(row_indices)
            offsets = (node_indices.take(row_indices) - 1) * np.intp(BINS)
        slopes = 4.0 * bins[-1] - 2.0
        weights = np.ones(len(margins), complex)
        with np.errstate(over="ignore"):
            weights.imag = (
                np.rint(2 * scale * slopes / (1 + np.exp(slopes * margins))) / scale
            )
        for histogram, feature_bins in zip(histograms, bins):
            np.add.at(histogram, offsets + feature_bins, weights)
    yield histograms.view(float).reshape(features, len(nodes), BINS, 2).swapaxes(0, 1)


def _route_rows_to_nodes(
    bins: np.ndarray, splits: Splits, nodes: Sequence[int]
) -> np.ndarray:
    """Return the 1-based index in ``nodes`` of the node each row reaches, or 0 if it reaches none of them."""
    node_indices = np.zeros(bins.shape[1], np.min_scalar_type(len(nodes)))
    index_by_node = {
        node: node_indices.dtype.type(index) for index, node in enumerate(nodes, 1)
    }
    stack = [(ROOT, np.ones(len(node_indices), bool))]
    while stack:
        node, mask = stack.pop()
        if node in index_by_node:
            node_indices += mask.view(np.uint8) * index_by_node[node]
        elif node in splits:
            feature, split_bin = splits[node]
            left_mask = mask & (bins[feature] <= split_bin)
            stack += [(2 * node, left_mask), (2 * node + 1, mask ^ left_mask)]
    return node_indices
