"""Stratified random ranks, splits and folds with exact sizes per stratum.

Rows are ordered by a hash of the seed and ``key``, the columns that uniquely identify a row. Results are
therefore deterministic across retries, repartitioning and reruns. The hash's leading bits divide each
stratum into equal buckets to avoid skew, so a majority class is never sorted by a single task.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.numeric import to_exact_fraction
from riskloom.operators.layout import create_local_df, get_num_slices

SEED = 42
MAX_BUCKET_COUNTS = 2_000_000

# Cumulative fractions of each stratum at which the train and validation splits end.
TRAIN_END = Fraction(70, 100)
VALID_END = Fraction(85, 100)

StratumSizes = Mapping[Any, int]
"""Row count per stratum."""


def with_stratum_rank(
    rows: DataFrame, strata: Sequence[str], key: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add ``rn``, the row's 1-based random rank within its stratum, and ``cnt``, the stratum's row count."""
    hashed = _draw(rows, key, seed)
    stratum_window = Window.partitionBy(*strata)
    # A single struct join key lets null strata match and lets the window reuse the join's shuffle.
    join_key = F.struct(*strata, "_bucket").alias("_cell")
    bucket_counts = hashed.groupBy(*strata, "_bucket").count()
    offsets = bucket_counts.select(
        join_key,
        (F.sum("count").over(stratum_window.orderBy("_bucket")) - F.col("count")).alias(
            "_before"
        ),
        F.sum("count").over(stratum_window).alias("cnt"),
    )
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy("_cell").orderBy("_draw", *key)
    )
    return (
        hashed.select("*", join_key)
        .join(offsets, "_cell")
        .select(*rows.columns, rank.alias("rn"), "cnt")
    )


def split_by_rank(ranked: DataFrame) -> DataFrame:
    """Add a 70/15/15 ``split`` column to the output of ``with_stratum_rank``, using integer arithmetic."""
    rank, size = F.col("rn"), F.col("cnt")
    in_train, in_valid = (
        rank * end.denominator <= size * end.numerator for end in (TRAIN_END, VALID_END)
    )
    return ranked.withColumn(
        "split", F.when(in_train, "train").when(in_valid, "valid").otherwise("test")
    )


def assign_folds(
    rows: DataFrame, stratum: str, key: Sequence[str], folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 1-based ``fold_no`` column. Fold sizes within a stratum differ by at most one row."""
    if folds < 2:
        raise ValueError(f"There must be at least two folds, got {folds}")

    def get_end_ranks(sizes: StratumSizes) -> list[StratumSizes]:
        return [
            {label: fold * size // folds for label, size in sizes.items()}
            for fold in range(1, folds)
        ]

    return _split_at_ranks(
        rows, stratum, key, seed, range(1, folds + 1), get_end_ranks, "fold_no"
    )


def split_each_stratum(
    rows: DataFrame, stratum: str, key: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add the same ``split`` column as ``split_by_rank``, without ranking or shuffling the full table."""

    def get_end_ranks(sizes: StratumSizes) -> list[StratumSizes]:
        return [
            {label: math.floor(end * size) for label, size in sizes.items()}
            for end in (TRAIN_END, VALID_END)
        ]

    return _split_at_ranks(
        rows, stratum, key, seed, ("train", "valid", "test"), get_end_ranks
    )


def count_splits(rows: DataFrame, stratum: str) -> DataFrame:
    """Return the row count ``n`` per stratum and ``split`` for ``split_each_stratum``, using only stratum counts."""
    train_end, valid_end = (
        F.expr(f"count * {end.numerator} div {end.denominator}")
        for end in (TRAIN_END, VALID_END)
    )
    sizes = {
        "train": train_end,
        "valid": valid_end - train_end,
        "test": F.col("count") - valid_end,
    }
    return (
        rows.groupBy(stratum)
        .count()
        .withColumns(sizes)
        .unpivot(stratum, list(sizes), "split", "n")
        .filter("n > 0")
    )


def hold_out(
    rows: DataFrame,
    stratum: str,
    key: Sequence[str],
    test_share: float = 0.2,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified ``split``: ``test`` for ``test_share`` of all rows, rounded up, and ``train`` for the rest."""
    test_fraction = to_exact_fraction(test_share, "test_share")
    return _split_at_ranks(
        rows,
        stratum,
        key,
        seed,
        ("train", "test"),
        lambda sizes: [allocate_train_sizes(sizes, test_fraction)],
    )


def hold_out_twice(
    rows: DataFrame, stratum: str, key: Sequence[str], seed: int = SEED
) -> DataFrame:
    """Add a stratified ``split``: hold out 30% of all rows from ``train``, then halve them into ``valid`` and ``test``."""

    def get_end_ranks(sizes: StratumSizes) -> list[StratumSizes]:
        train_sizes = allocate_train_sizes(sizes, 1 - TRAIN_END)
        valid_sizes = allocate_train_sizes(
            {label: size - train_sizes[label] for label, size in sizes.items()},
            Fraction(1, 2),
        )
        return [
            train_sizes,
            {label: train_sizes[label] + valid_sizes[label] for label in sizes},
        ]

    return _split_at_ranks(
        rows, stratum, key, seed, ("train", "valid", "test"), get_end_ranks
    )


def allocate_train_sizes(
    sizes: StratumSizes, holdout_fraction: Fraction
) -> StratumSizes:
    """Return the training row count per stratum after holding out a fraction of all rows, rounded up.

    Uses the largest remainder method. Ties are broken by ascending label, nulls last.
    """
    total = sum(sizes.values())
    train_total = total - math.ceil(holdout_fraction * total)
    quotas = {
        label: Fraction(size * train_total, total or 1) for label, size in sizes.items()
    }
    train_sizes = {label: math.floor(quota) for label, quota in quotas.items()}
    labels_by_remainder = sorted(
        quotas, key=lambda label: (-(quotas[label] % 1), label is None, label)
    )
    for label in labels_by_remainder[: train_total - sum(train_sizes.values())]:
        train_sizes[label] += 1
    return train_sizes


def _draw(rows: DataFrame, key: Sequence[str], seed: int) -> DataFrame:
    bucket_bits = (get_num_slices(rows.sparkSession) - 1).bit_length()
    row_hash = F.xxhash64(F.lit(seed), *key)
    return rows.withColumns(
        {"_draw": row_hash, "_bucket": F.shiftright(row_hash, 64 - bucket_bits)}
    )


def _split_at_ranks(
    rows: DataFrame,
    stratum: str,
    key: Sequence[str],
    seed: int,
    splits: Sequence[str | int],
    get_end_ranks: Callable[[StratumSizes], list[StratumSizes]],
    output: str = "split",
) -> DataFrame:
    """Assign each stratum's rows to ``splits`` in hash order, given the end rank of every split but the last.

    Only buckets containing a split boundary are sorted, to find the sort key of each split's last row. Rows
    are then compared with those keys, so the full table is scanned three times but never shuffled.
    """
    hashed = _draw(rows, key, seed).withColumn("_ticket", F.struct("_draw", *key))
    schema = {
        "_stratum": dict(rows.dtypes)[stratum],
        "_end_bucket": "bigint",
        "_part": "int",
        "_place": "bigint",
    }
    boundaries = create_local_df(
        rows.sparkSession,
        _find_split_boundaries(hashed, stratum, get_end_ranks),
        schema,
    )
    in_boundary_bucket = F.col(stratum).eqNullSafe(F.col("_stratum")) & (
        F.col("_bucket") == F.col("_end_bucket")
    )
    boundary_columns = {name: f"_last_{name}" for name in splits[:-1]}
    boundary_keys = (
        hashed.join(F.broadcast(boundaries), in_boundary_bucket)
        .withColumn(
            "_rank",
            F.row_number().over(
                Window.partitionBy(stratum, "_part").orderBy("_draw", *key)
            ),
        )
        .filter(F.col("_rank") == F.col("_place"))
        .groupBy(stratum)
        .pivot("_part", list(range(len(boundary_columns))))
        .agg(F.first("_ticket"))
        .toDF("_stratum", *boundary_columns.values())
    )
    # Safe to collect: one row per stratum, and cardinality was checked. Arrow needs nullable fields in a null struct.
    boundary_keys = boundary_keys.select(
        [F.col(f.name).cast(f.dataType) for f in boundary_keys.schema.toNullable()]
    )
    boundary_lookup = F.broadcast(
        rows.sparkSession.createDataFrame(boundary_keys.toArrow(), boundary_keys.schema)
    )
    split_cases = [
        F.when(F.col("_ticket") <= F.col(column), name)
        for name, column in boundary_columns.items()
    ]
    split_expr = F.coalesce(*split_cases, F.lit(splits[-1]))
    joined = hashed.join(
        boundary_lookup, F.col(stratum).eqNullSafe(F.col("_stratum")), "left"
    )
    return joined.select(*rows.drop(output).columns, split_expr.alias(output))


def _find_split_boundaries(
    hashed: DataFrame,
    stratum: str,
    get_end_ranks: Callable[[StratumSizes], list[StratumSizes]],
) -> list[tuple]:
    """Return the bucket and within-bucket rank of each split boundary in each stratum."""
    bucket_counts = (
        hashed.groupBy(stratum, "_bucket")
        .count()
        .limit(MAX_BUCKET_COUNTS + 1)
        .collect()
    )
    if len(bucket_counts) > MAX_BUCKET_COUNTS:
        raise ValueError(f"{stratum} has too many distinct values to be a class label")

    sizes, buckets = {}, []
    for label, bucket, size in sorted(bucket_counts, key=lambda row: row["_bucket"]):
        offset = sizes.get(label, 0)
        buckets.append((label, bucket, offset, size))
        sizes[label] = offset + size
    return [
        (label, bucket, split_index, end_ranks[label] - offset)
        for split_index, end_ranks in enumerate(get_end_ranks(sizes))
        for label, bucket, offset, size in buckets
        if offset < end_ranks[label] <= offset + size
    ]
