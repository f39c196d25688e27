"""Reproducible random batch sampling."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.operators.splitting import SEED
from riskloom.sources.scratch import materialize

OVERSAMPLING = 2.0
_HASH_RANGE = 2**64


def sample_random_batches(
    rows: DataFrame,
    key: Sequence[str],
    runs: int = 30,
    batch_size: int = 1000,
    seed: int = SEED,
) -> DataFrame:
    """Draw independent uniform samples without replacement, numbered by ``run_no`` and ``draw_no``.

    Each run selects the ``batch_size`` rows with the lowest hash of seed, run and key, or all rows if there are
    fewer. Hashes above a cutoff are filtered out during the scan, so only a few batches' worth of rows are
    shuffled. If a run has too few rows, sampling is retried with a higher cutoff, which does not affect the result.
    """
    if runs < 1 or batch_size < 1:
        raise ValueError("runs and batch_size must be positive")
    row_count = rows.count()
    sample_size = min(batch_size, row_count)
    candidates = rows.withColumn("run_no", F.explode(F.sequence(F.lit(1), F.lit(runs))))
    candidates = candidates.withColumn("_draw", F.xxhash64(F.lit(seed), "run_no", *key))
    draw_no = F.row_number().over(Window.partitionBy("run_no").orderBy("_draw", *key))

    sample_fraction = OVERSAMPLING * batch_size / max(row_count, 1)
    while True:
        hash_cutoff = (
            min(int(sample_fraction * _HASH_RANGE), _HASH_RANGE - 1) - _HASH_RANGE // 2
        )
        ranked = candidates.filter(F.col("_draw") <= hash_cutoff).withColumn(
            "draw_no", draw_no
        )
        batches = materialize(
            ranked.filter(F.col("draw_no") <= sample_size).select(
                "run_no", "draw_no", *rows.columns
            )
        )
        if batches.count() == runs * sample_size:
            return batches
        sample_fraction *= 4
