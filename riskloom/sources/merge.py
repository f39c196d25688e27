"""Incremental writes whose cost scales with the new rows. They are idempotent, even after a partial failure."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.operators.joins import can_broadcast
from riskloom.schemas import Schema
from riskloom.sources.table import ParquetTable


def get_latest_per_key(
    df: DataFrame, key: Sequence[Column | str], version: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``version`` per key. Hot keys are partially aggregated before the shuffle."""
    latest = F.max_by(F.struct(*df.columns), F.struct(*version))
    return df.groupBy(*key).agg(latest.alias("latest")).select("latest.*")


class MergeOnReadTable:
    """A merge-on-read table that exposes the row with the highest ``version`` ever loaded for each key.

    Loads are append-only. Versions are resolved at read time, and ``compact`` permanently removes the
    superseded rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        key: Sequence[Column | str],
        version: Sequence[str],
    ) -> None:
        self.loads = ParquetTable(spark, f"{path}/loads", schema).create()
        self._staged = ParquetTable(spark, f"{path}/staged", schema).create()
        self._key, self._version = key, version

    def upsert(self, df: DataFrame) -> None:
        """Insert new keys and update existing keys with newer versions."""
        self.loads.append(self._latest(df.select(*self.loads.schema)))

    def read(self) -> DataFrame:
        """Return the latest row for each key."""
        return self._latest(self.loads.read().unionByName(self._staged.read()))

    def compact(self) -> None:
        """Rewrite the table with one row per key. Each current row is always in at least one of the two folders."""
        self._staged.append(self._latest(self.loads.read()))
        self.loads.replace(self._latest(self._staged.read()))
        self._staged.clear()

    def _latest(self, df: DataFrame) -> DataFrame:
        return get_latest_per_key(df, self._key, self._version)


def compute_spans_by_condition(
    df: DataFrame, partition_column: str, id_column: str, *conditions: Column
) -> list[dict]:
    """Compute ``DeduplicatedTable.spans`` for the rows matching each condition, in one pass for all target tables."""

    def build_span_expr(condition: Column) -> Column:
        ids = F.when(condition, F.col(id_column))
        return F.when(F.bool_or(condition), F.array(F.min(ids), F.max(ids)))

    span_rows = (
        df.groupBy(partition_column).agg(*map(build_span_expr, conditions)).collect()
    )
    return [
        {partition: spans[index] for partition, *spans in span_rows if spans[index]}
        for index in range(len(conditions))
    ]


@dataclass(frozen=True)
class DeduplicatedTable(ParquetTable):
    """A partitioned table that deduplicates inserts by ``key``, no matter how late a duplicate arrives.

    A key must always map to the same partition. Its first column is an id that usually increases over time, which
    helps performance but is not required for correctness. The only in-memory state is a high-water mark per partition.
    """

    key: Sequence[str] = field(kw_only=True)
    _ceilings: dict = field(default_factory=dict, init=False, compare=False)

    def spans(self, df: DataFrame) -> dict:
        """Return the minimum and maximum id in ``df`` for each partition."""
        partition_column = self.partition_by[0]
        id_column = self.key[0]
        return {
            partition: span
            for partition, *span in df.groupBy(partition_column)
            .agg(F.min(id_column), F.max(id_column))
            .collect()
        }

    def insert_new(self, df: DataFrame, spans: dict | None = None) -> set:
        """Append rows whose keys are not yet in the table, and return the partition values of all input rows.

        Keys must be unique within ``df``. ``spans`` is computed from ``df`` if not provided.
        """
        partition_column = self.partition_by[0]
        id_column = self.key[0]
        if spans is None:
            spans = self.spans(df)
        if not spans:
            return set()
        if untracked_partitions := self.present(spans.keys() - self._ceilings.keys()):
            self._ceilings.update(
                self.read_partitions(untracked_partitions)
                .groupBy(partition_column)
                .agg(F.max(id_column))
                .collect()
            )

        overlaps = {}
        for partition, (min_id, max_id) in spans.items():
            high_water_mark = self._ceilings.get(partition, min_id - 1)
            if min_id <= high_water_mark:
                overlaps[partition] = (min_id, min(max_id, high_water_mark))
            # Advance the high-water mark before writing, so it also covers rows left by a failed write.
            self._ceilings[partition] = max(max_id, high_water_mark)
        self.append(
            (self._without_stored(df, overlaps) if overlaps else df).hint(
                "rebalance", partition_column
            )
        )
        return set(spans)

    def _without_stored(self, df: DataFrame, overlaps: dict) -> DataFrame:
        """Drop rows whose keys are already stored.

        Only ids at or below a partition's high-water mark can be duplicates. These candidates are broadcast when
        possible to avoid shuffling the stored keys.
        """
        lower_bounds, upper_bounds = zip(*overlaps.values())
        in_range = F.col(self.key[0]).between(min(lower_bounds), max(upper_bounds))
        candidate_keys = df.filter(in_range).select(*self.key)
        join_strategy = "broadcast" if can_broadcast(candidate_keys) else "merge"
        stored_keys = self.read_partitions(overlaps).filter(in_range).select(*self.key)
        duplicate_keys = stored_keys.join(
            candidate_keys.hint(join_strategy), list(self.key), "left_semi"
        )
        return df.join(duplicate_keys.hint(join_strategy), list(self.key), "left_anti")
