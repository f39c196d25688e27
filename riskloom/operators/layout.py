"""Helpers that control partitioning and expression evaluation without changing the data."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.schemas import Schema, to_ddl

_SLICES_PER_PARTITION = 8
_MAX_SLICES = 2**16


def get_num_slices(spark: SparkSession) -> int:
    """Return the number of slices to split a large group into so that each is smaller than a shuffle partition."""
    return min(
        _SLICES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions")),
        _MAX_SLICES,
    )


def sample_column(rows: DataFrame, column: str, sample_size: int) -> DataFrame:
    """Sample approximately ``sample_size`` non-null values of a column for partition planning."""
    values = rows.select(column).dropna()
    return values.sample(
        fraction=min(sample_size / max(values.count(), 1), 1.0), seed=0
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition input with few file splits across all cores for expensive per-row work. No-op for large tables."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() < parallelism
        else df
    )


def pin_partitions(rows: DataFrame) -> DataFrame:
    """Fix the current partitioning without persisting data, so that every later action uses the same tasks.

    Spark otherwise recomputes file splits for each action, based on the number of cores available at the time.
    """
    spark = rows.sparkSession
    return DataFrame(
        spark._jsparkSession.createDataFrame(rows._jdf.rdd(), rows._jdf.schema()), spark
    )


def evaluate_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add or replace expensive columns, evaluating each only once per row.

    Catalyst inlines a projected expression into every filter that references it. A parse could then run many
    times, in a generated method too large for the JVM to compile. Generator output is never inlined, so the
    expressions are wrapped in a single-element generator.
    """
    values = F.array(
        F.struct(*(column.alias(name) for name, column in columns.items()))
    )
    return (
        rows.withColumn("_values", values)
        .drop(*columns)
        .select("*", F.inline_outer("_values"))
        .drop("_values")
    )


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: Schema
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, using Arrow to avoid starting Python workers."""
    columns = {name: [row[index] for row in rows] for index, name in enumerate(schema)}
    return spark.createDataFrame(pa.table(columns), to_ddl(schema))
