"""Scratch storage for intermediate results that must survive executor loss."""

import re
import tempfile
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources import files
from riskloom.sources.table import overwrite_table

_SCOPE_KEY = "riskloom.scratch.scope"


def prepare_checkpoint_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints. A local session may name none."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = files.make_temporary_folder(spark, tempfile.gettempdir(), "riskloom")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def make_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the checkpoint folder, deleted when its ``scratch_scope`` or the application ends."""
    if scope := spark.sparkContext.getLocalProperty(_SCOPE_KEY):
        files.make_folder(spark, folder := f"{scope}/{uuid4().hex}")
        return folder
    return files.make_temporary_folder(
        spark, prepare_checkpoint_folder(spark), "riskloom"
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in this context on exit. Results must be stored elsewhere."""
    context = spark.sparkContext
    outer_scope = context.getLocalProperty(_SCOPE_KEY)
    with files.temporary_folder(
        spark, prepare_checkpoint_folder(spark), "riskloom"
    ) as folder:
        context.setLocalProperty(_SCOPE_KEY, folder)
        try:
            yield
        finally:
            context.setLocalProperty(_SCOPE_KEY, outer_scope)


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write the rows to a scratch table to truncate lineage. Later reads benefit from column and partition pruning."""
    return overwrite_table(
        rows, f"{make_scratch_folder(rows.sparkSession)}/rows", partition_by
    )


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint the rows to shared storage, truncating lineage and preserving partitions and the order within each."""
    prepare_checkpoint_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist the rows on the executors and unpersist them on exit. Lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
