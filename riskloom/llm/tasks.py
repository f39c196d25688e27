"""Helpers for running Arrow and NumPy code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterator
from itertools import batched
from pathlib import Path
from typing import Any
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from riskloom.sources import files
from riskloom.sources.scratch import prepare_checkpoint_folder

Batches = Iterator[pa.RecordBatch]
Record = dict[str, Any]

CHUNK_BYTES = 2 * 2**20

_RECORDS_PER_BATCH = 256
_PACKAGE_DIR = Path(__file__).parents[1]
_contexts_with_package: WeakSet[SparkContext] = WeakSet()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow record batches."""
    _ship_package(df.sparkSession)
    return df.mapInArrow(func, from_arrow_schema(schema))


def map_records(
    df: DataFrame,
    func: Callable[[Iterator[Record]], Iterator[Record]],
    schema: pa.Schema,
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of dicts, for record-oriented file formats."""

    def process_partition(batches: Batches) -> Batches:
        chunks = (
            batch.slice(i, _RECORDS_PER_BATCH)
            for batch in batches
            for i in range(0, len(batch), _RECORDS_PER_BATCH)
        )
        for results in batched(
            func(record for chunk in chunks for record in chunk.to_pylist()),
            _RECORDS_PER_BATCH,
        ):
            yield pa.RecordBatch.from_pylist(list(results), schema)

    return map_batches(df, process_partition, schema)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array],
    return_type: pa.DataType,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``func`` to a text column in size-limited chunks."""
    _ship_package(spark)

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [
            func(texts[chunk]) for chunk in iter_chunk_slices(texts, chunk_bytes)
        ]
        release_memory()
        return pa.chunked_array(results, return_type).combine_chunks()

    return F.arrow_udf(apply_in_chunks, from_arrow_type(return_type))


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices covering at most ``chunk_bytes`` of text each. An oversized text gets its own slice, unsplit."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + chunk_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's index within its segment, given the lengths of consecutive segments."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def _ship_package(spark: SparkSession) -> None:
    """Ship this package to the executors once per context, unless it was already submitted as an archive."""
    if spark.sparkContext in _contexts_with_package or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    # Executors added later also fetch the archive, so it must outlive any scratch scope.
    folder = files.make_temporary_folder(
        spark, prepare_checkpoint_folder(spark), "riskloom"
    )
    path = f"{folder}/{folder.rpartition('/')[2]}.zip"
    files.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(files.get_qualified_uri(spark, path))
    _contexts_with_package.add(spark.sparkContext)
