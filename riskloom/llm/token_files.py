"""Store token ids in compact binary shards that support random access during training.

A folder contains ``.tokens`` shards and a Parquet ``manifest`` listing each shard with its global token offset.
A shard consists of patched frame-of-reference (PFOR) blocks of token ids (see ``frames``), an index of block
offsets (including the end offset), a document table, and a footer with the block and document counts.
"""

import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm import frames
from riskloom.llm.storage import NewFile, create_output_folder, open_file
from riskloom.llm.tasks import (
    Batches,
    iter_chunk_slices,
    map_batches,
    lengths_to_offsets,
)
from riskloom.llm.tokenizing import TextEncoder
from riskloom.sources import files

_MAGIC = b"PFORTOK1"
_FOOTER = struct.Struct("<qq8s")
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<i8")])
_SHARD_SCHEMA = pa.schema(
    {
        "task": pa.int32(),
        "sequence": pa.int32(),
        "file": pa.string(),
        "n_documents": pa.int64(),
        "n_tokens": pa.int64(),
    }
)
_TEXT_BYTES_PER_CHUNK = 8 * 2**20
_IDS_PER_CHUNK = 2**18

EncodedBatch = tuple[np.ndarray, np.ndarray]
"""Document table rows and their concatenated token ids."""


def write_token_files(
    docs: DataFrame,
    folder: str,
    encoder: TextEncoder,
    end_id: int,
    percentile: float = 95.0,
    shard_tokens: int = 2**28,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each document in full, append ``end_id``, and write shards sorted by integer document id.

    Returns the manifest, which is empty for empty input. ``folder`` must be new or empty. A shard rolls over at a
    document boundary soon after reaching ``shard_tokens`` tokens. Null or empty text is written as just ``end_id``.
    Null document ids sort first. Rows with duplicate ids are all written, ordered by text hash.
    """
    if not 0 <= percentile <= 100:
        raise ValueError("percentile must lie between 0 and 100")
    spark = docs.sparkSession
    uri = create_output_folder(spark, folder)
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def write_partition(batches: Batches) -> Batches:
        encoded = _encode(batches, broadcast_encoder.value, end_id)
        for sequence, first_batch in enumerate(encoded):
            with NewFile(uri, ".tokens") as shard:
                counts = _write_shard(
                    shard, chain([first_batch], encoded), percentile, shard_tokens
                )
            row = (TaskContext.get().partitionId(), sequence, shard.name, *counts)
            yield pa.record_batch([[value] for value in row], _SHARD_SCHEMA)

    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.select(
            F.col(id_column).cast("long").alias("doc_id"),
            F.col(text_column).alias("text"),
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    token_offset = F.sum("n_tokens").over(Window.orderBy("task", "sequence")) - F.col(
        "n_tokens"
    )
    shards = map_batches(sorted_docs, write_partition, _SHARD_SCHEMA)
    shards.select(
        "file", token_offset.alias("start"), "n_documents", "n_tokens"
    ).write.parquet(f"{folder}/manifest")
    return spark.read.parquet(f"{folder}/manifest")


def read_token_files(
    spark: SparkSession, folder: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (global token offset), ``n_tokens`` and ``ids``.

    ``ids`` is an array, or packed little-endian unsigned 32-bit integers if ``as_bytes`` is set.
    """
    uri = files.get_qualified_uri(spark, folder)
    id_type = pa.binary() if as_bytes else pa.list_(pa.int32())
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "start": pa.int64(),
            "n_tokens": pa.int64(),
            "ids": id_type,
        }
    )

    def read_partition(batches: Batches) -> Batches:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with open_file(uri, entry["file"]) as file:
                for start, (documents, ids) in TokenShard(file).scan():
                    offsets = lengths_to_offsets(documents["n_tokens"])
                    doc_ids = pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    )
                    doc_tokens = [
                        part.tobytes() if as_bytes else part.view("<i4")
                        for part in np.split(ids, offsets[1:-1])
                    ]
                    starts = entry["start"] + start + offsets[:-1]
                    yield pa.record_batch(
                        [doc_ids, starts, np.diff(offsets), doc_tokens], schema
                    )

    manifest = spark.read.parquet(f"{folder}/manifest").select("file", "start")
    return map_batches(
        manifest.repartition(max(manifest.count(), 1)), read_partition, schema
    )


class TokenShard:
    """Random-access reader for the token ids in an open shard file."""

    def __init__(self, file: pa.NativeFile) -> None:
        footer_offset = file.size() - _FOOTER.size
        if footer_offset < 0 or not (
            footer := file.read_at(_FOOTER.size, footer_offset)
        ).endswith(_MAGIC):
            raise ValueError("Not a whole token shard")
        n_blocks, n_documents, _ = _FOOTER.unpack(footer)
        table_bytes = n_documents * _DOCUMENT_DTYPE.itemsize
        index_bytes = 8 * (n_blocks + 1)
        self.documents = np.frombuffer(
            file.read_at(table_bytes, footer_offset - table_bytes), _DOCUMENT_DTYPE
        )
        self.offsets = lengths_to_offsets(self.documents["n_tokens"])
        self._block_starts = np.frombuffer(
            file.read_at(index_bytes, footer_offset - table_bytes - index_bytes), "<i8"
        )
        self._file = file

    def read(self, start: int, stop: int) -> np.ndarray:
        """Read the token ids at positions ``[start, stop)``, clipped to the shard, fetching only the blocks needed."""
        stop = min(stop, self.offsets[-1])
        if start >= stop:
            return np.empty(0, "<u4")
        byte_offsets = self._block_starts[
            start // frames.BLOCK : (stop - 1) // frames.BLOCK + 2
        ]
        packed = np.frombuffer(
            self._file.read_at(byte_offsets[-1] - byte_offsets[0], byte_offsets[0]),
            np.uint8,
        )
        return frames.unpack(packed, byte_offsets[:-1] - byte_offsets[0])[
            start % frames.BLOCK :
        ][: stop - start]

    def scan(self) -> Iterator[tuple[int, EncodedBatch]]:
        """Yield all documents in batches, each paired with its token offset within the shard."""
        batch_starts = np.flatnonzero(
            np.diff(self.offsets[:-1] // _IDS_PER_CHUNK, prepend=-1)
        )
        for doc_start, doc_stop in zip(
            batch_starts, [*batch_starts[1:], len(self.documents)]
        ):
            start = self.offsets[doc_start]
            stop = self.offsets[doc_stop]
            yield start, (self.documents[doc_start:doc_stop], self.read(start, stop))


def _encode(
    batches: Batches, encoder: TextEncoder, end_id: int
) -> Iterator[EncodedBatch]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["text"], _TEXT_BYTES_PER_CHUNK):
            doc_ids = batch["doc_id"][chunk]
            ids = encoder.encode(batch["text"][chunk])
            offsets = ids.offsets.to_numpy()
            documents = np.empty(len(ids), _DOCUMENT_DTYPE)
            documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
            documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
            documents["n_tokens"] = np.diff(offsets) + 1
            yield documents, np.insert(ids.values.to_numpy(), offsets[1:], end_id)


def _write_shard(
    shard: NewFile,
    encoded: Iterator[EncodedBatch],
    percentile: float,
    shard_tokens: int,
) -> tuple[int, int]:
    """Write batches until the shard is full, and return its document and token counts."""
    tables, block_starts, n_tokens = [], [], 0

    def write_blocks(ids: np.ndarray) -> None:
        for start in range(0, len(ids), _IDS_PER_CHUNK):
            packed, byte_offsets = frames.pack(
                ids[start : start + _IDS_PER_CHUNK], percentile
            )
            block_starts.append(shard.append(packed.tobytes()) + byte_offsets)

    buffered_ids = np.empty(0, np.int32)
    for documents, ids in encoded:
        tables.append(documents)
        n_tokens += len(ids)
        ids = np.concatenate([buffered_ids, ids])
        full_blocks, buffered_ids = np.split(ids, [len(ids) - len(ids) % frames.BLOCK])
        write_blocks(full_blocks)
        if n_tokens >= shard_tokens:
            break
    write_blocks(buffered_ids)

    index = np.concatenate([*block_starts, [shard.size]]).astype("<i8")
    table = np.concatenate(tables)
    shard.append(
        index.tobytes()
        + table.tobytes()
        + _FOOTER.pack(len(index) - 1, len(table), _MAGIC)
    )
    return len(table), n_tokens
