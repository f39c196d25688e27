"""Context-triggered piecewise hashing (Kornblum, 2006).

A chunk boundary occurs wherever the rolling hash of the last seven bytes falls below a threshold, on average once per
block size. An edit therefore changes only the chunks it touches. Each chunk maps to one signature character. The
fingerprint format is ``block size:signature:signature at twice the block size``. The block size is a power of two that
starts at 1/64 of the text length and doubles until there are at most 64 chunks, so the signatures cover the full text.

A passage that repeats a word or line would trigger a boundary on every repetition, or never. To handle this, triggers
that recur within one block size are ignored, and oversized chunks are split into fixed-size blocks. Repetitive
passages are then weighted in proportion to their length.
"""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tasks import positions_in_runs, make_text_udf
from riskloom.llm.words import mix_hash_bits

_WINDOW = 7
_BASE = np.uint32(0x01000193)
_MAX_CHUNKS = 64
_MAX_BLOCKS_PER_CHUNK = 6
_MIN_SIGNATURE_LENGTH = 4
_MIN_BLOCK_SIZE = 2
_BASE64_ALPHABET = np.frombuffer(
    f"{ascii_uppercase}{ascii_lowercase}{digits}+/".encode(), np.uint8
)


def piecewise_hash(content: bytes) -> str:
    """Compute the fingerprint of a single text."""
    if not content:
        return f"{_MIN_BLOCK_SIZE}::"
    padded = np.frombuffer(bytes(_WINDOW - 1) + content, np.uint8).astype(np.uint32)
    rolling_hashes = np.ones(len(content), np.uint32)
    for offset in range(_WINDOW):
        rolling_hashes *= _BASE
        rolling_hashes += padded[offset : offset + len(content)]
    rolling_hashes = mix_hash_bits(rolling_hashes)

    block_size = max(
        1 << ((len(content) - 1) // _MAX_CHUNKS).bit_length(), _MIN_BLOCK_SIZE
    )
    fine = _compute_signature(rolling_hashes, block_size)
    coarse = _compute_signature(rolling_hashes, 2 * block_size)
    while not len(coarse) <= len(fine) <= _MAX_CHUNKS:
        block_size *= 2
        fine = coarse
        coarse = _compute_signature(rolling_hashes, 2 * block_size)
    return f"{block_size}:{fine}:{coarse}"


def with_fingerprint(
    docs: DataFrame, text_column: str = "text", output_column: str = "fingerprint"
) -> DataFrame:
    """Add or replace a column with the fingerprint of each full text, without a shuffle.

    Null text is treated as empty, and identical texts have identical fingerprints. All rows are kept, including
    duplicates.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(piecewise_hash, texts.fill_null("").cast(pa.binary()).to_pylist()),
            pa.string(),
        )

    fingerprint_udf = make_text_udf(docs.sparkSession, fingerprint_batch, pa.string())
    return docs.withColumn(output_column, fingerprint_udf(F.col(text_column)))


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the similarity of two fingerprints from 0 to 1, or null if either is null.

    The score is the normalized Levenshtein similarity of the signatures at the smallest common block size, or 0 if
    there is none. Identical fingerprints score 1. Others need at least four chunks for a full score, because shorter
    signatures often match by chance.
    """
    (left_size, *left_signatures), (right_size, *right_signatures) = map(
        _parse_fingerprint, (left, right)
    )
    return (
        F.when(left == right, 1.0)
        .when(
            left_size == right_size,
            _signature_similarity(left_signatures[0], right_signatures[0]),
        )
        .when(
            2 * left_size == right_size,
            _signature_similarity(left_signatures[1], right_signatures[0]),
        )
        .when(
            left_size == 2 * right_size,
            _signature_similarity(left_signatures[0], right_signatures[1]),
        )
        .when(left != right, 0.0)
    )


def _compute_signature(rolling_hashes: np.ndarray, block_size: int) -> str:
    boundaries = np.array(
        [0, *_find_chunk_boundaries(rolling_hashes, block_size), len(rolling_hashes)]
    )
    n_blocks = (boundaries[1:] - boundaries[:-1]) // block_size
    n_splits = np.where(n_blocks > _MAX_BLOCKS_PER_CHUNK, n_blocks, 1)
    positions = positions_in_runs(n_splits)
    chunk_hashes = np.add.reduceat(
        rolling_hashes,
        boundaries[:-1].repeat(n_splits) + positions * block_size,
        dtype=np.uint32,
    )
    # Salt with the position, or identical blocks would repeat one symbol and could match an unrelated run by chance.
    chunk_hashes += (64 * positions + block_size.bit_length()).astype(np.uint32)
    return _BASE64_ALPHABET[mix_hash_bits(chunk_hashes) >> 26].tobytes().decode()


def _find_chunk_boundaries(rolling_hashes: np.ndarray, block_size: int) -> list[int]:
    """Return the offset after each hash below the threshold, skipping repeats less than ``block_size`` bytes apart."""
    triggers = np.flatnonzero(rolling_hashes[:-1] < 2**32 // block_size)
    triggers = triggers[rolling_hashes[triggers].argsort(stable=True)]
    trigger_hashes = rolling_hashes[triggers]
    is_new = np.ones(len(triggers), bool)
    is_new[1:] = (trigger_hashes[1:] != trigger_hashes[:-1]) | (
        triggers[1:] - triggers[:-1] >= block_size
    )
    return (np.sort(triggers[is_new]) + 1).tolist()


def _parse_fingerprint(fingerprint: Column) -> tuple[Column, Column, Column]:
    block_size, fine, coarse = (
        F.split_part(fingerprint, F.lit(":"), F.lit(part)) for part in (1, 2, 3)
    )
    return block_size.try_cast("long"), fine, coarse


def _signature_similarity(left: Column, right: Column) -> Column:
    max_length = F.greatest(F.length(left), F.length(right))
    return (max_length - F.levenshtein(left, right)) / F.greatest(
        max_length, F.lit(_MIN_SIGNATURE_LENGTH)
    )
