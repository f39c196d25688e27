"""Dictionary-encode the words in a batch of texts, so subword processing runs once per distinct word."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.tasks import iter_chunk_slices, lengths_to_offsets, positions_in_runs

# Odd multipliers with well-distributed bits, as used in multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_MIX_MULTIPLIER = np.uint32(0x85EBCA6B)

_VOCABULARY_BYTES_PER_CHUNK = 2**18


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words. Text ``i`` consists of ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.StringArray
    codes: np.ndarray
    offsets: np.ndarray

    def keep(self, vocabulary_mask: pa.BooleanArray) -> "Words":
        """Filter each text to the words selected by ``vocabulary_mask``."""
        word_mask = vocabulary_mask.to_numpy(zero_copy_only=False)[self.codes]
        offsets = self.offsets - np.searchsorted(
            np.flatnonzero(~word_mask), self.offsets
        )
        return Words(self.vocabulary, self.codes[word_mask], offsets)


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace. Null text produces no words."""
    word_lists = pc.ascii_split_whitespace(texts.fill_null("").cast(pa.string()))
    encoded = word_lists.flatten().dictionary_encode()
    words = Words(
        encoded.dictionary, encoded.indices.to_numpy(), word_lists.offsets.to_numpy()
    )
    return words.keep(pc.not_equal(words.vocabulary, ""))


def subword_features(
    vocabulary: pa.StringArray,
    bucket_bits: int,
    ngram_sizes: Collection[int],
    affix_sizes: Collection[int] = (),
) -> pa.ListArray:
    """Return the hash buckets for each word and its character n-grams, prefixes and suffixes.

    Words are padded with a boundary marker on both sides before n-grams are extracted.
    """
    if not len(vocabulary):
        return pa.array([], pa.list_(pa.uint32()))
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(vocabulary)], vocabulary), "  "
    )[0].as_py()
    code_points = np.frombuffer(f" {joined} ".encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(vocabulary).to_numpy() + 2
    starts = lengths_to_offsets(lengths)[:-1]
    positions = positions_in_runs(lengths).astype(np.int32)
    remaining = np.repeat(lengths, lengths) - positions

    widths = sorted({*ngram_sizes, *(size + 1 for size in affix_sizes)})
    hashes = np.zeros((len(code_points), len(widths) + 1), np.uint32)
    is_valid = np.zeros(hashes.shape, bool)
    hashes[starts, -1] = np.add.reduceat(
        mix_hash_bits(code_points * _HASH_MULTIPLIER + positions.view(np.uint32)),
        starts,
        dtype=np.uint32,
    )
    is_valid[starts, -1] = True
    window_hashes = np.ones_like(code_points)
    for width in range(1, max(widths, default=0) + 1):
        window_hashes = window_hashes * _HASH_MULTIPLIER + np.roll(
            code_points, 1 - width
        )
        if width in widths:
            in_bounds = remaining >= width
            hashes[:, widths.index(width)] = window_hashes
            is_valid[:, widths.index(width)] = (
                in_bounds
                if width in ngram_sizes
                else in_bounds & ((positions == 0) | (remaining == width))
            )
    counts = np.add.reduceat(
        is_valid.ravel(), starts * is_valid.shape[1], dtype=np.int32
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(counts),
        mix_hash_bits(hashes[is_valid]) >> (32 - bucket_bits),
    )


def sum_features(
    table: np.ndarray,
    vocabulary: pa.StringArray,
    extract_features: Callable[[pa.StringArray], pa.ListArray],
) -> np.ndarray:
    """Sum the rows of ``table`` indexed by each word's features. Features are extracted in chunks to limit memory."""
    sums = np.empty((len(vocabulary), table.shape[1]), table.dtype)
    for chunk in iter_chunk_slices(vocabulary, _VOCABULARY_BYTES_PER_CHUNK):
        features = extract_features(vocabulary[chunk])
        sums[chunk] = sum_rows(
            table, features.values.to_numpy(), features.offsets.to_numpy()
        )
    return sums


def sum_rows(table: np.ndarray, indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the rows of ``table`` selected by each segment of ``indices``. Empty segments sum to zero."""
    sums = np.zeros((len(offsets) - 1, table.shape[1]), table.dtype)
    non_empty = np.flatnonzero(np.diff(offsets))
    indices = indices.astype(np.intp, copy=False)
    for column, values in enumerate(np.ascontiguousarray(table.T)):
        sums[non_empty, column] = np.add.reduceat(
            values.take(indices), offsets[non_empty]
        )
    return sums


def mix_hash_bits(hashes: np.ndarray) -> np.ndarray:
    """Mix 32-bit hashes so that the high bits depend on every input bit."""
    hashes = (hashes ^ (hashes >> 15)) * _MIX_MULTIPLIER
    return (hashes ^ (hashes >> 13)) * _HASH_MULTIPLIER
