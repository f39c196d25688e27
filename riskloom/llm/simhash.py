"""Near-duplicate detection with SimHash (Charikar, 2002), linking documents by fingerprint Hamming distance."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from riskloom.llm.components import connected_components
from riskloom.llm.gray_index import PAGE_SIZE, find_near_duplicate_links
from riskloom.llm.rows import document_key, join_on_document_key, unused_column_name
from riskloom.llm.tasks import make_text_udf
from riskloom.operators.joins import find_skewed_keys, join_salted
from riskloom.sources.scratch import materialize

_SEED = 42
_SHINGLES_PER_BATCH = 2**16 - 1


@dataclass(frozen=True)
class SimHashSettings:
    """SimHash settings. ``page_size`` limits the fingerprints loaded per search step and does not affect results."""

    shingle_words: int = 4
    max_distance: int = 4
    page_size: int = PAGE_SIZE


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute a fingerprint from the bits set in more than half of the shingles' XXH64 hashes, counting duplicates.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words`` is treated
    as a single shingle, and a text without words has fingerprint zero.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        shingle_count += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > shingle_count).tobytes(), "little"
    )


def near_duplicate_groups(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` (the group's minimum id) per input row.

    Null and blank texts have fingerprint zero and are matched normally. Each row is grouped by its own text, even if
    its id is duplicated or null; a group with only null ids has a null ``component_id``. Fingerprints are deduplicated
    before the search, so exact duplicates add no search cost, and large groups are salted to avoid skew.
    """
    members = _members(docs, settings, id_column, text_column)
    groups = materialize(
        members.groupBy("root").agg(
            F.min("doc_id").alias("leader"), F.count("*").alias("n")
        )
    )
    return _salted_left_join(members, groups.filter(F.col("n") > 1), "root").select(
        "doc_id",
        F.format_string("%016x", "fingerprint").alias("fingerprint"),
        F.coalesce("leader", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate to one unchanged row per group, keeping a single copy of the row with the lowest id (nulls last)."""
    members = _members(docs, settings, id_column, text_column)
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "text_hash"
    )
    groups = materialize(
        members.groupBy("root").agg(
            F.min(sort_key).alias("leader"), F.count("*").alias("n")
        )
    )
    grouped = _salted_left_join(members, groups, "root").filter(F.col("n") > 1)
    counts = materialize(
        grouped.groupBy(
            "doc_id", "text_hash", (sort_key == F.col("leader")).alias("leads")
        ).count()
    )

    is_canonical = F.col("leads")
    is_duplicated = F.col("count") > 1
    unique_docs = join_on_document_key(
        docs,
        counts.filter(~is_canonical | is_duplicated),
        "left_anti",
        id_column,
        text_column,
    )
    if counts.filter(is_canonical & is_duplicated).isEmpty():
        return unique_docs
    hash_column = unused_column_name(docs, "text_hash")
    duplicates = join_on_document_key(
        docs,
        counts.filter(is_canonical & is_duplicated),
        "left_semi",
        id_column,
        text_column,
    )
    deduplicated = duplicates.withColumn(
        hash_column, F.xxhash64(text_column)
    ).dropDuplicates([id_column, hash_column])
    return unique_docs.union(deduplicated.drop(hash_column))


def _members(
    docs: DataFrame, settings: SimHashSettings, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's document key, its fingerprint and the ``root`` fingerprint of its connected component."""

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        text_bytes = texts.fill_null("").cast(pa.binary()).to_pylist()
        return pa.array(
            [simhash(text, settings.shingle_words) for text in text_bytes], pa.uint64()
        ).view(pa.int64())

    fingerprint = make_text_udf(docs.sparkSession, fingerprint_batch, pa.int64())(
        F.col(text_column)
    )
    hashed = materialize(
        docs.select(
            *document_key(id_column, text_column), fingerprint.alias("fingerprint")
        )
    )
    edges = find_near_duplicate_links(
        hashed.select("fingerprint").distinct(),
        settings.max_distance,
        settings.page_size,
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return materialize(
        _salted_left_join(hashed, roots, "fingerprint").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )
    )


def _salted_left_join(
    materialized_df: DataFrame, lookup: DataFrame, key: str
) -> DataFrame:
    """Left join to ``lookup``, salting skewed keys by document id."""
    return join_salted(
        materialized_df,
        lookup,
        key,
        find_skewed_keys(materialized_df, key),
        F.col("doc_id"),
    )
