"""Benchmark contamination detection using MinHash search partitioned by item size (based on Zhu et al., 2016).

Jaccard similarity is a poor proxy for containment when set sizes differ widely, so items are partitioned by shingle
count in powers of two. Each partition is matched against document windows no larger than its items, using the band
count required by its lower size bound. Candidates are then verified exactly against the full document.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.containment import (
    MAX_WIDTH,
    bands_needed,
    find_passages,
    shingle_passages,
)
from riskloom.llm.rows import join_on_document_key
from riskloom.operators.joins import broadcast_if_small
from riskloom.sources.scratch import materialize


@dataclass(frozen=True)
class LeakSettings:
    """Settings for benchmark leak detection.

    An item counts as leaked when a document contains at least a ``threshold`` fraction of its distinct shingles.
    ``miss_rate`` bounds the false negative probability at the threshold; full copies are missed far less often.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    miss_rate: float = 1e-4


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    settings: LeakSettings = LeakSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per document and leaked benchmark item, with the item's ``containment``.

    ``items`` must have ``item_id`` and ``text`` columns. Matching ignores case, punctuation and whitespace. Items
    shorter than a shingle must match in full. Null texts and texts with no words never match, and the result is empty
    if either input is. Rows with the same id (including null) are searched separately and reported once, with their
    maximum containment.
    """
    passages = _partition_by_size(items, settings)
    matches = find_passages(docs, passages, settings.threshold, id_column, text_column)
    item_matches = matches.join(
        broadcast_if_small(passages.select("passage", "item_id")), "passage"
    )
    return item_matches.groupBy("doc_id", "item_id").agg(
        F.max("containment").alias("containment")
    )


def decontaminate(
    docs: DataFrame,
    items: DataFrame,
    settings: LeakSettings = LeakSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop rows whose own text contains a leaked item (see ``find_leaks``) and return the rest unchanged."""
    matches = find_passages(
        docs,
        _partition_by_size(items, settings),
        settings.threshold,
        id_column,
        text_column,
    )
    return join_on_document_key(
        docs,
        matches.select("doc_id", "text_hash").distinct(),
        "left_anti",
        id_column,
        text_column,
    )


def _partition_by_size(items: DataFrame, settings: LeakSettings) -> DataFrame:
    passages = shingle_passages(items.select("item_id", "text"), settings.shingle_words)
    min_size = F.pow(2, F.length(F.bin("size")) - 1).cast("int")
    width = F.least(min_size, F.lit(MAX_WIDTH))
    bands = bands_needed(
        min_size, min_size * settings.threshold, width, settings.miss_rate
    )
    return materialize(
        passages.withColumns({"width": width, "stride": width, "bands": bands})
    )
