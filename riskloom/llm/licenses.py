"""License detection: retrieve candidates with MinHash LSH over sliding windows, then verify by exact containment."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskloom.llm.containment import (
    MAX_WIDTH,
    bands_needed,
    find_passages,
    shingle_passages,
)
from riskloom.llm.license_templates import TEMPLATES
from riskloom.operators.joins import broadcast_if_small
from riskloom.sources.scratch import materialize


@dataclass(frozen=True)
class ScanSettings:
    """License scan settings.

    A document matches a template if it contains at least a ``threshold`` fraction of its distinct shingles. Windows
    are ``window`` shingles wide and start ``stride`` apart. Each template gets enough LSH bands for a match to collide
    with probability at least ``1 - miss_rate``. Single-shingle templates use a window and stride of 1, so one band
    guarantees a collision.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    window: int = 8
    stride: int = 4
    miss_rate: float = 1e-3

    def __post_init__(self) -> None:
        if not 1 <= self.stride <= self.window <= MAX_WIDTH:
            raise ValueError(
                f"Windows must cover the text: 1 <= stride <= window <= {MAX_WIDTH}"
            )


def standard_templates(spark: SparkSession) -> DataFrame:
    """Return the built-in license notices and grants with columns ``family``, ``license`` and ``text``."""
    rows = F.array(*(F.struct(*map(F.lit, template)) for template in TEMPLATES))
    return spark.range(1, numPartitions=1).select(
        F.inline(rows).alias("family", "license", "text")
    )


def scan_licenses(
    docs: DataFrame,
    templates: DataFrame,
    settings: ScanSettings = ScanSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``family``, ``license`` and the highest ``containment`` per document and matched license.

    Licenses in a family have similar wording, so only the best match per family is reported, including ties. Matching
    ignores case, punctuation and whitespace, and a template shorter than a shingle must appear in full. Null texts and
    texts without words never match, and the result is empty if either input is empty. Rows with the same id, including
    null, are scanned separately and their matches are aggregated.
    """
    passages = shingle_passages(
        templates.select("family", "license", "text"), settings.shingle_words
    )
    size = F.col("size")
    width, stride = (
        F.when(size > 1, length).otherwise(1)
        for length in (settings.window, settings.stride)
    )
    min_overlap = F.ceil(F.round(size * settings.threshold, 9))
    bands = bands_needed(size, min_overlap, width, settings.miss_rate)
    passages = materialize(
        passages.withColumns({"width": width, "stride": stride, "bands": bands})
    )

    passage_matches = find_passages(
        docs, passages, settings.threshold, id_column, text_column
    )
    with_license = passage_matches.join(
        broadcast_if_small(passages.select("passage", "family", "license")), "passage"
    )
    matches = with_license.groupBy("doc_id", "family", "license").agg(
        F.max("containment").alias("containment")
    )
    max_containment = F.max("containment").over(Window.partitionBy("doc_id", "family"))
    return (
        matches.withColumn("best", max_containment)
        .filter(F.col("containment") == F.col("best"))
        .drop("best")
    )
