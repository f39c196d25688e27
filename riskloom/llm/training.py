"""Shared text classifier utilities: bounded training samples and a deterministic holdout split."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskloom.llm.rows import document_key, join_on_document_key, hash_to_uniform
from riskloom.operators.joins import join_lookup
from riskloom.sources.scratch import materialize


def is_held_out(doc_id: Column, folds: int = 5) -> Column:
    """Return whether a document is in the holdout fold. Null ids are always held out."""
    return F.coalesce(
        F.crc32(doc_id.cast("string").cast("binary")) % folds == 0, F.lit(True)
    )


def collect_training_sample(
    texts: DataFrame,
    max_documents: int,
    max_bytes: int,
    seed: int,
    labels: DataFrame | None = None,
    balanced: bool = False,
) -> pa.Table:
    """Collect up to ``max_documents`` untruncated (``text``, ``label``) rows, with at most ``max_bytes`` of text in total.

    ``texts`` must have ``id`` and ``text`` columns, plus ``label`` unless ``labels`` supplies it by ``doc_id``. Rows
    missing a label or text are dropped, and the rest are deduplicated. Sampling is hash-based, so it is independent of
    partitioning and row order. ``balanced`` samples roughly the same number of rows per label. If the sample exceeds
    ``max_bytes``, the longest texts are dropped.
    """
    label_columns = texts.drop("id", "text").columns
    labelled = texts.select(
        *document_key("id", "text"),
        F.octet_length("text").alias("size"),
        *label_columns
    ).distinct()
    if labels is not None:
        labelled = labelled.join(labels.distinct(), "doc_id")
    labelled = materialize(
        labelled.filter(F.col("label").isNotNull() & (F.col("size") > 0))
    )
    priority = hash_to_uniform(F.lit(seed), F.col("doc_id"), F.col("text_hash"))
    if balanced:
        labelled = join_lookup(labelled, labelled.groupBy("label").count(), ["label"])
        priority *= F.col("count")
    candidates = (
        labelled.withColumn("priority", priority)
        .orderBy("priority", "label")
        .limit(max_documents)
    )
    cumulative_bytes = F.sum("size").over(Window.orderBy("size", "priority", "label"))
    sampled_keys = candidates.withColumn("bytes_so_far", cumulative_bytes).filter(
        F.col("bytes_so_far") <= max_bytes
    )

    sampled_texts = join_on_document_key(
        texts.select("id", "text"), sampled_keys, "inner", "id", "text"
    )
    sample = sampled_texts.select("priority", "label", "text").distinct()
    return (
        sample.toArrow()
        .sort_by([("priority", "ascending"), ("label", "ascending")])
        .select(["text", "label"])
    )


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
