"""Helpers for joining results back to documents with arbitrary additional columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.joins import broadcast_if_small
from riskloom.sources.scratch import materialize


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return ``name``, appending underscores as needed to avoid a collision with an existing column."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def document_key(id_column: str, text_column: str) -> tuple[Column, Column]:
    """Return the composite key (``doc_id``, ``text_hash``), which distinguishes rows with duplicate or null ids."""
    return F.col(id_column).alias("doc_id"), F.xxhash64(text_column).alias("text_hash")


def join_on_document_key(
    docs: DataFrame, lookup: DataFrame, how: str, id_column: str, text_column: str
) -> DataFrame:
    """Join documents to ``lookup`` on ``document_key``. Shuffles texts only if ``lookup`` is too large to broadcast."""
    lookup = broadcast_if_small(materialize(lookup))
    same_key = docs[id_column].eqNullSafe(lookup["doc_id"]) & (
        F.xxhash64(docs[text_column]) == lookup["text_hash"]
    )
    return docs.join(lookup, same_key, how)


def hash_to_uniform(*key: Column) -> Column:
    """A number strictly between 0 and 1 that looks random but depends on the key alone."""
    return (F.shiftrightunsigned(F.xxhash64(*key), 12) + 0.5) / 2.0**52
