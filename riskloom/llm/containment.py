"""MinHash search for known passages in document windows, with exact verification. No Python runs on executors.

A short passage has low Jaccard similarity with any window containing it, so each LSH band is a single MinHash value.
Consider a passage of ``t`` shingles with containment ``c`` in a document, and windows of ``w`` shingles. The
passage's minimum hash occurs in the document with probability ``c``, and is then also its window's minimum with
probability at least ``t / (t + w - 1)``. This bound is independent of shingle position and determines the band count.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskloom.llm.rows import document_key, join_on_document_key
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.layout import evaluate_once

MAX_WIDTH = 16
"""Maximum window width in shingles. Much wider windows generate code that is too large for the JVM to compile."""

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
_LAYOUT_COLUMNS = ("shingle_words", "width", "stride")
_INDEX_SIZE_FACTOR = 8


def shingle_passages(passages: DataFrame, shingle_words: int) -> DataFrame:
    """Replace ``text`` with its distinct ``shingles``, their ``hashes`` and count (``size``), and a ``passage`` key.

    The key is a content hash. Words are lowercased alphanumeric sequences. A passage shorter than ``shingle_words``
    becomes a single shorter shingle, and passages with no words are dropped.
    """
    tokenized = evaluate_once(passages, words=_extract_words(F.col("text"))).filter(
        F.size("words") > 0
    )
    tokenized = tokenized.withColumn(
        "shingle_words", F.least(F.size("words"), F.lit(shingle_words))
    )
    lengths = list(range(1, shingle_words + 1))
    shingled = evaluate_once(
        tokenized,
        shingles=F.array_distinct(_build_shingles(_shingle_text, lengths)),
        hashes=F.array_distinct(_build_shingles(_shingle_hash, lengths)),
        passage=F.xxhash64("words"),
    )
    return shingled.withColumn("size", F.size("shingles")).drop("text", "words")


def bands_needed(
    size: Column, overlap: Column, width: Column, miss_rate: float
) -> Column:
    """Return the band count needed to detect a match on ``overlap`` of a passage's ``size`` shingles.

    ``miss_rate`` is the maximum false negative probability.
    """
    if not 0 < miss_rate < 1:
        raise ValueError("miss_rate must lie strictly between 0 and 1")
    collision_prob = F.greatest(overlap, F.lit(1.0)) / (size + width - 1)
    bands = F.ceil(F.log(F.lit(miss_rate)) / F.log1p(-collision_prob))
    return F.coalesce(bands, F.lit(1)).cast("int")


def find_passages(
    docs: DataFrame,
    passages: DataFrame,
    threshold: float,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return the document key, ``passage`` and ``containment`` of each match at or above ``threshold``.

    Containment is the fraction of the passage's shingles found in the document. ``passages`` is the materialized
    output of ``shingle_passages`` plus per-passage search parameters: ``bands`` (MinHash values per window), and the
    window ``width`` and ``stride`` in shingles.
    """
    if not 0 < threshold <= 1:
        raise ValueError("threshold must be above 0 and at most 1")
    layouts = (
        passages.groupBy(*_LAYOUT_COLUMNS).agg(F.max("bands").alias("bands")).collect()
    )
    passages = passages.select(
        "passage", "shingles", "hashes", "size", "bands", *_LAYOUT_COLUMNS
    ).dropDuplicates(["passage"])
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    if not layouts:
        null_columns = [
            F.lit(None).cast("long").alias("passage"),
            F.lit(None).cast("double").alias("containment"),
        ]
        return texts.select(*document_key("id", "text"), *null_columns).filter(
            F.lit(False)
        )

    minhash = F.array_min(F.transform("members", _permute))
    index = _explode_bands(passages, F.col("hashes")).select(
        "passage", minhash.alias("minimum")
    )
    index = broadcast_if_small(index, _INDEX_SIZE_FACTOR)
    collisions = (
        _compute_window_minhashes(texts, layouts)
        .join(index, "minimum")
        .select("doc_id", "text_hash", "passage")
    )
    candidates = (
        collisions.distinct()
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_list("passage").alias("candidates"))
    )
    lengths = sorted({layout["shingle_words"] for layout in layouts})
    return _verify_candidates(
        join_on_document_key(texts, candidates, "inner", "id", "text"),
        passages,
        lengths,
        threshold,
    )


def _compute_window_minhashes(texts: DataFrame, layouts: list[Row]) -> DataFrame:
    """Compute one MinHash value per window and band. The rows stream into a join and are never materialized."""
    lengths = sorted({layout["shingle_words"] for layout in layouts})
    widths = sorted({layout["width"] for layout in layouts})
    tokenized = evaluate_once(
        texts.select(*document_key("id", "text"), "text"),
        words=_extract_words(F.col("text")),
    )
    hashed = evaluate_once(
        _explode_shingle_lengths(tokenized, lengths),
        hashes=_build_shingles(_shingle_hash, lengths),
    )

    layout_structs = (
        F.struct(*(F.lit(value).alias(name) for name, value in row.asDict().items()))
        for row in layouts
    )
    with_layouts = (
        hashed.select(
            "doc_id",
            "text_hash",
            "hashes",
            "shingle_words",
            F.explode(F.array(*layout_structs)).alias("layout"),
        )
        .filter(
            (F.col("shingle_words") == F.col("layout.shingle_words"))
            & (F.size("hashes") > 0)
        )
        .select("doc_id", "text_hash", "hashes", "layout.*")
    )
    windows = with_layouts.withColumn(
        "start", F.explode(F.sequence(F.lit(1), F.size("hashes"), "stride"))
    )
    # Unroll the array accesses to keep the loop over bands in codegen; a lambda would be interpreted.
    permuted = [_permute(F.get("members", i)) for i in range(widths[-1])]
    max_long = F.lit(2**63 - 1)
    partial_mins = (
        F.when(F.col("width") >= width, F.least(max_long, *permuted[prev_width:width]))
        for prev_width, width in zip([0, *widths], widths)
    )
    banded = _explode_bands(windows, F.slice("hashes", "start", "width"))
    return banded.select(
        "doc_id", "text_hash", F.least(max_long, *partial_mins).alias("minimum")
    )


def _verify_candidates(
    candidate_docs: DataFrame, passages: DataFrame, lengths: list[int], threshold: float
) -> DataFrame:
    """Filter candidates by exact containment, comparing shingle strings against the full document."""
    passage_shingles = passages.select(
        "passage", "size", F.posexplode("shingles").alias("place", "shingle")
    )
    tokenized = _explode_shingle_lengths(
        evaluate_once(candidate_docs, words=_extract_words(F.col("text"))), lengths
    )
    return (
        evaluate_once(
            tokenized,
            shingles=F.array_distinct(_build_shingles(_shingle_text, lengths)),
        )
        .select(
            "doc_id", "text_hash", "candidates", F.explode("shingles").alias("shingle")
        )
        .join(broadcast_if_small(passage_shingles), "shingle")
        .filter(F.array_contains("candidates", F.col("passage")))
        .groupBy("doc_id", "text_hash", "passage", "size")
        .agg((F.count_distinct("place") / F.col("size")).alias("containment"))
        .filter(F.col("containment") >= threshold)
        .drop("size")
    )


def _extract_words(text: Column) -> Column:
    return F.regexp_extract_all(
        F.lower(F.coalesce(text, F.lit(""))), F.lit(_WORD_PATTERN), 0
    )


def _explode_shingle_lengths(tokenized: DataFrame, lengths: list[int]) -> DataFrame:
    return tokenized.withColumn("shingle_words", F.explode(F.lit(lengths)))


def _build_shingles(
    encode: Callable[[Column, int], Column], lengths: list[int]
) -> Column:
    """Encode each n-gram of ``words``, where n is the row's ``shingle_words`` and must be one of ``lengths``."""

    def build_ngrams(length: int) -> Column:
        count = F.greatest(F.size("words") - (length - 1), F.lit(0))
        ngrams = F.arrays_zip(
            *(F.slice("words", 1 + offset, count) for offset in range(length))
        )
        return F.transform(ngrams, lambda run: encode(run, length))

    return F.coalesce(
        *(
            F.when(F.col("shingle_words") == length, build_ngrams(length))
            for length in lengths
        )
    )


def _shingle_text(run: Column, length: int) -> Column:
    return F.concat_ws(" ", *(run[str(i)] for i in range(length)))


def _shingle_hash(run: Column, length: int) -> Column:
    return F.xxhash64(run)


def _explode_bands(df: DataFrame, hashes: Column) -> DataFrame:
    """Explode to one row per band, adding ``hashes`` as ``members`` and the band's hash multiplier as ``factor``."""
    banded = df.select(
        "*", F.posexplode(F.array_repeat(hashes, "bands")).alias("band", "members")
    )
    return banded.withColumn(
        "factor", F.shiftrightunsigned(F.xxhash64("band", "width"), 33).bitwiseOR(1)
    )


def _permute(shingle_hash: Column) -> Column:
    """Apply the band's hash permutation: multiply the low 32 bits by its odd ``factor``, then swap the halves."""
    high_bits = F.shiftleft(shingle_hash.bitwiseAND(2**32 - 1) * F.col("factor"), 32)
    return high_bits.bitwiseOR(F.shiftrightunsigned(shingle_hash, 32))
