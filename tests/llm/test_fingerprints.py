from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm.fingerprints import (
    fingerprint_similarity,
    piecewise_hash,
    with_fingerprint,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, CONFLICTING_COLUMNS, generate_text
from tests.support import column, get_executed_plan, make_df, records


def compute_similarities(spark, pairs):
    pairs_df = make_df(spark, pairs, left="string", right="string")
    return column(
        pairs_df.select(
            fingerprint_similarity(F.col("left"), F.col("right")).alias("likeness")
        ),
        "likeness",
    )


def compare_texts(spark, pairs):
    return compute_similarities(
        spark, [[piecewise_hash(text.encode()) for text in pair] for pair in pairs]
    )


@given(
    st.binary(max_size=3000)
    | st.builds(
        lambda pattern, n: pattern * n, st.binary(max_size=9), st.integers(0, 900)
    )
)
def test_signature_length_is_bounded_and_coarse_never_exceeds_fine(content):
    block_size, fine, coarse = piecewise_hash(content).split(":")
    assert int(block_size).bit_count() == 1 and len(coarse) <= len(fine) <= 64
    assert bool(coarse) == bool(content)


def test_insertion_changes_only_nearby_chunks(spark):
    text = generate_text(1, 4000)
    edits = [
        text[:offset] + "an inserted remark" + text[offset:]
        for offset in (0, len(text) // 2, len(text))
    ]
    assert all(
        0.9 < score < 1
        for score in compare_texts(spark, [(text, edited) for edited in edits])
    )


def test_similarity_reflects_overlap_across_block_sizes(spark):
    texts = [generate_text(seed, 300 * seed) for seed in range(1, 30)]
    extended_pairs = [
        (text, f"{text} {generate_text(0, len(text.split()) // 2)}") for text in texts
    ]
    block_sizes = [
        {piecewise_hash(text.encode()).split(":")[0] for text in pair}
        for pair in extended_pairs
    ]
    assert {len(pair) for pair in block_sizes} == {1, 2}
    scores = compare_texts(spark, extended_pairs)
    assert scores == compare_texts(spark, [pair[::-1] for pair in extended_pairs])
    assert (
        min(scores) > 0.4
        and max(compare_texts(spark, list(zip(texts, texts[1:])))) < 0.2
    )


def test_repeated_content_is_weighted_by_length(spark):
    patterns = [
        "the ",
        "and ",
        "x",
        "again and again. ",
        *(f"{generate_text(seed, seed)}\n" for seed in range(1, 9)),
    ]
    texts = [(pattern * 12_000)[:12_000] for pattern in patterns]
    edited = [text[:9000] + generate_text(50, 2000)[:3000] for text in texts]
    assert all(0.5 < score < 0.9 for score in compare_texts(spark, zip(texts, edited)))


def test_runs_of_different_words_have_low_similarity(spark):
    texts = [f"{number:03d} " * 2000 for number in range(400)]
    assert max(compare_texts(spark, zip(texts, texts[1:]))) < 0.2


def test_similarity_uses_edit_distance_at_common_block_size(spark):
    expected = {
        ("8:abcdefgh:wxyz", "8:abXdefg:QQQQ"): 6 / 8,
        ("8:abcdefgh:vwxyz", "16:vwxy:Q"): 4 / 5,
        ("8:abcdefgh:wxyz", "32:abcdefgh:wxyz"): 0,
        ("2:a:b", "2:a:c"): 1 / 4,
        ("2::", "2::"): 1,
        ("2::", "2:a:b"): 0,
        (None, "2::"): None,
    }
    assert compute_similarities(spark, expected) == list(expected.values())


def test_with_fingerprint_preserves_edge_case_rows_without_shuffle(
    awkward, no_documents
):
    result = with_fingerprint(awkward.withColumn("fingerprint", F.lit(0)))
    rows = records(result)
    assert len(rows) == len(
        EDGE_CASE_DOCUMENTS
    ) and "Exchange" not in get_executed_plan(result)
    assert all(
        row["fingerprint"] == piecewise_hash((row["text"] or "").encode())
        for row in rows
    )
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert with_fingerprint(no_documents).collect() == []
