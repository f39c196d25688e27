import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.llm import frames, queries, tokenizing
from riskloom.llm.token_files import TokenShard, read_token_files, write_token_files
from riskloom.llm.tokenizing import TextEncoder, tokenizer_path
from riskloom.session import session_settings
from tests.llm.corpus import documents, generate_text


@settings(deadline=None)
@given(
    st.integers(1, 900),
    st.integers(0, 32),
    st.floats(0, 1),
    st.floats(0, 100),
    st.integers(0, 99),
)
def test_pack_unpack_round_trip(
    count, typical_bits, outlier_fraction, percentile, seed
):
    rng = np.random.default_rng(seed)
    typical_values = rng.integers(2**typical_bits, size=count)
    outliers = rng.integers(2**32, size=count)
    values = np.where(rng.random(count) < outlier_fraction, outliers, typical_values)
    assert (
        frames.unpack(*frames.pack(values, percentile))[:count].tolist()
        == values.tolist()
    )


def test_outlier_is_stored_as_exception_without_increasing_bit_width():
    values = 1000 + np.arange(frames.BLOCK) % 4
    values[9] = 1000 + (0x1234 << 2) + 1
    packed, block_offsets = frames.pack(np.concatenate([values, [7]]), 95)
    header = bytes([0xE8, 3, 0, 0, 2, 1, 2])
    body = bytes([0b11100100] * 64)
    exception = bytes([9, 0x34, 0x12])
    assert packed.tobytes() == header + body + exception + bytes([7, 0, 0, 0, 0, 0, 0])
    assert block_offsets.tolist() == [0, 74]


@settings(deadline=None)
@given(st.lists(st.none() | st.text() | st.text(" \n\x1c\x85\xa0'sSΣİ́e1.")))
def test_per_word_encoding_matches_full_text_encoding(encoder, encode, texts):
    assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(encode, texts)
    )


def test_word_cache_overflow_does_not_change_token_ids(encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "_REMEMBERED_WORDS", 700)
    encoder = queries.corpus_encoder()
    for text in (generate_text(1, 600), generate_text(1, 1500), generate_text(1, 1500)):
        assert encoder.encode(pa.array([text])).to_pylist() == [encode(text)]


def test_whitespace_preserving_tokenizer_requires_full_text_encoding():
    path = tokenizer_path("byte_bpe_50k.json")
    assert TextEncoder(path).encode(pa.array(["Hello world", None])).to_pylist() == [
        [15496, 995],
        [],
    ]
    with pytest.raises(ValueError, match="word by word"):
        TextEncoder(path, by_word=True)


def test_corpus_round_trips_through_shards(spark, small_dir, many_partitions, encode):
    expected, start = [], 0
    for doc in (
        queries.read_table(spark, small_dir, "documents").orderBy("doc_id").collect()
    ):
        ids = np.array([*encode(doc.text), 1], "<u4")
        expected.append((doc.doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(queries.token_shards(spark, small_dir).collect()) == expected


def test_writes_all_edge_case_rows_in_order(
    spark, awkward, many_partitions, encoder, encode, tmp_path
):
    output_dir = str(tmp_path / "odd name ü")
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "1"}):
        manifest = write_token_files(
            awkward, output_dir, encoder, end_id=70_000, shard_tokens=30
        )
    rows = read_token_files(spark, output_dir).orderBy("start").collect()
    sorted_docs = (
        awkward.select("doc_id", "text").orderBy("doc_id", F.xxhash64("text")).collect()
    )
    assert [(row.doc_id, row.ids) for row in rows] == [
        (doc_id, [*encode(text), 70_000]) for doc_id, text in sorted_docs
    ]
    assert [row.start for row in rows[1:]] == np.cumsum([row.n_tokens for row in rows])[
        :-1
    ].tolist()
    assert manifest.count() > len(
        {row.file.split("-")[1] for row in manifest.collect()}
    )


def test_block_index_supports_arbitrary_range_reads(spark, encoder, encode, tmp_path):
    texts = [generate_text(1, 700), generate_text(2, 300)]
    (entry,) = write_token_files(
        documents(spark, texts), str(tmp_path), encoder, 1
    ).collect()
    ids = [*encode(texts[0]), 1, *encode(texts[1]), 1]
    content = (tmp_path / entry.file).read_bytes()
    shard = TokenShard(pa.BufferReader(content))
    for start, stop in [(0, 1), (255, 257), (256, 512), (300, 300), (1000, 10**9)]:
        assert shard.read(start, stop).tolist() == ids[start:stop]
    with pytest.raises(ValueError, match="whole token shard"):
        TokenShard(pa.BufferReader(content[:-1]))


def test_ignores_orphaned_shards_and_rejects_overwrite(spark, encoder, tmp_path):
    docs = documents(spark, ["one", "two"])
    (entry,) = write_token_files(docs, str(tmp_path), encoder, 1).collect()
    (tmp_path / "part-000000-of-a-lost-task.tokens").write_bytes(
        (tmp_path / entry.file).read_bytes()
    )
    assert read_token_files(spark, str(tmp_path)).count() == 2
    with pytest.raises(FileExistsError):
        write_token_files(docs, str(tmp_path), encoder, 1)


def test_empty_input_produces_no_shards(spark, no_documents, encoder, tmp_path):
    assert write_token_files(no_documents, str(tmp_path), encoder, 1).collect() == []
    assert read_token_files(spark, str(tmp_path)).collect() == []
