"""Tests for WARC archives and their index. Pages and URLs are synthetic; some are intentionally malformed."""

import gzip
from datetime import UTC, datetime

import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from riskloom.llm import queries, queries_sql
from riskloom.llm.capture_index import url_key
from riskloom.llm.warc import ArchiveSettings, fetch_pages, write_archives
from tests.llm.corpus import (
    nulls_first,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, column, make_df

CAPTURED_AT = datetime(2025, 3, 1, 12, 30, tzinfo=UTC)


@pytest.fixture
def archive(spark, tmp_path):
    def write_pages(rows, **settings):
        pages_df = with_conflicting_columns(
            make_df(spark, rows, page_id="bigint", url="string", html="string")
        )
        write_archives(
            pages_df, str(tmp_path), CAPTURED_AT, ArchiveSettings(**settings)
        )
        return pages_df

    return write_pages


@pytest.fixture
def fetch(spark, tmp_path):
    return lambda *urls: fetch_pages(
        make_df(spark, zip(urls), url="string"), str(tmp_path)
    )


def test_url_key_canonicalizes_to_surt_format(spark):
    expected_keys = {
        "http://www.Example.org/a?y=1&x=2#top": "org,example)/a?x=2&y=1",
        "https://user@blog.example.org:443": "org,example,blog)/",
        "http://example.org:8080/a b?": "org,example:8080)/a%20b",
        "example.org./ü\r\n": "org,example)/ü%20%20",
        None: None,
    }
    keys_df = make_df(spark, zip(expected_keys), url="string").select(
        url_key(F.col("url")).alias("key")
    )
    assert column(keys_df, "key") == list(expected_keys.values())


def test_pages_round_trip_through_archives(spark, small_dir, many_partitions):
    expected = run_corpus_sql(small_dir, queries_sql.PAGE_RECORDS_SQL)
    assert_same_rows(queries.archived_pages(spark, small_dir), expected)


def test_archive_is_standard_gzip_stream_of_warc_records(archive, tmp_path):
    archive([(1, "http://example.org/", "<p>é</p>")])
    (archive_path,) = (tmp_path / "archives").iterdir()
    raw_headers, body = gzip.decompress(archive_path.read_bytes()).split(b"\r\n\r\n", 1)
    version, *lines = raw_headers.decode().split("\r\n")
    headers = dict(line.split(": ") for line in lines)
    assert (version, headers["WARC-Type"], headers["WARC-Date"]) == (
        "WARC/1.1",
        "response",
        "2025-03-01T12:30:00Z",
    )
    assert len(body) == int(headers["Content-Length"]) + 4
    assert body.startswith(b"HTTP/1.1 200 OK\r\n") and body.endswith(
        "\r\n\r\n<p>é</p>\r\n\r\n".encode()
    )


def test_handles_edge_case_pages(archive, many_partitions, tmp_path):
    long_page = generate_text(1, 400_000)
    delimiter_payload = "\r\n\r\nWARC/1.1\r\n\x00"
    pages_df = archive(
        [
            (1, "http://a.example/", None),
            (2, None, ""),
            (3, " ", delimiter_payload),
            (4, "http://a.example/\r\nWARC-Type: forged", long_page),
            (5, "http://b.example/ ", "same"),
            (5, "http://b.example/ ", "same"),
            (5, "http://a.example/", "same"),
            (None, "http://a.example/", "same"),
            (0, "http://a.example/", "low"),
            (-1, "http://a.example/", "low"),
        ]
    )
    fetched_df = fetch_pages(pages_df, str(tmp_path)).select(
        "page_id", "record_type", "refers_to", "payload_bytes", "payload"
    )
    assert sorted(fetched_df.collect(), key=nulls_first) == [
        (None, "revisit", 5, 4, None),
        (-1, "revisit", 0, 3, None),
        (0, "response", None, 3, b"low"),
        (1, "revisit", 2, 0, None),
        (2, "response", None, 0, b""),
        (3, "response", None, len(delimiter_payload), delimiter_payload.encode()),
        (4, "response", None, len(long_page), long_page.encode()),
        *[(5, "response", None, 4, b"same")] * 2,
        (5, "revisit", 5, 4, None),
    ]


def test_payloads_below_min_revisit_bytes_are_not_deduplicated(archive, fetch):
    archive(
        [
            (n, "http://a.example/", html)
            for n, html in enumerate(["ab", "ab", "abc", "abc"])
        ],
        min_revisit_bytes=3,
    )
    assert column(fetch("a.example").orderBy("page_id"), "refers_to") == [
        None,
        None,
        3,
        None,
    ]


def test_fetches_hot_url_spanning_blocks_and_shards(
    archive, fetch, many_partitions, tmp_path
):
    rows = [(n, f"http://site{n % 3 and n}.example/", f"page {n}") for n in range(300)]
    archive(rows, lines_per_block=7, file_bytes=3000)
    assert (
        len(list(tmp_path.glob("index/*.idx"))) > 4
        and len(list(tmp_path.glob("archives/*.warc.gz"))) > 20
    )
    fetched_df = fetch(
        "https://www.site0.example",
        "http://site0.example/#again",
        "site299.example",
        "a.a",
        "z.z",
        None,
    )
    assert sorted(column(fetched_df, "page_id")) == [*range(0, 300, 3), 299]


def test_duplicate_payloads_avoid_write_skew_without_broadcast(
    archive, forbid_broadcasts, tmp_path
):
    forbid_broadcasts()
    pages_df = archive(
        [(n, f"http://example.org/{n}", "not found") for n in range(2000)]
    )
    assert len(list(tmp_path.glob("archives/*.warc.gz"))) > 4
    revisit_targets = dict(
        fetch_pages(pages_df, str(tmp_path)).select("page_id", "refers_to").collect()
    )
    assert revisit_targets == dict.fromkeys(range(1999), 1999) | {1999: None}


def test_lookup_reads_only_matching_index_block(archive, fetch, tmp_path):
    archive(
        [(n, f"http://example.org/{n:03}", f"page {n}") for n in range(100)],
        lines_per_block=10,
    )
    (idx_path,), (cdxj_path,) = (
        list(tmp_path.glob(f"index/*.{suffix}")) for suffix in ("idx", "cdxj.gz")
    )
    first_key, _, offset, length = idx_path.read_text().splitlines()[4].split()
    assert first_key == "org,example)/040"
    cdxj_path.write_bytes(
        bytes(int(offset)) + cdxj_path.read_bytes()[int(offset) :][: int(length)]
    )
    assert sorted(column(fetch("example.org/040", "example.org/049"), "payload")) == [
        b"page 40",
        b"page 49",
    ]


def test_payload_digest_mismatch_raises(archive, fetch, tmp_path):
    archive([(1, "http://example.org/", "genuine")], compression_level=0)
    (archive_path,) = (tmp_path / "archives").iterdir()
    archive_path.write_bytes(
        gzip.compress(
            gzip.decompress(archive_path.read_bytes()).replace(b"genuine", b"altered"),
            0,
        )
    )
    with pytest.raises(PythonException, match="damaged"):
        fetch("example.org").collect()


def test_empty_input_produces_empty_index(archive, fetch):
    archive([])
    assert fetch("example.org").collect() == []
