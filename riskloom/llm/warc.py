"""Read and write web pages as WARC 1.1 archives (ISO 28500) with payload deduplication.

A folder contains ``archives/*.warc.gz``, with one gzip member per record, and an ``index`` of the records (see
``capture_index``). The index is written last, and unindexed records are not part of the collection.
"""

import gzip
import hashlib
import re
from base64 import b32encode
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.capture_index import (
    CAPTURE_SCHEMA,
    LINES_PER_BLOCK,
    find_captures,
    url_key,
    write_index,
)
from riskloom.llm.storage import NewFile, create_output_folder, open_file
from riskloom.llm.tasks import Record, map_records
from riskloom.operators.joins import join_lookup
from riskloom.sources import files
from riskloom.sources.scratch import materialize

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "url": pa.string(),
        "refers_to_url": pa.string(),
        "payload": pa.binary(),
    }
)

_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_READ_SPAN_BITS = 20


@dataclass(frozen=True)
class ArchiveSettings:
    """Writer options. Payloads under ``min_revisit_bytes`` are not deduplicated. Files roll over at ``file_bytes``."""

    min_revisit_bytes: int = 0
    file_bytes: int = 10**9
    compression_level: int = 4
    lines_per_block: int = LINES_PER_BLOCK


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    settings: ArchiveSettings = ArchiveSettings(),
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write and index one WARC record per row. ``folder`` must not already contain a collection.

    Among pages with identical payloads, the one with the largest integer id becomes the response record and the rest
    become revisit records that refer to it. Null ids rank lowest, ties go to the greater URL, and exact duplicates of
    a response are also written as responses. Null HTML becomes an empty payload, and a null or blank URL becomes
    ``about:blank``. Empty input produces an empty index.

    Duplicate detection shuffles digests, not payloads. If the duplicate lookup is too large to broadcast, it is joined
    to the pages with a shuffle join, salted so that very common payloads do not cause skew.
    """
    uri = create_output_folder(pages.sparkSession, f"{folder}/archives")
    payload = F.coalesce(F.col(html_column), F.lit("")).cast("binary")
    pages = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        _target_uri(F.col(url_column)).alias("url"),
        F.unhex(F.sha1(payload)).alias("sha1"),
        payload.alias("payload"),
    )
    originals = (
        pages.filter(F.length("payload") >= settings.min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"), F.count("*").alias("n")
        )
        .filter(F.col("n") > 1)
    )
    resolved = join_lookup(
        pages, originals.drop("n"), ["sha1"], salt_by=F.struct("page_id", "url")
    )
    resolved = resolved.withColumn("url_key", url_key(F.col("url")))
    write_partition = partial(
        _write_records, uri=uri, moment=captured_at.astimezone(UTC), settings=settings
    )
    write_index(
        materialize(map_records(resolved, write_partition, CAPTURE_SCHEMA)),
        f"{folder}/index",
        settings.lines_per_block,
    )


def fetch_pages(
    urls: DataFrame, folder: str, url_column: str = "url", with_payload: bool = True
) -> DataFrame:
    """Look up URLs in the index and fetch each matching record once, using range reads (see ``RECORD_SCHEMA``).

    For response records, the payload size and base32 SHA-1 digest are verified against the headers, and a mismatch
    raises an error. Revisit records report the original payload's size and digest but have a null ``payload``; fetch
    ``refers_to_url`` to get it.
    """
    uri = files.get_qualified_uri(urls.sparkSession, f"{folder}/archives")

    def read_partition(captures: Iterator[Record]) -> Iterator[Record]:
        for filename, file_captures in groupby(captures, itemgetter("filename")):
            with open_file(uri, filename) as archive:
                for capture in file_captures:
                    yield _parse_record(
                        gzip.decompress(
                            archive.read_at(capture["length"], capture["offset"])
                        )
                    )

    captures = find_captures(
        urls.select(_target_uri(F.col(url_column)).alias("url")), f"{folder}/index"
    )
    # Index rows are tiny compared with the records they point to, so set the partition count to prevent AQE coalescing.
    n_partitions = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_captures = (
        captures.select("filename", "offset", "length")
        .repartition(n_partitions, "filename", F.shiftright("offset", _READ_SPAN_BITS))
        .sortWithinPartitions("filename", "offset")
    )
    schema = (
        RECORD_SCHEMA
        if with_payload
        else RECORD_SCHEMA.remove(RECORD_SCHEMA.get_field_index("payload"))
    )
    return map_records(sorted_captures, read_partition, schema)


def _target_uri(url: Column) -> Column:
    return F.coalesce(F.nullif(F.trim(url), F.lit("")), F.lit("about:blank"))


def _write_records(
    pages: Iterator[Record], uri: str, moment: datetime, settings: ArchiveSettings
) -> Iterator[Record]:
    date = f"{moment:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{moment:%Y%m%d%H%M%S}"
    for first_page in pages:
        with NewFile(uri, ".warc.gz") as archive:
            for page in chain([first_page], pages):
                digest = b32encode(page["sha1"]).decode()
                member = gzip.compress(
                    _format_record(page, digest, date),
                    settings.compression_level,
                    mtime=0,
                )
                location = {
                    "filename": archive.name,
                    "offset": archive.append(member),
                    "length": len(member),
                }
                yield {
                    "url_key": page["url_key"],
                    "timestamp": timestamp,
                    "url": page["url"],
                    "digest": digest,
                } | location
                if archive.size >= settings.file_bytes:
                    break


def _format_record(page: Record, digest: str, date: str) -> bytes:
    original = page["original"] or page
    is_revisit = (original["page_id"], original["url"]) != (
        page["page_id"],
        page["url"],
    )
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    block = _format_headers("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else page["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _escape(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Page-ID": page["page_id"],
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _escape(original["url"]),
            "WARC-Refers-To-Date": date,
            "WARC-Refers-To-Page-ID": original["page_id"],
        }
    headers |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    return _format_headers("WARC/1.1", headers) + block + _BLANK_LINE


def _parse_record(record: bytes) -> Record:
    headers, body = _parse_headers(record)
    http_headers, payload = _parse_headers(body[: int(headers["Content-Length"])])
    size = int(http_headers["Content-Length"])
    digest = headers["WARC-Payload-Digest"].removeprefix("sha1:")
    if headers["WARC-Type"] == "revisit":
        payload = None
    elif (len(payload), b32encode(hashlib.sha1(payload).digest()).decode()) != (
        size,
        digest,
    ):
        raise ValueError(f"The payload of {headers['WARC-Record-ID']} is damaged")
    page_id, refers_to = (
        headers.get(name) for name in ("WARC-Page-ID", "WARC-Refers-To-Page-ID")
    )
    return {
        "page_id": page_id and int(page_id),
        "payload_bytes": size,
        "payload_digest": digest,
        "record_type": headers["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "url": headers["WARC-Target-URI"],
        "refers_to_url": headers.get("WARC-Refers-To-Target-URI"),
        "payload": payload,
    }


def _format_headers(start_line: str, headers: Record) -> bytes:
    lines = (f"{name}: {value}" for name, value in headers.items() if value is not None)
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE


def _parse_headers(content: bytes) -> tuple[dict[str, str], bytes]:
    header_block, _, body = content.partition(_BLANK_LINE)
    return (
        dict(line.split(": ", 1) for line in header_block.decode().split("\r\n")[1:]),
        body,
    )


def _record_id(page: Record, digest: str, date: str) -> str:
    name = f"{page['url']} {date} {page['page_id']} {digest}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _escape(url: str) -> str:
    return _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), url)
