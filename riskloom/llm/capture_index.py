"""A two-level index mapping URLs to their captures in web archives.

Index lines (``key timestamp JSON``) are sorted by URL key and written to shards as gzip blocks of a few hundred
lines. Each shard has a sparse block index in a sidecar file, with one line per block. A lookup binary-searches the
block index and fetches only the blocks whose key range covers the key. The Parquet table ``shards`` stores each
shard's key range; it has one row per sort task and is the only part collected to the driver.
"""

import gzip
import json
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.storage import NewFile, create_output_folder, open_file
from riskloom.llm.tasks import Record, map_records
from riskloom.sources import files

LINES_PER_BLOCK = 512
CAPTURE_SCHEMA = pa.schema(
    {
        "url_key": pa.string(),
        "timestamp": pa.string(),
        "url": pa.string(),
        "digest": pa.string(),
        "filename": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)

_SHARD_SCHEMA = pa.schema(
    {name: pa.string() for name in ("first_key", "last_key", "blocks", "directory")}
)
_PROBE_SCHEMA = pa.schema({"shard": pa.int32(), "url_key": pa.string()})
_URL_PATTERN = r"(?s)^(?:([a-z][a-z0-9+.-]*)://)?(?:[^/?#]*@)?([^/?#]*?)(:[0-9]*)?(/[^?#]*)?(?:\?([^#]*))?(?:#.*)?\z"


def url_key(url: Column) -> Column:
    """Canonicalize a URL to a SURT-style key so that pages from the same site sort together.

    For example, ``http://www.Example.org/a?y&x#z`` becomes ``org,example)/a?x&y``. Case, scheme, user info,
    ``www``, default ports, query parameter order and the fragment are ignored.
    """
    normalized_url = F.regexp_replace(F.lower(F.trim(url)), r"[\x00-\x20\x7f]", "%20")
    scheme, host, port, path, query = (
        F.regexp_extract(normalized_url, _URL_PATTERN, group) for group in range(1, 6)
    )
    host_labels = F.split(F.regexp_replace(host, r"^www[0-9]*\.|\.$", ""), r"\.")
    return F.concat(
        F.array_join(F.reverse(host_labels), ","),
        F.when(F.concat(scheme, port).isin("http:80", "https:443"), "").otherwise(port),
        F.lit(")/"),
        F.substr(path, F.lit(2)),
        F.regexp_replace(
            F.array_join(F.sort_array(F.split(query, "&")), "&"), "(?s)^(?=.)", "?"
        ),
    )


def write_index(
    captures_df: DataFrame, index_dir: str, lines_per_block: int = LINES_PER_BLOCK
) -> None:
    """Index a materialized table with ``CAPTURE_SCHEMA``. A URL with many captures may span multiple shards."""
    uri = create_output_folder(captures_df.sparkSession, index_dir)

    def write_shard(records: Iterator[Record]) -> Iterator[Record]:
        if (first_record := next(records, None)) is None:
            return
        with NewFile(uri, ".cdxj.gz") as data_file, NewFile(uri, ".idx") as index_file:
            for block in batched(chain([first_record], records), lines_per_block):
                compressed = gzip.compress(
                    "".join(map(_format_index_line, block)).encode(),
                    compresslevel=6,
                    mtime=0,
                )
                entry = (
                    block[0]["url_key"],
                    block[-1]["url_key"],
                    data_file.append(compressed),
                    len(compressed),
                )
                index_file.append(f"{' '.join(map(str, entry))}\n".encode())
        yield dict(
            first_key=first_record["url_key"],
            last_key=entry[1],
            blocks=data_file.name,
            directory=index_file.name,
        )

    sort_keys = ["url_key", "timestamp", "filename", "offset"]
    sorted_df = (
        captures_df.select(CAPTURE_SCHEMA.names)
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    map_records(sorted_df, write_shard, _SHARD_SCHEMA).write.parquet(
        f"{index_dir}/shards"
    )


def find_captures(
    urls_df: DataFrame, index_dir: str, url_column: str = "url"
) -> DataFrame:
    """Return captures (``CAPTURE_SCHEMA``) for the URLs, deduplicating lookups. Unknown and null URLs yield no rows."""
    spark = urls_df.sparkSession
    uri = files.get_qualified_uri(spark, index_dir)
    shards = spark.sparkContext.broadcast(
        sorted(map(tuple, spark.read.parquet(f"{index_dir}/shards").collect()))
    )

    def route_to_shards(keys: Iterator[Record]) -> Iterator[Record]:
        return (
            key | {"shard": shard}
            for key in keys
            for shard in _find_covering_ranges(shards.value, key["url_key"])
        )

    def search_partition(probes: Iterator[Record]) -> Iterator[Record]:
        for shard, shard_probes in groupby(probes, itemgetter("shard")):
            yield from _search_shard(
                uri, *shards.value[shard][2:], map(itemgetter("url_key"), shard_probes)
            )

    keys_df = (
        urls_df.filter(F.col(url_column).isNotNull())
        .select(url_key(F.col(url_column)).alias("url_key"))
        .distinct()
    )
    probes_df = map_records(keys_df, route_to_shards, _PROBE_SCHEMA).repartitionById(
        max(len(shards.value), 1), "shard"
    )
    return map_records(
        probes_df.sortWithinPartitions("shard", "url_key"),
        search_partition,
        CAPTURE_SCHEMA,
    )


def _find_covering_ranges(ranges: Sequence[Sequence], key: str) -> range:
    """Return the indices of the sorted ``(first_key, last_key, ...)`` entries whose range covers the key."""
    return range(
        bisect_left(ranges, key, key=itemgetter(1)),
        bisect_right(ranges, key, key=itemgetter(0)),
    )


def _search_shard(
    uri: str, data_filename: str, index_filename: str, keys: Iterable[str]
) -> Iterator[Record]:
    """Yield a shard's captures for the given keys. Keys arrive sorted, so each block is fetched at most once."""
    with open_file(uri, index_filename) as file:
        block_index = _parse_index_lines(file.read(), 4)
    with open_file(uri, data_filename) as file:

        @lru_cache(maxsize=1)
        def read_block(block_id: int) -> list[list[str]]:
            offset, length = map(int, block_index[block_id][2:])
            return _parse_index_lines(gzip.decompress(file.read_at(length, offset)), 3)

        for key in keys:
            for lines in map(read_block, _find_covering_ranges(block_index, key)):
                start, stop = (
                    bisect_fn(lines, key, key=itemgetter(0))
                    for bisect_fn in (bisect_left, bisect_right)
                )
                for _, timestamp, metadata in lines[start:stop]:
                    yield json.loads(metadata) | {
                        "url_key": key,
                        "timestamp": timestamp,
                    }


def _format_index_line(capture: Record) -> str:
    metadata = {name: capture[name] for name in CAPTURE_SCHEMA.names[2:]}
    return f"{capture['url_key']} {capture['timestamp']} {json.dumps(metadata)}\n"


def _parse_index_lines(content: bytes, num_fields: int) -> list[list[str]]:
    return [
        line.split(" ", num_fields - 1) for line in content.decode().split("\n")[:-1]
    ]
