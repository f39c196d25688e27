"""An exact Hamming-distance self-join of 64-bit codes on a Gray-order hierarchical index (Tang et al., 2015).

Codes that are adjacent in Gray order share many bits. Each node of a tree built over that order stores a mask of the
bits common to all its codes, and their bit pattern. A pair of nodes is pruned when their patterns already differ in
too many of the bits covered by both masks.

To distribute the work, the 64 bits are split into ``max_distance + 2`` blocks, so near-duplicate fingerprints match
exactly on at least two blocks (Manku et al., 2007). Each pair of blocks has a permutation table that moves the pair
to the front as the prefix (``lead`` in column and attribute names). Distance 4 gives 15 tables with prefixes of about
21 bits, so even with 30 billion fingerprints a prefix fills about one page. Spark sorts the codes, splits them into
pages of bounded size, and prunes page pairs by their root nodes. Tasks traverse the trees of the remaining pairs and
emit a spanning forest instead of every link in a dense cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.tasks import Batches, map_batches
from riskloom.sources.scratch import materialize

PAGE_SIZE = 16384

_PREFIX_BLOCKS = 2
_PAIRS_PER_BATCH = 2**16
_PAGE_SCHEMA = pa.schema(
    {
        "page": pa.int64(),
        "table": pa.int32(),
        "edge_leads": pa.list_(pa.int64()),
        "mask": pa.int64(),
        "pattern": pa.int64(),
        "codes": pa.binary(),
    }
)
_LINK_SCHEMA = pa.schema({"high": pa.int64(), "low": pa.int64()})


@dataclass(frozen=True)
class _PermutationTable:
    """A block permutation: each block's width and bit offset in the fingerprint (source) and the code (target)."""

    widths: list[int]
    sources: list[int]
    targets: list[int]

    @property
    def lead_mask(self) -> np.uint64:
        return np.uint64(2**64 - 2 ** self.targets[_PREFIX_BLOCKS - 1])

    def code(self, fingerprint: Column) -> Column:
        blocks = (
            F.shiftleft(
                F.shiftrightunsigned(fingerprint, source).bitwiseAND(2**width - 1),
                target,
            )
            for width, source, target in zip(self.widths, self.sources, self.targets)
        )
        return reduce(lambda code, block: code.bitwiseOR(block), blocks)

    def fingerprints(self, codes: np.ndarray) -> np.ndarray:
        mappings = zip(self.widths, self.sources, self.targets)
        return sum(
            (codes >> target & 2**width - 1) << source
            for width, source, target in mappings
        ).view(np.int64)


def find_near_duplicate_links(
    fingerprints: DataFrame, max_distance: int, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return distinct links (``high``, ``low``) that connect near-duplicate fingerprints.

    The links form the same connected components as the set of all pairs within ``max_distance``.
    ``fingerprints`` must have a single column of distinct longs, named ``fingerprint``.
    """
    if not 0 <= max_distance <= 12:
        raise ValueError("max_distance must lie between 0 and 12")
    tables = _build_permutation_tables(max_distance)
    paginate = partial(_paginate, tables=tables, page_size=page_size)
    pages = materialize(
        map_batches(_sort_in_gray_order(fingerprints, tables), paginate, _PAGE_SCHEMA)
    )
    single_pages = pages.select(
        "table", "codes", F.lit(None).cast("binary").alias("other_codes")
    )
    page_pairs = (
        _find_candidate_page_pairs(pages, max_distance)
        .join(pages.select("page", "table", "codes"), "page")
        .join(
            pages.select(
                F.col("page").alias("other_page"), F.col("codes").alias("other_codes")
            ),
            "other_page",
        )
        .repartition("page", "other_page")
    )
    search = partial(_search_pages, tables=tables, max_distance=max_distance)
    return map_batches(
        single_pages.unionByName(page_pairs.select(*single_pages.columns)),
        search,
        _LINK_SCHEMA,
    ).distinct()


def _build_permutation_tables(max_distance: int) -> list[_PermutationTable]:
    n_blocks = max_distance + _PREFIX_BLOCKS
    offsets = [64 * block // n_blocks for block in range(n_blocks + 1)]
    tables = []
    for prefix in combinations(range(n_blocks), _PREFIX_BLOCKS):
        order = [*prefix, *(block for block in range(n_blocks) if block not in prefix)]
        widths = [offsets[block + 1] - offsets[block] for block in order]
        tables.append(
            _PermutationTable(
                widths,
                [offsets[block] for block in order],
                [64 - n_bits for n_bits in accumulate(widths)],
            )
        )
    return tables


def _sort_in_gray_order(
    fingerprints: DataFrame, tables: list[_PermutationTable]
) -> DataFrame:
    codes = F.array(*(table.code(F.col("fingerprint")) for table in tables))
    ranked = fingerprints.select(F.posexplode(codes).alias("table", "rank"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "rank", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", shift))
        )
    sorted_ranks = ranked.repartitionByRange("table", "rank").sortWithinPartitions(
        "table", "rank"
    )
    return sorted_ranks.select(
        "table", F.col("rank").bitwiseXOR(F.shiftrightunsigned("rank", 1)).alias("code")
    )


def _paginate(
    batches: Batches, tables: list[_PermutationTable], page_size: int
) -> Batches:
    for page_index, (table_id, codes) in enumerate(
        _iter_page_codes(batches, page_size)
    ):
        pattern = np.bitwise_and.reduce(codes)
        mask = ~(pattern ^ np.bitwise_or.reduce(codes))
        boundary_prefixes = np.unique(
            codes[[0, -1]] & tables[table_id].lead_mask.view(np.int64)
        )
        row = (
            TaskContext.get().partitionId() << 32 | page_index,
            table_id,
            boundary_prefixes,
            mask,
            pattern,
            codes.tobytes(),
        )
        yield pa.record_batch([[value] for value in row], _PAGE_SCHEMA)


def _iter_page_codes(
    batches: Batches, page_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Split each table's sorted codes into pages of at most ``page_size`` codes."""
    current_table_id = 0
    buffer = np.empty(0, np.int64)
    for batch in batches:
        table_ids = batch["table"].to_numpy()
        codes = batch["code"].to_numpy()
        for table_id in np.unique(table_ids).tolist():
            if table_id != current_table_id and len(buffer):
                yield current_table_id, buffer
                buffer = buffer[:0]
            current_table_id = table_id
            buffer = np.concatenate([buffer, codes[table_ids == table_id]])
            while len(buffer) >= page_size:
                yield current_table_id, buffer[:page_size]
                buffer = buffer[page_size:]
    if len(buffer):
        yield current_table_id, buffer


def _find_candidate_page_pairs(pages: DataFrame, max_distance: int) -> DataFrame:
    """Return page pairs that share a prefix and whose root nodes are within ``max_distance``.

    Codes are sorted, so only a page's first or last prefix can occur in another page.
    """
    roots = pages.select(
        "table", F.explode("edge_leads").alias("lead"), "page", "mask", "pattern"
    )
    other_roots = roots.toDF(
        "table", "lead", "other_page", "other_mask", "other_pattern"
    )
    min_distance = F.expr("bit_count((pattern ^ other_pattern) & mask & other_mask)")
    pairs = roots.join(other_roots, ["table", "lead"]).filter(
        F.col("page") < F.col("other_page")
    )
    return pairs.filter(min_distance <= max_distance).select("page", "other_page")


def _search_pages(
    batches: Batches, tables: list[_PermutationTable], max_distance: int
) -> Batches:
    for batch in batches:
        for table_id, *buffers in zip(*batch.columns):
            table = tables[table_id.as_py()]
            pages = [
                np.frombuffer(buffer.as_py(), np.uint64)
                for buffer in buffers
                if buffer.is_valid
            ]
            padded_size = 1 << (max(map(len, pages)) - 1).bit_length()
            codes = np.concatenate(
                [np.pad(page, (0, padded_size - len(page)), "edge") for page in pages]
            )
            groups = _group_codes(codes, len(pages), table.lead_mask, max_distance)

            members, first_indices = np.unique(
                table.fingerprints(codes), return_index=True
            )
            _, root_indices, group_indices = np.unique(
                groups[first_indices], return_index=True, return_inverse=True
            )
            roots = members[root_indices][group_indices]
            yield pa.record_batch(
                [members[members != roots], roots[members != roots]], _LINK_SCHEMA
            )


def _group_codes(
    codes: np.ndarray, n_pages: int, prefix_mask: np.uint64, max_distance: int
) -> np.ndarray:
    """Return each code's connected component id, using links within one page or between two pages.

    Page lengths must be powers of two.
    """
    masks = [np.full(len(codes), 2**64 - 1, np.uint64)]
    patterns = [codes]
    while len(patterns[-1]) > n_pages:
        masks.append(
            masks[-1][::2] & masks[-1][1::2] & ~(patterns[-1][::2] ^ patterns[-1][1::2])
        )
        patterns.append(patterns[-1][::2] & masks[-1])

    groups = _node_groups(np.arange(len(codes)), len(masks))
    stack = [(len(masks) - 1, np.array([0]), np.array([n_pages - 1]))]
    while stack:
        level, left, right = stack.pop()
        diff_bits = (
            (patterns[level][left] ^ patterns[level][right])
            & masks[level][left]
            & masks[level][right]
        )
        is_candidate = (
            (np.bitwise_count(diff_bits) <= max_distance)
            & (diff_bits & prefix_mask == 0)
            & (left <= right)
        )
        left, right = left[is_candidate], right[is_candidate]
        is_unmerged = (groups[level][left] != groups[level][right]) | (
            groups[level][left] < 0
        )
        left, right = left[is_unmerged], right[is_unmerged]
        if level > 0:
            left, right = (2 * left[:, None] + [0, 0, 1, 1]).ravel(), (
                2 * right[:, None] + [0, 1, 0, 1]
            ).ravel()
            chunks = (
                slice(start, start + _PAIRS_PER_BATCH)
                for start in range(0, len(left), _PAIRS_PER_BATCH)
            )
            stack.extend((level - 1, left[chunk], right[chunk]) for chunk in chunks)
        elif len(left):
            groups = _node_groups(_merge_groups(groups[0], left, right), len(masks))
    return groups[0]


def _node_groups(groups: np.ndarray, n_levels: int) -> list[np.ndarray]:
    """Return each node's group id for every tree level, or -1 if the node's codes span multiple groups."""
    levels = [groups]
    while len(levels) < n_levels:
        levels.append(
            np.where(levels[-1][::2] == levels[-1][1::2], levels[-1][::2], -1)
        )
    return levels


def _merge_groups(
    groups: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while not np.array_equal(left := groups[left], right := groups[right]):
        np.minimum.at(groups, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents := groups[groups], groups):
            groups = parents
    return groups
