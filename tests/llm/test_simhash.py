import random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.components import connected_components
from riskloom.llm.gray_index import find_near_duplicate_links
from riskloom.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, documents, nulls_first, generate_text
from tests.support import column, make_df


def compute_reference_simhash(text):
    normalized = "".join(
        " " if c in " \t\n\v\f\r" else c.lower() if "A" <= c <= "Z" else c
        for c in text or ""
    )
    words = [word for word in normalized.split(" ") if word]
    shingles = (
        [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_components_brute_force(fingerprints, max_distance):
    """Return the smallest index in each fingerprint's connected component."""
    hashes = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance
    labels = np.arange(len(hashes))
    while not np.array_equal(
        propagated := np.where(adjacency, labels, len(hashes)).min(axis=1), labels
    ):
        labels = propagated[propagated]
    return labels.tolist()


def compute_expected_rows(docs):
    fingerprints = [compute_reference_simhash(text) for _, text, *_ in docs]
    components = find_components_brute_force(fingerprints, 4)
    ids_by_component = {}
    for (doc_id, *_), component in zip(docs, components):
        ids_by_component.setdefault(component, set()).add(doc_id)
    rows = [
        (
            doc_id,
            f"{fingerprint:016x}",
            min(ids_by_component[component] - {None}, default=None),
        )
        for (doc_id, *_), fingerprint, component in zip(docs, fingerprints, components)
    ]
    return sorted(rows, key=nulls_first)


def test_single_shingle_simhash_matches_spark_xxhash64(spark):
    (expected,) = spark.range(1).select(F.xxhash64(F.lit("zwei wÖrter"))).first()
    assert simhash("\tZWEI \n WÖRTER ".encode(), 4) == expected % 2**64


@pytest.mark.parametrize(
    ("max_distance", "page_size"), [(4, 16), (4, 4096), (0, 50), (9, 100)]
)
def test_index_components_match_all_pairs_comparison(
    spark, many_partitions, max_distance, page_size
):
    rng = random.Random(max_distance)

    def flip_bits(value, n_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    hashes = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(400))]
    hashes += [flip_bits(value, max_distance + i % 2) for i, value in enumerate(hashes)]
    hashes += [flip_bits(hashes[5], rng.randint(1, 7)) for _ in range(700)]
    for _ in range(40):
        hashes.append(flip_bits(hashes[-1], max_distance))
    signed_hashes = sorted(set(np.array(hashes, np.uint64).view(np.int64).tolist()))

    edges_df = find_near_duplicate_links(
        make_df(spark, zip(signed_hashes), fingerprint="bigint"),
        max_distance,
        page_size,
    )
    roots = dict(connected_components(edges_df).collect())
    expected = find_components_brute_force(
        [value % 2**64 for value in signed_hashes], max_distance
    )
    assert [roots.get(value, value) for value in signed_hashes] == [
        signed_hashes[i] for i in expected
    ]


def test_dense_cluster_produces_few_edges_per_node(spark):
    hashes = {
        (1 << first) ^ (1 << second) for first in range(63) for second in range(63)
    }
    assert find_near_duplicate_links(
        make_df(spark, zip(hashes), fingerprint="bigint"), 4
    ).count() < 5 * len(hashes)


def test_corpus_groups_match_brute_force(spark, small_dir):
    docs = (
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    assert sorted(
        queries.simhash_groups(spark, small_dir).collect()
    ) == compute_expected_rows(docs)


def test_removes_exact_and_near_duplicates(spark, many_partitions):
    original = generate_text(1, 8000)
    near_duplicates = [f"{original} note {n}" for n in range(20)]
    texts = [
        generate_text(2, 50),
        *[original] * 20,
        *near_duplicates,
        original.upper(),
        generate_text(3, 50),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, texts), SimHashSettings(page_size=4)
    )
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        0,
        1,
        len(texts) - 1,
    ]


def test_large_duplicate_group_avoids_partition_skew(
    spark, many_partitions, stored_frames
):
    texts = [generate_text(n % 2 and n, 12) for n in range(2000)]
    groups_df = near_duplicate_groups(documents(spark, texts))
    assert dict(groups_df.select("doc_id", "component_id").collect()) == {
        n: n % 2 and n for n in range(len(texts))
    }
    (members_df,) = (
        df for df in stored_frames if {"doc_id", "root"} <= set(df.columns)
    )
    for df in (members_df, groups_df):
        assert (
            max(column(df.groupBy(F.spark_partition_id()).count(), "count"))
            < len(texts) / 4
        )


def test_neighbors_of_high_degree_node_resolve_to_its_root(spark, many_partitions):
    edges = [(1, 0), (2, 1), *((leaf, 2) for leaf in range(3, 1000)), (1001, 1000)]
    roots = dict(
        connected_components(
            make_df(spark, edges, high="bigint", low="bigint")
        ).collect()
    )
    assert roots == {node: 0 if node < 1000 else 1000 for node in range(1002)}


def test_deduplication_handles_edge_cases(awkward):
    assert sorted(
        near_duplicate_groups(awkward).collect(), key=nulls_first
    ) == compute_expected_rows(EDGE_CASE_DOCUMENTS)
    deduplicated_df = drop_near_duplicates(awkward)
    assert deduplicated_df.columns == awkward.columns
    ids = sorted(deduplicated_df.select("doc_id").collect(), key=nulls_first)
    assert [doc_id for (doc_id,) in ids] == [
        None,
        -(2**63),
        1,
        4,
        5,
        6,
        7,
        7,
        12,
        2**63 - 1,
    ]


def test_empty_input_produces_no_groups(no_documents):
    assert (
        near_duplicate_groups(no_documents).collect()
        == drop_near_duplicates(no_documents).collect()
        == []
    )
