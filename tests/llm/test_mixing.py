from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries, queries_sql
from riskloom.llm.mixing import MixSettings, fixed_weights, mix_sources, plan_mix
from riskloom.llm.rows import hash_to_uniform
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, run_corpus_sql
from tests.support import assert_same_rows, column, make_df


def compute_reference_targets(sizes, weights, max_epochs=3):
    capped = {}
    while True:
        active_weights = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        remaining_budget = sum(sizes.values()) - sum(capped.values())
        targets = {
            name: remaining_budget * weight / sum(active_weights.values())
            for name, weight in active_weights.items()
        }
        newly_capped = {
            name: max_epochs * sizes[name]
            for name in active_weights
            if targets[name] > max_epochs * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_cycle_targets(rows):
    sizes = {row.source: row.source_size for row in rows}
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[i % 3] for i, name in enumerate(sorted_sources)}
    assert {row.source: row.target for row in rows} == pytest.approx(
        compute_reference_targets(sizes, weights)
    )


def make_sized_documents(spark, sizes_by_source):
    rows = [
        ("w " * size, source)
        for source, sizes in sizes_by_source.items()
        for size in sizes
    ]
    return make_df(
        spark,
        [(n, *row) for n, row in enumerate(rows)],
        doc_id="bigint",
        text="string",
        source="string",
    )


def test_sampled_size_is_close_to_target_for_each_source(spark, small_dir):
    result = queries.source_mix(spark, small_dir)
    sizes = run_corpus_sql(small_dir, queries_sql.DOCUMENT_SIZES_SQL)
    assert_same_rows(result.select(sizes.column_names), sizes)
    rows = result.collect()
    assert_cycle_targets(rows)
    assert all(row.taken == row.copies * row.size for row in rows)
    assert {row.copies - row.target // row.source_size for row in rows} == {0, 1}
    for source, target in {(row.source, row.target) for row in rows}:
        assert sum(row.taken for row in rows if row.source == source) == pytest.approx(
            target, rel=0.05
        )


def test_redistributes_shortfall_from_capped_sources(spark):
    sizes = {
        "tiny": [5, 5],
        "small": [10] * 30,
        "large": list(range(1, 100)),
        "other": [20] * 50,
        "unwanted": [70],
    }
    weights = {"tiny": 6, "small": 1, "large": 2, "other": 1, "unwanted": 0}
    rows = plan_mix(
        make_sized_documents(spark, sizes), fixed_weights(weights)
    ).collect()
    expected = compute_reference_targets(
        {name: sum(doc_sizes) for name, doc_sizes in sizes.items()}, weights
    )
    assert {row.source: row.target for row in rows} == pytest.approx(expected)
    copies = {
        source: {row.copies for row in rows if row.source == source} for source in sizes
    }
    assert copies == {
        "tiny": {3},
        "small": {3},
        "large": {0, 1},
        "other": {1, 2},
        "unwanted": {0},
    }


def test_fixed_size_sample_selects_lowest_odds_ratios(spark, many_partitions):
    sizes = np.array([*np.random.default_rng(0).integers(1, 60, 3000), 4000, 9000])
    docs = make_sized_documents(spark, {"only": sizes.tolist()})
    settings = MixSettings(share=1.35, size_power=1.0, draws=1)
    uniform_draws = np.array(
        docs.select(
            hash_to_uniform(F.lit(settings.seed), F.lit(1), F.col("doc_id"))
        ).collect()
    ).ravel()[:-2]
    inclusion_probs = (
        sizes[:-2] * (0.35 * sizes.sum() - 13_000) / (sizes[:-2] ** 2).sum()
    )
    odds_ratios = (uniform_draws / (1 - uniform_draws)) / (
        inclusion_probs / (1 - inclusion_probs)
    )
    expected = {
        3000,
        3001,
        *np.argsort(odds_ratios)[: round(inclusion_probs.sum())].tolist(),
    }
    for df in (docs, docs.repartition(5)):
        rows = plan_mix(df, fixed_weights({"only": 1}), settings).collect()
        assert {row.doc_id: row.copies for row in rows} == {
            n: 1 + (n in expected) for n in range(len(sizes))
        }


def test_edge_case_rows_are_replicated_as_planned(awkward):
    plan_rows = plan_mix(awkward, queries.SOURCE_WEIGHTS).collect()
    assert len(plan_rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row.copies <= 3 for row in plan_rows
    )
    assert_cycle_targets(plan_rows)
    mixed_df = mix_sources(awkward, queries.SOURCE_WEIGHTS)
    assert mixed_df.columns == awkward.columns
    assert Counter(
        map(tuple, mixed_df.select("doc_id", "source", "plan").collect())
    ) == Counter(
        (row.doc_id, row.source, "plan") for row in plan_rows for _ in range(row.copies)
    )


def test_large_source_avoids_partition_skew_without_broadcast(spark, forbid_broadcasts):
    docs = make_sized_documents(
        spark, {None: [1 + n % 20 for n in range(3000)], "small": [9] * 50}
    )
    docs = docs.withColumn("salt", F.lit("own"))
    weights = fixed_weights({None: 1, "small": 1})
    expected = Counter(mix_sources(docs, weights).collect())
    forbid_broadcasts()
    mixed_df = mix_sources(docs, weights)
    assert mixed_df.columns == docs.columns and Counter(mixed_df.collect()) == expected
    assert (
        max(column(mixed_df.groupBy(F.spark_partition_id()).count(), "count"))
        < expected.total() / 3
    )


def test_duplicate_rows_get_same_copy_count(spark):
    docs = make_sized_documents(spark, {"a": range(1, 40)})
    rows = plan_mix(
        docs.union(docs), fixed_weights({"a": 1}), MixSettings(share=0.5)
    ).collect()
    assert set(Counter((row.doc_id, row.copies) for row in rows).values()) == {2}
    assert sum(row.taken for row in rows) == pytest.approx(rows[0].target, rel=0.05)


def test_empty_or_blank_input_produces_empty_sample(spark, no_documents):
    assert plan_mix(no_documents, queries.SOURCE_WEIGHTS).collect() == []
    (row,) = plan_mix(
        make_sized_documents(spark, {"blank": [0]}), queries.SOURCE_WEIGHTS
    ).collect()
    assert (row.target, row.taken, row.copies) == (0, 0, 0)
