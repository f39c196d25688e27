"""Tests for decontamination and license scanning. Benchmark items and the text around license notices are synthetic."""

import re

import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries, queries_sql
from riskloom.llm.containment import bands_needed
from riskloom.llm.decontamination import LeakSettings, decontaminate, find_leaks
from riskloom.llm.license_templates import TEMPLATES
from riskloom.llm.licenses import ScanSettings, scan_licenses, standard_templates
from riskloom.operators import joins
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    containment,
    documents,
    nulls_first,
    generate_text,
    run_corpus_sql,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, get_executed_plan, make_df
from tests.test_physical_plans import JIT_METHOD_SIZE_LIMIT, get_max_method_size


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        make_df(spark, items, item_id="bigint", text="string")
    )


def find_leaks_brute_force(docs, items):
    leaks = {}
    for doc_id, text, *_ in docs:
        for item_id, item in items:
            if (score := containment(item, text)) >= 0.8:
                leaks[doc_id, item_id] = max(score, leaks.get((doc_id, item_id), 0))
    return sorted(((*key, score) for key, score in leaks.items()), key=nulls_first)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.benchmark_leaks, queries_sql.LEAKED_ITEMS_SQL),
        (queries.license_matches, queries_sql.MATCHED_LICENSES_SQL),
    ],
    ids=["leaks", "licenses"],
)
def test_search_matches_brute_force_without_python_udfs(
    spark, small_dir, stored_frames, query, sql
):
    result = query(spark, small_dir)
    expected = run_corpus_sql(small_dir, sql)
    assert expected.num_rows > 20
    assert_same_rows(result, expected)
    plans = (
        df._jdf.queryExecution().executedPlan().toString()
        for df in [*stored_frames, result]
    )
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|CartesianProduct|NestedLoopJoin",
        "".join(plans),
    )


@pytest.mark.parametrize("max_broadcast_rows", [0, joins.MAX_BROADCAST_ROWS])
def test_finds_full_truncated_and_split_items_of_any_size(
    spark, monkeypatch, many_partitions, max_broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    items = [
        (size, generate_text(size, size, "qrstuvwxyz"))
        for size in (1, 3, 5, 6, 9, 14, 24, 60, 300)
    ]
    texts = []
    for size, item in items:
        words = item.split()
        split_item = " ".join(
            [*words[: size // 2], generate_text(1, 400), *words[size // 2 :]]
        )
        reformatted = item.upper().replace(" ", ",\n")
        truncated = " ".join(words[size // 7 :])
        first_half = item[: len(item) // 2]
        for variant in (reformatted, truncated, first_half, split_item):
            texts.append(
                f"{generate_text(len(texts), 50 * (size % 2))} {variant} {generate_text(size, size % 3)}"
            )
    leaks_df = find_leaks(documents(spark, texts), make_benchmark_df(spark, items))
    assert sorted(leaks_df.collect()) == find_leaks_brute_force(
        list(enumerate(texts)), items
    )


def test_false_negatives_at_threshold_stay_within_miss_rate(spark):
    items = [(seed, generate_text(seed, 14)) for seed in range(600)]
    texts = [
        f"{generate_text(5000 + seed, 40)} {item.rsplit(' ', 2)[0]} {generate_text(9000 + seed, 40)}"
        for seed, item in items
    ]
    docs = documents(spark, texts)
    benchmark_df = make_benchmark_df(spark, items)
    assert (
        0.8 * len(items)
        <= find_leaks(docs, benchmark_df, LeakSettings(miss_rate=0.2)).count()
        < len(items)
    )
    assert find_leaks(docs, benchmark_df).count() == len(items)


def test_band_loop_codegen_stays_under_jit_method_size_limit(spark, stored_frames):
    items = [
        (size, generate_text(size, size)) for size in (1, 2, 3, 4, 5, 6, 9, 14, 24)
    ]
    find_leaks(
        documents(spark, [generate_text(24, 30)]), make_benchmark_df(spark, items)
    )
    (candidates_df,) = (df for df in stored_frames if "candidates" in df.columns)
    assert "BroadcastHashJoin" in get_executed_plan(candidates_df)
    assert get_max_method_size(spark, candidates_df) < JIT_METHOD_SIZE_LIMIT


def test_decontamination_checks_each_edge_case_row_by_its_text(spark, awkward):
    long_text_suffix = EDGE_CASE_DOCUMENTS[-2][1][-120:].split(" ", 1)[1]
    items = [
        (1, generate_text(70, 12)),
        (1, generate_text(70, 12)),
        (2, generate_text(70, 12)),
        (None, generate_text(9, 25)),
        (3, long_text_suffix),
    ]
    items += [(4, None), (5, ""), (6, "?!")]
    leaks_df = find_leaks(awkward, make_benchmark_df(spark, items))
    assert sorted(leaks_df.collect(), key=nulls_first) == find_leaks_brute_force(
        EDGE_CASE_DOCUMENTS, items
    )

    clean_df = decontaminate(awkward, make_benchmark_df(spark, items))
    expected = [
        row for row in EDGE_CASE_DOCUMENTS if not find_leaks_brute_force([row], items)
    ]
    assert (
        clean_df.columns == awkward.columns
        and len(expected) == len(EDGE_CASE_DOCUMENTS) - 3
    )
    assert sorted((row[:4] for row in clean_df.collect()), key=nulls_first) == sorted(
        expected, key=nulls_first
    )


def test_empty_inputs_produce_no_matches(spark, awkward, no_documents):
    assert (
        find_leaks(no_documents, make_benchmark_df(spark, [(1, "x")])).collect() == []
    )
    assert find_leaks(awkward, make_benchmark_df(spark, [])).collect() == []
    assert decontaminate(awkward, make_benchmark_df(spark, [])).count() == len(
        EDGE_CASE_DOCUMENTS
    )
    assert scan_licenses(no_documents, standard_templates(spark)).collect() == []
    assert (
        scan_licenses(awkward, standard_templates(spark).where("false")).collect() == []
    )


def test_each_standard_notice_matches_only_its_own_license(spark):
    texts = [
        f"{generate_text(n, n % 11)}\n{text}\n{generate_text(n, n % 3)}"
        for n, (*_, text) in enumerate(TEMPLATES)
    ]
    matches_df = scan_licenses(documents(spark, texts), standard_templates(spark))
    assert sorted(matches_df.collect()) == [
        (doc_id, *template[:2], 1.0) for doc_id, template in enumerate(TEMPLATES)
    ]


def test_scan_matches_reworded_license_but_not_mentions(spark):
    license_text = max((text for _, name, text in TEMPLATES if name == "MIT"), key=len)
    commented = "/* " + license_text.replace("person", "party").replace(", ", ",\n * ")
    texts = [
        commented,
        license_text[: len(license_text) // 2],
        "We compared the MIT License with all rights that are reserved.",
    ]
    matches_df = scan_licenses(documents(spark, texts), standard_templates(spark))
    assert matches_df.collect() == [
        (0, "MIT", "MIT", containment(license_text, commented))
    ]


def test_scan_handles_edge_case_documents_and_templates(spark, awkward):
    template_rows = [
        ("A", "A-1", generate_text(7, 9)),
        ("A", "A-2", generate_text(7, 9)),
        (None, None, generate_text(9, 3)),
        ("B", "B", None),
    ]
    template_rows.append(("C", "C", EDGE_CASE_DOCUMENTS[-2][1][-60:].split(" ", 1)[1]))
    templates_df = with_conflicting_columns(
        make_df(
            spark, template_rows * 2, family="string", license="string", text="string"
        )
    )
    assert sorted(
        scan_licenses(awkward, templates_df).drop("family", "containment").collect(),
        key=nulls_first,
    ) == [
        (None, None),
        *((doc_id, name) for doc_id in (7, 8) for name in ("A-1", "A-2")),
        (2**63 - 1, "C"),
    ]


def test_rejects_settings_that_break_recall_guarantee(spark):
    with pytest.raises(ValueError, match="cover the text"):
        ScanSettings(window=4, stride=5)
    with pytest.raises(ValueError, match="miss_rate"):
        bands_needed(F.lit(8), F.lit(7), F.lit(8), miss_rate=0)
