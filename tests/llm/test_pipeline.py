import shutil
from collections import Counter

import pytest

import corpus_pipeline
from riskloom.llm.queries import read_table
from riskloom.sources.inputs import get_input_path
from riskloom.sources.scratch import materialize
from tests.llm.corpus import make_edge_case_documents, containment, generate_text
from tests.llm.test_simhash import compute_expected_rows
from tests.support import column


@pytest.fixture
def folder_with(tiny_dir, tmp_path):
    def write_inputs(docs, labels):
        docs.write.parquet(get_input_path(str(tmp_path), "documents"))
        labels.write.parquet(get_input_path(str(tmp_path), "labels"))
        shutil.copy(get_input_path(tiny_dir, "benchmark"), tmp_path)
        return str(tmp_path)

    return write_inputs


def test_each_stage_processes_full_output_of_previous_stage(spark, small_dir, encode):
    stage_dfs = [read_table(spark, small_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], small_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    _, filtered, deduplicated, decontaminated, mixed, written = (
        df.collect() for df in stage_dfs
    )

    retained_ids = {doc.doc_id for doc in filtered}
    labels = dict(
        read_table(spark, small_dir, "labels").select("doc_id", "quality").collect()
    )
    assert sum(
        (doc_id in retained_ids) == label for doc_id, label in labels.items()
    ) > 0.99 * len(labels)

    assert sorted(doc.doc_id for doc in deduplicated) == sorted(
        {component_id for *_, component_id in compute_expected_rows(filtered)}
    )

    items = column(read_table(spark, small_dir, "benchmark"), "text")
    dropped = set(deduplicated) - set(decontaminated)
    assert dropped and all(
        any(containment(item, doc.text) >= 0.8 for item in items) for doc in dropped
    )
    assert set(decontaminated) <= set(deduplicated) and not any(
        item in doc.text for doc in decontaminated for item in items
    )

    assert set(mixed) < set(decontaminated) and max(Counter(mixed).values()) in (2, 3)
    words_before, words_after = (
        sum(len(doc.text.split()) for doc in docs) for docs in (decontaminated, mixed)
    )
    assert words_after == pytest.approx(words_before, rel=0.01)

    token_counts = [
        (row.doc_id, row.n_tokens) for row in sorted(written, key=lambda row: row.start)
    ]
    assert token_counts == sorted(
        (doc.doc_id, len(encode(doc.text)) + 1) for doc in mixed
    )
    assert sorted(corpus_pipeline.run(spark, small_dir).collect()) == sorted(written)


def test_quality_filter_depends_on_text_not_doc_id(spark, small_dir):
    docs = read_table(spark, small_dir, "documents")
    renumbered_df = docs.withColumn("doc_id", docs["doc_id"] + 1)
    original_counts, renumbered_counts = (
        Counter(
            column(corpus_pipeline.keep_good_documents(spark, df, small_dir), "text")
        )
        for df in (docs, renumbered_df)
    )
    assert (
        original_counts == renumbered_counts
        and 0 < original_counts.total() < docs.count()
    )


def test_pipeline_handles_edge_cases_end_to_end(spark, tiny_dir, folder_with, tmp_path):
    contaminated_doc = (
        20,
        f"{generate_text(20, 30)} {read_table(spark, tiny_dir, 'benchmark').first().text}",
        "en",
        "web",
    )
    input_dir = folder_with(
        make_edge_case_documents(spark, [contaminated_doc]),
        read_table(spark, tiny_dir, "labels").filter("false"),
    )
    copies = Counter(
        column(
            corpus_pipeline.run(spark, input_dir, str(tmp_path / "shards")), "doc_id"
        )
    )
    assert (copies[None], copies[6], copies[7]) == (3, 3, 6) and not {
        2,
        3,
        8,
        20,
    } & set(copies)
    assert list((tmp_path / "shards").glob("*.tokens"))


def test_empty_input_produces_no_tokens(spark, tiny_dir, no_documents, folder_with):
    input_dir = folder_with(no_documents, read_table(spark, tiny_dir, "labels"))
    assert corpus_pipeline.run(spark, input_dir).collect() == []
