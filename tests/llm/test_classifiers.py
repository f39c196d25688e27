"""Tests for the quality and language classifiers. Languages defined inline are synthetic."""

import zlib
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from riskloom.llm import queries
from riskloom.llm.crf import forward_backward
from riskloom.llm.language import fit_language_model
from riskloom.llm.quality import QualitySettings, fit_quality_model
from riskloom.llm.training import is_held_out, softmax, collect_training_sample
from riskloom.llm.words import subword_features
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    CONFLICTING_COLUMNS,
    LONG_DOC_WORD_COUNT,
    documents,
    generate_text,
)
from tests.support import column, make_df, records

FAST_SETTINGS = QualitySettings(min_steps=100)
ALPHABETS = {"north": "abcdefgh", "south": "efghijkl", "east": "αβγδεζηθ"}


@pytest.fixture(scope="module")
def corpus(spark, small_dir):
    return queries.read_table(spark, small_dir, "documents")


@pytest.fixture(scope="module")
def language_model(spark):
    rows = [
        (n, f"ok {generate_text(n, 60, ALPHABETS[lang])} ok", lang)
        for n, lang in enumerate(list(ALPHABETS) * 40)
    ]
    return fit_language_model(
        make_df(spark, rows, doc_id="bigint", text="string", lang="string")
    )


def get_holdout_rows(predictions_df, labels_df):
    rows = records(predictions_df.join(labels_df, "doc_id"))
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert all(0 <= row["score"] <= 1 for row in rows)
    return [row for row in rows if row["held_out"]]


def test_shared_subwords_hash_to_same_buckets():
    def get_buckets(*args):
        return subword_features(
            pa.array(["über", "", "uber", "über"]), 32, *args
        ).to_pylist()

    first, empty, second, duplicate = get_buckets([3])
    assert first == duplicate and (
        len(first),
        len(empty),
        len(set(first) & set(second)),
    ) == (5, 1, 2)
    first, _, second, _ = get_buckets([], [2])
    assert (len(first), len(set(first) & set(second))) == (3, 1)


def test_training_sample_is_bounded_untruncated_and_partition_independent(spark):
    docs = documents(
        spark, [generate_text(n, 20) for n in range(200)] + [generate_text(0, 5000)]
    )
    labeled_df = docs.toDF("id", "text").withColumn("label", F.col("id") >= 190)
    sample = collect_training_sample(labeled_df, 30, 10_000, seed=1, balanced=True)
    assert sample == collect_training_sample(
        labeled_df.union(labeled_df).repartition(5), 30, 10_000, seed=1, balanced=True
    )
    assert sample.num_rows == 29 and sum(sample["label"].to_pylist()) == 10
    assert {len(text.split()) for text in sample["text"].to_pylist()} == {20}


def test_quality_model_holdout_accuracy(spark, small_dir, corpus):
    result = queries.quality_scores(spark, small_dir)
    holdout_rows = get_holdout_rows(
        result, queries.read_table(spark, small_dir, "labels")
    )
    assert result.count() == corpus.count()
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in holdout_rows)
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row["predicted"] == label
                    for row in holdout_rows
                    if row["quality"] == label
                ]
            )
            > 0.9
        )


def test_holdout_labels_do_not_leak_into_training(spark, tiny_dir, tmp_path):
    held_out = is_held_out(F.col("doc_id"))
    for table, label_col, wrong_label in (
        ("labels", "quality", 1 - F.col("quality")),
        ("documents", "lang", F.lit("xx")),
    ):
        df = queries.read_table(spark, tiny_dir, table)
        mislabeled_df = df.withColumn(
            label_col, F.when(held_out, wrong_label).otherwise(F.col(label_col))
        )
        mislabeled_df.repartition(3).write.parquet(str(tmp_path / f"{table}.parquet"))
    for query in (queries.quality_scores, queries.document_languages):
        before, after = (
            column(query(spark, data_dir).orderBy("doc_id"), "score")
            for data_dir in (tiny_dir, str(tmp_path))
        )
        assert before == pytest.approx(after, abs=1e-5)


def test_quality_score_is_softmax_of_projected_mean_embedding(spark, corpus, small_dir):
    model = fit_quality_model(
        corpus, queries.read_table(spark, small_dir, "labels"), FAST_SETTINGS
    )
    text = "The | and | THE!! ending of the text"
    buckets = subword_features(
        pa.array(text.split()), FAST_SETTINGS.bucket_bits, FAST_SETTINGS.ngram_sizes
    ).values.to_numpy()
    expected = softmax(model.vectors[buckets].mean(axis=0) @ model.output + model.bias)[
        1
    ]
    assert column(model.score(documents(spark, [text])), "score") == [
        pytest.approx(expected, rel=1e-3)
    ]


def test_quality_model_handles_edge_cases(spark, awkward, no_documents):
    label_rows = [
        (1, 1),
        (3, 0),
        (7, 1),
        (7, 1),
        (7, 0),
        (8, None),
        (None, 1),
        (5, 0),
        (6, 9),
        (2**63 - 1, 1),
    ]
    labels_df = make_df(spark, label_rows, doc_id="bigint", quality="int")
    model = fit_quality_model(awkward, labels_df, FAST_SETTINGS)
    rows = records(model.score(awkward.withColumn("score", F.lit("old"))))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        0 <= row["score"] <= 1 for row in rows
    )
    assert len({row["score"] for row in rows if not (row["text"] or "").strip()}) == 1
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)
    assert (
        model.keep_good(awkward).count()
        == sum(row["predicted"] for row in rows)
        < len(rows)
    )

    untrained = fit_quality_model(no_documents, labels_df, FAST_SETTINGS)
    assert set(column(untrained.score(awkward), "score")) == {0.5}
    assert untrained.score(no_documents).collect() == []


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    potentials = rng.random((6, 3))
    transition_weights = rng.random((3, 3))
    offsets = np.array([0, 0, 2, 7, 8, 8, 12])
    word_ids = rng.integers(6, size=12)
    marginals = np.zeros((12, 3))
    transitions = np.zeros((3, 3))
    for positions in filter(len, map(np.arange, offsets, offsets[1:])):
        paths = np.array(list(product(range(3), repeat=len(positions))))
        weights = potentials[word_ids[positions], paths].prod(
            axis=1
        ) * transition_weights[paths[:, :-1], paths[:, 1:]].prod(axis=1)
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transitions, (path[:-1], path[1:]), probability)
    posterior = forward_backward(potentials, word_ids, offsets, transition_weights)
    assert posterior.marginals == pytest.approx(
        marginals
    ) and posterior.transitions == pytest.approx(transitions)


def test_language_model_holdout_accuracy(spark, small_dir, corpus):
    holdout_rows = get_holdout_rows(
        queries.document_languages(spark, small_dir), corpus
    )
    assert np.mean([row["lang_pred"] == row["lang"] for row in holdout_rows]) > 0.98


def test_labels_code_switched_spans_and_resolves_ambiguous_words_by_context(
    language_model,
):
    north, south, east = (
        f"{generate_text(1, 8, letters)} ok, {generate_text(2, 8, letters)}"
        for letters in ("abcd", "ijkl", "αβγδ")
    )
    (result,) = language_model.predict(
        pa.array([f"{north} 42 {south.upper()} {east}\n{south}"])
    ).to_pylist()
    spans = [tuple(span.values()) for span in result["spans"]]
    assert spans == [
        (0, 17, "north"),
        (17, 17, "south"),
        (34, 17, "east"),
        (51, 17, "south"),
    ]
    assert (result["lang_pred"], result["score"]) == (
        "south",
        pytest.approx(0.5, abs=0.02),
    )
    assert np.array_equal(language_model.transitions.argmax(axis=1), range(3))


def test_language_score_weights_start_and_end_of_long_text_equally(language_model):
    (result,) = language_model.predict(
        pa.array(
            [f"{generate_text(1, 10_000, 'abcd')} {generate_text(2, 30_000, 'ijkl')}"]
        )
    ).to_pylist()
    assert (result["lang_pred"], result["score"]) == (
        "south",
        pytest.approx(0.75, abs=0.01),
    )


def test_language_model_handles_edge_cases(awkward, no_documents):
    model = fit_language_model(awkward)
    rows = records(model.identify(awkward.withColumn("score", F.lit("old"))))
    assert len(rows) == len(EDGE_CASE_DOCUMENTS) and all(
        row[name] == name for row in rows for name in CONFLICTING_COLUMNS
    )
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in ("de", "en", "fr") and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["spans"]) == ("und", 0, [])
    assert (
        max(sum(span["n_words"] for span in row["spans"]) for row in rows)
        == LONG_DOC_WORD_COUNT
    )
    assert model.predict(pa.array([None, "1"])).field("lang_pred").to_pylist() == [
        "und",
        "und",
    ]
    assert model.identify(no_documents).collect() == []
    assert set(
        column(fit_language_model(no_documents).identify(awkward), "lang_pred")
    ) == {"und"}
