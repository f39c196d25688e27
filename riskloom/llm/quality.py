"""A fastText-style quality classifier using supervised subword embeddings (Joulin et al., 2017).

Words and their character n-grams are hashed to learned embeddings. Each document's embeddings are averaged and passed
through a softmax layer to get class probabilities. A word identical to the previous word is replaced with a special
token, since mean pooling could not otherwise distinguish consecutive repetition from normal prose.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.llm.tasks import CHUNK_BYTES, iter_chunk_slices, make_text_udf
from riskloom.llm.training import softmax, collect_training_sample
from riskloom.llm.words import (
    Words,
    split_words,
    subword_features,
    sum_features,
    sum_rows,
)

THRESHOLD = 0.3

_REPEAT_TOKEN = "\n"
_NUM_CLASSES = 2

FeatureBag = tuple[np.ndarray, np.ndarray]
"""A document's distinct hash buckets and their relative frequencies."""


@dataclass(frozen=True)
class QualitySettings:
    """Model and training hyperparameters. Training uses at most ``max_documents`` texts and ``max_bytes`` in total."""

    bucket_bits: int = 18
    dimensions: int = 8
    ngram_sizes: tuple[int, ...] = (2, 3, 4)
    epochs: int = 5
    min_steps: int = 4000
    learning_rate: float = 0.2
    max_documents: int = 4000
    max_bytes: int = 16 * 2**20
    seed: int = 42

    def buckets(self, vocabulary: pa.StringArray) -> pa.ListArray:
        """Return the hash buckets of each word and its n-grams."""
        return subword_features(vocabulary, self.bucket_bits, self.ngram_sizes)


@dataclass(frozen=True)
class QualityModel:
    """One embedding per hash bucket, plus a softmax layer. Model size depends only on the settings."""

    settings: QualitySettings
    vectors: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def score(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_column: str = "text"
    ) -> DataFrame:
        """Add or replace ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

        Every row is scored on its full text. Null or blank texts map to the zero vector, so only the bias applies.
        """
        scored = docs.withColumn(
            "score", self._probability(docs.sparkSession, F.col(text_column))
        )
        return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))

    def keep_good(
        self, docs: DataFrame, threshold: float = THRESHOLD, text_column: str = "text"
    ) -> DataFrame:
        """Return the rows that score at or above the threshold, unchanged."""
        return docs.filter(
            self._probability(docs.sparkSession, F.col(text_column)) >= threshold
        )

    def _probability(self, spark: SparkSession, text: Column) -> Column:
        # The output layer is linear, so it can be applied before averaging. The column of ones counts the features.
        ones = np.ones((len(self.vectors), 1), np.float32)
        logits_bc = spark.sparkContext.broadcast(
            np.asfortranarray(np.hstack([self.vectors @ self.output, ones]))
        )
        settings, bias = self.settings, self.bias

        def predict_proba(texts: pa.Array) -> pa.Array:
            words = _read(texts)
            word_sums = sum_features(
                logits_bc.value, words.vocabulary, settings.buckets
            )
            doc_sums = sum_rows(
                word_sums.astype(np.float64), words.codes, words.offsets
            )
            return pa.array(
                softmax(doc_sums[:, :-1] / np.maximum(doc_sums[:, -1:], 1) + bias)[:, 1]
            )

        return make_text_udf(spark, predict_proba, pa.float64())(text)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Train with stochastic gradient descent on documents whose id is labelled 0 or 1 in ``labels``.

    Other labels, nulls and blank texts are ignored, and duplicate rows count once. With no training examples, the
    model scores every text 0.5. Training is deterministic for the same rows and settings.
    """
    targets = labels.select(
        F.col(id_column).alias("doc_id"), F.col(label_column).alias("label")
    )
    targets = targets.filter(F.col("label").isin(0, 1))
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    sample = collect_training_sample(
        texts, settings.max_documents, settings.max_bytes, settings.seed, targets
    )
    bags = _iter_feature_bags(sample["text"].combine_chunks(), settings)
    return _train_sgd(
        [
            (bag, int(label))
            for bag, label in zip(bags, sample["label"].to_pylist())
            if len(bag[0])
        ],
        settings,
    )


def _read(texts: pa.Array) -> Words:
    words = split_words(texts)
    is_repeat = np.diff(words.codes, prepend=-1, append=-1) == 0
    is_repeat[words.offsets] = False
    codes = np.where(is_repeat[:-1], len(words.vocabulary), words.codes)
    return Words(
        pa.concat_arrays([words.vocabulary, pa.array([_REPEAT_TOKEN])]),
        codes,
        words.offsets,
    )


def _iter_feature_bags(
    texts: pa.Array, settings: QualitySettings
) -> Iterator[FeatureBag]:
    for chunk in iter_chunk_slices(texts, CHUNK_BYTES):
        words = _read(texts[chunk])
        features = settings.buckets(words.vocabulary)
        for codes in np.split(words.codes, words.offsets[1:-1]):
            buckets, counts = np.unique(
                features.take(codes).values.to_numpy(), return_counts=True
            )
            yield buckets, (counts / counts.sum()).astype(np.float32)


def _train_sgd(
    examples: list[tuple[FeatureBag, int]], settings: QualitySettings
) -> QualityModel:
    rng = np.random.default_rng(settings.seed)
    vectors = np.zeros((2**settings.bucket_bits, settings.dimensions), np.float32)
    output_weights = rng.normal(
        0, settings.dimensions**-0.5, (settings.dimensions, _NUM_CLASSES)
    ).astype(np.float32)
    bias = np.zeros(_NUM_CLASSES, np.float32)
    epochs = (
        max(settings.epochs, settings.min_steps // len(examples)) if examples else 0
    )
    order = [index for _ in range(epochs) for index in rng.permutation(len(examples))]
    for step, index in enumerate(order):
        (buckets, frequencies), label = examples[index]
        bucket_vectors = vectors.take(buckets, axis=0)
        doc_vector = frequencies @ bucket_vectors
        error = softmax(doc_vector @ output_weights + bias)
        error[label] -= 1
        error *= settings.learning_rate * (1 - step / len(order))
        # Divide by the squared norm of the frequencies so the document vector's update is independent of text length.
        vectors[buckets] = bucket_vectors - np.outer(
            frequencies / (frequencies @ frequencies), output_weights @ error
        )
        output_weights -= np.outer(doc_vector, error)
        bias -= error
    return QualityModel(settings, vectors, output_weights, bias)
