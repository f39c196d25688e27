"""Word-level language identification with a linear-chain conditional random field.

Word features are prefixes, suffixes, character n-grams and lexicon membership. Learned transition weights model
dependencies between adjacent words. Labels are only available per document, so the model trains on synthetic
code-switched sequences built by concatenating segments of labelled documents.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.crf import forward_backward
from riskloom.llm.rows import unused_column_name
from riskloom.llm.tasks import (
    CHUNK_BYTES,
    lengths_to_offsets,
    positions_in_runs,
    make_text_udf,
)
from riskloom.llm.training import softmax, collect_training_sample
from riskloom.llm.words import (
    Words,
    split_words,
    subword_features,
    sum_features,
    sum_rows,
)

UNDETERMINED = "und"

_SPAN_TYPE = pa.struct(
    {"first_word": pa.int32(), "n_words": pa.int32(), "lang": pa.string()}
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "spans": pa.list_(_SPAN_TYPE)}
)
_SEGMENTS_PER_CHAIN = 4
_MIN_LEXICON_COUNT = 3


@dataclass(frozen=True)
class LanguageSettings:
    """Model and training hyperparameters.

    The training sample is capped at ``max_documents`` texts and ``max_bytes`` in total, balanced across languages.
    Each training step samples ``runs_per_step`` segments averaging ``mean_run`` words; shorter segments make the model
    more likely to predict a language switch.
    """

    bucket_bits: int = 17
    ngram_sizes: tuple[int, ...] = (1, 2, 3)
    affix_sizes: tuple[int, ...] = (3, 4)
    lexicon_size: int = 2000
    steps: int = 200
    runs_per_step: int = 128
    mean_run: int = 20
    learning_rate: float = 0.1
    max_documents: int = 2000
    max_bytes: int = 8 * 2**20
    seed: int = 42

    def buckets(self, vocabulary: pa.StringArray) -> pa.ListArray:
        """Return the hash buckets for each word, its n-grams and its affixes."""
        return subword_features(
            vocabulary, self.bucket_bits, self.ngram_sizes, self.affix_sizes
        )


@dataclass(frozen=True)
class LanguageModel:
    """A CRF language identifier.

    ``weights`` has one column per language, and one row per hash bucket followed by one row per lexicon.
    """

    settings: LanguageSettings
    languages: list[str]
    lexicon_words: pa.StringArray
    lexicons: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Predict the language of every word in each text and add or replace three columns, without a shuffle.

        ``spans`` lists runs of consecutive words in the same language; words without letters are ignored.
        ``lang_pred`` is the language with the highest expected fraction of words, with ties broken by name, and
        ``score`` is that fraction. The result is ``und`` with score 0 and no spans if the text is null or has no
        letters, or if the model had no usable training data.
        """
        spark = docs.sparkSession
        broadcast_model = spark.sparkContext.broadcast(self)
        predict_udf = make_text_udf(
            spark,
            lambda texts: broadcast_model.value.predict(texts),
            _PREDICTION_TYPE,
            2 * CHUNK_BYTES,
        )
        temp_column = unused_column_name(docs, "prediction")
        predicted = docs.withColumn(temp_column, predict_udf(F.col(text_column)))
        return predicted.withColumns(
            {name: F.col(temp_column)[name] for name in _PREDICTION_TYPE.names}
        ).drop(temp_column)

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Predict ``lang_pred``, ``score`` and ``spans`` for a batch of texts. See ``identify`` for details."""
        if not self.languages:
            return pa.array([(UNDETERMINED, 0.0, [])] * len(texts), _PREDICTION_TYPE)
        words = _extract_alphabetic_words(texts)
        subword_logits = sum_features(
            self.weights, words.vocabulary, self.settings.buckets
        )
        potentials = self.potentials(subword_logits, self.listings(words.vocabulary))
        marginals = forward_backward(
            potentials, words.codes, words.offsets, np.exp(self.transitions)
        ).marginals
        n_words = np.diff(words.offsets)
        expected_counts = sum_rows(
            marginals, np.arange(len(marginals)), words.offsets
        ).astype(np.float64)
        label_names = pa.array([*self.languages, UNDETERMINED])
        lang_pred = label_names.take(
            np.where(n_words > 0, expected_counts.argmax(axis=1), len(self.languages))
        )
        score = np.minimum(expected_counts.max(axis=1) / np.maximum(n_words, 1), 1.0)
        spans = _labels_to_spans(marginals.argmax(axis=1), words.offsets, label_names)
        return pa.StructArray.from_arrays(
            [lang_pred, pa.array(score), spans], type=_PREDICTION_TYPE
        )

    def listings(self, vocabulary: pa.StringArray) -> np.ndarray:
        """Return a binary lexicon membership matrix with one row per word and one column per language."""
        indices = (
            pc.index_in(vocabulary, self.lexicon_words)
            .fill_null(len(self.lexicon_words))
            .to_numpy()
        )
        return np.pad(self.lexicons, ((0, 1), (0, 0))).take(indices, axis=0)

    def potentials(
        self, subword_logits: np.ndarray, lexicon_features: np.ndarray
    ) -> np.ndarray:
        """Compute unary potentials per word and language from summed bucket weights and lexicon membership."""
        return softmax(
            subword_logits + lexicon_features @ self.weights[-len(self.languages) :]
        )


def fit_language_model(
    docs: DataFrame,
    settings: LanguageSettings = LanguageSettings(),
    label_column: str = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> LanguageModel:
    """Fit the model by maximising the conditional likelihood of synthetic code-switched sequences with AdaGrad.

    Rows with a null label or no letters are ignored, and duplicate rows count once. Training is deterministic for the
    same rows and settings.
    """
    label = F.col(label_column).cast("string").alias("label")
    texts = docs.select(
        F.col(id_column).alias("id"), F.col(text_column).alias("text"), label
    )
    sample = collect_training_sample(
        texts, settings.max_documents, settings.max_bytes, settings.seed, balanced=True
    )
    words = _extract_alphabetic_words(sample["text"].combine_chunks())
    encoded = words.vocabulary.dictionary_encode()
    has_words = np.diff(words.offsets) > 0
    words = Words(
        encoded.dictionary,
        encoded.indices.to_numpy()[words.codes],
        np.unique(words.offsets),
    )
    languages, text_labels = np.unique(
        sample["label"].to_numpy()[has_words], return_inverse=True
    )
    word_labels = np.repeat(text_labels, np.diff(words.offsets))

    lexicons = _build_lexicons(
        words, word_labels, len(languages), settings.lexicon_size
    )
    in_lexicon = lexicons.any(axis=1)
    weights = np.zeros(
        (2**settings.bucket_bits + len(languages), len(languages)),
        np.float32,
        order="F",
    )
    transitions = np.zeros((len(languages), len(languages)), np.float32)
    lexicon_words = words.vocabulary.filter(in_lexicon)
    model = LanguageModel(
        settings,
        list(languages),
        lexicon_words,
        lexicons[in_lexicon],
        weights,
        transitions,
    )
    if model.languages:
        _train(model, words, word_labels)
    return model


def _extract_alphabetic_words(texts: pa.Array) -> Words:
    """Return the words that contain a letter, lowercased and stripped of everything but letters and combining marks."""
    words = split_words(texts)
    words = words.keep(pc.match_substring_regex(words.vocabulary, r"\pL"))
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(words.vocabulary), r"[^\pL\pM]+", ""
    )
    return Words(normalized, words.codes, words.offsets)


def _build_lexicons(
    words: Words, word_labels: np.ndarray, n_languages: int, lexicon_size: int
) -> np.ndarray:
    """Build a binary vocabulary-by-language matrix marking each language's most frequent words."""
    lexicons = np.zeros((len(words.vocabulary), n_languages), np.float32)
    for language in range(n_languages):
        counts = np.bincount(words.codes[word_labels == language])
        top_codes = np.argsort(-counts, kind="stable")[:lexicon_size]
        lexicons[top_codes[counts[top_codes] >= _MIN_LEXICON_COUNT], language] = 1
    return lexicons


def _train(model: LanguageModel, words: Words, word_labels: np.ndarray) -> None:
    rng = np.random.default_rng(model.settings.seed)
    buckets = model.settings.buckets(words.vocabulary)
    lexicon_features = model.listings(words.vocabulary)
    parameters = (model.weights, model.transitions)
    accumulators = [np.ones_like(parameter) for parameter in parameters]
    for _ in range(model.settings.steps):
        positions, offsets = _sample_code_switched_chains(
            words.offsets, model.settings, rng
        )
        word_ids, codes = np.unique(words.codes[positions], return_inverse=True)
        gradients = _compute_gradients(
            model,
            buckets.take(word_ids),
            lexicon_features[word_ids],
            codes,
            offsets,
            word_labels[positions],
        )
        for parameter, accumulator, gradient in zip(
            parameters, accumulators, gradients
        ):
            accumulator += gradient**2
            parameter += model.settings.learning_rate * gradient / np.sqrt(accumulator)


def _sample_code_switched_chains(
    offsets: np.ndarray, settings: LanguageSettings, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Sample code-switched sequences and return their word positions in the training data and the sequence offsets."""
    text_ids = rng.integers(len(offsets) - 1, size=settings.runs_per_step)
    starts = rng.integers(offsets[text_ids], offsets[text_ids + 1])
    lengths = np.minimum(
        rng.geometric(1 / settings.mean_run, len(text_ids)),
        offsets[text_ids + 1] - starts,
    )
    positions = np.repeat(starts, lengths) + positions_in_runs(lengths)
    return positions, np.append(
        lengths_to_offsets(lengths)[:-1:_SEGMENTS_PER_CHAIN], len(positions)
    )


def _compute_gradients(
    model: LanguageModel,
    buckets: pa.ListArray,
    lexicon_features: np.ndarray,
    codes: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute feature and transition gradients as observed minus expected counts.

    ``codes`` index the rows of ``buckets`` and ``lexicon_features``.
    """
    positions = np.arange(len(codes))
    bucket_ids = buckets.values.to_numpy()
    bucket_offsets = buckets.offsets.to_numpy()
    potentials = model.potentials(
        sum_rows(model.weights, bucket_ids, bucket_offsets), lexicon_features
    )
    posterior = forward_backward(potentials, codes, offsets, np.exp(model.transitions))
    residuals = -posterior.marginals
    residuals[positions, labels] += 1

    weight_grad = np.empty_like(model.weights)
    for language, language_residuals in enumerate(residuals.T):
        word_grad = np.bincount(codes, language_residuals)
        weight_grad[:, language] = np.bincount(
            bucket_ids, np.repeat(word_grad, np.diff(bucket_offsets)), len(weight_grad)
        )
        weight_grad[-len(model.languages) :, language] = word_grad @ lexicon_features

    transition_grad = -posterior.transitions
    next_positions = np.setdiff1d(positions, offsets)
    np.add.at(transition_grad, (labels[next_positions - 1], labels[next_positions]), 1)
    return weight_grad, transition_grad


def _labels_to_spans(
    labels: np.ndarray, offsets: np.ndarray, label_names: pa.StringArray
) -> pa.ListArray:
    boundaries = np.union1d(offsets, np.flatnonzero(np.diff(labels)) + 1).astype(
        np.int32
    )
    span_offsets = np.searchsorted(boundaries, offsets)
    first_word = boundaries[:-1] - np.repeat(
        offsets[:-1], np.diff(span_offsets)
    ).astype(np.int32)
    spans = pa.StructArray.from_arrays(
        [first_word, np.diff(boundaries), label_names.take(labels[boundaries[:-1]])],
        type=_SPAN_TYPE,
    )
    return pa.ListArray.from_arrays(span_offsets, spans)
