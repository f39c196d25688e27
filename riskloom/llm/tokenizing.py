"""Encode text with a pretrained tokenizer from the ``tokenizers`` library."""

import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import AddedToken, Tokenizer

from riskloom.llm.tasks import release_memory
from riskloom.llm.words import split_words

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 512
_WHITESPACE_PROBE = " One two,  three\nfour\t5 6\r\nit's\x0b\x0cover. "
_TOKEN_IDS_TYPE = pa.list_(pa.int32())


def tokenizer_path(name: str) -> str:
    """Return the path of the named tokenizer file under ``$TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


class TextEncoder:
    """Encodes text as token ids without truncation or added special tokens.

    The encoder is broadcast, so executors do not need the tokenizer file.

    Use ``by_word`` only with tokenizers that discard whitespace and never merge across it. Each distinct word is then
    encoded once and stored in a bounded per-worker cache, which produces the same ids several times faster.
    """

    def __init__(self, path: str, by_word: bool = False) -> None:
        self._definition = Path(path).read_text(encoding="utf-8")
        self._by_word = by_word
        self._known_words = pa.array([], pa.string())
        self._known_ids = pa.array([], _TOKEN_IDS_TYPE)
        tokenizer = self._load()
        self.vocabulary_size = tokenizer.get_vocab_size()
        text_encoding, *word_encodings = tokenizer.encode_batch(
            [_WHITESPACE_PROBE, *_WHITESPACE_PROBE.split()], False, False
        )
        if by_word and text_encoding.ids != [
            token for encoding in word_encodings for token in encoding.ids
        ]:
            raise ValueError(
                f"{path} encodes white space, so it cannot be applied word by word"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text. Null text produces an empty list."""
        if not self._by_word:
            return pa.array(
                [self._ids(text or "") for text in texts.to_pylist()], _TOKEN_IDS_TYPE
            )
        words = split_words(texts)
        word_ids = self._look_up(words.vocabulary).take(words.codes)
        release_memory()
        return pa.ListArray.from_arrays(
            word_ids.offsets.take(words.offsets), word_ids.values
        )

    def _look_up(self, vocabulary: pa.StringArray) -> pa.ListArray:
        indices = (
            pc.index_in(vocabulary, self._known_words).fill_null(-1).to_numpy().copy()
        )
        is_cache_miss = indices < 0
        new_words = vocabulary.filter(is_cache_miss)
        indices[is_cache_miss] = len(self._known_words) + np.arange(len(new_words))
        batches = (
            new_words[start : start + _WORDS_PER_CALL]
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        )
        ids = pa.concat_arrays([self._known_ids, *map(self._encode_words, batches)])
        self._known_words = pa.concat_arrays([self._known_words, new_words])[
            :_REMEMBERED_WORDS
        ]
        self._known_ids = ids[:_REMEMBERED_WORDS]
        return ids.take(indices)

    def _encode_words(self, words: pa.StringArray) -> pa.ListArray:
        ids = self._ids("\n".join(["", *words.to_numpy(zero_copy_only=False), ""]))
        is_delimiter = ids == self._tokenizer.token_to_id("\n")
        return pa.ListArray.from_arrays(
            np.flatnonzero(is_delimiter) - np.arange(len(words) + 1), ids[~is_delimiter]
        )

    def _ids(self, text: str) -> np.ndarray:
        return np.array(
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids,
            np.int32,
        )

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Default to a single thread because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = self._load()
        if self._by_word:
            # Words never contain a newline, so a dedicated newline token can delimit each word's ids.
            tokenizer.add_tokens([AddedToken("\n", normalized=False)])
        return tokenizer

    def _load(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer
