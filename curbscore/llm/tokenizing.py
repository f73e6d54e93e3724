"""Text tokenization with a per-word cache, so each distinct word is encoded only once."""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from curbscore.execution import register_pickle_by_value
from curbscore.llm.words import (
    RaggedArray,
    WordSpans,
    lengths_to_offsets,
    concat_ranges,
)

register_pickle_by_value(__name__)

_WHITESPACE_PROBE = " It's one,\ttwo \r\n\n 34\x0bfive\x0c(six) "


class TextEncoder:
    """Encodes texts with the given tokenizer, without special tokens, truncation or padding.

    If the tokenizer discards whitespace, encoding word by word gives the same result, so token ids
    are cached per word. The cache is cleared once it holds more than ``max_words`` words.
    """

    def __init__(self, definition: str, max_words: int = 1_500_000) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_words = max_words
        text_tokens = self._encode([_WHITESPACE_PROBE])
        word_tokens = self._encode(_WHITESPACE_PROBE.split())
        self._by_word = np.array_equal(text_tokens.values, word_tokens.values)
        self._forget()

    def __call__(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. A null text has no tokens."""
        if not self._by_word:
            return self._encode(texts.fill_null("").to_pylist())
        words = WordSpans(texts)
        cache_indices = self._look_up(words)
        lengths = self._lengths[cache_indices]
        ids = self._ids[concat_ranges(self._starts[cache_indices], lengths)]
        return RaggedArray(ids, lengths_to_offsets(lengths)[words.offsets])

    def _encode(self, texts: list[str]) -> RaggedArray:
        ids, lengths = [], []
        for batch in batched(texts, 1024):
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids += encoding.ids
                lengths.append(len(encoding))
        return RaggedArray(
            np.array(ids, np.uint32), lengths_to_offsets(np.array(lengths, np.int64))
        )

    def _forget(self) -> None:
        self._hashes = np.empty(0, np.uint64)
        self._starts = self._lengths = np.empty(0, np.int32)
        self._ids = np.empty(0, np.uint32)

    def _look_up(self, words: WordSpans) -> np.ndarray:
        """Return each word's cache index, after encoding and inserting any uncached words."""
        if len(self._hashes) > self._max_words:
            self._forget()
        unique_hashes, inverse = np.unique(
            words.hashes(fold_case=False).values, return_inverse=True
        )
        positions = np.searchsorted(self._hashes, unique_hashes)
        is_new = positions == len(self._hashes)
        is_new[~is_new] = self._hashes[positions[~is_new]] != unique_hashes[~is_new]

        word_indices = np.empty(len(unique_hashes), np.int64)
        word_indices[inverse] = np.arange(len(inverse))
        spans = zip(
            words.starts[word_indices[is_new]].tolist(),
            words.ends[word_indices[is_new]].tolist(),
        )
        encoded = self._encode([words.data[start:end].decode() for start, end in spans])
        self._hashes = np.insert(self._hashes, positions[is_new], unique_hashes[is_new])
        self._starts = np.insert(
            self._starts, positions[is_new], len(self._ids) + encoded.offsets[:-1]
        )
        self._lengths = np.insert(self._lengths, positions[is_new], encoded.lengths)
        self._ids = np.concatenate([self._ids, encoded.values])
        return (positions + lengths_to_offsets(is_new)[:-1])[inverse]
