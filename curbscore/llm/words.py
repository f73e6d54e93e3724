"""Tokenization and shingling of Arrow text batches, using flat NumPy arrays."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from curbscore.execution import register_pickle_by_value

register_pickle_by_value(__name__)

WHITESPACE_BYTES = string.whitespace.encode()
CHUNK_BYTES = 1 << 20
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit values with the SplitMix64 finalizer, which is bijective."""
    x = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * int(_GOLDEN_RATIO) % 2**64
    )
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices of the first row and of every row where any column changes value."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


@dataclass(frozen=True)
class RaggedArray:
    """One variable-length list of numbers per text, stored as flat values and offsets."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_arrow(cls, lists: pa.Array | pa.ChunkedArray) -> RaggedArray:
        """Wrap an Arrow list column, which must not contain nulls."""
        lengths = pc.list_value_length(lists).to_numpy()
        return cls(pc.list_flatten(lists).to_numpy(), lengths_to_offsets(lengths))

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list column, reinterpreting unsigned hashes as signed for Spark."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the parent list of each value."""
        return np.repeat(np.arange(len(self), dtype=np.int32), self.lengths)

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum ``weights`` per list. ``weights`` must have one element per value."""
        totals = np.zeros(len(self), weights.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(weights, self.offsets[:-1][non_empty])
        return totals

    def tally(self) -> tuple[RaggedArray, np.ndarray]:
        """Return each list's distinct values in ascending order, and their counts."""
        sorted_lists = RaggedArray(self.values.copy(), self.offsets)
        for values in sorted_lists:
            values.sort()
        run_starts = find_run_starts(sorted_lists.values, self.owners)
        distinct = RaggedArray(
            sorted_lists.values[run_starts], np.searchsorted(run_starts, self.offsets)
        )
        return distinct, np.diff(run_starts, append=len(self.values)).astype(np.int32)


def hash_shingles(words: RaggedArray, width: int) -> RaggedArray:
    """Hash every shingle of ``width`` consecutive words, in text order.

    A text with fewer words yields one shingle, and a text with no words yields none.
    """
    lengths = words.lengths
    starts = words.offsets[:-1] + (width - 1) * np.arange(len(words))
    size = len(words.values) + (width - 1) * len(words)
    padded = np.zeros(size + width, np.uint64)
    padded[concat_ranges(starts, lengths)] = words.values
    rolling_hashes = np.zeros(size, np.uint64)
    for shift in range(width):
        rolling_hashes *= _GOLDEN_RATIO
        rolling_hashes += padded[shift : shift + size]
    counts = np.maximum(lengths - width + 1, lengths > 0)
    return RaggedArray(
        mix64(rolling_hashes[concat_ranges(starts, counts)], width),
        lengths_to_offsets(counts),
    )


class WordSpans:
    """Byte offsets of words in ``data``, the concatenated UTF-8 texts. Null texts have no words."""

    def __init__(self, texts: pa.Array, separators: bytes = WHITESPACE_BYTES) -> None:
        encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
        self.data = b" " + b" ".join(encoded) + b" " * 8
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(self.data.translate(word_byte_table), bool)
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.starts = boundaries[::2].copy()
        self.ends = boundaries[1::2].copy()
        self.text_starts = 1 + lengths_to_offsets(
            np.array([len(text) + 1 for text in encoded], np.int64)
        )
        self.offsets = np.searchsorted(self.starts, self.text_starts)

    def hashes(
        self, prefix_bytes: int | None = None, fold_case: bool = True
    ) -> RaggedArray:
        """Return a 64-bit hash of each word or its prefix, ignoring ASCII case by default."""
        data = self.data.lower() if fold_case else self.data
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        lengths = self.ends - self.starts
        if prefix_bytes is not None:
            lengths = np.minimum(lengths, prefix_bytes)
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64) * _GOLDEN_RATIO

        long_words = np.flatnonzero(lengths > 8)
        block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, block_counts)
        byte_offsets = 8 * concat_ranges(np.ones_like(block_counts), block_counts)
        blocks = uint64_view[self.starts[word_indices] + byte_offsets]
        blocks &= _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        hashes[long_words] += np.add.reduceat(
            mix64(blocks ^ mix64(byte_offsets)), lengths_to_offsets(block_counts)[:-1]
        )
        return RaggedArray(hashes, self.offsets)


def chunk_texts(texts: pa.Array) -> list[slice]:
    """Split a column into row slices of about 1 MB to bound memory use. Texts are never split."""
    byte_offsets = lengths_to_offsets(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1
    )[:-1]
    boundaries = [*find_run_starts(byte_offsets // CHUNK_BYTES).tolist(), len(texts)]
    return [slice(start, end) for start, end in pairwise(boundaries)]


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each batch in chunks, split by applying ``chunk_texts`` to its ``text`` column."""
    for batch in batches:
        yield from (batch[row_slice] for row_slice in chunk_texts(batch["text"]))
