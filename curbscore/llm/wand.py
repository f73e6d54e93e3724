"""One shard of an inverted index, and its top-k search by block-max WAND (Ding and Suel, 2011).

The cursors move over many documents at once, as array operations. For each query:

1. The lists are ordered as their cursors would lag, longest first. The *pivot* is the first list
   at which the summed maxima come near the score to beat. A document that occurs only before the
   pivot cannot qualify, so those lists are never walked.
2. A document from the other lists is bounded with the maxima of the blocks that it falls into.
3. Only documents whose bound is high enough are looked up in the long lists, the best first, and
   the score to beat rises as they are.

Scores are whole multiples of ``SCORE_UNIT``, so their sums do not depend on the order of terms.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from curbscore.execution import ship_with_tasks
from curbscore.llm.words import Lists, offsets_of, ranges, run_starts

ship_with_tasks(__name__)

SCORE_UNIT = 2.0**-20
BLOCK_DOCUMENTS = 16
# A list is long, and can be skipped into, if it holds one in so many of a shard's documents.
_LONG_LIST = 16
# The maxima before the pivot may add up to this part of the score to beat. Any part below 1 is
# exact; a higher one walks fewer postings but lets more documents through to the lookups.
_SKIPPED_PART = 0.6
_FIRST_LOOKUPS = 32


class Shard(NamedTuple):
    """The posting lists of some documents, which are numbered from short to long."""

    doc_ids: np.ndarray
    doc_lengths: np.ndarray
    terms: np.ndarray
    list_lengths: np.ndarray
    documents: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def build(cls, parts: Sequence[tuple[np.ndarray, Lists, np.ndarray]]) -> Shard:
        """Invert parts of ids, distinct terms per document and their frequencies."""
        lengths = np.concatenate(
            [terms.sums(counts) for _, terms, counts in parts], dtype=np.int64
        )
        by_length = np.argsort(lengths, kind="stable")
        sizes = np.concatenate([terms.lengths for _, terms, _ in parts])
        regrouped = ranges(offsets_of(sizes)[by_length], sizes[by_length])
        terms = np.concatenate([terms.values for _, terms, _ in parts]).view(np.int64)[
            regrouped
        ]
        frequencies = np.concatenate([counts for _, _, counts in parts])[regrouped]
        by_term = np.argsort(terms, kind="stable")
        terms = terms[by_term]
        firsts = run_starts(terms)
        return cls(
            np.concatenate([ids for ids, _, _ in parts])[by_length],
            lengths[by_length],
            terms[firsts],
            np.diff(firsts, append=len(terms)).astype(np.int32),
            np.repeat(np.arange(len(sizes), dtype=np.int32), sizes[by_length])[by_term],
            frequencies[by_term],
        )

    def to_arrow(self) -> pa.RecordBatch:
        """One row, with a list per field."""
        lists = (
            Lists(values, np.array([0, len(values)])).to_arrow() for values in self
        )
        return pa.record_batch(dict(zip(self._fields, lists)))

    @classmethod
    def from_arrow(cls, batch: pa.RecordBatch, row: int) -> Shard:
        """The shard in one row of a batch."""
        return cls(*(batch[name][row].values.to_numpy() for name in cls._fields))


class Searcher:
    """A shard's lists for the ``terms`` of a block of queries, scored with global statistics."""

    def __init__(
        self,
        shard: Shard,
        terms: np.ndarray,
        idf: np.ndarray,
        mean_length: float,
        k1: float,
        b: float,
    ) -> None:
        self._doc_ids = shard.doc_ids
        first = np.searchsorted(shard.terms, terms)
        shard_offsets = offsets_of(shard.list_lengths)
        beyond = np.searchsorted(shard.terms, terms, "right")
        self._lengths = shard_offsets[beyond] - shard_offsets[first]
        self._offsets = offsets_of(self._lengths)
        postings = ranges(shard_offsets[first], self._lengths)
        self._documents = shard.documents[postings]
        frequencies = shard.frequencies[postings]

        impacts = (k1 * (1 - b + b * shard.doc_lengths / mean_length))[self._documents]
        impacts += frequencies
        np.divide(frequencies, impacts, out=impacts)
        impacts *= np.repeat(idf * (k1 + 1) / SCORE_UNIT, self._lengths)
        self._impacts = np.ceil(impacts, out=impacts)

        blocks = -(-len(shard.doc_ids) // BLOCK_DOCUMENTS)
        long = np.flatnonzero(self._lengths * _LONG_LIST >= blocks * BLOCK_DOCUMENTS)
        self._long = long[np.argsort(-self._lengths[long], kind="stable")]
        self._long_rank = np.full(len(terms), len(long))
        self._long_rank[self._long] = np.arange(len(long))
        self._lookup = np.zeros((len(long), blocks * BLOCK_DOCUMENTS), np.int32)
        for row, term in zip(self._lookup, self._long):
            span = slice(self._offsets[term], self._offsets[term + 1])
            row[self._documents[span]] = self._impacts[span]
        self._block_maxima = self._lookup.reshape(
            len(long), blocks, BLOCK_DOCUMENTS
        ).max(axis=2)
        self._list_maxima = self._block_maxima.max(axis=1)
        self.postings_walked = 0

    def top(
        self, query: np.ndarray, k: int, floor: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` documents that reach the positive score ``floor``.

        ``query`` holds positions in ``terms``. Of equal scores, the lower id is better.
        """
        ranks = self._long_rank[query]
        long = np.sort(ranks[ranks < len(self._long)])
        pivot = np.searchsorted(
            np.cumsum(self._list_maxima[long]), floor * _SKIPPED_PART
        )
        skipped = long[:pivot]
        walked = query[ranks > skipped[-1]] if pivot else query
        postings = ranges(self._offsets[walked], self._lengths[walked])
        self.postings_walked += len(postings)
        documents = self._lookup.shape[1]
        partial = np.bincount(
            self._documents[postings], self._impacts[postings], documents
        )

        bounds = partial + np.repeat(
            self._block_maxima[skipped].sum(axis=0), BLOCK_DOCUMENTS
        )
        waiting = np.flatnonzero(bounds >= floor)
        waiting = waiting[np.argsort(-bounds[waiting])]
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        batch = max(k, _FIRST_LOOKUPS)
        while len(waiting):
            found, waiting = waiting[:batch], waiting[batch:]
            full = partial[found] + self._lookup[skipped[:, None], found].sum(axis=0)
            good = full >= floor
            ids = np.append(ids, self._doc_ids[found[good]])
            scores = np.append(scores, full[good])
            ids, scores = best(ids, scores, k)
            floor = scores[-1] if len(scores) == k else floor
            waiting = waiting[bounds[waiting] >= floor]
            batch = batch * 4
        return ids, scores


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores with their ids; of equal scores, the lower id."""
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]
