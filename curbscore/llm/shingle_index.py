"""Inverted shingle index that finds candidate texts that may share a passage with a query text.

A query span and a candidate span are similar if their score is non-negative. Each shared shingle
adds 1. Every other query shingle, and every shingle of the candidate span, subtracts ``threshold``.
The candidate span's size is bounded using *anchors*, the shingles that occur exactly once in its
text: a span that contains two anchors also contains all anchors between them.
"""

from __future__ import annotations

import numpy as np

from curbscore.execution import register_pickle_by_value
from curbscore.llm.words import RaggedArray, concat_ranges, find_run_starts

register_pickle_by_value(__name__)

# Prevents rounding errors in cumulative sums from rejecting a passage exactly at the threshold.
ROUNDING_TOLERANCE = 1e-3
# Only shingles found in at least 1 in N texts get a dense table column, which bounds the table size.
_FREQUENT_SHINGLE_THRESHOLD = 8
# A shingle that recurs within this many positions is treated as a repeat within the same span.
_ECHO = 128
_ABSENT, _REPEATED = 0, -1


def _has_nonnegative_span(
    start_scores: np.ndarray, end_scores: np.ndarray, min_ends: np.ndarray
) -> np.ndarray:
    """Check per row if ``end_scores[j] >= start_scores[i]`` for some i and ``j >= min_ends[i]``."""
    suffix_max = np.maximum.accumulate(end_scores[:, ::-1], axis=1)
    reversed_ends = len(min_ends) - 1 - min_ends[min_ends < len(min_ends)]
    return (
        suffix_max.take(reversed_ends, axis=1) + ROUNDING_TOLERANCE
        >= start_scores[:, : len(reversed_ends)]
    ).any(axis=1)


class ShingleIndex:
    """Maps each shingle to the texts that contain it and to its rank among their anchors."""

    def __init__(self, texts: RaggedArray, threshold: float) -> None:
        order = np.argsort(texts.values, kind="stable")
        values = texts.values[order]
        text_ids = texts.owners[order]
        postings = find_run_starts(values, text_ids)
        positions = order[postings]
        is_anchor = np.diff(postings, append=len(order)) == 1
        anchor_ranks = np.cumsum(
            np.bincount(positions[is_anchor], minlength=len(order))
        )
        self._threshold = threshold
        self._holders = text_ids[postings]
        self._ranks = np.where(is_anchor, anchor_ranks[positions], _REPEATED)

        starts = find_run_starts(values[postings])
        self._shingles = values[postings[starts]]
        # Append an empty posting list as a sentinel for shingles that are not in the index.
        self._starts = np.append(starts, len(postings))
        self._counts = np.diff(self._starts, append=len(postings))

        is_frequent = self._counts * _FREQUENT_SHINGLE_THRESHOLD >= len(texts)
        self._columns = np.cumsum(is_frequent) * is_frequent
        self._table = np.full(
            (len(texts), np.count_nonzero(is_frequent) + 1), _ABSENT, np.int32
        )
        self._table[self._holders, np.repeat(self._columns, self._counts)] = self._ranks
        self._table[:, 0] = _ABSENT

    def numbers(self, shingles: np.ndarray) -> np.ndarray:
        """Map shingle hashes to the shingle ids that the other methods accept."""
        positions = np.searchsorted(self._shingles, shingles)
        is_indexed = self._shingles.take(positions, mode="clip") == shingles
        return np.where(is_indexed, positions, len(self._shingles))

    def _ranks_in(self, text_ids: np.ndarray, shingle_ids: np.ndarray) -> np.ndarray:
        """Return the matrix of anchor ranks, with a row per text and a column per shingle."""
        columns = self._columns[shingle_ids]
        ranks = self._table[text_ids].take(columns, axis=1)
        rare_indices = np.flatnonzero(columns == 0)
        counts = self._counts[shingle_ids[rare_indices]]
        postings = concat_ranges(self._starts[shingle_ids[rare_indices]], counts)
        rows = np.full(len(self._table), -1)
        rows[text_ids] = np.arange(len(text_ids))
        rows = rows[self._holders[postings]]
        is_requested = rows >= 0
        ranks[rows[is_requested], np.repeat(rare_indices, counts)[is_requested]] = (
            self._ranks[postings[is_requested]]
        )
        return ranks

    def holders(self, shingle_ids: np.ndarray, num_texts: int) -> np.ndarray:
        """Return the sorted ids of texts among the first ``num_texts`` with any of the shingles."""
        shingle_ids = np.unique(shingle_ids)
        columns = self._columns[shingle_ids]
        has_match = (
            self._table[:num_texts].take(columns[columns > 0], axis=1) != _ABSENT
        ).any(axis=1)
        rare_ids = shingle_ids[columns == 0]
        rare_matches = self._holders[
            concat_ranges(self._starts[rare_ids], self._counts[rare_ids])
        ]
        has_match[rare_matches[rare_matches < num_texts]] = True
        return np.flatnonzero(has_match)

    def sieve(
        self,
        text_ids: np.ndarray,
        shingle_ids: np.ndarray,
        prev_positions: np.ndarray,
        min_ends: np.ndarray,
    ) -> np.ndarray:
        """Filter ``text_ids`` to the candidates that may match a span of ``shingle_ids``.

        For each position, ``prev_positions`` gives the shingle's previous occurrence, or -1, and
        ``min_ends`` the earliest end of a span starting there. The computed score is an upper
        bound, so there are no false negatives.
        """
        threshold = self._threshold
        num_shingles = len(shingle_ids)
        is_first = prev_positions < 0
        is_nearby_repeat = ~is_first & (
            np.arange(num_shingles) - prev_positions <= _ECHO
        )
        # A nearby repeat counts only for spans that start after the shingle's previous occurrence.
        repeat_starts = np.bincount(
            prev_positions[is_nearby_repeat] + 1, minlength=num_shingles
        )
        repeat_bonus = (1 - threshold) * (
            np.cumsum(repeat_starts - is_nearby_repeat) + is_nearby_repeat
        )

        ranks = self._ranks_in(text_ids, shingle_ids)
        # Upper bound: ignore anchor positions and assume the candidate has only shared shingles.
        match_scores = (1 - threshold) * ~is_nearby_repeat
        miss_scores = -threshold * is_first
        is_shared = ranks != _ABSENT
        best_case_scores = np.cumsum(
            np.where(is_shared, match_scores, miss_scores), axis=1
        )
        start_scores = np.where(
            is_shared, best_case_scores - (match_scores + repeat_bonus), np.inf
        )
        is_candidate = _has_nonnegative_span(
            start_scores, np.where(is_shared, best_case_scores, -np.inf), min_ends
        )
        if not is_candidate.any():
            return text_ids[:0]
        text_ids = text_ids[is_candidate]
        ranks = ranks[is_candidate]

        is_anchor = ranks > _ABSENT
        is_repeated = ranks == _REPEATED
        rank_penalties = threshold * ranks
        base_scores = np.where(is_repeated, match_scores, miss_scores)
        prefix_scores = (
            np.cumsum(np.where(is_anchor, 1, base_scores), axis=1) - rank_penalties
        )
        start_scores = np.where(is_anchor, prefix_scores - (1 - threshold), np.inf)
        end_scores = np.where(is_anchor, prefix_scores, -np.inf)
        if not is_repeated.any():
            return text_ids[
                _has_nonnegative_span(start_scores - repeat_bonus, end_scores, min_ends)
            ]

        # A repeated shingle may start or end a span outside its anchors, or a span with no anchors.
        base_prefix = np.cumsum(base_scores, axis=1)
        unanchored_starts = np.where(is_repeated, base_prefix - base_scores, np.inf)
        unanchored_ends = np.where(is_repeated, base_prefix, -np.inf)
        suffix_min = np.minimum.accumulate(
            (start_scores - base_prefix + base_scores)[:, ::-1], axis=1
        )[:, ::-1]
        start_scores = np.minimum(start_scores, unanchored_starts + suffix_min)
        end_scores = np.maximum(
            end_scores,
            unanchored_ends + np.maximum.accumulate(end_scores - base_prefix, axis=1),
        )
        has_anchored_span = _has_nonnegative_span(
            start_scores - repeat_bonus, end_scores, min_ends
        )
        return text_ids[
            has_anchored_span
            | _has_nonnegative_span(
                unanchored_starts - repeat_bonus, unanchored_ends, min_ends
            )
        ]
