"""Jaccard bounds for exact set-similarity joins, using integer arithmetic so that ties are exact.

The bounds come from Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection"
(2008). They require the tokens of every set to be sorted in the same global order.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, ceil, lit


class JaccardThreshold:
    """Predicates for whether two sets meet, or can still meet, a Jaccard similarity ``threshold``."""

    def __init__(self, threshold: float) -> None:
        if not 0 < threshold <= 1:
            raise ValueError("a Jaccard threshold lies above 0 and at most at 1")
        self.ratio = Fraction(threshold).limit_denominator(10_000)
        self._part = lit(self.ratio.numerator).cast("long")
        self._whole = lit(self.ratio.denominator).cast("long")

    def reached(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether ``overlap`` common tokens meet the threshold for sets of the given sizes."""
        return overlap * (self._whole + self._part) >= (size + other_size) * self._part

    def tolerates(
        self, hamming_distance: Column, size: Column, other_size: Column
    ) -> Column:
        """Check whether sets of the given sizes can differ in this many tokens and still match."""
        scaled_limit = (size + other_size) * (self._whole - self._part)
        return hamming_distance * (self._whole + self._part) <= scaled_limit

    def holds(self, tokens: Column, other_tokens: Column) -> Column:
        """Check whether two arrays of distinct tokens meet the threshold."""
        overlap = F.size(array_intersect(tokens, other_tokens))
        return self.reached(overlap, F.size(tokens), F.size(other_tokens))

    def prefix_length(self, size: Column) -> Column:
        """Return the prefix length that guarantees a shared token with any similar set's prefix."""
        return (size - ceil(size * self._part / self._whole) + 1).cast("int")
