"""Equi-joins for inputs with skewed keys or very different sizes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from curbscore.operators.shares import global_aggregate

MAX_BROADCAST_ROWS = 100_000
_HASH_SLOTS = 1 << 16
_MAX_SALTS = 1000


def broadcast_if_small(df: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint if ``at_most``, an upper bound on the row count, is small enough."""
    return broadcast(df) if at_most <= MAX_BROADCAST_ROWS else df


def filter_by_keys(df: DataFrame, keys: DataFrame, key: str, at_most: int) -> DataFrame:
    """Return the rows of ``df`` whose key is in ``keys``, a table of up to ``at_most`` rows."""
    return df.join(broadcast_if_small(keys.select(key), at_most), key, "left_semi")


class KeyFilter:
    """Split a large table into rows that do and do not match the keys of a smaller one, ``rows``.

    Small key sets are broadcast to avoid shuffling the large table. ``rows`` is read several
    times, but not at all if the large table has no files. Pass the large table as a plain scan,
    so that its partitions can be counted without running a job.
    """

    def __init__(self, rows: DataFrame, *keys: Column | str) -> None:
        self._rows = rows
        self._keys = [col(key) if isinstance(key, str) else key for key in keys]
        self._names = [f"_scope_{i}" for i in range(len(keys))]

    @cached_property
    def _listed(self) -> DataFrame:
        keys_df = self._rows.select(self._keys).toDF(*self._names)
        if self._rows.count() <= MAX_BROADCAST_ROWS:
            return broadcast(keys_df)
        return broadcast_if_small(keys_df.distinct(), keys_df.distinct().count())

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        if df.rdd.getNumPartitions() == 0:
            # limit(0) tells the optimizer that the result is empty, so it prunes later steps too.
            return df.limit(0)
        join_conditions = [
            key == col(name) for key, name in zip(self._keys, self._names)
        ]
        return df.join(self._listed, join_conditions, how)

    def inside(self, df: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys (semi join)."""
        return self._join(df, "left_semi")

    def outside(self, df: DataFrame) -> DataFrame:
        """Return the rows that match none of the keys (anti join)."""
        return self._join(df, "left_anti")


def salted_join(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table with possibly skewed keys to a lookup table of any size.

    Keys are counted by hash slot. A slot with more than 0.1% of all fact rows is hot: its facts
    are spread over one salt per 0.1%, and its lookup rows are replicated for each salt. Fewer
    than 1,000 slots can be hot, which bounds the size of the only broadcast.
    ``facts`` is read twice. The salt is a hash of the whole row, so identical rows share a salt.
    """
    if how not in ("inner", "left"):
        raise ValueError("a salted join is an inner or a left join")
    slot = pmod(xxhash64(*keys), lit(_HASH_SLOTS)).alias("_slot")
    slot_counts = facts.groupBy(slot).count()
    salts_per_slot = ceil(
        col("count") * _MAX_SALTS / global_aggregate(slot_counts, F.sum("count"))
    )
    hot_slots = broadcast(
        slot_counts.select("_slot", salts_per_slot.alias("_salts")).filter("_salts > 1")
    )

    salt_count = coalesce("_salts", lit(1))
    salted_facts = facts.select("*", slot).join(hot_slots, "_slot", "left")
    salted_facts = salted_facts.withColumn(
        "_salt", pmod(xxhash64(*facts.columns), salt_count)
    )
    key_casts = {
        key: col(key).cast(facts.schema[key].dataType.simpleString()) for key in keys
    }
    salted_lookup = (
        lookup.withColumns(key_casts).select("*", slot).join(hot_slots, "_slot", "left")
    )
    salted_lookup = salted_lookup.withColumn(
        "_salt", explode(sequence(lit(0), salt_count - 1))
    )
    if how == "inner":
        # Force a sort-merge join: Spark underestimates the size of the facts after an explode
        # and might broadcast them.
        salted_lookup = salted_lookup.hint("merge")
    joined = salted_facts.join(
        salted_lookup.drop("_slot", "_salts"), [*keys, "_salt"], how
    )
    return joined.drop("_slot", "_salts", "_salt")
