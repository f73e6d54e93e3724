"""URL filtering by host rules and by a block list of any size.

Pages are prefiltered with a blocked Bloom filter (Putze et al., 2007) built from the list. Only
the few pages that test positive are shuffled for an exact join with the list.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    shiftright,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    trim,
    unhex,
    upper,
    when,
    xxhash64,
)

from curbscore.execution import materialize, with_column_once
from curbscore.operators.joins import salted_join

# A block is eight 64-bit words (one cache line), so this limit corresponds to 32 MB.
MAX_BROADCAST_BLOCKS = 1 << 19
_BLOCK_WORDS = 8
_URL_PARTS_PATTERN = r"(?s)^(.*?)://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for traffic attribution.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"
# Percent-encoded letters, digits and "-._~", which are equivalent when decoded (RFC 3986).
_UNRESERVED_ESCAPE_PATTERN = r"^%(?i:2[de]|3[0-9]|[46][1-9a-f]|[57][0-9a]|5f|7e)"


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on a host or its subdomains, with path prefix ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _part(url: Column, group_index: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group_index)


def _normalize_percent_encoding(text: Column) -> Column:
    """Decode percent-encoded unreserved characters and uppercase the remaining escapes."""

    def normalize_segment(segment: Column) -> Column:
        escape = substring(segment, 1, 3)
        decoded = unhex(substring(segment, 2, 2)).cast("string")
        prefix = when(segment.rlike(_UNRESERVED_ESCAPE_PATTERN), decoded)
        prefix = prefix.when(
            segment.rlike(r"^%\p{XDigit}{2}"), upper(escape)
        ).otherwise(escape)
        return concat(prefix, substr(segment, lit(4)))

    normalized = array_join(transform(split(text, "(?=%)"), normalize_segment), "")
    return when(text.contains("%"), normalized).otherwise(text)


def canonical_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, fragment, tracking parameters, and
    duplicate and trailing slashes. Also normalizes percent-encoding, lowercases the host and
    sorts the query parameters.
    """
    url = trim(url)
    host = regexp_replace(
        lower(_part(url, 2)), r"^(.*@)?(www\.)?|\.?(:80|:443|:)?$", ""
    )
    path = regexp_replace(_normalize_percent_encoding(_part(url, 3)), r"/(?=/|$)", "")
    parameters = F.filter(
        split(_normalize_percent_encoding(_part(url, 4)), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(parameters), "&"), lit(""))
    return when(host != "", concat_ws("?", concat(host, path), query))


def _block_index(key: Column, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _bit_masks(key: Column) -> list[Column]:
    """Return the key's single-bit mask for each word of its block."""
    key_hash = xxhash64(key, lit(1))
    bit_positions = (
        shiftright(key_hash, 6 * word).bitwiseAND(63) for word in range(_BLOCK_WORDS)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), pos.cast("int"))
        for pos in bit_positions
    ]


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter stored as 512-bit blocks. Each key maps to one block, so a probe is one lookup."""

    table: DataFrame
    blocks: int

    @classmethod
    def build(cls, keys: DataFrame, bits_per_key: float) -> BlockedBloomFilter:
        """Build a filter from a single-column DataFrame, which is scanned twice."""
        key = col(keys.columns[0])
        num_blocks = max(
            1, math.ceil(keys.count() * bits_per_key / (64 * _BLOCK_WORDS))
        )
        words = array(*map(bit_or, _bit_masks(key))).alias("words")
        table = keys.groupBy(_block_index(key, num_blocks).alias("block")).agg(words)
        return cls(materialize(table), num_blocks)

    def probe(
        self, df: DataFrame, key_col: str, output_col: str, max_broadcast_blocks: int
    ) -> DataFrame:
        """Add ``output_col``, which is true for every inserted key and for rare false positives.

        A filter that is too large to broadcast uses a salted join on the block index instead.
        """
        block_col = f"block_{uuid.uuid4().hex}"
        table = self.table.toDF(block_col, output_col)
        keyed = df.withColumn(block_col, _block_index(col(key_col), self.blocks))
        if self.blocks <= max_broadcast_blocks:
            joined = keyed.join(broadcast(table), block_col, "left")
        else:
            joined = salted_join(keyed, table, [block_col])
        bit_checks = (
            col(output_col)[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bit_masks(col(key_col)))
        )
        has_key_and_block = col(key_col).isNotNull() & col(output_col).isNotNull()
        return joined.withColumn(
            output_col, reduce(and_, bit_checks, has_key_and_block)
        ).drop(block_col)


def _match_longest_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """Return the ``name`` and ``verdict`` of the longest matching rule. Block rules win ties."""
    branches = [lit(None).cast("struct<name string, verdict string>")]
    for rule in sorted(
        rules, key=lambda r: (-len(r.host + r.path), r.verdict != "block", r)
    ):
        if rule.verdict not in ("allow", "block"):
            raise ValueError(
                f"a rule's verdict is allow or block, not {rule.verdict!r}"
            )
        host_matches = concat(lit("."), host).endswith(f".{rule.host.lower()}")
        rule_struct = struct(
            lit(rule.host + rule.path).alias("name"), lit(rule.verdict).alias("verdict")
        )
        branches.append(when(host_matches & path.startswith(rule.path), rule_struct))
    return coalesce(*branches)


def classify_urls(
    pages: DataFrame,
    block_list: DataFrame,
    rules: Sequence[UrlRule] = (),
    bits_per_url: float = 16,
    max_broadcast_blocks: int = MAX_BROADCAST_BLOCKS,
) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to the block list.

    Both inputs need a ``url`` column. Returns ``page_id``, ``host``, ``path``, the matched
    ``rule`` or null, ``verdict``, ``canonical_url`` and whether that URL is ``listed``. The Bloom
    filter size affects performance only, never the result.

    Every row gets one verdict, including duplicates and rows with a null id. A URL that is null
    or has no ``://`` gets an empty host and path and is allowed; in the block list it matches
    nothing. Other columns are ignored, and either input may be empty.
    """
    url = col("url").cast("string")
    canonical_col = "canonical_url"
    blocked_urls = block_list.select(canonical_url(url).alias(canonical_col))
    blocked_urls = materialize(blocked_urls.distinct()).dropna()
    bloom = BlockedBloomFilter.build(blocked_urls, bits_per_url)

    keyed = with_column_once(
        pages.select("page_id", "url"), canonical_col, canonical_url(url)
    )
    probed = bloom.probe(keyed, canonical_col, "listed", max_broadcast_blocks)
    candidates = materialize(probed.filter("listed").drop("listed"))
    matched_urls = blocked_urls.join(
        candidates.select(canonical_col).distinct().hint("shuffle_hash"), canonical_col
    )
    verified = salted_join(
        candidates, matched_urls.withColumn("listed", lit(True)), [canonical_col]
    )
    classified = probed.filter("NOT listed").unionByName(
        verified.fillna(False, ["listed"])
    )

    classified = classified.withColumns(
        {"host": _ascii_lower(_part(url, 2)), "path": _part(url, 3)}
    )
    classified = classified.withColumn(
        "rule", _match_longest_rule(rules, col("host"), col("path"))
    )
    block_list_verdict = when(col("listed"), "block").otherwise("allow")
    return classified.select(
        "page_id",
        "host",
        "path",
        col("rule.name").alias("rule"),
        coalesce("rule.verdict", block_list_verdict).alias("verdict"),
        canonical_col,
        "listed",
    )
