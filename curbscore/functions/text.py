"""Name normalisation and strict parsing of numeric strings."""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    lower,
    regexp_replace,
    substring_index,
    translate,
    trim,
    when,
)

from curbscore.functions.arithmetic import finite

# Use \z rather than $, which would also match before a trailing newline.
_DIGITS_PATTERN = r"\A[0-9]+\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

# Maps each accented lowercase Latin letter to its ASCII base letter.
_UNACCENTED_LETTERS = {
    letter: base
    for letter in map(chr, range(0xC0, 0x1F00))
    if (base := unicodedata.normalize("NFD", letter)[0]).isascii() and base.islower()
}


def normalize_key(name: Column | str) -> Column:
    """Lowercase a name and trim ASCII spaces, preserving tabs, non-breaking spaces and accents."""
    return lower(trim(name))


def city_key(name: Column | str = "city") -> Column:
    """Return the city join key: the trimmed, lowercased name, or null if that is empty."""
    return when(trim(name) != "", normalize_key(name))


def clean_label(label: Column | str) -> Column:
    """Return the text before the first parenthesis, trimmed of whitespace and lowercased."""
    return lower(
        regexp_replace(substring_index(label, "(", 1), r"(?U)\A\s++|\s++\z", "")
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name and strip punctuation, footnote markers and any trailing parenthetical."""
    without_footnotes = regexp_replace(lower(name), r"\[[^\[\]]*+\]", "")
    base_name = regexp_replace(
        without_footnotes, r"(?sU)(?<=[^\s(])\s*+\(.*\)\s*+\z", ""
    )
    return trim(regexp_replace(base_name, r"[^\p{L}\p{M}\p{N}]+", " "))


def fold_name(name: Column | str) -> Column:
    """Apply ``normalize_name`` and strip accents."""
    stripped = regexp_replace(normalize_name(name), r"[\u0300-\u036f]", "")
    return translate(
        stripped, "".join(_UNACCENTED_LETTERS), "".join(_UNACCENTED_LETTERS.values())
    )


def parse_grouped_int(text: Column | str) -> Column:
    """Parse an integer with comma or period separators in any grouping, such as ``1,23,45,678``."""
    digits = translate(text, ",.", "")
    return when(digits.rlike(_DIGITS_PATTERN), digits.try_cast("long"))


def parse_long(text: Column) -> Column:
    """Parse a 64-bit integer from ASCII digits with an optional sign."""
    return when(text.rlike(_INTEGER_PATTERN), text.try_cast("long"))


def is_decimal(text: Column) -> Column:
    """Return whether the text is a number with an optional sign, decimal point and exponent."""
    return text.rlike(_DECIMAL_PATTERN)


def parse_double(text: Column) -> Column:
    """Parse a finite decimal number. Unlike a cast, return null for strings such as ``NaN``."""
    return when(is_decimal(text), finite(text.try_cast("double")))
