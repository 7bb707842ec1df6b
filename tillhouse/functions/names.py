"""Normalize and tokenize names, and generate typo variants for fuzzy matching."""

import unicodedata
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    left,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    sort_array,
    substr,
    translate,
)

# Letters with a stroke, which Unicode does not decompose into a base letter and a combining mark.
_STROKED_TO_ASCII = {"ø": "o", "đ": "d", "ł": "l", "ħ": "h", "ı": "i"}

_LATIN_LETTERS = [chr(code) for code in (*range(0xC0, 0x250), *range(0x1E00, 0x1F00))]
_ACCENTED_TO_ASCII = _STROKED_TO_ASCII | {
    letter: base
    for letter in _LATIN_LETTERS
    if letter.islower() and (base := unicodedata.normalize("NFD", letter)[0]).isascii()
}


def words(text: Column) -> Column:
    """Tokenize text into a sorted array of distinct lowercase words with accents removed."""
    lowercased = lower(text)
    unaccented = translate(
        lowercased, "".join(_ACCENTED_TO_ASCII), "".join(_ACCENTED_TO_ASCII.values())
    )
    normalized = regexp_replace(unaccented, r"[\x{300}-\x{36f}'’]", "")
    tokens = regexp_extract_all(normalized, lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    return sort_array(array_distinct(tokens))


def person_words(name: Column) -> Column:
    """Tokenize a person's name with `words`, ignoring quoted nicknames and any "c/o" suffix."""
    return words(regexp_replace(name, r'(?i)"[^"]*"|\bc/o\b.*', " "))


class TypoVariants(NamedTuple):
    """Variants of a word with a typo at one character position."""

    masked: Column
    dropped: Column
    swapped: Column
    cut_off: Column


def generate_typo_variants(word: Column, position: Column) -> TypoVariants:
    """Build ``?`` wildcard, deletion, transposition and truncation variants at a 1-based position."""
    one = lit(1)
    prefix = left(word, position - 1)
    suffix = substr(word, position + 1)
    transposed = concat(prefix, left(suffix, one), substr(word, position, one))
    return TypoVariants(
        masked=concat(prefix, lit("?"), suffix),
        dropped=concat(prefix, suffix),
        swapped=concat(transposed, substr(word, position + 2)),
        cut_off=prefix,
    )
