"""Text expressions: letter removal, Unicode trimming, tokens, first words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: Unicode White_Space plus the
# information separators U+001C..U+001F.
_SPACE = r"[\s\x{1C}-\x{1F}]"
TRIM_PATTERN = rf"(?U)^{_SPACE}+|{_SPACE}+$"
# Unicode general categories Lu, Ll, Lt, Lm and Lo together.
LETTER_PATTERN = r"\p{L}+"
# ASCII whitespace: space, tab, line feed, vertical tab, form feed, carriage return.
_ASCII_TOKEN_PATTERN = r"[^ \t\n\x{0B}\f\r]+"


def trim_unicode(col: Column) -> Column:
    """Remove leading and trailing Unicode whitespace (as Python's ``strip``)."""
    return F.regexp_replace(col, F.lit(TRIM_PATTERN), F.lit(""))


def strip_letters(col: Column) -> Column:
    """Delete every Unicode letter, then trim surrounding whitespace.

    Digits, punctuation, symbols, marks and inner spaces stay; an input made
    only of letters gives the empty string; NULL stays NULL.
    """
    return trim_unicode(F.regexp_replace(col, F.lit(LETTER_PATTERN), F.lit("")))


def ascii_tokens(col: Column) -> Column:
    """Array of maximal runs of characters other than ASCII whitespace."""
    return F.regexp_extract_all(col, F.lit(f"({_ASCII_TOKEN_PATTERN})"), 1)


def first_ascii_word(col: Column) -> Column:
    """First maximal run of non-ASCII-whitespace characters, NULL if none."""
    word = F.regexp_extract(col, f"({_ASCII_TOKEN_PATTERN})", 1)
    return F.when(word != "", word)


def words(col: Column) -> Column:
    """Array of the words in lower case: maximal runs of letters, combining marks and digits.

    A Greek final sigma is written as any other, so that a word reads the same wherever it stands.
    """
    return F.regexp_extract_all(F.translate(F.lower(col), "ς", "σ"), F.lit(r"([\p{L}\p{M}\p{N}]+)"), 1)
