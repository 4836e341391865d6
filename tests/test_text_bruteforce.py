"""Text expressions against plain-Python versions on seeded random strings."""

import random
import unicodedata

from pyspark.sql import functions as F

from lakecraft.functions.text import ascii_tokens, first_ascii_word, strip_letters

# Characters mixed into the random strings: Latin, Cyrillic, Greek, CJK, kana, digits,
# punctuation, a combining accent, emoji, and many kinds of space and separator.
ALPHABET = list(
    "abcXYZ ёЖщ Ωλ 漢字 かな 0123456789 ,.;!?-_()\"'"
) + [
    "́", "\U0001F600", "☃", "\t", "\n", "\r", "\x0b", "\x0c", "\x1c", "\x1d", "\x1e", "\x1f",
    " ", " ", " ", " ", "　", "​", "﻿", "\u0085",
]
ASCII_SPACE = " \t\n\x0b\x0c\r"


def _strings(n=400, seed=11):
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 24))) for _ in range(n)]


def _py_strip_letters(s):
    return "".join(c for c in s if not unicodedata.category(c).startswith("L")).strip()


def _py_tokens(s):
    out, cur = [], ""
    for c in s:
        if c in ASCII_SPACE:
            if cur:
                out.append(cur)
            cur = ""
        else:
            cur += c
    if cur:
        out.append(cur)
    return out


def test_text_functions_match_python(spark):
    values = _strings()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, s STRING")
    got = {
        r.i: r
        for r in df.select(
            "i",
            strip_letters(F.col("s")).alias("stripped"),
            ascii_tokens(F.col("s")).alias("tokens"),
            first_ascii_word(F.col("s")).alias("first"),
        ).collect()
    }
    for i, v in enumerate(values):
        tokens = _py_tokens(v)
        assert got[i].stripped == _py_strip_letters(v), repr(v)
        assert list(got[i].tokens) == tokens, repr(v)
        assert got[i].first == (tokens[0] if tokens else None), repr(v)
