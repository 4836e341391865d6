import pytest

#: Texts with odd white space, long runs, special strings, several scripts, and none at all.
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n  \t x  y   z 　 w v\x1c!\x1d a\x85b",
    "plain words, and more words; it's they'll 1234 567",
    "ends <|endoftext|> in  <|endoftext|>the middle<|startoftext|>",
    "Zürich ÉCOLE école 東京タワー Привет мир 🙂🙂 ́",
    "a" * 3000 + " " * 50 + "=" * 700 + "\n" * 9,
    "the cat sat on the mat. " * 3000,
    "plain words, and more words; it's they'll 1234 567",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with repeated rows, a repeated and a null key, and columns whose names jobs use themselves."""
    rows = [(i if i != 5 else 4, t, 1, "x") for i, t in enumerate(ODD_TEXTS)] + [(None, "no key", 2, "y"), (0, None, 1, "x")]
    return spark.createDataFrame(rows, "doc_id long, text string, size int, spans string")
