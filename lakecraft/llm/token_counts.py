"""Token counts of whole texts, to budget a corpus before training."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.llm.texts import PieceMemo, kept, map_texts


def _piece_lengths(path: str) -> PieceMemo:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return PieceMemo(lambda pieces: map(len, tokenizer.encode_batch_fast(pieces, add_special_tokens=False)))


def count_tokens(docs: DataFrame, path: str, limit: int = 1024, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_bytes (UTF-8), n_tokens and over_limit (n_tokens > limit).

    ``path`` is a byte-level ``tokenizers`` file that every worker can read. Its split pattern must keep
    white space apart from the word before it, as those of byte-level BPE vocabularies do. Long texts are
    cut at such places, so no text is truncated. A null text counts as empty: 0 bytes, 0 tokens. Repeated
    rows and null keys stay as they are.
    """

    def make():
        lengths = kept(_piece_lengths, path)
        return lambda texts: [[len(t.encode()) for t in texts], [sum(map(sum, lengths(t))) for t in texts]]

    counted = map_texts(docs, make, "n_bytes long, n_tokens long", key, text)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
