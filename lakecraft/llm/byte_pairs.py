"""Byte-level BPE: texts to token ids and back, by a table of merge ranks."""

from __future__ import annotations

import base64
from functools import lru_cache

import numpy as np
import regex
from pyspark.sql import DataFrame

from lakecraft.llm.texts import PieceMemo, kept, map_texts

# The split pattern that belongs to the published 50k rank files.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def read_ranks(path: str) -> dict[bytes, int]:
    """The rank file as a table from token bytes to id; lower ids merge first."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def merge_pairs(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """The ids of a word: again and again the leftmost pair of lowest rank becomes one token.

    A segment tree over the byte positions holds the rank of the pair that starts at each live token. Its
    root gives the next pair, and a merge changes three leaves, so n bytes take O(n log n).
    """
    if word in ranks:
        return [ranks[word]]
    n = len(word)
    size = 1 << (n - 1).bit_length()
    none = 1 << 62
    tree = [none] * (2 * size)
    for i in range(n - 1):
        rank = ranks.get(word[i : i + 2])
        if rank is not None:
            tree[size + i] = rank * size + i
    for i in range(size - 1, 0, -1):
        tree[i] = min(tree[2 * i], tree[2 * i + 1])
    after, before = list(range(1, n + 2)), list(range(-1, n + 1))

    def put(start: int, end: int) -> None:
        """Set the leaf of ``start`` to the rank of the pair up to ``end``; 0 for no pair."""
        rank = ranks.get(word[start:end]) if end else None
        value, i = none if rank is None else rank * size + start, size + start
        while i and tree[i] != value:
            tree[i] = value
            i >>= 1
            if i:
                value = min(tree[2 * i], tree[2 * i + 1])

    while tree[1] < none:
        start = tree[1] % size
        gone = after[start]
        end = after[start] = after[gone]
        before[end] = start
        put(gone, 0)
        put(start, after[end] if end < n else 0)
        if start:
            put(before[start], end)
    ids, start = [], 0
    while start < n:
        ids.append(ranks[word[start : after[start]]])
        start = after[start]
    return ids


def _codec(path: str, pattern: str):
    ranks, split = read_ranks(path), regex.compile(pattern)

    @lru_cache(maxsize=300_000)
    def word_ids(word: str) -> bytes:
        return b"".join(i.to_bytes(4, "little") for i in merge_pairs(word.encode(), ranks))

    def encode(piece: str) -> bytes:
        return b"".join(map(word_ids, split.findall(piece)))

    return PieceMemo(lambda pieces: map(encode, pieces), limit=900_000), {i: token for token, i in ranks.items()}


def encode_texts(
    docs: DataFrame, path: str, pattern: str = SPLIT_PATTERN, decode: bool = False, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Per row: key, n_tokens, ids (little-endian unsigned 32-bit) and, on request, decoded (the bytes the ids stand for).

    Each match of ``pattern`` is encoded by itself and strings that look like special tokens are plain text.
    ``path`` is a rank file that every worker can read and that holds all 256 single bytes. The pattern must
    keep white space apart from the word before it. A null or empty text gives no ids and empty bytes.
    """

    def make():
        memo, tokens = kept(_codec, path, pattern)

        def work(texts: list[str]) -> list:
            ids = [b"".join(b"".join(part) for part in memo(t)) for t in texts]
            out = [[len(x) // 4 for x in ids], ids]
            if decode:
                out.append([b"".join(map(tokens.__getitem__, np.frombuffer(x, "<u4").tolist())) for x in ids])
            return out

        return work

    return map_texts(docs, make, "n_tokens long, ids binary" + ", decoded binary" * decode, key, text)
