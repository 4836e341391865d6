"""SimHash near-duplicates: word shingles to 64-bit fingerprints, and groups of fingerprints a few bits apart."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.llm.components import stars, with_component
from lakecraft.llm.texts import map_texts
from lakecraft.workspace import work_root

_WORD = re.compile(rb"[^ \t-\r]+")
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
_CHUNK = 1 << 17

# The Hamming code of length 7: each 7-bit value is a code word or one bit from exactly one.
_CODE = np.array([v for v in range(128) if not np.bitwise_xor.reduce([i + 1 for i in range(7) if v >> i & 1] or [0])])
_AWAY = np.bitwise_count(np.arange(128)[:, None] ^ _CODE)
#: How many bits of a value must change before a code word is its nearest.
_COST = np.maximum(_AWAY.astype(int) - 1, 0)
_HOME = _AWAY.argmin(1)


def fingerprint(text: str, shingle: int = 4, seed: int = 42) -> int:
    """64 bits, each set if it is set in over half of the XXH64 hashes of the text's word shingles.

    Words are separated by ASCII white space and A-Z count as a-z. A text of fewer words is one shingle; one
    without words has fingerprint zero.
    """
    words = _WORD.findall(text.encode().translate(_LOWER))
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])
    n = max(1, len(words) - shingle + 1)
    last = (ends[-n:] - 1).tolist()
    starts = starts[:n].tolist()
    counts = np.zeros(64, "i8")
    for at in range(0, n, _CHUNK):
        hashes = [xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in zip(starts[at : at + _CHUNK], last[at : at + _CHUNK])]
        bits = np.unpackbits(np.array(hashes, "<u8").view("u1").reshape(-1, 8), axis=1, bitorder="little")
        counts += bits.sum(0, dtype="i8")
    return int(np.packbits(2 * counts > n, bitorder="little").view("<u8")[0])


def anchors(prints: np.ndarray, blocks: int, distance: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """(block, rows, anchors, home) for every anchor near each fingerprint.

    The first 63 bits form nine 7-bit words, dealt over ``blocks``. Fingerprints at most ``distance`` bits
    apart differ in at most distance // blocks bits of some block. There, the anchors are all tuples of code
    words. A fingerprint's home is its nearest anchor; it also goes to every anchor that is the home of
    any fingerprint within those bits, so one of two alike fingerprints always meets the other at its home.
    """
    per, reach = 9 // blocks, distance // blocks
    for block in range(blocks):
        rows, keys, spent = np.arange(len(prints)), np.zeros(len(prints), "i8"), np.zeros(len(prints), int)
        home = np.ones(len(prints), bool)
        for word in range(block * per, (block + 1) * per):
            value = (prints[rows] >> np.uint64(7 * word) & np.uint64(127)).astype(int)
            cost = spent[:, None] + _COST[value]
            kept, code = np.nonzero(cost <= reach)
            home = home[kept] & (_HOME[value[kept]] == code)
            rows, keys, spent = rows[kept], keys[kept] * len(_CODE) + code, cost[kept, code]
        yield block, rows, keys, home


def _linked(home: np.ndarray, near: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray] | None:
    """For each fingerprint of both lists the smallest position in ``home`` that links lead to, or -1."""
    close = np.bitwise_count(home[:, None] ^ near) <= distance
    if close.sum() == 0:
        return None
    none = len(home)
    mine = np.where(close.any(1), np.arange(none), none)
    while True:
        theirs = np.where(close, mine[:, None], none).min(0)
        spread = np.minimum(mine, np.where(close, theirs, none).min(1))
        if (spread == mine).all():
            return np.where(mine == none, -1, mine), np.where(theirs == none, -1, theirs)
        mine = spread


def near_fingerprints(prints: DataFrame, distance: int = 4, blocks: int = 3, most: int = 2048) -> DataFrame:
    """Links (a, b) that join all fingerprints, given by fingerprint and id, at most ``distance`` bits apart.

    Each fingerprint goes to the anchors near it and is compared there with those at home. A crowded anchor is
    cut into a grid of groups with about ``most`` fingerprints on each side. A group gives at most one link for
    each fingerprint, never all its pairs. More bits in fewer ``blocks`` make smaller anchors and more copies.
    """
    work_root(prints.sparkSession)

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["fingerprint"].to_numpy().view("u8")
            for block, rows, keys, home in anchors(values, blocks, distance):
                yield pd.DataFrame(
                    {"block": block, "anchor": keys, "home": home, "fingerprint": values[rows].view("i8"), "id": frame["id"].to_numpy()[rows]}
                )

    placed = prints.mapInPandas(send, "block int, anchor long, home boolean, fingerprint long, id long").checkpoint()
    counts = placed.groupBy("block", "anchor").agg(F.count_if("home").alias("homes"), F.count("*").alias("all"))
    parts = counts.where("homes > 0 AND all > 1").select(
        "block", "anchor", F.ceil(F.col("homes") / most).cast("int").alias("down"), F.ceil(F.col("all") / most).cast("int").alias("across")
    )
    met = placed.join(parts, ["block", "anchor"])

    def side(rows: DataFrame, own: str, other: str) -> DataFrame:
        mine = F.pmod(F.xxhash64("fingerprint"), F.col(own)).cast("int").alias(f"at_{own}")
        return rows.select("block", "anchor", "fingerprint", "id", mine, F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"at_{other}"))

    def compare(home: pd.DataFrame, near: pd.DataFrame) -> pd.DataFrame:
        ids, others = home["id"].to_numpy(), near["id"].to_numpy()
        found = len(ids) and len(others) and _linked(home["fingerprint"].to_numpy().view("u8"), near["fingerprint"].to_numpy().view("u8"), distance)
        if not found:
            return pd.DataFrame({"a": [], "b": []}, dtype="i8")
        a, b = np.concatenate([ids, others]), np.concatenate(found)
        return pd.DataFrame(dict(zip("ab", stars(a[b >= 0], ids[b[b >= 0]]))))

    key = ["block", "anchor", "at_down", "at_across"]
    homes, all_near = side(met.where("home"), "down", "across"), side(met, "across", "down")
    all_near = all_near.toDF(*all_near.columns)
    return homes.groupBy(*key).cogroup(all_near.groupBy(*key)).applyInPandas(compare, "a long, b long")


def group_alike(docs: DataFrame, shingle: int = 4, distance: int = 4, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, fingerprint (long) and component_id, the smallest key that links of at most ``distance`` bits lead to.

    Only distinct fingerprints are compared, so copies cost nothing more. A null text counts as empty; all
    texts without words share fingerprint zero. A row with a null key joins the group of its fingerprint.
    """
    work_root(docs.sparkSession)

    def make():
        return lambda texts: [np.array([fingerprint(t, shingle) for t in texts], "u8").view("i8")]

    prints = map_texts(docs, make, "fingerprint long", key, text).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min(key).cast("long").alias("id")).where("id IS NOT NULL")
    distinct = distinct.checkpoint()
    groups = with_component(distinct, near_fingerprints(distinct, distance), "id")
    return prints.join(groups.drop("id"), "fingerprint", "left").select(key, "fingerprint", "component_id")
