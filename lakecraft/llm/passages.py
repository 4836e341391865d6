"""Passages that repeat across documents, found by the smallest hashes of runs of words and verified on their words."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.llm.texts import forget, kept, segments, text_batches
from lakecraft.workspace import new_folder, work_root

SHINGLE = 5
# Of any _NEAR successive runs of two shingles (ten words), the one with the smallest hash is looked up in other documents.
_NEAR = 15
_MARGIN = 32  # shingles compared beyond what the looked-up runs span
_WORDS = re.compile(r"\S+")
_STEP = 32  # slices of documents begin and end at multiples, so that many partners ask for the same slice
# What a worker holds at a time: windows to group by key, hashes of words, and bytes of text.
_HOLD, _REMEMBERED, _BATCH_BYTES = 250_000, 200_000, 1 << 20
_COMPARED = 256  # pairs of stretches taken out of an Arrow batch at a time
_BLOCK = 256
_PLACE = 28  # bits for a shingle's position; the rest of a sort value is hash
# A window: its document, the places of its minimum (high half) and its left end in one number, its right end.
_WINDOW = pa.struct([("doc", pa.int64()), ("lc", pa.int64()), ("r", pa.int32())])


class _WordHashes(dict):
    """The hash of each word, remembered for up to _REMEMBERED of them."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _REMEMBERED:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word.encode("utf-8", "replace"))
        return found

    def of(self, text: str) -> np.ndarray:
        """The hashes of the text's lower-case words, of which only a segment's exist at a time."""
        parts = (part.lower().split() for part in segments(text))
        return np.concatenate([np.fromiter(map(self.__getitem__, words), "u8", len(words)) for words in parts])


def _mix(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all bits (the SplitMix64 finisher)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The hash of the SHINGLE lower-case words from each word on, texts end to end, and each text's number of words.

    The last words of a text begin no shingle and have hash zero.
    """
    known = kept(_WordHashes)
    each = [known.of(t) for t in texts]
    counts = np.array([len(w) for w in each], "i8")
    words = np.concatenate([np.empty(0, "u8"), *each])
    hashes = np.zeros(len(words), "u8")
    if len(words) >= SHINGLE:
        n = len(words) - SHINGLE + 1
        total = np.zeros(n, "u8")
        for i in range(SHINGLE):
            total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
        hashes[:n] = _mix(total) | np.uint64(1)
        ends = np.cumsum(counts)
        for back in range(1, SHINGLE):
            hashes[ends[counts >= back] - back] = 0
    return hashes, counts


def compact_windows(hashes: np.ndarray, seed: int, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(l, c, r) of each node of the hashes' Cartesian tree that spans at least ``width`` shingles.

    Every run of at least ``width`` shingles between l and r that holds c has its smallest hash, under
    ``seed``, at c. Only the minima of sliding windows can span so much, so the tree is built from these
    alone. Zeros are smaller than all and so keep texts apart. Of equal hashes the first is the smallest.
    """
    n = len(hashes)
    if n < width:
        return (np.empty(0, "i8"),) * 3
    place = np.arange(n, dtype="u8")
    order = (_mix(hashes ^ np.uint64(seed * 0x632BE59BD9B4E019 % (1 << 64))) >> np.uint64(_PLACE) | np.uint64(1)) << np.uint64(_PLACE)
    order = np.where(hashes == 0, np.uint64(0), order) | place
    padded = np.full(-(-n // width) * width, np.iinfo("u8").max, "u8")
    padded[:n] = order
    blocks = padded.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    lowest = np.minimum(behind[: n - width + 1], ahead[width - 1 : n])
    nodes = lowest[np.flatnonzero(np.diff(lowest, prepend=np.uint64(0)) | (np.arange(len(lowest)) == 0))]
    at = (nodes & np.uint64((1 << _PLACE) - 1)).astype("i8")
    left, right = np.zeros(len(at), "i8"), np.full(len(at), n - 1, "i8")
    stack: list[int] = []
    values, places = nodes.tolist(), at.tolist()
    for i, value in enumerate(values):
        while stack and values[stack[-1]] > value:
            right[stack.pop()] = places[i] - 1
        if stack:
            left[i] = places[stack[-1]] + 1
        stack.append(i)
    real = hashes[at] != 0
    return left[real], at[real], right[real]


def _emit(held: list[np.ndarray]) -> pa.RecordBatch:
    """One row per key, the smallest document's window; the windows of others are listed in ``more``. Empties ``held``."""
    rows = np.concatenate(held, 1)
    held.clear()
    order = np.lexsort((rows[2], rows[1], rows[0]))
    for row in rows:
        row[:] = row[order]
    first = np.flatnonzero(np.diff(rows[0], prepend=rows[0][0] - 1))
    count = np.diff(np.append(first, rows.shape[1]))
    rest = np.ones(rows.shape[1], bool)
    rest[first] = False
    doc, place, right = (row[rest] for row in rows[1:])
    windows = pa.StructArray.from_arrays([pa.array(doc), pa.array(place), pa.array(right.astype("i4"))], fields=list(_WINDOW))
    offsets = pa.array(np.concatenate([[0], np.cumsum(count - 1)]).astype("i4"), mask=np.append(count == 1, False))
    key, doc, place, right = (row[first] for row in rows)
    columns = [pa.array(key), pa.array(doc), pa.array(place), pa.array(right.astype("i4")), pa.ListArray.from_arrays(offsets, windows)]
    return pa.RecordBatch.from_arrays(columns, ["key", "doc", "lc", "r", "more"])


def run_hashes(shingles: np.ndarray) -> np.ndarray:
    """The hash of the two shingles that follow each other from each word on, zero where the text ends before."""
    runs = np.zeros(len(shingles), "u8")
    if len(shingles) > SHINGLE:
        one, two = shingles[:-SHINGLE], shingles[SHINGLE:]
        whole = (one != 0) & (shingles[1 : 1 - SHINGLE] != 0) & (two != 0)
        runs[:-SHINGLE] = np.where(whole, _mix(one * np.uint64(0x9E3779B97F4A7C15) + two) | np.uint64(1), np.uint64(0))
    return runs


def _find_windows(docs: DataFrame, key: str, text: str) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for ids, texts in text_batches(batches, _BATCH_BYTES):
            shingles, counts = shingle_hashes(texts)
            owner, start = np.repeat(ids.to_numpy(zero_copy_only=False), counts), np.repeat(np.cumsum(counts) - counts, counts)
            runs = run_hashes(shingles)
            left, at, right = compact_windows(runs, 1, _NEAR)
            held.append(np.stack([_mix(runs[at]).view("i8"), owner[at], (at - start[at] << 32) + left - start[at], right - start[at]]))
            size += len(at)
            if size >= _HOLD:
                yield _emit(held)
                size = 0
        if size:
            yield _emit(held)

    fields = "key long, doc long, lc long, r int, more array<struct<doc: long, lc: long, r: int>>"
    return docs.where(F.col(key).isNotNull()).select(F.col(key).cast("long"), text).mapInArrow(run, fields)


def _packed(hashes: np.ndarray) -> bytes:
    """The top three bytes of each hash, enough to compare the few thousand shingles of two stretches."""
    return np.ascontiguousarray(hashes.view("u1").reshape(-1, 8)[:, 5:]).tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    out = np.zeros((len(packed) // 3, 4), "u1")
    out[:, :3] = np.frombuffer(packed, "u1").reshape(-1, 3)
    return out.view("u4").ravel()


def _best_run(match: np.ndarray, cost: int) -> tuple[int, int]:
    """The run (start, end) that gains most when a match counts 1 and a miss takes ``cost``."""
    total = np.cumsum(np.concatenate([[0], np.where(match, 1, -cost)]))
    low = np.minimum.accumulate(total)
    end = int(np.argmax(total - low))
    return int(np.argmin(total[: end + 1])), end


def alike_runs(mine: np.ndarray, theirs: np.ndarray, width: int, similarity: float) -> list[tuple[int, int, float]]:
    """(start, end, similarity) of the runs of at least ``width`` shingles whose set is alike one of the other list.

    A run that is not alike as a whole is cut where the other list's best run for it ends, or else searched
    again with dearer misses, so that an alike part of it is still found.
    """
    found, match = [], np.isin(mine, theirs)
    parts = [(0, len(mine), 4)]
    while parts:
        low, high, cost = parts.pop()
        if match[low:high].sum() * (cost + 1) <= cost * width:
            continue  # no run of that width can gain
        start, end = (low + x for x in _best_run(match[low:high], cost))
        parts += [(low, start, cost), (end, high, cost)]
        if end - start < width:
            continue
        a, b = _best_run(np.isin(theirs, mine[start:end]), cost)
        one, two = np.unique(mine[start:end]), np.unique(theirs[a:b])
        common = len(np.intersect1d(one, two, assume_unique=True))
        alike = common / (len(one) + len(two) - common)
        if alike >= similarity and b - a >= width:
            found.append((start, end, alike))
            continue
        left, right = (start + x for x in _best_run(np.isin(mine[start:end], theirs[a:b]), cost))
        if right - left < end - start:
            parts += [(start, left, cost), (left, right, cost), (right, end, cost)]
        elif cost <= end - start:
            parts.append((start, end, 2 * cost))
    return found


def repeated_passages(docs: DataFrame, words: int = 50, similarity: float = 0.8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per repeated passage: key, start_word, end_word (exclusive), source_id and similarity.

    A passage has at least ``words`` words, and its five-word shingles have a Jaccard similarity of at least
    ``similarity`` with a passage of the document ``source_id``, whose key is smaller. So the first document
    with a passage is never listed for it. Words are lower-case runs between white space. A passage that lies
    within another one of its document is not listed.

    A changed word costs five shingles on either side, so passages of 50 words that are alike by 0.8 have 24
    successive words in common, and of these the ten with the smallest hash. Each document is compared with the
    first one that has those ten words. Where no passage is found so, it is compared with the last earlier one too,
    and with the first and the last that have two such runs close to each other. So the comparisons grow with the documents,
    not with the pairs of them that share a phrase.

    Rows with a null key take no part, and rows that share a key count as versions of one document; a null or
    short text has no passages.
    """
    spark = docs.sparkSession
    work_root(spark)
    width = words - SHINGLE + 1
    windows = _find_windows(docs, key, text)

    # Each key's first window; the others link to it.
    first = F.first(F.struct("doc", "lc", "r")).over(Window.partitionBy("key").orderBy("doc", "lc"))
    own = F.array(F.struct("doc", "lc", "r"))
    shared = (
        windows.withColumn("to", first)
        .where("more IS NOT NULL OR doc <> to.doc")
        .select("key", "to", F.explode(F.when(F.col("more").isNull(), own).otherwise(F.concat(own, "more"))).alias("w"))
        .where("w.doc <> to.doc")
        .checkpoint()
    )

    def place(side: str) -> list[Column]:
        at = F.shiftright(f"{side}.lc", 32)
        return [F.col(f"{side}.doc").alias("doc"), at.alias("at"), F.expr(f"{side}.lc & 4294967295").alias("l"), F.col(f"{side}.r").cast("long").alias("r")]

    def compare(links: DataFrame) -> DataFrame:
        return _compare(docs, _stretches(links), width, similarity, key, text)

    found = compare(shared.select(F.struct(*place("w")).alias("w"), F.struct(*place("to")).alias("to")))

    # Windows with a third document to their key; ``seek`` where no passage is found yet, ``hold`` where no exact copy is.
    crowded = shared.groupBy("key").agg(F.min("w.doc").alias("low"), F.max("w.doc").alias("high")).where("low < high").select("key")
    rows = shared.select("key", *place("w"), F.lit(True).alias("later")).union(shared.select("key", *place("to"), F.lit(False)).distinct())
    spans = found.groupBy(F.col(key).alias("doc")).agg(F.collect_list(F.struct("start_word", "end_word", "similarity")).alias("spans"))
    marked = rows.join(crowded, "key").join(spans, "doc", "left").select(
        "key", "doc", "at",
        # Runs this close to each other can lie in one passage.
        (F.col("at") - width).alias("l"), (F.col("at") + width).alias("r"),
        (F.col("later") & ~_covered("spans", "at", "at")).alias("seek"),
        (~_covered(F.filter("spans", lambda s: s["similarity"] == 1), "at", "at")).alias("hold"),
    )
    wanted = marked.where("seek").select("key").distinct()
    alone = marked.where("seek OR hold").join(wanted, "key").checkpoint()
    by_doc = alone.groupBy("doc").agg(F.collect_list(F.struct("key", "at", "l", "r", "seek", "hold")).alias("w"))
    fields = "set long, doc long, at long, first long, last long, l long, r long, hash int, seek boolean, hold boolean"
    pairs = by_doc.mapInArrow(lambda batches: _window_sets(batches, width, 2), fields).where("seek OR hold")
    sets = pairs.select("set", "doc", "at", "first", "last", "seek", "hold").union(alone.select("key", "doc", "at", "at", "at", "seek", "hold"))
    earlier = Window.partitionBy("set").orderBy("doc").rangeBetween(Window.unboundedPreceding, -1)
    whole = F.struct("doc", "at", F.col("first").alias("l"), F.col("last").alias("r"))
    holder = F.when(F.col("hold"), whole)
    ends = F.array(F.min(holder).over(earlier), F.max(holder).over(earlier))
    links = sets.select("seek", whole.alias("w"), ends.alias("ends")).where("seek").select("w", F.explode(F.array_distinct("ends")).alias("to"))
    found = found.union(compare(links.where("to IS NOT NULL")))

    before = Window.partitionBy(key).orderBy("start_word", F.desc("end_word"), "source_id").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end_word").over(before), F.lit(0))
    return found.withColumn("_reached", reached).where(F.col("end_word") > F.col("_reached")).drop("_reached")


def _covered(spans: str | Column, first: str, last: str) -> Column:
    """Whether one of the spans holds both places, the earlier one given first."""
    held = F.exists(spans, lambda s: (s["start_word"] <= F.col(first)) & (F.col(last) < s["end_word"]))
    return F.coalesce(held, F.lit(False))


def _window_sets(batches: Iterable[pa.RecordBatch], width: int, size: int) -> Iterator[pa.RecordBatch]:
    """Per document, the stretches on which ``size`` hash functions keep their minima.

    Windows are sorted by the place of their minimum, so those that can join a stretch are neighbours.
    """
    for batch in batches:
        for doc, windows in zip(batch.column("doc").to_pylist(), batch.column("w")):
            columns = [x.to_numpy(zero_copy_only=False) for x in windows.values.flatten()]
            order = np.argsort(columns[1], kind="stable")
            name, at, left, right, seek, hold = (x[order] for x in columns)
            function = name & 15
            for start in range(0, len(name), _BLOCK):
                one = np.arange(start, min(start + _BLOCK, len(name)))  # the window whose minimum stands for the stretch
                one = one[right[one] - left[one] >= width - 1]
                low, high, first, last, end = left[one], right[one], at[one], at[one], one
                title, bits, seeks, holds = _mix(name[one].view("u8")), 1 << function[one], seek[one], hold[one]
                for _ in range(size - 1):
                    begin = np.searchsorted(at, low)
                    count = np.searchsorted(at, high, "right") - begin
                    i = np.repeat(np.arange(len(one)), count)
                    j = np.arange(len(i)) + np.repeat(begin - np.cumsum(count) + count, count)
                    a, b, x, y = np.maximum(low[i], left[j]), np.minimum(high[i], right[j]), np.minimum(first[i], at[j]), np.maximum(last[i], at[j])
                    fits = np.flatnonzero((function[j] > function[end[i]]) & (b - a >= width - 1) & (a <= x) & (y <= b))
                    low, high, first, last, i, end = a[fits], b[fits], x[fits], y[fits], i[fits], j[fits]
                    title, bits = _mix(title[i] + name[end].view("u8")), bits[i] | 1 << function[end]
                    one, seeks, holds = one[i], seeks[i] | seek[end], holds[i] | hold[end]
                columns = [title.view("i8"), np.full(len(one), doc), at[one], first, last, low, high, bits.astype("i4"), seeks, holds]
                names = ["set", "doc", "at", "first", "last", "l", "r", "hash", "seek", "hold"]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names)


def _stretches(links: DataFrame) -> DataFrame:
    """The stretches a to b of ``doc`` and x to y of ``source`` around a run of words that both windows of a link have."""
    at, to = F.col("w.at"), F.col("to.at")
    before = F.least(at - F.col("w.l"), to - F.col("to.l")) + _MARGIN
    after = F.least(F.col("w.r") - at, F.col("to.r") - to) + _MARGIN
    return links.select(
        F.col("w.doc").alias("doc"), F.col("to.doc").alias("source"),
        F.greatest(at - before, F.lit(0)).alias("a"), (at + after).alias("b"), F.greatest(to - before, F.lit(0)).alias("x"), (to + after).alias("y"),
    )


def _compare(docs: DataFrame, links: DataFrame, width: int, similarity: float, key: str, text: str) -> DataFrame:
    """The passages found by comparing linked stretches."""
    spark = docs.sparkSession

    # Overlapping stretches of one pair of documents become one candidate.
    along = Window.partitionBy("doc", "source").orderBy("a", "b")
    fresh = (F.col("a") > F.coalesce(F.max("b").over(along.rowsBetween(Window.unboundedPreceding, -1)), F.lit(-1))).cast("int")
    spans = links.withColumn("fresh", fresh).withColumn("part", F.sum("fresh").over(along.rowsBetween(Window.unboundedPreceding, 0)))
    down, up = (lambda c: F.floor(c / _STEP).cast("int")), (lambda c: F.floor(c / _STEP).cast("int") + 1)
    candidates = (
        spans.groupBy("doc", "source", "part")
        .agg(down(F.min("a")).alias("a"), up(F.max("b")).alias("b"), down(F.min("x")).alias("x"), up(F.max("y")).alias("y"))
        .drop("part")
        .distinct()
        .checkpoint()
    )

    # The shingles of each stretch that a candidate names, once for all that name it.
    asked = candidates.select("doc", "a", "b").union(candidates.select("source", "x", "y")).distinct()
    wanted = asked.groupBy("doc").agg(F.collect_list(F.struct("a", "b")).alias("parts"))
    texts = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text")).join(wanted, "doc")
    folder = new_folder(spark, "passages")
    texts.mapInArrow(_slices, "doc long, a int, b int, shingles binary").write.option("compression", "zstd").parquet(folder)
    stored = spark.read.parquet(folder)
    pairs = candidates.join(stored, ["doc", "a", "b"]).join(
        stored.select(F.col("doc").alias("source"), F.col("a").alias("x"), F.col("b").alias("y"), F.col("shingles").alias("others")),
        ["source", "x", "y"],
    )

    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, _COMPARED) for whole in batches for at in range(0, whole.num_rows, _COMPARED)):
            rows = []
            for doc, source, a, mine, theirs in zip(*(batch.column(i).to_pylist() for i in range(5))):
                for start, end, alike in alike_runs(_unpacked(mine), _unpacked(theirs), width, similarity):
                    rows.append((doc, a * _STEP + start, a * _STEP + end + SHINGLE - 1, source, alike))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.float64()))],
                    [key, "start_word", "end_word", "source_id", "similarity"],
                )

    found = pairs.select("doc", "source", "a", "shingles", "others").mapInArrow(
        verify, f"`{key}` long, start_word int, end_word int, source_id long, similarity double"
    )
    return found.distinct().checkpoint()


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc, text, parts in zip(batch.column("doc").to_pylist(), batch.column("text"), batch.column("parts")):
            shingles, _ = shingle_hashes([text.as_py() or ""])
            whole = shingles[: max(0, len(shingles) - SHINGLE + 1)]
            a, b = (np.array([p[c] for p in parts.as_py()]) for c in ("a", "b"))
            cut = [_packed(whole[i * _STEP : j * _STEP]) for i, j in zip(a, b)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([doc] * len(a), pa.int64()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(cut, pa.binary())],
                ["doc", "a", "b", "shingles"],
            )


def remove_passages(docs: DataFrame, passages: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with the listed passages cut out of their texts; the columns and all rows stay."""
    spans = passages.groupBy(key).agg(F.collect_list(F.struct("start_word", "end_word")).alias("_spans"))

    @F.pandas_udf("string")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.Series:
        forget()
        pairs = ((t, [(s["start_word"], s["end_word"]) for s in (part if part is not None else ())]) for t, part in zip(texts, spans))
        return pd.Series([None if t is None else without_words(t, part) for t, part in pairs], dtype=object)

    names = docs.columns
    marked = docs.join(spans.withColumnRenamed(key, "_key"), F.col(key) == F.col("_key"), "left")
    changed = F.when(F.col("_spans").isNotNull(), cut(text, "_spans")).otherwise(F.col(text))
    return marked.withColumn(text, changed).select(*names)


def without_words(text: str, spans: list[tuple[int, int]]) -> str:
    """The text without the words of the spans and the white space after them."""
    starts = [m.start() for m in _WORDS.finditer(text)] + [len(text)]
    parts, at = [], 0
    for start, end in sorted(spans):
        start, end = starts[min(start, len(starts) - 1)], starts[min(end, len(starts) - 1)]
        if start > at:
            parts.append(text[at:start])
        at = max(at, end)
    return "".join([*parts, text[at:]])
