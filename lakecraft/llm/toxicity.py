"""Toxicity of texts: a linear-chain conditional random field marks offending words, its marginals give the score."""

from __future__ import annotations

import re
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.llm.texts import forget, map_texts, text_batches
from lakecraft.workspace import work_root

_WORD = re.compile(r"[^\W\d_]+")
_BLOCK = 128
_FIT_WORDS = 500_000
_SCORED_BYTES = 1 << 20
_LEVELS = 4


@dataclass
class ChainModel:
    """Word classes (1 to _LEVELS, by how much more often toxic texts hold the word; all others are 0) and weights."""

    classes: dict[str, int] = field(default_factory=dict)
    emission: np.ndarray = field(default_factory=lambda: np.zeros(_LEVELS + 1))
    transition: np.ndarray = field(default_factory=lambda: np.zeros((2, 2)))
    score: np.ndarray = field(default_factory=lambda: np.array([-9.0, 0.0, 0.0]))

    def word_classes(self, text: str) -> np.ndarray:
        return np.fromiter((self.classes.get(w, 0) for w in _WORD.findall(text.lower())), "u1")


def messages(classes: np.ndarray, first: np.ndarray, model: ChainModel) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Forward and backward messages (2, n) and step matrices (2, 2, n) of many texts laid end to end.

    ``first`` marks the first word of each text; its step ignores the state before, which keeps texts apart.
    The chain is cut into blocks that advance side by side: block products first, then the states at the
    block borders, then the messages within the blocks.
    """
    n = len(classes)
    blocks = -(-n // _BLOCK)
    move = np.exp(model.transition)
    move /= move.sum()
    steps = np.empty((2, 2, blocks * _BLOCK))
    steps[:] = move[:, :, None]
    steps[:, :, :n][:, :, first] = move.mean(0)[None, :, None]
    steps[:, :, n:] = 0.25
    steps[:, 1, :n] *= np.exp(model.emission)[classes]
    laid = np.ascontiguousarray(steps.reshape(2, 2, blocks, _BLOCK).transpose(3, 0, 1, 2))

    product = np.repeat(np.eye(2)[:, :, None], blocks, 2)
    for m in laid:
        product = product[:, 0, None] * m[0] + product[:, 1, None] * m[1]
        product /= product.sum((0, 1))
    left, right = np.empty((2, blocks)), np.empty((2, blocks))
    state = np.array([0.5, 0.5])
    for b in range(blocks):
        left[:, b] = state
        state = state @ product[:, :, b]
        state /= state.sum()
    state = np.array([0.5, 0.5])
    for b in reversed(range(blocks)):
        right[:, b] = state
        state = product[:, :, b] @ state
        state /= state.sum()

    forward, backward = np.empty((_BLOCK, 2, blocks)), np.empty((_BLOCK, 2, blocks))
    for t, m in enumerate(laid):
        left = left[0] * m[0] + left[1] * m[1]
        left /= left.sum(0)
        forward[t] = left
    for t in reversed(range(_BLOCK)):
        backward[t] = right
        right = laid[t][:, 0] * right[0] + laid[t][:, 1] * right[1]
        right /= right.sum(0)
    flat = [x.transpose(1, 2, 0).reshape(2, -1)[:, :n] for x in (forward, backward)]
    return flat[0], flat[1], steps[:, :, :n]


def marginals(classes: np.ndarray, first: np.ndarray, model: ChainModel) -> np.ndarray:
    """For each word the probability that it is part of a toxic span."""
    forward, backward, _ = messages(classes, first, model)
    both = forward * backward
    return both[1] / both.sum(0)


def _fit_chain(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], model: ChainModel, rounds: int = 40) -> None:
    """Maximise the likelihood of the tags by gradient steps: observed minus expected counts, summed over (classes, first, tags)."""
    seen, total, moves = np.zeros(_LEVELS + 1), np.zeros(_LEVELS + 1), np.zeros((2, 2))
    for classes, first, tags in parts:
        inner = np.flatnonzero(~first)
        seen += np.bincount(classes, weights=tags, minlength=_LEVELS + 1)
        total += np.bincount(classes, minlength=_LEVELS + 1)
        moves += np.bincount(2 * tags[inner - 1] + tags[inner], minlength=4).reshape(2, 2)
    for _ in range(rounds):
        expected, pairs = np.zeros(_LEVELS + 1), np.zeros((2, 2))
        for classes, first, _ in parts:
            inner = np.flatnonzero(~first)
            forward, backward, steps = messages(classes, first, model)
            both = forward * backward
            expected += np.bincount(classes, weights=both[1] / both.sum(0), minlength=_LEVELS + 1)
            each = forward[:, None, inner - 1] * steps[:, :, inner] * backward[None, :, inner]
            pairs += (each / each.sum((0, 1))).sum(2)
        model.emission += 4 * (seen - expected) / np.maximum(total, 1) - 0.01 * model.emission
        model.transition += (moves - pairs) / np.maximum(moves.sum(1, keepdims=True), 1) - 0.01 * model.transition


def _summary(classes: np.ndarray, first: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Per text: 1, and the expected number of toxic words as it is and for each thousand words, both as logarithms."""
    starts = np.flatnonzero(first)
    expected = np.add.reduceat(toxic, starts)
    length = np.diff(np.append(starts, len(classes)))
    return np.stack([np.ones(len(starts)), np.log(expected + 0.01), np.log(expected / length + 1e-4)], 1)


def _fit_score(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w)), x.T @ (y - p) - 0.1 * w)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = 20_000, max_chains: int = 1_000) -> ChainModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, toxic) name.

    The word classes come from at most ``max_docs`` texts; the weights from at most ``max_chains`` of them.
    Both samples are chosen by a hash of doc_id from the labels alone, so that no other text is moved. A word of a
    toxic text whose class is not 0 counts as a toxic token. Words in fewer than one of 400 toxic texts, or in
    fewer than three, say too little to have a class. Without a toxic and a clean text nothing is learned and no
    text is toxic.
    """
    work_root(docs.sparkSession)
    order = [F.xxhash64("doc_id"), "doc_id"]
    ids = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic")
    chosen = ids.orderBy(*order).limit(max_docs).checkpoint()
    texts = docs.select("doc_id", "text")
    sample = texts.join(F.broadcast(chosen.select("doc_id")), "doc_id")  # bounded by max_docs
    words = map_texts(sample, lambda: lambda texts: [[list(set(_WORD.findall(t.lower()))) for t in texts]], "words array<string>")
    counts = chosen.agg(F.sum("toxic"), F.count("*")).first()
    model = ChainModel()
    toxic, clean = counts[0] or 0, counts[1] - (counts[0] or 0)
    if not toxic or not clean:
        return model
    # A standard deviation less than was counted, so that rare words need better evidence.
    ratio = ((F.col("bad") - F.sqrt("bad")) / toxic) / ((F.col("n") - F.col("bad") + 0.5) / clean)
    level = F.floor(F.log2(ratio) - 2).cast("int")
    known = (
        words.join(F.broadcast(chosen), "doc_id")
        .select(F.explode("words").alias("word"), "toxic")
        .groupBy("word")
        .agg(F.sum("toxic").alias("bad"), F.count("*").alias("n"))
        .where((F.col("bad") >= max(3, toxic // 400)) & (level >= 1))
    )
    model.classes = {r["word"]: min(r["level"], _LEVELS) for r in known.select("word", level.alias("level")).collect()}

    chains = F.broadcast(chosen.orderBy(*order).limit(max_chains))  # bounded by max_chains
    rows = (
        map_texts(texts.join(chains.select("doc_id"), "doc_id"), lambda: lambda texts: [[model.word_classes(t).tobytes() for t in texts]], "classes binary")
        .join(chains, "doc_id")
        .where("length(classes) > 0")
        .orderBy("doc_id")
        .collect()
    )
    label = np.array([r["toxic"] for r in rows])
    if len(set(label.tolist())) < 2:
        return ChainModel()
    parts, at = [], 0
    while at < len(rows):
        # Texts side by side up to a bounded number of words, a longer one alone.
        to = at + 1
        size = len(rows[at]["classes"])
        while to < len(rows) and size + len(rows[to]["classes"]) <= _FIT_WORDS:
            size += len(rows[to]["classes"])
            to += 1
        sequences = [np.frombuffer(r["classes"], "u1") for r in rows[at:to]]
        classes, lengths = np.concatenate(sequences), [len(s) for s in sequences]
        parts.append((classes, _first(lengths), ((classes > 0) & (np.repeat(label[at:to], lengths) == 1)).astype(int)))
        at = to
    _fit_chain(parts, model)
    model.score = _fit_score(np.concatenate([_summary(classes, first, marginals(classes, first, model)) for classes, first, _ in parts]), label)
    return model


def _first(lengths: list[int]) -> np.ndarray:
    first = np.zeros(sum(lengths), bool)
    first[np.cumsum([0, *lengths[:-1]])] = True
    return first


def _score_texts(texts: list[str], model: ChainModel) -> tuple[np.ndarray, np.ndarray, list[int]]:
    """Each text's score, each word's marginal, and each text's number of words (1 for a text without any)."""
    sequences = [model.word_classes(t) for t in texts]
    lengths = [max(1, len(s)) for s in sequences]
    classes = np.concatenate([s if len(s) else np.zeros(1, "u1") for s in sequences])
    first = _first(lengths)
    toxic = marginals(classes, first, model)
    return 1 / (1 + np.exp(-_summary(classes, first, toxic) @ model.score)), toxic, lengths


def without_toxic(docs: DataFrame, model: ChainModel, text: str = "text") -> DataFrame:
    """The rows whose text is not predicted toxic, with all their columns; null texts stay."""

    @F.pandas_udf("boolean")
    def clean(texts: pd.Series) -> pd.Series:
        forget()
        column = pa.Array.from_pandas(texts, type=pa.string())
        batch = pa.RecordBatch.from_arrays([pa.array(range(len(column))), column], ["row", "text"])
        scores = [_score_texts(part, model)[0] for _, part in text_batches([batch], _SCORED_BYTES)]
        return pd.Series(np.concatenate([*scores, []]) < 0.5)

    return docs.where(clean(text))


def score_toxicity(docs: DataFrame, model: ChainModel, spans: bool = True, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, score (0 to 1), predicted (1 from 0.5 on) and spans, the (start, end) of words more likely toxic than not.

    Offsets are code points of the whole text, end exclusive. A text without words, or a null one, scores as
    a text without toxic words.
    """

    def make():
        def work(texts: list[str]) -> list:
            score, toxic, lengths = _score_texts(texts, model)
            found: list[list[dict]] = [[] for _ in texts]
            ends = np.cumsum(lengths)
            for i in sorted(set(np.searchsorted(ends, np.flatnonzero(toxic > 0.5), "right").tolist())) if spans else ():
                marks = toxic[ends[i] - lengths[i] : ends[i]] > 0.5
                # Lower case may change a text's length, so the offsets come from the text as it is.
                found[i] = [{"start": m.start(), "end": m.end()} for m, bad in zip(_WORD.finditer(texts[i]), marks) if bad]
            return [score, (score >= 0.5).astype("i4"), found]

        return work

    return map_texts(docs, make, "score double, predicted int, spans array<struct<start: long, end: long>>", key, text, _SCORED_BYTES)


def held_out(key: Column) -> Column:
    """True for the fifth of all keys that fitting never sees."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0
