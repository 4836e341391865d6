"""Packing documents into training sequences, alike documents next to each other."""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from lakecraft.llm.texts import balanced, kept, map_texts
from lakecraft.workspace import new_folder, work_root

_DIMENSIONS, _BITS = 4, 12
# How the vocabulary's texts are split into words once they are in lower case; each word is encoded by itself.
WORD_PATTERN = r"'[sStTmMdD]|'[rR][eE]|'[vV][eE]|'[lL][lL]|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"
_REMEMBERED, _LONGEST = 500_000, 40
_BATCH_BYTES = 8 << 20  # the larger a batch, the more of its pieces are repeats
_SPACES = {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}
# Most pieces of text: a word of letters that normalisation neither joins nor takes apart, and then marks.
_PLAIN = r"^(?P<word>[A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{12F}\x{131}-\x{17F}]+)(?P<marks>[!-/:-@\[-`{-~]*)$"


def _word_tokenizer(path: str):
    """The tokenizer for words with one blank between them: without the patterns that tidy white space and find words."""
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        parts = json.load(file)
    if steps := (parts["normalizer"] or {}).get("normalizers"):
        parts["normalizer"]["normalizers"] = [s for s in steps if s != _SPACES]
    if steps := (parts["pre_tokenizer"] or {}).get("pretokenizers"):
        parts["pre_tokenizer"]["pretokenizers"] = [{"type": "WhitespaceSplit"} if s["type"] == "Split" and s["behavior"] == "Removed" else s for s in steps]
    return Tokenizer.from_str(json.dumps(parts))


class _Memo:
    """The ids of strings, 16 bits each; each distinct string is encoded once while it is remembered.

    Both are kept as Arrow arrays, which take a tenth of a dictionary's memory and are searched many at a time.
    """

    def __init__(self, encode: Callable[[pa.Array], pa.Array]):
        self._encode, self._known, self._ids = encode, pa.array([""]), pa.array([b""])

    def __call__(self, strings: pa.Array) -> pa.Array:
        coded = strings.dictionary_encode()
        place = pc.fill_null(pc.index_in(coded.dictionary, self._known), -1).to_numpy(zero_copy_only=False).copy()
        ids, missing = self._ids, place < 0
        if missing.any():
            new = coded.dictionary.filter(pa.array(missing))
            found = self._encode(new)
            place[missing] = np.arange(len(ids), len(ids) + len(new))
            ids = pa.concat_arrays([ids, found])
            # Long pieces, as in scripts without spaces, hardly ever come again.
            short, kept_before = pc.less_equal(pc.utf8_length(new), _LONGEST), 1 if len(ids) > _REMEMBERED else len(self._ids)
            self._known = pa.concat_arrays([self._known[:kept_before], new.filter(short)])
            self._ids = pa.concat_arrays([self._ids[:kept_before], found.filter(short)])
        return ids.take(pa.array(place[coded.indices.to_numpy()]))


def _binary(ids: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Binary values of 16-bit ids, given end to end and by where each begins and ends."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((2 * cuts).astype("<i4")), pa.py_buffer(ids.astype("<u2"))])


def _flat(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``_binary`` for an array that was just made, so begins at its buffers' start."""
    cuts = np.frombuffer(values.buffers()[1], "<i4", len(values) + 1) // 2
    return np.frombuffer(values.buffers()[2], "<u2", cuts[-1]) if cuts[-1] else np.zeros(0, "<u2"), cuts


class _TextEncoder:
    """Encodes Arrow arrays of texts by their distinct pieces between blanks, and these by their distinct words.

    The vocabulary's words hold no white space, so the pieces of a text have the ids of the whole text.
    """

    def __init__(self, path: str, pattern: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer, self._for_words = Tokenizer.from_file(path), _word_tokenizer(path)
        special = [regex.escape(token.content) for token in self._tokenizer.get_added_tokens_decoder().values()]
        self._split, self._joined = regex.compile(pattern).findall, regex.compile("|".join([*special, "\u0130"])).search
        if self._tokenizer.get_vocab_size() > 1 << 16:
            raise ValueError("ids are kept in 16 bits; this vocabulary is larger")
        self._ends = np.zeros(1 << 16, bool)
        self._ends[[i for word, i in self._tokenizer.get_vocab().items() if word.endswith("</w>")]] = True
        self._pieces, self._words, self._others = _Memo(self._encode_pieces), _Memo(self._encode_words), _Memo(self._encode_others)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts end to end, and the place where each text ends."""
        pieces = pc.ascii_split_whitespace(texts.cast(pa.string()))
        ids, cuts = _flat(self._pieces(pieces.flatten()))
        return ids, cuts[pieces.offsets.to_numpy()[1:]]

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        plain = pc.extract_regex(pieces, _PLAIN)
        words, marks = (pc.struct_field(plain, i) for i in range(2))
        matched = plain.is_valid()
        words, rest = pc.if_else(matched, words, ""), pc.if_else(matched, marks, pieces)
        return pc.binary_join_element_wise(self._words(words), self._others(rest), b"")

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Words of letters: in one text they cost half as much. Each ends with the only id that marks a word's end."""
        parts = []
        for part in balanced(words.to_pylist()):
            text = " ".join(part)
            ids = np.array(self._for_words.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u2")
            cuts = np.concatenate([[0], np.flatnonzero(self._ends[ids]) + 1])
            whole = len(cuts) == len(part) + 1 and cuts[-1] == len(ids) and self._split(text) == part and not self._joined(text)
            parts.append(_binary(ids, cuts) if whole else self._encode_others(pa.array(part)))
        return pa.concat_arrays(parts)

    def _encode_others(self, pieces: pa.Array) -> pa.Array:
        """Pieces of any kind, by their distinct words."""
        found = []
        for part in balanced(pieces.to_pylist()):
            # Special tokens, and characters that normalisation would put together or take apart, are left to the tokenizer.
            words = [[p] if self._joined(p) or not is_normalized("NFC", p) else self._split(p) for p in part]
            new = list(set().union(*words))
            ids = dict(zip(new, (np.array(e.ids, "<u2").tobytes() for e in self._tokenizer.encode_batch_fast(new, add_special_tokens=False))))
            found += [b"".join(map(ids.__getitem__, each)) for each in words]
        return pa.array(found, pa.binary())


@lru_cache(maxsize=1)
def _directions() -> np.ndarray:
    """For each id a random direction: summing them hashes a document's bag of ids to few dimensions."""
    return np.random.default_rng(7).standard_normal((1 << 16, _DIMENSIONS)).astype("f4")


def hilbert_keys(points: np.ndarray, bits: int = _BITS) -> np.ndarray:
    """The place along the Hilbert curve of each row of unsigned ``bits``-bit coordinates."""
    x = points.astype("u8").T.copy()
    n = len(x)
    for level in range(bits - 1, 0, -1):
        q = np.uint64(1 << level)
        low = q - np.uint64(1)
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] & np.uint64(1 << level), np.uint64((1 << level) - 1), np.uint64(0))
    x ^= turn
    key = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            key = (key << np.uint64(1)) | ((x[i] >> np.uint64(level)) & np.uint64(1))
    return key.astype("i8")


def _curve_key(ids: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The place along the curve of each document, given by all ids end to end and where each begins and ends."""
    means = np.array([_directions()[ids[a:b]].mean(0) for a, b in zip(cuts.tolist(), cuts[1:].tolist())])
    return hilbert_keys(((np.tanh(4 * means) + 1) / 2 * ((1 << _BITS) - 1)).astype("u8"))


def pack_documents(
    docs: DataFrame, path: str, length: int = 2048, end_id: int = 1, key: str = "doc_id", text: str = "text", pattern: str = WORD_PATTERN
) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` ids; only the last sequence may have room left.

    Per piece: key, start (the document's ids before it), length, ids (little-endian unsigned 32-bit),
    doc_tokens, sequence_id and offset (from 0 in the sequence). Each document is its ids by the ``tokenizers``
    file ``path``, which every worker can read, and then ``end_id``; a null or empty text is ``end_id`` alone.
    ``pattern`` finds the words that the vocabulary encodes one by one.
    Documents follow each other along a Hilbert curve through their projected bags of ids. Repeated rows and
    null keys are packed like any others.
    """
    spark = docs.sparkSession
    work_root(spark)

    def make():
        encode = kept(_TextEncoder, path, pattern)

        def work(texts: pa.Array) -> list:
            ids, ends = encode(texts)
            ids, cuts = np.insert(ids, ends, end_id), np.concatenate([[0], ends + np.arange(1, len(ends) + 1)])
            return [_binary(ids, cuts), np.diff(cuts), _curve_key(ids, cuts)]

        return work

    folder = new_folder(spark, "packing")
    encoded = map_texts(docs, make, "ids binary, doc_tokens long, place long", key, text, _BATCH_BYTES, arrays=True)
    encoded.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    encoded = spark.read.parquet(folder)

    # Where each document begins in one stream of all ids: sorted parts, their totals, and sums within each.
    order = ["place", "_row"]
    stream = encoded.select("_row", "place", "doc_tokens").sort(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    totals = stream.groupBy("_part").agg(F.sum("doc_tokens").alias("_sum"))
    starts = F.broadcast(totals.select("_part", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_start")))  # a row a partition
    within = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    begins = stream.withColumn("_begin", F.coalesce(F.sum("doc_tokens").over(within), F.lit(0))).join(starts, "_part")
    begins = begins.select("_row", (F.col("_start") + F.col("_begin")).alias("_begin"))

    cut = cut_pieces(encoded.select(key, "ids", "doc_tokens", "_row").join(begins, "_row"), length, key)
    return cut.select(key, "start", "length", "ids", "doc_tokens", "sequence_id", "offset")


def cut_pieces(rows: DataFrame, length: int, key: str) -> DataFrame:
    """Cut each document, given by ids (16-bit) and _begin, its place in the stream, where a sequence ends."""
    schema = T.StructType(
        [T.StructField(key, rows.schema[key].dataType)]
        + [T.StructField(c, T.LongType()) for c in ("start", "length", "doc_tokens", "sequence_id", "offset")]
        + [T.StructField("ids", T.BinaryType())]
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target = to_arrow_schema(schema)
        for batch in batches:
            tokens, begin = (np.asarray(batch.column(c)) for c in ("doc_tokens", "_begin"))
            count = (begin + tokens - 1) // length - begin // length + 1
            row = np.repeat(np.arange(len(count)), count)
            nth = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            sequence = begin[row] // length + nth
            at = np.maximum(begin[row], sequence * length)
            size = np.minimum(begin[row] + tokens[row], (sequence + 1) * length) - at
            start = at - begin[row]
            texts = [np.frombuffer(i.as_buffer(), "<u2") for i in batch.column("ids")]
            ids = [texts[r][s : s + n].astype("<u4").tobytes() for r, s, n in zip(row.tolist(), start.tolist(), size.tolist())]
            whole = batch.column(key).take(pa.array(row)).cast(target[0].type)
            columns = [start, size, tokens[row], sequence, at - sequence * length]
            yield pa.RecordBatch.from_arrays([whole, *map(pa.array, columns), pa.array(ids, pa.binary())], schema=target)

    return rows.select(key, "ids", "doc_tokens", "_begin").mapInArrow(run, schema)
