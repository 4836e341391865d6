"""Running a function over whole texts in Arrow batches of a bounded number of bytes."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

BATCH_BYTES = 4 << 20
SEGMENT_CHARS = 1 << 20
BATCH_PIECE_BYTES = 1 << 16

# White space as tokenizers see it; Python also counts the separators 1C to 1F.
_BLANK, _FULL = r"[^\S\x1c-\x1f]", r"[\S\x1c-\x1f]"
_PIECE = re.compile(rf"{_BLANK}*{_FULL}+|{_BLANK}+")
_CUT = re.compile(rf"(?<={_FULL})(?={_BLANK})")


# The longest piece that is worth remembering; longer ones, as in scripts without spaces, hardly ever come again.
_LONGEST = 40


class _Worker:
    """What this Python worker remembers between tasks: one thing, and whether the present task asked for it."""

    name, held, asked = None, None, False


def kept(build: Callable, *args):
    """``build(*args)``, remembered in this worker until a task needs something else.

    Workers outlive their tasks. If each stage left its memory behind, they would add up.
    """
    name = build.__module__, build.__qualname__, args
    if _Worker.name != name:
        forget()
        _Worker.name, _Worker.held = name, build(*args)
    _Worker.asked = True
    return _Worker.held


def forget() -> None:
    """Drop what this worker remembers."""
    _Worker.name = _Worker.held = None


def map_texts(
    docs: DataFrame,
    make: Callable[[], Callable[[list[str] | pa.Array], list]],
    fields: str,
    key: str = "doc_id",
    text: str = "text",
    size: int = BATCH_BYTES,
    arrays: bool = False,
) -> DataFrame:
    """For each row its key and the columns ``fields`` (DDL) that ``make()(texts)`` gives; a null text is empty.

    ``make`` runs once per task. The function it returns gets texts of about ``size`` bytes at a time,
    one longer text alone, and returns one sequence per field. The texts come as a list, or with ``arrays`` as
    an Arrow array.
    """
    schema = T.StructType([T.StructField(key, docs.schema[key].dataType), *T.StructType.fromDDL(fields)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _Worker.asked = False
        work, target = make(), to_arrow_schema(schema)
        if not _Worker.asked:
            forget()
        for keys, texts in (text_arrays if arrays else text_batches)(batches, size):
            columns = [pa.array(c, f.type) for c, f in zip(work(texts), list(target)[1:])]
            yield pa.RecordBatch.from_arrays([keys.cast(target[0].type), *columns], schema=target)

    return docs.select(key, text).mapInArrow(run, schema)


def text_batches(batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES) -> Iterator[tuple[pa.Array, list[str]]]:
    """Keys and texts of (key, text) batches, about ``size`` bytes at a time."""
    return ((keys, texts.to_pylist()) for keys, texts in text_arrays(batches, size))


def text_arrays(batches: Iterable[pa.RecordBatch], size: int = BATCH_BYTES) -> Iterator[tuple[pa.Array, pa.Array]]:
    """Keys and texts of (key, text) batches as Arrow arrays, a null text as an empty one."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False).astype("int64"))
        start = 0
        while start < len(ends):
            base = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, base + size, "right")))
            part = batch.slice(start, stop - start)
            yield part.column(0), pc.fill_null(part.column(1), "")
            start = stop


def segments(text: str) -> Iterator[str]:
    """The text in parts of about SEGMENT_CHARS, cut only before white space that follows other text."""
    start = 0
    while len(text) - start > SEGMENT_CHARS and (cut := _CUT.search(text, start + SEGMENT_CHARS)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


class PieceMemo:
    """Encodes texts piece by piece, each distinct piece once while it is remembered.

    A piece is white space and the word after it. Tokenizers whose split patterns never join a word
    with white space after it give the same tokens for the pieces as for the whole text.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], limit: int = 600_000):
        self._encode, self._limit, self._known = encode, limit, {}

    def __call__(self, text: str) -> Iterator[list]:
        """For each segment of the text, what its pieces encode to."""
        for segment in segments(text):
            yield from self._looked_up([_PIECE.findall(segment)])

    def many(self, texts: list[str]) -> Iterator[list]:
        """For each text what its pieces encode to; new pieces of all of them are encoded together."""
        start = 0
        while start < len(texts):
            stop, size = start + 1, len(texts[start])
            while stop < len(texts) and size + len(texts[stop]) <= SEGMENT_CHARS:
                size += len(texts[stop])
                stop += 1
            if size <= SEGMENT_CHARS:
                yield from self._looked_up([_PIECE.findall(t) for t in texts[start:stop]])
            else:
                yield [x for part in self(texts[start]) for x in part]
            start = stop

    def _looked_up(self, parts: list[list[str]]) -> Iterator[list]:
        if new := set().union(*parts).difference(self._known):
            if len(self._known) + len(new) > self._limit:
                self._known.clear()
                new = set().union(*parts)
            for batch in balanced(new):
                self._known.update(zip(batch, self._encode(batch)))
        for pieces in parts:
            yield list(map(self._known.__getitem__, pieces))
        for piece in new:
            if len(piece) > _LONGEST:
                del self._known[piece]


def balanced(pieces: Iterable[str]) -> Iterator[list[str]]:
    """The pieces in lists of about BATCH_PIECE_BYTES characters."""
    batch, size = [], 0
    for piece in pieces:
        batch.append(piece)
        size += len(piece)
        if size >= BATCH_PIECE_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
