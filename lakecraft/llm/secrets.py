"""Finding secrets in texts: known key shapes, and literals that are assigned to sensitive names."""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.llm.texts import forget, map_texts

#: In the order in which spans with one start are listed.
SHAPES = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 12),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
KINDS = (*SHAPES, "named", "constant")

# An assignment is found by its operator; the name stands before it, the value behind it.
_OPERATOR = re.compile(r":=|=>|[:=](?![=/:])")
_NAME = re.compile(r"[A-Za-z_][A-Za-z0-9_.-]*")
_NAME_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789_.-")
_QUOTED = re.compile(r"""(["'`])((?:(?!\1)[^\\\n]|\\.)*+)\1""")
_REFERENCE = re.compile(r"[A-Za-z_$][A-Za-z0-9_.]*+(?![^\s,;)}\]])")
_BARE = re.compile(r"""[^\s"'`,;(){}\[\]]+""")
_BLANKS = re.compile(r"[ \t]*")
# A type between a name's colon and the equals sign; what stands in brackets is taken out first.
_TYPE = re.compile(r"""[ \t]*+(?:[&*]+(?:'\w+[ \t]+)?(?:mut[ \t]+)?)?["']?[A-Za-z_][\w.]*+["'?*&]*+(?:[ \t]*+[|&][ \t]*+[A-Za-z_][\w.]*+)*+[ \t]*+""")
_BRACKETS = re.compile(r"([\[\]<>])")
_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+|[0-9]+")
_CLASSES = [re.compile(x) for x in ("[a-z]", "[A-Z]", "[0-9]", r"[^A-Za-z0-9\s]")]

#: How strongly a word in a name says that the value is secret.
NAME_WEIGHTS = {
    "password": 3, "passwd": 3, "pwd": 3, "passphrase": 3, "secret": 3, "apikey": 3, "credential": 3, "credentials": 3,
    "token": 2, "auth": 2, "private": 2, "signing": 2, "encryption": 2, "access": 1, "api": 1, "key": 1, "client": 1,
}
THRESHOLD = 5


def name_weight(name: str) -> int:
    return sum(NAME_WEIGHTS.get(part.lower(), 0) for part in _PART.findall(name))


def score_literal(name: str, literal: str) -> int:
    """How surely a literal is a secret, from the words of the name it is assigned to and from its own characters."""
    named = name_weight(name)
    if named < 2 or len(literal) < 8 or re.search(r"\s|\$\{|^[<\[].*[>\]]$|^(.)\1*$", literal):
        return 0
    return min(named, 4) + sum(bool(c.search(literal)) for c in _CLASSES) - (len(literal) < 12)


def _name_before(text: str, end: int) -> str | None:
    """The name that ends there, apart from blanks and up to two quotes or brackets."""
    while end and text[end - 1] in " \t":
        end -= 1
    for _ in range(2):
        end -= end > 0 and text[end - 1] in "\"']"
    start = end
    while start and text[start - 1] in _NAME_CHARS:
        start -= 1
    name = _NAME.search(text, start, end)
    return name and name[0]


def _is_type(part: str) -> bool:
    """Whether the text names a type once everything in brackets is taken out."""
    outside, opened = [], []
    for token in _BRACKETS.split(part):
        if token in ("[", "<"):
            opened.append(token)
        elif token == "]":
            while opened and opened.pop() != "[":
                pass
        elif token == ">" and opened:
            if opened[-1] == "<":
                opened.pop()
        elif not opened:
            outside.append(token)
    return not opened and bool(_TYPE.fullmatch("".join(outside)))


class _Covered:
    """Spans of which none lies in another, so that the last one to begin by some place also ends last."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self._starts, self._ends = [], []
        for start, end in sorted(spans):
            if not self.holds(start, end):
                self.add(start, end)

    def holds(self, start: int, end: int) -> bool:
        at = bisect_right(self._starts, start) - 1
        return at >= 0 and self._ends[at] >= end

    def add(self, start: int, end: int) -> None:
        at = to = bisect_left(self._starts, start)
        while to < len(self._starts) and self._ends[to] <= end:
            to += 1
        self._starts[at:to], self._ends[at:to] = [start], [end]


def lex_assignments(text: str) -> Iterator[tuple[str, int, int, bool]]:
    """(name, start and end of the value, is a name) for each assignment in source or configuration syntax.

    In ``name: type = value`` the value belongs to the name before the type.
    """
    typed, typed_from, bare_end = None, 0, 0
    for operator in _OPERATOR.finditer(text):
        name = _name_before(text, operator.start())
        if operator[0] == "=" and typed and _is_type(text[typed_from : operator.start()]):
            name = typed
        typed, typed_from = name if operator[0] == ":" else None, operator.end()
        if not name:
            continue
        at = _BLANKS.match(text, operator.end()).end()
        if value := _QUOTED.match(text, at):
            yield name, *value.span(2), False
        elif value := _REFERENCE.match(text, at):
            yield name, *value.span(), True
        elif at < bare_end or (value := _BARE.match(text, at)):
            # Assignments inside one unquoted value, as in a=b=c, end where it ends.
            bare_end = bare_end if at < bare_end else value.end()
            yield name, at, bare_end, False


def find_spans(text: str) -> list[dict]:
    """All spans of a text by start, then kind; code points, end exclusive.

    The shapes come first and always stay. ``named`` is a literal assigned to a sensitive name;
    ``constant`` is a literal whose name is later assigned to a sensitive name. Both are listed only where
    no earlier span covers them.
    """
    spans = {
        (m.start(), m.end(), kind)
        for kind, (pattern, group, least) in SHAPES.items()
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    }
    covered = _Covered((start, end) for start, end, _ in spans)
    constants: dict[str, tuple[int, int]] = {}
    for name, start, end, is_name in lex_assignments(text):
        known = constants.get(text[start:end]) if is_name else None
        at, to = constants[name] = known or (start, end)
        if name_weight(name) < 2 or covered.holds(at, to):
            continue
        if score_literal(name, text[at:to]) >= THRESHOLD:
            spans.add((at, to, "constant" if known else "named"))
            covered.add(at, to)
    return [{"kind": k, "start": a, "end": b} for a, b, k in sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))]


def scan_secrets(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key and spans, an array of (kind, start, end); a text without secrets, or a null one, has none."""
    return map_texts(
        docs, lambda: lambda texts: [[find_spans(t) for t in texts]], "spans array<struct<kind: string, start: long, end: long>>", key, text
    )


def joined(spans: Column) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(text: str, mark: str = "[secret]") -> str:
    """The text with every span replaced; overlapping spans give one mark."""
    parts, end = [], 0
    for span in find_spans(text):
        if span["start"] >= end:
            parts += [text[end : span["start"]], mark]
        end = max(end, span["end"])
    return "".join([*parts, text[end:]])


def redact_texts(text: Column) -> Column:
    """``redact`` on a column; a null text stays null."""

    @F.pandas_udf("string")
    def run(texts: pd.Series) -> pd.Series:
        forget()
        return texts.map(redact, na_action="ignore")

    return run(text)
