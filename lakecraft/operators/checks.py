"""Cheap whole-table checks that need no shuffle.

``fingerprint`` is an order-free digest of a table as a multiset of rows:
the row count and the sum of a 64-bit hash of every row, summed as a
decimal so it cannot overflow. Two tables with equal fingerprints hold the
same rows with overwhelming probability; computing it is one aggregate
combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fingerprint(df: DataFrame) -> tuple[int, int]:
    """(row count, sum of per-row 64-bit hashes) of ``df``."""
    h = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]).cast("decimal(38,0)")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.sum(h).alias("s")).first()
    return int(row["n"]), int(row["s"] or 0)


def assert_same_rows(got: DataFrame, want: DataFrame, what: str) -> None:
    """Raise unless ``got`` and ``want`` hold the same multiset of rows (by fingerprint)."""
    a, b = fingerprint(got.select(*want.columns)), fingerprint(want)
    if a != b:
        raise AssertionError(f"{what}: rows differ (count and hash sum {a} vs {b})")
