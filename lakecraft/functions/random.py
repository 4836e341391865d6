"""Reproducible randomness keyed on values (row content or row position), not on partitioning.

``rand(seed)`` depends on how rows are split into partitions; these draws
depend only on the seed and the values they are keyed on, so a job gives
the same answer on any cluster layout and after any task retry.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_POW_53 = float(1 << 53)


def draw(seed: int, *keys: Column | str) -> Column:
    """A 64-bit hash of the seed and the keys (a signed BIGINT)."""
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), *cols)


def uniform(seed: int, *keys: Column | str) -> Column:
    """A uniform DOUBLE in [0, 1) derived from ``draw``."""
    return F.shiftrightunsigned(draw(seed, *keys), 11).cast("double") / F.lit(_TWO_POW_53)


def uniform_int(seed: int, low: int, high: int, *keys: Column | str) -> Column:
    """A uniform INT in [low, high] derived from ``draw``."""
    span = high - low + 1
    return (F.lit(low) + F.floor(uniform(seed, *keys) * F.lit(span))).cast("int")
