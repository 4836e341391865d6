"""Uniform, reproducible draws over rows, keyed on what the rows hold.

A row is named by a hash of its values and a number among the rows equal to
it. Draws hashed from the seed and that name do not depend on files,
partitioning or task retries, and exact copies of a row still count as the
distinct rows they are. DataFrames with columns that identify their rows can
pass those instead.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakecraft.functions.random import uniform

POSITION = ("_row_hash", "_row_copy")


def with_position(df: DataFrame) -> DataFrame:
    """Add a hash of the row's values and its number among equal rows.

    Equal rows are interchangeable, so they are counted, with partial counts
    before the shuffle, and then numbered.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return counted.select(
        *df.columns,
        F.xxhash64(*df.columns).alias(POSITION[0]),
        F.explode(F.sequence(F.lit(1).cast("long"), F.col("_copies"))).alias(POSITION[1]),
    )


def sample_n(df: DataFrame, n: int, seed: int, keys: Sequence[str] = POSITION) -> DataFrame:
    """``min(n, rows)`` rows drawn uniformly without replacement.

    The rows with the ``n`` smallest draws are returned. Instead of sending
    every task's n best rows to a single task, rows whose draw falls under
    a threshold chosen from the row count (a few standard deviations above
    n expected survivors) are kept first, so only about n rows reach the
    final top-n; if an unlucky threshold keeps fewer than needed it is
    raised and the pass repeated. The result is stored in the checkpoint
    folder, so it is computed once. ``keys`` are dropped from the output.
    """
    out_cols = [c for c in df.columns if c not in keys]
    total = df.count()
    want = min(max(n, 0), total)
    if want == 0:
        return df.select(*out_cols).limit(0)
    u = uniform(seed, *keys)
    order = [u, *[F.col(k) for k in keys]]
    p = min(1.0, (want + 10 * math.sqrt(want) + 50) / total)
    while True:
        cand = df if p >= 1.0 else df.where(u < F.lit(p))
        top = cand.orderBy(*order).limit(want).select(*out_cols).checkpoint(eager=True)
        if p >= 1.0 or top.count() == want:
            return top
        p = min(1.0, 2 * p)


def pick_per_pattern(
    df: DataFrame,
    column: str,
    patterns: Sequence[str],
    copy: Sequence[str],
    seed: int,
    keys: Sequence[str] = POSITION,
) -> DataFrame:
    """One uniformly drawn row per LIKE pattern on ``column``, in one scan.

    A row may serve several patterns; a pattern that matches nothing gives
    no row. The pick is a ``max_by`` over the draws, combined map-side, so
    only one row per pattern and task crosses the shuffle.
    """
    pats = F.array(*[F.lit(p) for p in patterns])
    matched = df.select(
        *copy, *keys, F.explode(F.filter(pats, lambda p: F.like(F.col(column), p))).alias("pattern")
    )
    draw: Column = uniform(seed, "pattern", *keys)
    picked = matched.groupBy("pattern").agg(F.max_by(F.struct(*copy), draw).alias("_pick"))
    return picked.select("pattern", *[F.col(f"_pick.{c}").alias(c) for c in copy])


def draw_choice(choices: Sequence[int], seed: int, keys: Sequence[str]) -> Column:
    """One uniform draw from ``choices`` per row (repeated entries act as weights)."""
    if not choices:
        raise ValueError("choices must not be empty")
    idx = (F.floor(uniform(seed, *keys) * F.lit(len(choices))) + 1).cast("int")
    return F.element_at(F.array(*[F.lit(int(c)) for c in choices]), idx)
