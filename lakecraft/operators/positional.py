"""Pairing rows by position, and integer series.

``zip_by_position`` sets the i-th row of one input beside the i-th row of
another, like ``paste`` on two files: each side is numbered in its own
order with ``number_rows`` (no single-task window) and the two are
full-outer-joined on that number, so the longer side's extra rows get
NULLs on the other side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.operators.numbering import number_rows


def series(spark: SparkSession, first: int, last: int, name: str = "n") -> DataFrame:
    """The integers first..last inclusive, as one column."""
    return spark.range(first, last + 1).select(F.col("id").alias(name))


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Sequence[Column | str],
    right_order: Sequence[Column | str],
) -> DataFrame:
    """Rows of ``left`` and ``right`` paired by their 1-based positions.

    Output: ``position``, then the left columns, then the right columns
    (the two sides must not share column names).
    """
    ln = number_rows(left, left_order, name="_lpos")
    rn = number_rows(right, right_order, name="_rpos")
    joined = ln.join(rn, F.col("_lpos") == F.col("_rpos"), "full")
    return joined.select(
        F.coalesce("_lpos", "_rpos").alias("position"),
        *[F.col(c) for c in left.columns],
        *[F.col(c) for c in right.columns],
    )
