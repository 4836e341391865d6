"""Storing rows so that a filter on either of several columns skips most of the files.

Each column is cut into ranges that hold about equally many rows. The bits of
the range numbers are interleaved into one key, and files are cut along it, so
that a file covers a small part of every column. The smallest and greatest
values in the file footers then rule out most files for a filter on one
column alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BITS = 6
ROWS_PER_FILE = 1_000_000


def interleaved(numbers: Sequence[Column], bits: int) -> Column:
    """One number from the lowest ``bits`` of several, the first column's bit foremost in each step."""
    out = F.lit(0).cast("long")
    for bit in range(bits):
        for place, number in enumerate(reversed(numbers)):
            one = F.shiftright(number, bit).bitwiseAND(F.lit(1)).cast("long")
            out = out.bitwiseOR(F.shiftleft(one, bit * len(numbers) + place))
    return out


def write_clustered(df: DataFrame, path: str, by: Sequence[str], rows_per_file: int = ROWS_PER_FILE, bits: int = _BITS) -> None:
    """Write ``df`` as Parquet files of about ``rows_per_file`` rows that each hold a narrow range of every column in ``by``.

    Nulls come before all values.
    """
    shares = F.array(*[F.lit(i / 2**bits) for i in range(1, 2**bits)])
    n, *bounds = df.agg(F.count(F.lit(1)), *[F.percentile_approx(F.col(c), shares) for c in by]).first()

    def range_of(column: str, cuts: list | None) -> Column:
        passed = [F.when(F.col(column) >= F.lit(cut), 1).otherwise(0) for cut in sorted(set(cuts or []))]
        return sum(passed, F.lit(0))

    keyed = df.withColumn("_key", interleaved([range_of(c, cuts) for c, cuts in zip(by, bounds)], bits))
    files = max(1, -(-n // rows_per_file))
    # The columns break ties, so that a range with very many rows is still cut.
    keyed.repartitionByRange(files, "_key", *by).sortWithinPartitions("_key", *by).drop("_key").write.parquet(path)
