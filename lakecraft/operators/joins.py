"""Equi-joins whose hot keys are spread over many tasks.

A many-to-many join on a key with m left and n right rows emits m * n rows.
Hash partitioning puts all of them in one task; with few key values (say,
four trend labels) that is one task per label however large the cluster.
Here each key gets a grid of a x b cells sized from its own m and n: a left
row lands in one row of the grid and is copied to its b cells, a right row
lands in one column and is copied to its a cells, so every pair meets in
exactly one cell and each cell emits about ``pairs_per_task`` rows. The
per-key sizes come from a two-sided aggregate, one row per key.

Both sides are hash partitioned on (key, cell) into as many partitions as
there are cells in total. The inputs are small next to the output, so
adaptive execution would otherwise coalesce them into a few partitions and
run the whole expansion on a few cores.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    pairs_per_task: int = 2_000_000,
    max_partitions: int = 100_000,
) -> DataFrame:
    """Inner join on ``keys`` (non-NULL), with hot keys split over a task grid.

    Output columns: ``keys``, then the other left columns, then the other
    right columns; the two sides must not share other column names.
    """
    keys = list(keys)
    lm = left.groupBy(*keys).agg(F.count(F.lit(1)).alias("_m"))
    rn = right.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    cells = F.ceil(F.col("_m") * F.col("_n") / F.lit(float(pairs_per_task)))
    grid = (
        lm.join(rn, keys)
        .withColumn("_t", F.greatest(F.lit(1), cells))
        .withColumn("_a", F.greatest(F.lit(1), F.ceil(F.sqrt(F.col("_t") * F.col("_m") / F.col("_n")))).cast("int"))
        .withColumn("_b", F.greatest(F.lit(1), F.ceil(F.col("_t") / F.col("_a"))).cast("int"))
        .select(*keys, "_a", "_b")
    )
    lcols = [c for c in left.columns if c not in keys]
    rcols = [c for c in right.columns if c not in keys]
    l2 = (
        left.join(grid, keys)
        .withColumn("_ls", F.pmod(F.xxhash64(*lcols), F.col("_a")).cast("int"))
        .withColumn("_rs", F.explode(F.sequence(F.lit(0), F.col("_b") - 1)))
        .drop("_a", "_b")
    )
    r2 = (
        right.join(grid, keys)
        .withColumn("_rs", F.pmod(F.xxhash64(*rcols), F.col("_b")).cast("int"))
        .withColumn("_ls", F.explode(F.sequence(F.lit(0), F.col("_a") - 1)))
        .drop("_a", "_b")
    )
    cells_total = grid.agg(F.sum(F.col("_a") * F.col("_b")).alias("n")).first()["n"] or 1
    parts = int(min(max(cells_total, 1), max_partitions))
    on = [*keys, "_ls", "_rs"]
    joined = l2.repartition(parts, *on).join(r2.repartition(parts, *on), on)
    return joined.select(*keys, *lcols, *rcols)
