"""Gap-free row numbers over a global or per-group order, without one-task windows.

``row_number() OVER (ORDER BY ...)`` moves every row into a single task, and
``PARTITION BY g`` moves a whole hot group into one. Here the rows are range
partitioned and sorted across all tasks instead, checkpointed so that the
numbering pass and the counting pass see the same partitions, and each row's
number is its offset within its sorted partition plus the count of earlier
rows, taken from a table with one row per (partition, group) run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.workspace import work_root

_INDEX_MASK = (1 << 33) - 1


def _as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def number_rows(
    df: DataFrame,
    order: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add ``name`` = 1, 2, ... in ``order`` within each ``partition_by`` group.

    Rows equal under the order are numbered in an arbitrary but fixed way.
    NULL group keys form their own group.
    """
    return number_rows_with_counts(df, order, partition_by, name)[0]


def number_rows_with_counts(
    df: DataFrame,
    order: Sequence[Column | str],
    partition_by: Sequence[str] = (),
    name: str = "position",
) -> tuple[DataFrame, DataFrame]:
    """``number_rows``, plus each group's row count ``n`` (from the per-partition counts)."""
    work_root(df.sparkSession)
    groups = list(partition_by)
    sort_keys = [F.col(g).asc_nulls_first() for g in groups] + [_as_col(o) for o in order]
    marked = (
        df.sort(*sort_keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_idx", F.monotonically_increasing_id().bitwiseAND(F.lit(_INDEX_MASK)))
    )
    stable = marked.checkpoint(eager=True)

    # One row per (partition, group) run, stored once: later uses never re-read the rows.
    runs = stable.groupBy("_pid", *groups).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_first")
    ).checkpoint(eager=True)
    counts = runs.groupBy(*groups).agg(F.sum("_n").alias("n"))
    earlier = Window.partitionBy(*groups).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    ) if groups else Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    runs = runs.select(
        F.col("_pid").alias("_rpid"),
        *[F.col(g).alias(f"_r_{g}") for g in groups],
        "_offset",
        "_first",
    )
    if not groups:
        # One row per sorted partition: bounded by the partition count.
        runs = F.broadcast(runs)
    cond = F.col("_pid") == F.col("_rpid")
    for g in groups:
        cond = cond & F.col(g).eqNullSafe(F.col(f"_r_{g}"))
    joined = stable.join(runs, cond, "inner")
    numbered = joined.withColumn(
        name, F.col("_offset") + F.col("_idx") - F.col("_first") + F.lit(1)
    )
    return numbered.drop("_pid", "_idx", "_rpid", "_offset", "_first", *[f"_r_{g}" for g in groups]), counts
