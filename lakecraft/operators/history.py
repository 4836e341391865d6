"""Version histories from write logs: which values held from when to when.

The writes of a key are compared with their neighbours in time. A window over
a whole key would put all writes of a hot key into one task, so the writes of
keys with very many of them are cut into stretches of time. Windows run within
the stretches, and what crosses a border is looked up in a table with one row
per key and stretch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MANY_WRITES = 1_000_000
_MOST_HOT_KEYS = 10_000


def _stretches(log: DataFrame, key: str, ts: str, many: int) -> DataFrame:
    """``log`` with ``_part``: the day for keys with more than ``many`` writes, else null."""
    counts = log.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = log.count()
    # Fewer than _MOST_HOT_KEYS keys can have more than that share of all writes.
    hot = counts.where(F.col("_n") > max(many, total // _MOST_HOT_KEYS)).select(F.col(key).alias("_hot"))
    marked = log.join(F.broadcast(hot), F.col(key) == F.col("_hot"), "left")
    return marked.withColumn("_part", F.when(F.col("_hot").isNotNull(), F.to_date(ts))).drop("_hot")


def version_history(
    log: DataFrame, key: str, values: Sequence[str], ts: str, seq: str, version: str = "version",
    valid_from: str = "valid_from", valid_to: str = "valid_to", many: int = MANY_WRITES,
) -> DataFrame:
    """One row per version of a key: key, version (from 1), the values, valid_from and valid_to (null for the last).

    Of writes with equal ``ts`` the one with the greatest ``seq`` counts. A write that changes none of the
    values, null being equal to null, continues the version before it. The key and ``ts`` must not be null.
    """
    held = F.struct(*[F.col(v) for v in values])
    rows = _stretches(log.select(key, ts, seq, held.alias("_held")), key, ts, many)
    stretch = Window.partitionBy(key, "_part")
    along = stretch.orderBy(ts, seq)
    counting = rows.withColumn("_next", F.lead(ts).over(along)).where(F.col("_next").isNull() | (F.col("_next") != F.col(ts)))

    def bordered(df: DataFrame, *found: Column) -> DataFrame:
        """``df`` with columns that a window over the key's few stretches gives, joined by key and stretch."""
        parts = df.groupBy(key, "_part").agg(
            F.max_by("_held", ts).alias("_last"), F.count(F.lit(1)).alias("_count"), F.min(ts).alias("_first")
        )
        few = parts.select(F.col(key).alias("_key"), F.col("_part").alias("_of"), *found)
        return df.join(few, (F.col(key) == F.col("_key")) & F.col("_part").eqNullSafe(F.col("_of"))).drop("_key", "_of")

    parts_in_time = Window.partitionBy(key).orderBy("_part")
    # Wrapped, so that a write of nulls differs from no write.
    before = F.lag(F.struct("_last")).over(parts_in_time).alias("_earlier")
    compared = bordered(counting, before).withColumn("_before", F.coalesce(F.lag(F.struct(F.col("_held").alias("_last"))).over(along), F.col("_earlier")))
    starts = compared.where(F.col("_before").isNull() | ~F.col("_before._last").eqNullSafe(F.col("_held"))).drop("_before", "_earlier", "_next")

    offset = F.coalesce(F.sum("_count").over(parts_in_time.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset")
    later = F.lead("_first").over(parts_in_time).alias("_later")
    numbered = bordered(starts, offset, later)
    return numbered.select(
        key,
        (F.col("_offset") + F.row_number().over(along)).cast("long").alias(version),
        *[F.col("_held")[v].alias(v) for v in values],
        F.col(ts).alias(valid_from),
        F.coalesce(F.lead(ts).over(along), F.col("_later")).alias(valid_to),
    )
