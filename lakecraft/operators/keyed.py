"""Keyed tables from write logs: last write wins, versioned cells.

A snapshot is a ``max_by`` aggregate over the log: Spark combines it
map-side, so a hot key costs one partial row per task before the shuffle.
Write order is explicit, ``(ts, seq)``; file or arrival order never
decides. Value filters run after reconciling, so an overwritten write can
never satisfy a condition.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.functions.times import epoch_micros


def latest(df: DataFrame, key: Sequence[str], order: Sequence[str], values: Sequence[str]) -> DataFrame:
    """One row per ``key``: the ``values`` of the write with the greatest ``order``."""
    winner = F.max_by(F.struct(*[F.col(v) for v in values]), F.struct(*[F.col(o) for o in order]))
    return df.groupBy(*key).agg(winner.alias("_w")).select(*key, *[F.col(f"_w.{v}").alias(v) for v in values])


def declared_only(df: DataFrame, families: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Split cell puts into (accepted, rejected) by exact family name."""
    ok = F.col("family").isin(*families)
    return df.where(ok), df.where(~ok | F.col("family").isNull())


def newest_versions(
    cells: DataFrame,
    retention: Mapping[str, int],
    default: int = 1,
    name: str = "version",
) -> DataFrame:
    """Keep at most ``retention[family]`` newest versions of every cell.

    Versions are ordered by ``ts`` then ``seq``, newest first. The literal
    bound (the largest retention) lets Spark cut each cell to that many rows
    on the map side, before the shuffle.
    """
    bound = max([default, *retention.values()])
    w = Window.partitionBy("row_key", "family", "qualifier").orderBy(F.desc("ts"), F.desc("seq"))
    keep = _retention_of(retention, default)
    ranked = cells.withColumn(name, F.row_number().over(w)).where(F.col(name) <= bound)
    return ranked.where(F.col(name) <= keep)


def _retention_of(retention: Mapping[str, int], default: int) -> Column:
    out = F.lit(default)
    for fam, n in retention.items():
        out = F.when(F.col("family") == fam, F.lit(int(n))).otherwise(out)
    return out


def to_cells(df: DataFrame, key: str, fields: Mapping[str, str], ts: str, seq: str) -> DataFrame:
    """Unpivot row writes into cells: one per non-NULL field, values as text.

    ``fields`` maps a column to its family; the qualifier is empty. ``ts``
    becomes epoch milliseconds, rounded down.
    """
    stack = F.explode(
        F.array(
            *[
                F.struct(F.lit(fam).alias("family"), F.col(c).cast("string").alias("value"))
                for c, fam in fields.items()
            ]
        )
    )
    millis = F.floor(epoch_micros(F.col(ts).cast("timestamp_ntz")) / F.lit(1000)).cast("long")
    return (
        df.select(
            F.col(key).cast("string").alias("row_key"),
            millis.alias("ts"),
            F.col(seq).alias("seq"),
            stack.alias("_c"),
        )
        .where(F.col("_c.value").isNotNull())
        .select("row_key", F.col("_c.family").alias("family"), F.lit("").alias("qualifier"), "ts", "seq", F.col("_c.value").alias("value"))
    )
