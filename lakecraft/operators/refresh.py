"""Keeping a table of daily totals current while rows keep arriving late.

Each batch of new rows is first summed up and stored by itself. Then only the
days that it touches are built anew, from the stored sums of all applied
batches, and swapped in by a dynamic partition overwrite; the files of other
days are not touched. A batch counts as applied once its entry in the ledger
is written, which happens last. So a run that fails anywhere is repeated
without counting anything twice, and a batch that was applied before is
recognised and left alone.

Folder layout::

    sums/batch=<name>/      each batch's own totals, sorted by day
    days/<day>=<value>/     the table
    applied/batch=<name>/   the ledger, with a fingerprint of the batch
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecraft.operators.tables import path_exists

_LEDGER = "rows long, digest string, batch string"


class BatchChangedError(RuntimeError):
    """A batch was delivered again under its name with other rows."""


def totals(rows: DataFrame, keys: Sequence[str], count: str, newest: dict[str, str]) -> DataFrame:
    """Per key the number of rows (``count``) and the greatest value of each column in ``newest`` (name: column)."""
    return rows.groupBy(*keys).agg(F.count(F.lit(1)).alias(count), *[F.max(c).alias(n) for n, c in newest.items()])


def _merged(sums: DataFrame, keys: Sequence[str], count: str, newest: Sequence[str]) -> DataFrame:
    return sums.groupBy(*keys).agg(F.sum(count).alias(count), *[F.max(n).alias(n) for n in newest])


def _fingerprint(columns: Sequence[str]) -> list[Column]:
    return [F.count(F.lit(1)), F.coalesce(F.sum(F.xxhash64(*columns).cast("decimal(38,0)")), F.lit(0))]


def applied_batches(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger: one row per applied batch."""
    if not path_exists(spark, f"{folder}/applied"):
        return spark.createDataFrame([], _LEDGER)
    return spark.read.schema(_LEDGER).parquet(f"{folder}/applied")


def apply_batch(folder: str, batch: str, rows: DataFrame, day: str, keys: Sequence[str], count: str, newest: dict[str, str]) -> bool:
    """Add a batch of rows to the table of totals per ``day`` and ``keys`` under ``folder``; False if it is there already.

    ``day`` is a column of ``rows`` that holds a date. ``count`` and ``newest`` name the totals, as in ``totals``.
    """
    spark = rows.sparkSession
    sums = totals(rows, [day, *keys], count, newest)
    known = applied_batches(spark, folder).where(F.col("batch") == batch).first()
    if known:
        n, digest = sums.agg(*_fingerprint(sums.columns)).first()
        if (n, str(digest)) != (known["rows"], known["digest"]):
            raise BatchChangedError(f"batch {batch} was applied before with other rows")
        return False

    sums.sort(day).write.mode("overwrite").parquet(f"{folder}/sums/batch={batch}")
    history = spark.read.schema(StructType([*sums.schema.fields]).add("batch", "string")).parquet(f"{folder}/sums")
    own = history.where(F.col("batch") == batch)
    first, last, n, digest = own.agg(F.min(day), F.max(day), *_fingerprint(sums.columns)).first()
    # Both tables are small: one row per calendar day and one per batch.
    touched = F.broadcast(own.select(day).distinct())
    done = applied_batches(spark, folder).select("batch").union(spark.createDataFrame([(batch,)], "batch string"))
    near = history.where(F.col(day).between(first, last)).join(F.broadcast(done), "batch", "left_semi").join(touched, day, "left_semi")
    (
        _merged(near, [day, *keys], count, list(newest))
        .hint("rebalance", day)
        .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(f"{folder}/days")
    )
    entry = spark.createDataFrame([(n, str(digest))], "rows long, digest string")
    entry.coalesce(1).write.mode("overwrite").parquet(f"{folder}/applied/batch={batch}")
    return True


def read_days(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The table of totals as it stands."""
    return spark.read.schema(schema).parquet(f"{folder}/days").select(*schema.names)


def month_of(ts: Column | str) -> Column:
    """``yyyy-MM`` of a zone-less timestamp, a batch name for monthly deliveries."""
    return F.substring((F.col(ts) if isinstance(ts, str) else ts).cast("string"), 1, 7)
