"""The newest few versions of every cell, kept in a stored table while writes arrive."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lakecraft.streaming.state import current_state, newest_changes, run_updates

_CELL = ["row_key", "family", "qualifier"]
_KEPT = ["ts", "seq", "value"]
_SCHEMA = "row_key string, family string, qualifier string, ts array<long>, seq array<long>, value array<string>"


def start_versions(puts: DataFrame, keep: Mapping[str, int], sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a stream that keeps the first ``keep[family]`` puts of each cell by descending (ts, seq).

    ``puts`` has row_key, family, qualifier, ts, seq and value, and only families in ``keep``. A late put takes
    its place by ``ts``. Between micro-batches no more than the kept versions are remembered: each micro-batch is
    merged with those that the ones before it stored in ``sink``, so it should hold enough puts to be worth that read.
    """
    most = F.create_map(*[F.lit(x) for pair in keep.items() for x in pair])

    def merge(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.withColumn("_new", F.lit(True))
        if batch_id:
            # A micro-batch that runs again must not see what it stored the first time.
            stored = batch.sparkSession.read.schema(f"{_SCHEMA}, batch_id long").parquet(sink).where(F.col("batch_id") < batch_id)
            rows = rows.union(_each_version(newest_changes(stored, _CELL, _KEPT)).drop("version").withColumn("_new", F.lit(False)))
        cell = Window.partitionBy(*_CELL)
        ranked = rows.select(
            "*", F.row_number().over(cell.orderBy(F.desc("ts"), F.desc("seq"))).alias("_rank"), F.max("_new").over(cell).alias("_changed")
        )
        kept = ranked.where(F.col("_changed") & (F.col("_rank") <= most[F.col("family")]))
        puts = F.sort_array(F.collect_list(F.struct(*_KEPT)), asc=False)
        return kept.groupBy(*_CELL).agg(puts.alias("_puts")).select(*_CELL, *[F.col(f"_puts.{c}").alias(c) for c in _KEPT])

    return run_updates(puts.select(*_CELL, *_KEPT), sink, checkpoint, available_now, merge)


def read_versions(spark: SparkSession, sink: str) -> DataFrame:
    """The kept versions of every cell, numbered from 1, the newest."""
    return _each_version(current_state(spark, sink, _CELL, _KEPT, StructType.fromDDL(_SCHEMA)))


def _each_version(state: DataFrame) -> DataFrame:
    each = state.select(*_CELL, F.posexplode(F.arrays_zip(*_KEPT)).alias("_at", "_put"))
    return each.select(*_CELL, *[F.col(f"_put.{c}").alias(c) for c in _KEPT], (F.col("_at") + 1).alias("version"))
