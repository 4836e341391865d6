"""Keyed running state over streams: newest write per key, running counts.

Each micro-batch emits only the keys it changed; ``foreachBatch`` stores
those changes under ``batch_id=<n>`` with overwrite (a replayed batch
replaces itself). The current state is the newest change per key. Counts
live in the checkpoint and newest writes in the stored changes, so a restart
resumes where the last committed batch ended.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType
from pyspark.errors import AnalysisException


def run_updates(
    updates: DataFrame, sink: str, checkpoint: str, available_now: bool, merge: Callable[[DataFrame, int], DataFrame] | None = None
) -> StreamingQuery:
    """Start a stream of changed rows, each micro-batch in a folder of its own, as ``merge(batch, batch_id)`` if given."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        changed = merge(batch, batch_id) if merge else batch
        changed.write.mode("overwrite").parquet(f"{sink}/batch_id={batch_id}")

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def start_latest(
    stream: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    sink: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep, per key, the write with the greatest ``order``; a late older write loses.

    Between micro-batches the newest writes are kept in ``sink`` alone, not in the executors' memory: each
    micro-batch is merged with those that the ones before it stored, so it should hold enough writes to be worth that read.
    """
    kept = list(dict.fromkeys([*values, *order]))
    writes = stream.select(*key, *kept)

    def merge(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.withColumn("_new", F.lit(True))
        if batch_id:
            # A micro-batch that runs again must not see what it stored the first time.
            stored = batch.sparkSession.read.schema(writes.schema.add("batch_id", "long")).parquet(sink).where(F.col("batch_id") < batch_id)
            rows = rows.union(stored.drop("batch_id").withColumn("_new", F.lit(False)))
        winner = F.max_by(F.struct(*kept), F.struct(*order))
        newest = rows.groupBy(*key).agg(winner.alias("_w"), F.max("_new").alias("_changed")).where("_changed")
        return newest.select(*key, *[F.col(f"_w.{c}").alias(c) for c in kept])

    return run_updates(writes, sink, checkpoint, available_now, merge)


def start_counts(stream: DataFrame, key: Sequence[str], sink: str, checkpoint: str, name: str = "n", available_now: bool = True) -> StreamingQuery:
    """Running row count per key."""
    updates = stream.groupBy(*key).agg(F.count(F.lit(1)).alias(name))
    return run_updates(updates, sink, checkpoint, available_now)


def current_state(
    spark: SparkSession, sink: str, key: Sequence[str], values: Sequence[str], schema: StructType | None = None
) -> DataFrame:
    """The newest emitted row per key across all committed batches.

    ``schema`` (key and value columns) is used when no batch has been
    committed yet, so an empty stream gives an empty result.
    """
    try:
        changes = spark.read.parquet(sink)
    except AnalysisException:
        if schema is None:
            raise
        return spark.createDataFrame([], schema).select(*key, *values)
    return newest_changes(changes, key, values)


def newest_changes(changes: DataFrame, key: Sequence[str], values: Sequence[str]) -> DataFrame:
    """The row of the last micro-batch per key."""
    winner = F.max_by(F.struct(*values), F.col("batch_id"))
    return changes.groupBy(*key).agg(winner.alias("_w")).select(*key, *[F.col(f"_w.{v}").alias(v) for v in values])


def start_quarantine(stream: DataFrame, sink: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append rejected rows to a quarantine folder (exactly once, file sink)."""
    writer = stream.writeStream.format("parquet").option("path", sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
