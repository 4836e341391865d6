"""Streaming jobs over the lake's tables, each run to completion and then read.

The tables are read as file streams (micro-batches of many files, any size
works) with checkpointed state; the final result is read from the sink.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from lakecraft.plans import cells as cells_plan
from lakecraft.plans import pickups as pickups_plan
from lakecraft.streaming.dedup import start_dedup
from lakecraft.streaming.state import current_state, start_counts, start_latest, start_quarantine
from lakecraft.streaming.versions import read_versions, start_versions
from lakecraft.workspace import new_folder


# Every micro-batch opens and commits the whole state, so a batch holds as many files as give it enough work.
BATCH_BYTES = 1 << 30


def table_stream(spark: SparkSession, root: str, name: str, schema) -> DataFrame:
    """The Parquet table ``name`` under ``root`` read as a stream, about ``BATCH_BYTES`` per micro-batch.

    The table may be a folder of part files or a single file; a stream
    source must be a folder, so a single file is selected inside ``root``
    with a file-name filter.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    files = spark.read.parquet(path).inputFiles()
    reader = spark.readStream.schema(schema).option("maxBytesPerTrigger", BATCH_BYTES)
    if len(files) == 1 and files[0].rstrip("/").endswith(path.split("://")[-1]):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)


def _schema(spark: SparkSession, root: str, name: str):
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet").schema


def pickups_stream_base_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running pickups per dispatching base over the pickups table as a stream."""
    base = new_folder(spark, "stream_base_counts")
    stream = table_stream(spark, root, "pickups", pickups_plan.SCHEMA)
    q = start_counts(stream, ["dispatching_base_num"], f"{base}/sink", f"{base}/checkpoint", name="pickups")
    q.awaitTermination()
    empty = StructType([pickups_plan.SCHEMA["dispatching_base_num"], StructField("pickups", LongType())])
    return current_state(spark, f"{base}/sink", ["dispatching_base_num"], ["pickups"], empty)


def profiles_stream_upsert(spark: SparkSession, root: str) -> DataFrame:
    """Newest profile row per id kept as streaming state; equals the batch snapshot."""
    base = new_folder(spark, "stream_profiles")
    schema = _schema(spark, root, "profile_writes")
    stream = table_stream(spark, root, "profile_writes", schema)
    values = ["name", "age", "ts", "seq"]
    q = start_latest(stream, ["id"], ["ts", "seq"], values, f"{base}/sink", f"{base}/checkpoint")
    q.awaitTermination()
    return current_state(spark, f"{base}/sink", ["id"], values, schema)


def cells_stream_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest value per cell kept as streaming state; undeclared families quarantined."""
    base = new_folder(spark, "stream_cells")
    schema = _schema(spark, root, "cell_puts")
    stream = table_stream(spark, root, "cell_puts", schema)
    declared = F.coalesce(F.col("family").isin(*cells_plan.FAMILIES), F.lit(False))
    rejected = start_quarantine(stream.where(~declared), f"{base}/quarantine", f"{base}/checkpoint_quarantine")
    q = start_latest(
        stream.where(declared), cells_plan.CELL, ["ts", "seq"], ["ts", "seq", "value"],
        f"{base}/sink", f"{base}/checkpoint",
    )
    q.awaitTermination()
    rejected.awaitTermination()
    state = current_state(spark, f"{base}/sink", cells_plan.CELL, ["ts", "value"], schema)
    return state.select(*cells_plan.CELL, "ts", "value")


# Deliveries in which a table arrives where a job depends on the order; the streams stop and start again in between.
DELIVERIES = 3


def delivered(rows: DataFrame, order: str, folder: str, parts: int = DELIVERIES) -> Iterator[DataFrame]:
    """Land ``rows`` in ``folder`` part by part in the order of a column, each time giving the folder as a stream."""
    cuts = rows.agg(F.percentile_approx(order, [i / parts for i in range(1, parts)])).first()[0] or []
    for low, high in zip([None, *cuts], [*cuts, None]):
        after = F.lit(True) if low is None else F.col(order) > F.lit(low)
        until = F.lit(True) if high is None else F.col(order) <= F.lit(high)
        rows.where(after & until).write.mode("append").parquet(folder)
        yield rows.sparkSession.readStream.schema(rows.schema).parquet(folder)


def pickups_stream_dedup(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Pickups let through once as they arrive; those that land more than ``days`` days after the pickup are all reported as late."""
    base, key = new_folder(spark, "stream_dedup"), pickups_plan.REFERENCE_COLUMNS
    rows = pickups_plan.pickups(spark, root).select(*key, "landed_at")
    for stream in delivered(rows, "landed_at", f"{base}/landing"):
        for query in start_dedup(stream, key, "pickup_date", "landed_at", days, f"{base}/timely", f"{base}/late", f"{base}/checkpoint"):
            query.awaitTermination()
    timely = current_state(spark, f"{base}/timely", key, ["landed_at"], rows.schema)
    late = spark.read.schema(rows.schema).parquet(f"{base}/late")
    return timely.withColumn("late", F.lit(False)).union(late.withColumn("late", F.lit(True)))


def cells_stream_versions(spark: SparkSession, root: str) -> DataFrame:
    """The newest versions of every cell kept as streaming state; undeclared families quarantined."""
    base = new_folder(spark, "stream_versions")
    for stream in delivered(cells_plan.puts(spark, root), "seq", f"{base}/landing"):
        declared = F.coalesce(F.col("family").isin(*cells_plan.FAMILIES), F.lit(False))
        rejected = start_quarantine(stream.where(~declared), f"{base}/quarantine", f"{base}/checkpoint_quarantine")
        start_versions(stream.where(declared), cells_plan.RETENTION, f"{base}/sink", f"{base}/checkpoint").awaitTermination()
        rejected.awaitTermination()
    return read_versions(spark, f"{base}/sink")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

BASE_COUNTS_SQL = """
SELECT dispatching_base_num, CAST(count(*) AS BIGINT) AS pickups FROM pickups GROUP BY 1
"""

STREAM_DEDUP_SQL = """
WITH rows AS (
  SELECT dispatching_base_num, pickup_date, affiliated_base_num, locationid, landed_at, landed_at > pickup_date + INTERVAL 168 HOUR AS late FROM pickups)
SELECT dispatching_base_num, pickup_date, affiliated_base_num, locationid, min(landed_at) AS landed_at, late FROM rows WHERE NOT late GROUP BY ALL
UNION ALL
SELECT * FROM rows WHERE late
"""
