"""Incremental ingest of delimited files landing in a watched folder.

The file source records which files each micro-batch holds in its offset
log, so a batch replayed after a crash holds the same files. Each batch is
parsed with the batch loader's rules (header line of every file dropped)
and written to its own ``batch_id=<n>`` directory with overwrite, so a
replay replaces rather than duplicates, and files already committed are
never read again after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakecraft.sources.delimited import Columns, ddl, parse_delimited
from lakecraft.sources.lines import number_lines


def start_ingest(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    columns: Columns,
    sep: str = ",",
    header: bool = True,
    files_per_batch: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start a stream that appends newly landed files' rows to ``table``."""
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    raw = reader.load(source).select(
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_size").alias("file_size"),
        F.col("value").alias("line"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        rows = parse_delimited(number_lines(batch), columns, sep, header)
        rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    writer = raw.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_ingested(spark: SparkSession, table: str, columns: Columns) -> DataFrame:
    """Everything the stream has committed to ``table``."""
    names = [n for n, _ in columns]
    return spark.read.schema(f"{ddl(columns)}, batch_id BIGINT").parquet(table).select(*names)
