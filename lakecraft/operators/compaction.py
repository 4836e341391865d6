"""Merging the small files of a partitioned table without changing a row.

Partitions that have more files than their size asks for are written anew into
a folder of their own. Only when every new partition is found to hold the same
rows as the old one does the catalog point to the new files, one partition at a
time. Until then, and after a failure, readers use the old files. These are
never deleted here: they can go once no running query reads them.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.operators.tables import _sql_str
from lakecraft.workspace import new_folder

TARGET_BYTES = 128 << 20


class RowsChangedError(RuntimeError):
    """The rewritten files do not hold the rows of the old ones."""


def partition_files(spark: SparkSession, table: str, partition: str) -> DataFrame:
    """Per partition value its rows, data files and their total size; files without rows are not counted."""
    rows = spark.table(table).select(partition, F.col("_metadata.file_path").alias("_path"), F.col("_metadata.file_size").alias("_size"))
    files = rows.groupBy(partition, "_path").agg(F.max("_size").alias("_size"), F.count(F.lit(1)).alias("_rows"))
    return files.groupBy(partition).agg(F.sum("_rows").alias("rows"), F.count(F.lit(1)).alias("files"), F.sum("_size").alias("bytes"))


@contextmanager
def unsorted_writes(spark: SparkSession, files: int = 8) -> Iterator[None]:
    """Within it, tasks that write up to ``files`` partitions keep a file open for each instead of sorting all their rows in memory."""
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, files)
    try:
        yield
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def _folder(partition: str, value: str) -> str:
    """The folder of a partition value; Spark writes these characters as their codes."""
    return f"{partition}=" + "".join(f"%{ord(c):02X}" if c < " " or c in "\"#%'*/:=?\\\x7f{[]^" else c for c in value)


def _digests(rows: DataFrame, partition: str) -> DataFrame:
    """Per partition value a digest of its rows in any order."""
    row = F.xxhash64(*[F.col(f"`{c}`") for c in sorted(rows.columns)]).cast("decimal(38,0)")
    return rows.groupBy(partition).agg(F.count(F.lit(1)).alias("n"), F.sum(row).alias("digest"))


def compact_partitions(spark: SparkSession, table: str, partition: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Rewrite the partitions of a catalog table that have more files than needed; the report has one row for each partition.

    Afterwards a partition's rows lie in one file, or in about bytes / target_bytes files if that is more. Rows
    whose partition value is null stay as they are. The
    report has the partition value, rows, files_before, files_after, bytes_before and bytes_after.
    """
    before = partition_files(spark, table, partition).checkpoint()
    wanted = F.greatest(F.lit(1), F.ceil(F.col("bytes") / target_bytes))
    crowded = before.where((F.col("files") > wanted) & F.col(partition).isNotNull()).select(partition, wanted.alias("_files")).checkpoint()
    values = [r[0] for r in crowded.select(F.col(partition).cast("string")).collect()]  # a row a partition
    if values:
        source = spark.table(table)
        rows = source.join(F.broadcast(crowded), partition)
        # All rows of one share go to one task, so a partition gets at most one file for each.
        share = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in source.columns]), F.col("_files"))
        folder = new_folder(spark, "compacted")
        dealt = rows.withColumn("_share", share).repartition(partition, "_share").drop("_files", "_share")
        with unsorted_writes(spark):
            dealt.write.partitionBy(partition).parquet(folder)
        written = spark.read.schema(source.schema).parquet(folder)
        old, new = _digests(rows.select(*source.columns), partition), _digests(written.select(*source.columns), partition)
        differing = old.join(new.withColumnsRenamed({"n": "_n", "digest": "_digest"}), partition, "full").where(~(F.col("n").eqNullSafe(F.col("_n")) & F.col("digest").eqNullSafe(F.col("_digest"))))
        if not differing.isEmpty():
            raise RowsChangedError(f"{table} keeps its old files: {differing.first()[partition]} would change")
        for value in values:
            spark.sql(f"ALTER TABLE {table} PARTITION ({partition} = '{_sql_str(value)}') SET LOCATION '{folder}/{_sql_str(_folder(partition, value))}'")
        spark.catalog.refreshTable(table)
    after = partition_files(spark, table, partition).withColumnsRenamed({"files": "files_after", "bytes": "bytes_after"})
    return after.join(before.drop("rows").withColumnsRenamed({"files": "files_before", "bytes": "bytes_before"}), partition).select(
        partition, "rows", "files_before", "files_after", "bytes_before", "bytes_after"
    )
