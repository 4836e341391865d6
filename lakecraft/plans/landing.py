"""Jobs over landed files: typed loads, validation, file reports, appends, script sums.

Every function takes the folder the files landed in; paths in results are
relative to it (``/landing/pickups/...``). Replication factors are facts
of the storage layer, not of the files' bytes, so they come in as a table
of (path, replication).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.text import first_ascii_word
from lakecraft.operators import tables
from lakecraft.operators.transform import transform
from lakecraft.sources.delimited import (
    AIRPORT_COLUMNS,
    PAIR_COLUMNS,
    PICKUP_COLUMNS,
    Columns,
    line_verdict,
    ddl,
    parse_delimited,
)
from lakecraft.sources.files import file_lengths
from lakecraft.sources.lines import read_lines
from lakecraft.workspace import new_table_name, work_root

# Kinds of landed delimited files, by path prefix: (columns, separator, header line).
KINDS: Mapping[str, tuple[Columns, str, bool]] = {
    "/landing/airports/": (AIRPORT_COLUMNS, ",", True),
    "/landing/pickups/": (PICKUP_COLUMNS, ",", True),
    "/landing/pairs/": (PAIR_COLUMNS, "|", False),
}
# Command printing the sum of the first two tab-separated fields (\N counts as 0).
# printf keeps large sums out of exponent notation; "+ 0" turns -0 into 0.
SUM_COMMAND = "awk -F'\\t' '{printf \"%.0f\\n\", $1 + $2 + 0}'"


def load_delimited(
    spark: SparkSession,
    folder: str,
    columns: Columns,
    sep: str,
    header: bool,
    table_path: str,
    table_name: str | None = None,
) -> DataFrame:
    """Load delimited files under a declared schema into an external Parquet table.

    Reruns replace the table's files and drop and recreate its definition,
    so one copy remains; dropping the table leaves the files.
    """
    tables.guard_overwrite(spark.read.option("recursiveFileLookup", "true").text(folder), table_path)
    rows = parse_delimited(read_lines(spark, folder), columns, sep, header)
    tables.overwrite(rows, table_path, fmt="parquet")
    name = table_name or new_table_name("landed")
    tables.create_external_table(spark, name, ddl(columns), table_path)
    return spark.table(name)


def load_airports(spark: SparkSession, folder: str, table_path: str, table_name: str | None = None) -> DataFrame:
    """Landed airport files (comma, header, quotes as data) as a typed 18-column table."""
    return load_delimited(spark, folder, AIRPORT_COLUMNS, ",", True, table_path, table_name)


def load_pickups(spark: SparkSession, folder: str, table_path: str, table_name: str | None = None) -> DataFrame:
    """Landed pickup files (comma, header) as a typed four-column table."""
    return load_delimited(spark, folder, PICKUP_COLUMNS, ",", True, table_path, table_name)


def validate_landed(
    spark: SparkSession,
    landing: str,
    report_path: str,
    rejects_path: str,
    kinds: Mapping[str, tuple[Columns, str, bool]] = KINDS,
) -> DataFrame:
    """Per landed delimited file: lines skipped, short, long, with bad values, and clean.

    The report and the rejected lines (path, line number, verdict, text) are
    written to the given folders.
    """
    return validate_lines(read_lines(spark, landing), report_path, rejects_path, kinds)


def validate_lines(lines: DataFrame, report_path: str, rejects_path: str, kinds: Mapping[str, tuple[Columns, str, bool]] = KINDS) -> DataFrame:
    """``validate_landed`` on a (path, line_no, line) table."""
    spark = lines.sparkSession
    work_root(spark)
    # One pass: each line's kind comes from its path, and its verdict from that kind's rules.
    verdict = None
    known = F.lit(False)
    for prefix, (columns, sep, header) in kinds.items():
        is_kind = F.col("path").startswith(prefix)
        rule = line_verdict(F.col("line"), F.col("line_no"), columns, sep, header)
        verdict = F.when(is_kind, rule) if verdict is None else verdict.when(is_kind, rule)
        known = known | is_kind
    verdicts = lines.where(known).select("path", "line_no", "line", verdict.alias("verdict")).checkpoint()
    verdicts.where(F.col("verdict").isin("short", "long", "bad")).select(
        "path", "line_no", "verdict", "line"
    ).write.mode("overwrite").parquet(rejects_path)
    counts = {v: F.sum(F.when(F.col("verdict") == v, 1).otherwise(0)).cast("long") for v in ("skipped", "short", "long", "bad", "clean")}
    report = verdicts.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        counts["skipped"].alias("skipped"),
        counts["short"].alias("short_rows"),
        counts["long"].alias("long_rows"),
        counts["bad"].alias("bad_values"),
        counts["clean"].alias("clean_rows"),
    )
    report.write.mode("overwrite").parquet(report_path)
    return spark.read.parquet(report_path)


def file_sizes(spark: SparkSession, landing: str, replication: DataFrame) -> DataFrame:
    """Bytes per file from the listing (content is not read), raw and replicated."""
    return replicated(file_lengths(spark, landing).join(replication, "path", "left"))


def replicated(files: DataFrame) -> DataFrame:
    """(path, bytes, replication) with the bytes that all copies take."""
    return files.select(
        "path",
        "bytes",
        "replication",
        (F.col("bytes") * F.col("replication")).cast("long").alias("replicated_bytes"),
    )


def dataset_sizes(spark: SparkSession, landing: str, replication: DataFrame) -> DataFrame:
    """Files, bytes and replicated bytes per directory (files directly in it)."""
    return directory_totals(file_sizes(spark, landing, replication))


def directory_totals(sizes: DataFrame) -> DataFrame:
    """``dataset_sizes`` from the sizes of single files."""
    directory = F.regexp_extract(F.col("path"), r"^(.*)/[^/]*$", 1)
    return sizes.groupBy(directory.alias("directory")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("bytes").cast("long").alias("bytes"),
        F.sum("replicated_bytes").cast("long").alias("replicated_bytes"),
    )


def first_words(spark: SparkSession, landing: str) -> DataFrame:
    """Per file: the first run of non-ASCII-whitespace characters, NULL if none.

    A ``min_by`` over (word, line number) combined map-side; a byte-order
    mark belongs to the word.
    """
    return words_of(read_lines(spark, landing))


def words_of(lines: DataFrame) -> DataFrame:
    """``first_words`` of a (path, line_no, line) table."""
    word = first_ascii_word(F.col("line"))
    return lines.groupBy("path").agg(
        F.min_by(word, F.when(word.isNotNull(), F.col("line_no"))).alias("first_word")
    )


def _stamp(at: dt.datetime):
    """A zone-less timestamp literal that does not depend on any session or process time zone."""
    return F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def content_log(spark: SparkSession, landing: str, logged_at: dt.datetime) -> DataFrame:
    """One record per file: the given timestamp and the file's first word."""
    return log_words(first_words(spark, landing), logged_at)


def log_words(words: DataFrame, logged_at: dt.datetime) -> DataFrame:
    """``content_log`` from the files' first words."""
    return words.select("path", _stamp(logged_at).alias("logged_at"), "first_word")


def manifest(
    spark: SparkSession, landing: str, replication: DataFrame, logged_at: dt.datetime, log_path: str
) -> DataFrame:
    """Sizes joined to contents by path, with a formatted log line; the log is written as text."""
    return write_manifest(file_sizes(spark, landing, replication), first_words(spark, landing), logged_at, log_path)


def write_manifest(sizes: DataFrame, words: DataFrame, logged_at: dt.datetime, log_path: str) -> DataFrame:
    """``manifest`` from the files' sizes and first words."""
    spark = sizes.sparkSession
    stamp = _stamp(logged_at)
    rows = sizes.join(words, "path", "left").select(
        "path",
        stamp.alias("logged_at"),
        "bytes",
        "replication",
        "replicated_bytes",
        "first_word",
        F.concat(
            F.lit(logged_at.strftime("%Y-%m-%d %H:%M:%S")),
            F.lit(" "),
            F.col("replicated_bytes").cast("string"),
            F.lit("      "),
            F.coalesce(F.col("first_word"), F.lit("")),
        ).alias("log_line"),
    )
    rows.write.mode("overwrite").parquet(log_path + "_rows")
    stored = spark.read.parquet(log_path + "_rows")
    stored.select("log_line").write.mode("overwrite").option("lineSep", "\n").text(log_path)
    return stored


def append_lines(lines: DataFrame, dataset: str) -> None:
    """Append landed lines to a dataset folder as new files (created on first use)."""
    lines.orderBy("path", "line_no").select("line").write.mode("append").option("lineSep", "\n").text(dataset)


def land_files(lines: DataFrame, files: Sequence[tuple[int, str]], folder: str) -> None:
    """Write the given (place, path) files of a line table to ``folder`` in one pass, each as one file in a folder of its own."""
    places = F.broadcast(lines.sparkSession.createDataFrame(list(files), "file long, path string"))
    landed = lines.join(places, "path").select("file", "line_no", "line").repartition("file").sortWithinPartitions("file", "line_no")
    landed.select("file", "line").write.mode("append").option("lineSep", "\n").partitionBy("file").text(folder)


def read_pairs(spark: SparkSession, dataset: str) -> DataFrame:
    """The pair dataset under its declared schema (every line a row, '|' separated)."""
    return parse_delimited(read_lines(spark, dataset), PAIR_COLUMNS, "|", False)


def pairs_table(spark: SparkSession, folder: str, name: str | None = None) -> str:
    """Declare the landed pair files as a session table with the pair schema."""
    view = name or new_table_name("landed_pairs")
    read_pairs(spark, folder).createOrReplaceTempView(view)
    return view


def script_sum(spark: SparkSession, folder: str, command: str = SUM_COMMAND) -> DataFrame:
    """Pipe both pair columns through ``command`` and read the printed sums."""
    view = pairs_table(spark, folder)
    return transform(spark.table(view), ["col_1", "col_2"], command, "my_sum STRING")


def replication_of(files: DataFrame) -> DataFrame:
    """(path, replication) per file from a table that carries both per row."""
    return files.groupBy("path").agg(F.max("replication").alias("replication"))


def files_in_landing_order(files: DataFrame, prefix: str) -> Sequence[str]:
    """Paths under ``prefix`` ordered by landing time, then path (one row per file)."""
    rows = (
        files.where(F.col("path").startswith(prefix))
        .groupBy("path")
        .agg(F.min("landed_at").alias("t"))
        .orderBy("t", "path")
        .collect()
    )
    return [r["path"] for r in rows]
