"""Taxi pickup jobs: counts, frequencies, estimates, samples, routing, storage formats."""

from __future__ import annotations

import logging
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.times import seconds_between
from lakecraft.operators import tables
from lakecraft.operators.checks import fingerprint
from lakecraft.operators.numbering import number_rows
from lakecraft.operators.sampling import POSITION, draw_choice, sample_n, with_position
from lakecraft.sources import formats, read_table
from lakecraft.sources.delimited import PICKUP_COLUMNS, schema_of
from lakecraft.sources.files import data_file_paths, total_bytes
from lakecraft.workspace import new_folder

log = logging.getLogger(__name__)

COLUMNS = ["dispatching_base_num", "pickup_date", "affiliated_base_num", "locationid", "landed_at", "src_file"]
TABLE_COLUMNS = [*PICKUP_COLUMNS, ("landed_at", "timestamp_ntz"), ("src_file", "string")]
SCHEMA = schema_of(TABLE_COLUMNS)
REFERENCE_SCHEMA = schema_of(PICKUP_COLUMNS)
REFERENCE_COLUMNS = [n for n, _ in PICKUP_COLUMNS]
# Branches of the random router: a drawn 1 goes to task_2, a 2 to task_3.
ROUTES = {1: "task_2", 2: "task_3"}


def pickups(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "pickups")


def three_counts(df: DataFrame) -> DataFrame:
    """Rows, non-NULL zone ids and distinct dispatching bases, in one pass."""
    return df.agg(
        F.count(F.lit(1)).alias("count_rows"),
        F.count("locationid").alias("count_locationid"),
        F.count_distinct("dispatching_base_num").alias("count_distinct_bases"),
    )


def counts(spark: SparkSession, root: str) -> DataFrame:
    """The storage experiment's three counts over the pickups table."""
    return three_counts(pickups(spark, root))


def base_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per dispatching base (exact text), largest first."""
    freq = pickups(spark, root).groupBy("dispatching_base_num").agg(F.count(F.lit(1)).alias("pickups"))
    ranked = number_rows(freq, [F.desc("pickups"), F.asc("dispatching_base_num")])
    return ranked.select("dispatching_base_num", "pickups", F.col("position").cast("int").alias("position"))


# HLL sketch size: 2^14 buckets, about 0.8% relative standard error.
SKETCH_LG_K = 14


def distinct_bases_approx(spark: SparkSession, root: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """HyperLogLog estimates of distinct bases and zones.

    DataSketches HLL sketches are built per task and merged, so memory per
    task is fixed whatever the cardinality, nothing but sketches crosses the
    shuffle, and the same sketches can be kept and merged across days.
    """
    def estimate(c: str):
        return F.hll_sketch_estimate(F.hll_sketch_agg(F.col(c), lg_k)).cast("long")

    return pickups(spark, root).agg(
        estimate("dispatching_base_num").alias("approx_bases"),
        estimate("locationid").alias("approx_zones"),
    )


def sample_random(spark: SparkSession, root: str, n: int = 1000, seed: int = 7) -> DataFrame:
    """``n`` pickups drawn uniformly without replacement, reproducibly for a seed."""
    return sample_n(with_position(pickups(spark, root)), n, seed)


def routed(df: DataFrame, choices, seed: int, keys=POSITION) -> DataFrame:
    """Add ``route``: one uniform draw from ``choices`` per row; 1 -> task_2, 2 -> task_3."""
    pick = draw_choice(list(choices), seed, keys)
    route = F.lit(None).cast("string")
    for value, name in sorted(ROUTES.items(), reverse=True):
        route = F.when(pick == value, F.lit(name)).otherwise(route)
    return df.withColumn("route", route)


def route_random(spark: SparkSession, root: str, choices=(1, 2, 3), seed: int = 11) -> DataFrame:
    """Route every pickup to a branch and write the rows partitioned by route."""
    out = new_folder(spark, "pickups_routed")
    rows = routed(with_position(pickups(spark, root)), list(choices), seed)
    tables.write_partitioned(rows.drop(*POSITION), out, ["route"], COLUMNS + ["route"])
    return tables.read_partitioned(spark, out, schema_of([*TABLE_COLUMNS, ("route", "string")]))


def format_text(spark: SparkSession, root: str) -> DataFrame:
    """Pickups written as 0x01-separated text with ``\\N`` for NULL, read back."""
    path = new_folder(spark, "pickups_text")
    formats.write_text_table(pickups(spark, root).select(*COLUMNS), path)
    return formats.read_text_table(spark, path, SCHEMA)


def format_sequencefile(spark: SparkSession, root: str) -> DataFrame:
    """Pickups written as SequenceFile text records, read back."""
    path = new_folder(spark, "pickups_seq")
    formats.write_sequence_file(pickups(spark, root).select(*COLUMNS), path)
    if not formats.sequence_header_ok(data_file_paths(spark, path)):
        raise AssertionError("written files are not SequenceFiles")
    return formats.read_sequence_file(spark, path, SCHEMA)


def format_parquet(spark: SparkSession, root: str, codec: str = "gzip") -> DataFrame:
    """Pickups written as Parquet with ``codec`` (checked in the footers), read back."""
    path = new_folder(spark, f"pickups_parquet_{codec}")
    formats.write_columnar(pickups(spark, root).select(*COLUMNS), path, "parquet", codec)
    formats.verify_codec(spark, path, "parquet", codec)
    return spark.read.schema(SCHEMA).parquet(path)


def format_orc(spark: SparkSession, root: str, codec: str = "zlib") -> DataFrame:
    """Pickups written as ORC with ``codec`` (gzip means zlib; checked in the footers), read back."""
    path = new_folder(spark, f"pickups_orc_{codec}")
    formats.write_columnar(pickups(spark, root).select(*COLUMNS), path, "orc", codec)
    formats.verify_codec(spark, path, "orc", codec)
    return spark.read.schema(SCHEMA).orc(path)


def format_avro(spark: SparkSession, root: str) -> DataFrame:
    """Pickups written as Avro container files, read back.

    How the rows were stored (typed records, or text in untyped ``bytes``
    records when Spark's Avro source is not deployed) is logged and written
    beside the data.
    """
    path = new_folder(spark, "pickups_avro")
    report = formats.write_avro(pickups(spark, root).select(*COLUMNS), path)
    if not formats.avro_header_ok(data_file_paths(spark, path)):
        raise AssertionError("written files are not Avro container files")
    log.info("avro storage at %s: %s", path, report)
    return formats.read_avro(spark, path, SCHEMA, report)


def _write_variant(spark: SparkSession, df: DataFrame, variant: str, path: str) -> DataFrame:
    """Write ``df`` as ``variant`` at ``path`` and return the read-back table."""
    schema = REFERENCE_SCHEMA
    if variant == "csv_external":
        opts = dict(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                    timestampNTZFormat=formats.TIMESTAMP_TEXT, emptyValue='""')
        df.write.options(**opts).mode("overwrite").csv(path)
        return spark.read.schema(schema).options(header=True, timestampNTZFormat=formats.TIMESTAMP_TEXT).csv(path)
    if variant == "text_managed":
        formats.write_text_table(df, path)
        return formats.read_text_table(spark, path, schema)
    if variant == "sequencefile":
        formats.write_sequence_file(df, path)
        if not formats.sequence_header_ok(data_file_paths(spark, path)):
            raise AssertionError("not a SequenceFile")
        return formats.read_sequence_file(spark, path, schema)
    if variant == "avro":
        report = formats.write_avro(df, path)
        if not formats.avro_header_ok(data_file_paths(spark, path)):
            raise AssertionError("not an Avro container file")
        return formats.read_avro(spark, path, schema, report)
    fmt, codec = variant.split("_", 1)
    formats.write_columnar(df, path, fmt, codec)
    formats.verify_codec(spark, path, fmt, codec)
    return spark.read.schema(schema).format(fmt).load(path)


# The ten storage variants of the format experiment, in report order.
VARIANTS = (
    "csv_external", "text_managed", "sequencefile", "parquet_none", "parquet_snappy",
    "parquet_gzip", "orc_none", "orc_snappy", "orc_zlib", "avro",
)


def _timed(action):
    start = time.perf_counter()
    value = action()
    return value, time.perf_counter() - start


def format_experiment(spark: SparkSession, df: DataFrame, variants=VARIANTS, folder: str | None = None) -> DataFrame:
    """Rewrite ``df`` in each storage variant, run the three counts on each, tabulate.

    Each count is its own Spark job so that it can be timed; the three
    counts must equal the input's for every variant, and an untimed
    fingerprint check confirms that every row and value came back. The
    summary table is written beside the variants.
    """
    expected, content = three_counts(df).first(), fingerprint(df)
    rows = []
    base = folder or new_folder(spark, "pickups_formats")
    for variant in variants:
        path = f"{base}/{variant}"
        back = _write_variant(spark, df, variant, path)
        n_rows, t1 = _timed(lambda: back.count())
        n_loc, t2 = _timed(lambda: back.agg(F.count("locationid")).first()[0])
        n_dist, t3 = _timed(lambda: back.agg(F.count_distinct("dispatching_base_num")).first()[0])
        got = (n_rows, n_loc, n_dist)
        if got != tuple(expected):
            raise AssertionError(f"{variant}: counts {got} differ from input {tuple(expected)}")
        if (stored := fingerprint(back.select(*df.columns))) != content:
            raise AssertionError(f"{variant}: rows differ (count and hash sum {stored} vs {content})")
        rows.append((variant, n_rows, n_loc, n_dist, total_bytes(spark, path), t1, t2, t3))
    result = spark.createDataFrame(
        rows,
        "variant STRING, count_rows BIGINT, count_locationid BIGINT, count_distinct_bases BIGINT, "
        "bytes BIGINT, t_count_rows DOUBLE, t_count_locationid DOUBLE, t_count_distinct DOUBLE",
    )
    summary = f"{base}/_summary"
    result.coalesce(1).write.mode("overwrite").parquet(summary)
    return spark.read.parquet(summary)


def format_benchmark(spark: SparkSession, root: str, variants=VARIANTS) -> DataFrame:
    """The storage experiment on the pickups table's four delivered columns."""
    return format_experiment(spark, pickups(spark, root).select(*REFERENCE_COLUMNS), variants)


# Command that normalizes dispatch base codes: trailing spaces removed, upper case.
NORMALIZE_BASE_COMMAND = "awk -F'\\t' -v OFS='\\t' '{sub(/ +$/, \"\", $1); print toupper($1), $2}'"


def script_transform_command(spark: SparkSession, root: str, command: str = NORMALIZE_BASE_COMMAND) -> DataFrame:
    """Pipe base code and zone of every pickup through a shell command, read typed rows back."""
    from lakecraft.operators.transform import transform

    df = pickups(spark, root)
    return transform(df, ["dispatching_base_num", "locationid"], command, "dispatching_base_num STRING, locationid INT")


def dedup(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct pickup, whichever copies landed: exact repeats and re-sends.

    Rows equal in the four pickup columns are one pickup; the earliest
    landing (then the smallest file name) is kept, with the number of copies
    seen. A combined aggregate, so a hot base costs one partial row per
    pickup and task.
    """
    first = F.min(F.struct("landed_at", "src_file"))
    grouped = pickups(spark, root).groupBy(*REFERENCE_COLUMNS).agg(
        first.alias("_first"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.select(
        *REFERENCE_COLUMNS, F.col("_first.landed_at").alias("landed_at"), F.col("_first.src_file").alias("src_file"), "copies"
    )


# Pickups counted late when they land more than this many seconds after the pickup.
LATE_AFTER_SECONDS = 24 * 3600


def landing_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per landing day: rows, rows landing over a day late, the largest lag, and re-sent rows.

    Tells when a day's pickups are complete enough to report on.
    """
    df = pickups(spark, root)
    lag = seconds_between(F.col("pickup_date"), F.col("landed_at"))
    return df.groupBy(F.to_date("landed_at").alias("landed_on")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(lag > LATE_AFTER_SECONDS, True)).alias("late_rows"),
        F.max(lag).alias("max_lag_seconds"),
        F.count(F.when(F.col("src_file").contains("-resend"), True)).alias("resent_rows"),
    )


def insert_overwrite(spark: SparkSession, root: str) -> DataFrame:
    """A target holding all pickups is overwritten with the rows that have a zone, as ORC."""
    src = pickups(spark, root)
    target = new_folder(spark, "pickups_target")
    src.write.mode("errorifexists").parquet(target)
    result = src.where(F.col("locationid").isNotNull())
    tables.overwrite(result, target, fmt="orc", compression="zlib")
    tables.overwrite(result, target, fmt="orc", compression="zlib")
    return spark.read.schema(SCHEMA).orc(target)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

COUNTS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS count_rows, CAST(count(locationid) AS BIGINT) AS count_locationid,
       CAST(count(DISTINCT dispatching_base_num) AS BIGINT) AS count_distinct_bases
FROM pickups
"""

BASE_FREQUENCY_SQL = """
WITH c AS (SELECT dispatching_base_num, CAST(count(*) AS BIGINT) AS pickups FROM pickups GROUP BY 1)
SELECT dispatching_base_num, pickups,
       CAST(row_number() OVER (ORDER BY pickups DESC, dispatching_base_num ASC) AS INTEGER) AS position
FROM c
"""

# Every storage round trip returns the table unchanged.
ROUND_TRIP_SQL = """
SELECT dispatching_base_num, pickup_date, affiliated_base_num, locationid, landed_at, src_file FROM pickups
"""

DEDUP_SQL = """
SELECT dispatching_base_num, pickup_date, affiliated_base_num, locationid,
       min(struct_pack(landed_at := landed_at, src_file := src_file)).landed_at AS landed_at,
       min(struct_pack(landed_at := landed_at, src_file := src_file)).src_file AS src_file,
       CAST(count(*) AS BIGINT) AS copies
FROM pickups GROUP BY ALL
"""

LANDING_LAG_SQL = """
SELECT CAST(landed_at AS DATE) AS landed_on, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE date_diff('second', pickup_date, landed_at) > 86400) AS BIGINT) AS late_rows,
       max(date_diff('second', pickup_date, landed_at)) AS max_lag_seconds,
       CAST(count(*) FILTER (WHERE src_file LIKE '%-resend%') AS BIGINT) AS resent_rows
FROM pickups GROUP BY 1
"""

INSERT_OVERWRITE_SQL = """
SELECT dispatching_base_num, pickup_date, affiliated_base_num, locationid, landed_at, src_file
FROM pickups WHERE locationid IS NOT NULL
"""
