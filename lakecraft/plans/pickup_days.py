"""Jobs over pickups day by day: daily totals kept current, demand per zone, retained bases, and lookups by day or zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.operators.clustering import ROWS_PER_FILE, write_clustered
from lakecraft.operators.refresh import apply_batch, month_of, read_days, totals
from lakecraft.plans.pickups import pickups
from lakecraft.workspace import new_folder

_TOTALS = {"last_landed_at": "landed_at"}


def apply_landed(folder: str, batch: str, landed: DataFrame) -> bool:
    """Bring the daily table under ``folder`` up to date with newly landed pickups; False if this batch was applied before."""
    rows = landed.withColumn("pickup_day", F.to_date("pickup_date"))
    return apply_batch(folder, batch, rows, "pickup_day", ["dispatching_base_num"], "pickups", _TOTALS)


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Pickups per day and base, kept in a stored table to which each month's landed pickups are applied in turn.

    Late pickups change days that are there already: those alone are rewritten.
    """
    folder, rows = new_folder(spark, "pickups_daily"), pickups(spark, root)
    months = [r[0] for r in rows.select(month_of("landed_at").alias("m")).distinct().orderBy("m").collect()]  # a row a month
    for month in months:
        start = F.lit(f"{month}-01").cast("date")
        landed = rows.where((F.col("landed_at") >= start.cast("timestamp_ntz")) & (F.col("landed_at") < F.add_months(start, 1).cast("timestamp_ntz")))
        apply_landed(folder, month, landed)
    schema = totals(rows.withColumn("pickup_day", F.to_date("pickup_date")), ["pickup_day", "dispatching_base_num"], "pickups", _TOTALS).schema
    return read_days(spark, folder, schema)


def zone_demand(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Pickups per zone on every day from the first to the last, days without any included, and their moving average.

    Rows are counted per zone and day first. The series of days is added as counts of zero, so no join is
    needed, a null zone is one of its own, and a window holds one zone's days.
    """
    counts = pickups(spark, root).groupBy("locationid", F.to_date("pickup_date").alias("day")).agg(F.count(F.lit(1)).alias("pickups"))
    first, last = counts.agg(F.min("day"), F.max("day")).first()
    calendar = F.explode(F.sequence(F.lit(first), F.lit(last))) if first else F.lit(None).cast("date")
    empty = counts.select("locationid").distinct().select("locationid", calendar.alias("day"), F.lit(0).cast("long").alias("pickups"))
    series = counts.union(empty).groupBy("locationid", "day").agg(F.sum("pickups").alias("pickups"))
    frame = Window.partitionBy("locationid").orderBy("day").rowsBetween(1 - days, Window.currentRow)
    return series.withColumn(f"avg_{days}d", F.avg("pickups").over(frame))


# Size of a day's summary: 2 ** 14 hashes, for errors of about 1%.
SUMMARY_LG_K = 14


def store_base_summaries(spark: SparkSession, root: str, folder: str, lg_k: int = SUMMARY_LG_K) -> None:
    """Write one row per day of pickups: a theta sketch of the bases that were active."""
    rows = pickups(spark, root).groupBy(F.to_date("pickup_date").alias("day"))
    rows.agg(F.theta_sketch_agg("dispatching_base_num", lg_k).alias("bases")).write.parquet(folder)


def retained_bases(summaries: DataFrame, lg_k: int = SUMMARY_LG_K) -> DataFrame:
    """For each two months the estimated number of bases active in either and in both, from daily summaries alone."""
    months = summaries.groupBy(F.trunc("day", "month").alias("month")).agg(F.theta_union_agg("bases", lg_k).alias("bases")).checkpoint()
    one, two = (months.select(F.col("month").alias(f"month_{x}"), F.col("bases").alias(f"_{x}")) for x in "ab")
    pairs = one.join(F.broadcast(two), F.col("month_a") < F.col("month_b"))  # a row a month
    counts = {"bases_a": F.col("_a"), "bases_b": F.col("_b"), "bases_both": F.theta_intersection("_a", "_b")}
    return pairs.select("month_a", "month_b", *[F.theta_sketch_estimate(sketch).alias(name) for name, sketch in counts.items()])


def bases_retained(spark: SparkSession, root: str) -> DataFrame:
    """Bases active in one month and in another, estimated from one stored summary a day."""
    folder = new_folder(spark, "base_summaries")
    store_base_summaries(spark, root, folder)
    return retained_bases(spark.read.parquet(folder))


def store_clustered(spark: SparkSession, root: str, folder: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write all pickups so that a filter on the zone and one on the day both skip most files.

    The day has a column of its own, as file statistics of zone-less timestamps are not used for skipping.
    """
    write_clustered(pickups(spark, root).withColumn("pickup_day", F.to_date("pickup_date")), folder, ["locationid", "pickup_day"], rows_per_file)


def clustered_scan(spark: SparkSession, root: str, zone: int = 10, day: dt.date = dt.date(2015, 3, 1)) -> DataFrame:
    """The pickups of one zone and those of one day, both read from one table laid out for either."""
    folder = new_folder(spark, "pickups_clustered")
    store_clustered(spark, root, folder)
    stored = spark.read.parquet(folder)
    scans = {"zone": F.col("locationid") == zone, "day": F.col("pickup_day") == F.lit(day)}
    found = [stored.where(wanted).select(F.lit(name).alias("scan"), *[c for c in stored.columns if c != "pickup_day"]) for name, wanted in scans.items()]
    return found[0].union(found[1])


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

DAILY_REFRESH_SQL = """
SELECT CAST(pickup_date AS DATE) AS pickup_day, dispatching_base_num, count(*) AS pickups, max(landed_at) AS last_landed_at
FROM pickups GROUP BY 1, 2
"""

ZONE_DEMAND_SQL = """
WITH counts AS (SELECT locationid, CAST(pickup_date AS DATE) AS day, count(*) AS n FROM pickups GROUP BY 1, 2),
days AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM counts),
zones AS (SELECT DISTINCT locationid FROM counts),
series AS (
  SELECT z.locationid, d.day, coalesce(c.n, 0) AS pickups
  FROM zones z CROSS JOIN days d LEFT JOIN counts c ON c.locationid IS NOT DISTINCT FROM z.locationid AND c.day = d.day)
SELECT locationid, day, pickups, avg(pickups) OVER (PARTITION BY locationid ORDER BY day ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS avg_7d
FROM series
"""

CLUSTERED_SCAN_SQL = """
SELECT 'zone' AS scan, * FROM pickups WHERE locationid = 10
UNION ALL
SELECT 'day', * FROM pickups WHERE pickup_date >= TIMESTAMP '2015-03-01' AND pickup_date < TIMESTAMP '2015-03-02'
"""
