"""Music chart jobs: regional copies, yearly rankings, leaders per trend, joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.functions.dates import in_year, in_years
from lakecraft.operators import tables
from lakecraft.operators.joins import spread_join
from lakecraft.operators.numbering import number_rows
from lakecraft.operators.positional import zip_by_position
from lakecraft.sources import read_table
from lakecraft.workspace import new_folder

CHART_COLUMNS = ["title", "rank", "date", "artist", "url", "region", "chart", "trend", "streams"]
CHART_DDL = (
    "title STRING, rank INT, date DATE, artist STRING, url STRING, region STRING, "
    "chart STRING, trend STRING, streams INT"
)
YEAR_A, YEAR_B = 2020, 2021


def charts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "chart_rows")


def busiest_region(df: DataFrame) -> str:
    """The region with the most rows, ties to the smallest name (one-row result)."""
    row = (
        df.groupBy("region")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("region").isNotNull())
        .orderBy(F.desc("n"), F.asc("region"))
        .first()
    )
    if row is None:
        raise ValueError("the chart table has no region")
    return row["region"]


def _region(df: DataFrame, region: str | None) -> str:
    return region if region is not None else busiest_region(df)


def region_orc_load(spark: SparkSession, root: str, region: str | None = None, target: str | None = None) -> DataFrame:
    """Copy one region's rows into an ORC table, replacing its content."""
    df = charts(spark, root)
    r = _region(df, region)
    target = target or new_folder(spark, "charts_region_orc")
    selected = df.where(F.col("region") == r).select(*CHART_COLUMNS)
    tables.overwrite(selected, target, fmt="orc", compression="zlib")
    return spark.read.schema(CHART_DDL).orc(target)


def year_ranking(spark: SparkSession, root: str, region: str | None = None, year: int = YEAR_A) -> DataFrame:
    """One region's entries of one year, numbered by streams, highest first."""
    df = charts(spark, root)
    r = _region(df, region)
    rows = df.where((F.col("region") == r) & in_year("date", year)).select(
        "artist", "title", "rank", "streams", "trend", "date", "chart"
    )
    ranked = number_rows(
        rows,
        [F.desc_nulls_last("streams"), F.asc("date"), F.asc("chart"), F.asc("rank"),
         F.asc("title"), F.asc("artist"), F.asc("trend")],
    )
    return ranked.select("artist", "title", "rank", "streams", "trend", "date", "position")


def _lead_order():
    """Leader order: most streams, then earliest date, smallest rank, title, artist."""
    return F.struct(
        (-F.col("streams").cast("long")).alias("s"), F.col("date"), F.col("rank"), F.col("title"), F.col("artist")
    )


def year_leaders_by_trend(
    spark: SparkSession, root: str, region: str | None = None, years: tuple[int, int] = (YEAR_A, YEAR_B)
) -> DataFrame:
    """For each trend, the region's top-streamed entry of year A beside that of year B.

    One scan reads both years through a pushed date range, and one
    aggregate by trend keeps each year's leader with a conditional
    ``min_by`` (rows of the other year have a NULL order and are skipped).
    The aggregate is combined map-side, so each task sends at most one row
    per trend over the shuffle, and no join is needed.
    """
    df = charts(spark, root)
    r = _region(df, region)
    a, b = years
    rows = df.where(
        (F.col("region") == r) & in_years("date", years) & F.col("trend").isNotNull() & F.col("streams").isNotNull()
    ).withColumn("_y", F.year("date"))
    lead = F.struct("date", "artist", "title", "streams")
    order = _lead_order()
    both = rows.groupBy("trend").agg(
        F.min_by(lead, F.when(F.col("_y") == a, order)).alias("la"),
        F.min_by(lead, F.when(F.col("_y") == b, order)).alias("lb"),
    ).where(F.col("la").isNotNull() & F.col("lb").isNotNull())
    return both.select(
        "trend",
        *[F.col(f"la.{c}").alias(f"{c}_a") for c in ("date", "artist", "title", "streams")],
        *[F.col(f"lb.{c}").alias(f"{c}_b") for c in ("date", "artist", "title", "streams")],
    )


def any_trend_pair(
    spark: SparkSession, root: str, region: str | None = None, years: tuple[int, int] = (YEAR_A, YEAR_B)
) -> DataFrame:
    """Any one real pair of a year-A and a year-B row of the region sharing a trend.

    Each trend keeps one row of each year (a combined aggregate), instead of
    building the many-to-many join only to keep one row of it.
    """
    df = charts(spark, root)
    r = _region(df, region)
    a, b = years
    cols = ("date", "artist", "title", "streams")
    row = F.struct(*cols, "rank", "chart", "url")
    year = F.year("date")
    sides = (
        df.where((F.col("region") == r) & in_years("date", years) & F.col("trend").isNotNull())
        .groupBy("trend")
        .agg(F.min(F.when(year == a, row)).alias("ra"), F.min(F.when(year == b, row)).alias("rb"))
        .where(F.col("ra").isNotNull() & F.col("rb").isNotNull())
    )
    pair = sides.orderBy("trend").limit(1)
    return pair.select(
        *[F.col(f"ra.{c}").alias(f"{c}_a") for c in cols],
        *[F.col(f"rb.{c}").alias(f"{c}_b") for c in cols],
    )


def trend_join(
    spark: SparkSession,
    root: str,
    region: str | None = None,
    years: tuple[int, int] = (YEAR_A, YEAR_B),
    chart: str = "top200",
) -> DataFrame:
    """Every pair of the region's year-A and year-B entries of one chart with equal trend.

    The output is m * n rows per trend value and there are only a handful of
    trend values, so the join spreads each trend over a grid of tasks.
    """
    df = charts(spark, root)
    r = _region(df, region)
    base = df.where((F.col("region") == r) & (F.col("chart") == chart) & F.col("trend").isNotNull())
    cols = ("date", "artist", "title", "rank", "streams")
    a, b = years
    left = base.where(in_year("date", a)).select("trend", *[F.col(c).alias(f"{c}_a") for c in cols])
    right = base.where(in_year("date", b)).select("trend", *[F.col(c).alias(f"{c}_b") for c in cols])
    return spread_join(left, right, ["trend"])


def year_top_k(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per region and year, the k entries with the most streams.

    ``row_number() <= k`` lets Spark keep only k rows per group on the map
    side before the shuffle, so a hot region costs no more than k rows.
    """
    df = charts(spark, root).where(F.col("streams").isNotNull()).withColumn("year", F.year("date"))
    w = Window.partitionBy("region", "year").orderBy(
        F.desc("streams"), F.asc("date"), F.asc("chart"), F.asc("rank"), F.asc("title"), F.asc("artist")
    )
    top = df.withColumn("position", F.row_number().over(w)).where(F.col("position") <= k)
    return top.select("region", "year", "position", "date", "artist", "title", "rank", "streams")


def top_artists_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Per region and year, artists ranked by total streams of distinct chart rows."""
    df = charts(spark, root).where(F.col("streams").isNotNull()).select(*CHART_COLUMNS).distinct()
    totals = (
        df.groupBy("region", F.year("date").alias("year"), "artist")
        .agg(F.sum("streams").cast("long").alias("total_streams"), F.count(F.lit(1)).alias("entries"))
    )
    w = Window.partitionBy("region", "year").orderBy(F.desc("total_streams"), F.asc("artist"))
    return totals.withColumn("position", F.row_number().over(w)).select(
        "region", "year", "artist", "total_streams", "entries", "position"
    )


def year_slice(spark: SparkSession, root: str, year: int = 2021) -> DataFrame:
    """Rows dated in one calendar year, selected by a pushed-down date range."""
    return charts(spark, root).where(in_year("date", year)).withColumn("year", F.lit(year))


def zip_years(spark: SparkSession, root: str, year_a: int = 2020, year_b: int = 2021) -> DataFrame:
    """The i-th most streamed entry of one year beside the i-th of another; the shorter side ends in NULLs."""
    ties = ("date", "chart", "rank", "region")
    copied = ("date", "region", "artist", "title", "streams")

    def side(year: int, mark: str) -> tuple[DataFrame, list[Column]]:
        rows = read_table(spark, root, "chart_rows").where(in_year("date", year))
        named = rows.select(*[F.col(c).alias(f"{c}_{mark}") for c in dict.fromkeys(copied + ties)])
        return named, [F.desc_nulls_last(f"streams_{mark}"), *[F.asc(f"{c}_{mark}") for c in ties]]

    (left, left_order), (right, right_order) = side(year_a, "a"), side(year_b, "b")
    zipped = zip_by_position(left, right, left_order, right_order)
    return zipped.select("position", *[f"{c}_a" for c in copied], *[f"{c}_b" for c in copied])


def song_runs(spark: SparkSession, root: str) -> DataFrame:
    """How every song fared in each regional chart: first and last issue, best rank, and its unbroken runs.

    Issues are numbered per chart, so that a day without one breaks no run. Windows hold the issues of one chart
    or one song, never more than there are days.
    """
    rows = read_table(spark, root, "chart_rows").dropDuplicates(["region", "chart", "date", "rank"])
    song, chart = ["region", "chart", "url"], ["region", "chart"]
    issues = rows.select(*chart, "date").distinct()
    issues = issues.withColumn("_issue", F.row_number().over(Window.partitionBy(*chart).orderBy("date")))
    shown = rows.groupBy(*song, "date").agg(F.min(F.struct("rank", "title", "artist")).alias("_shown"), F.sum("streams").alias("_streams"))
    numbered = shown.join(issues, [*chart, "date"])
    # Consecutive issues are as far from the song's own count as each other.
    run = F.col("_issue") - F.row_number().over(Window.partitionBy(*song).orderBy("date"))
    last = F.max_by("_shown", "date").alias("_shown")
    runs = numbered.withColumn("_run", run).groupBy(*song, "_run").agg(
        last, F.min("date").alias("_from"), F.max("date").alias("date"), F.count(F.lit(1)).alias("_issues"), F.min("_shown.rank").alias("_best"), F.sum("_streams").alias("_streams")
    )
    return runs.groupBy(*song).agg(
        last, F.min("_from").alias("first_date"), F.max("date").alias("last_date"), F.sum("_issues").alias("issues"), F.min("_best").alias("best_rank"),
        F.count(F.lit(1)).alias("runs"), F.max("_issues").alias("longest_run"), F.sum("_streams").alias("total_streams"),
    ).select(
        *song, "_shown.title", "_shown.artist", "first_date", "last_date", "issues", "best_rank", "runs", "longest_run", "total_streams"
    )


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

_BUSIEST_REGION = """(SELECT region FROM chart_rows WHERE region IS NOT NULL
                  GROUP BY region ORDER BY count(*) DESC, region ASC LIMIT 1)"""

REGION_ORC_LOAD_SQL = f"SELECT * FROM chart_rows WHERE region = {_BUSIEST_REGION}"

YEAR_RANKING_SQL = f"""
SELECT artist, title, rank, streams, trend, date,
       CAST(row_number() OVER (ORDER BY streams DESC NULLS LAST, date ASC, chart ASC, rank ASC,
                                        title ASC, artist ASC, trend ASC NULLS FIRST) AS BIGINT) AS position
FROM chart_rows
WHERE region = {_BUSIEST_REGION} AND date >= DATE '2020-01-01' AND date < DATE '2021-01-01'
"""

YEAR_LEADERS_BY_TREND_SQL = f"""
WITH base AS (
  SELECT *, year(date) AS y FROM chart_rows
  WHERE region = {_BUSIEST_REGION} AND trend IS NOT NULL AND streams IS NOT NULL
    AND year(date) IN (2020, 2021)),
lead AS (
  SELECT y, trend, date, artist, title, streams,
         row_number() OVER (PARTITION BY y, trend
                            ORDER BY streams DESC, date ASC, rank ASC, title ASC, artist ASC) AS rn
  FROM base)
SELECT a.trend, a.date AS date_a, a.artist AS artist_a, a.title AS title_a, a.streams AS streams_a,
       b.date AS date_b, b.artist AS artist_b, b.title AS title_b, b.streams AS streams_b
FROM lead a JOIN lead b ON a.trend = b.trend
WHERE a.y = 2020 AND b.y = 2021 AND a.rn = 1 AND b.rn = 1
"""

TREND_JOIN_SQL = f"""
WITH base AS (
  SELECT * FROM chart_rows
  WHERE region = {_BUSIEST_REGION} AND chart = 'top200' AND trend IS NOT NULL)
SELECT a.trend,
       a.date AS date_a, a.artist AS artist_a, a.title AS title_a, a.rank AS rank_a, a.streams AS streams_a,
       b.date AS date_b, b.artist AS artist_b, b.title AS title_b, b.rank AS rank_b, b.streams AS streams_b
FROM base a JOIN base b ON a.trend = b.trend
WHERE a.date >= DATE '2020-01-01' AND a.date < DATE '2021-01-01'
  AND b.date >= DATE '2021-01-01' AND b.date < DATE '2022-01-01'
"""

YEAR_TOP_K_SQL = """
WITH r AS (
  SELECT region, CAST(year(date) AS INTEGER) AS year, date, artist, title, rank, streams,
         CAST(row_number() OVER (PARTITION BY region, year(date)
              ORDER BY streams DESC, date ASC, chart ASC, rank ASC, title ASC, artist ASC) AS INTEGER) AS position
  FROM chart_rows WHERE streams IS NOT NULL)
SELECT region, year, position, date, artist, title, rank, streams FROM r WHERE position <= 10
"""

TOP_ARTISTS_BY_YEAR_SQL = """
WITH d AS (SELECT DISTINCT * FROM chart_rows WHERE streams IS NOT NULL),
t AS (SELECT region, CAST(year(date) AS INTEGER) AS year, artist,
             CAST(sum(streams) AS BIGINT) AS total_streams, CAST(count(*) AS BIGINT) AS entries
      FROM d GROUP BY region, year(date), artist)
SELECT region, year, artist, total_streams, entries,
       CAST(row_number() OVER (PARTITION BY region, year ORDER BY total_streams DESC, artist ASC) AS INTEGER) AS position
FROM t
"""

YEAR_SLICE_SQL = """
SELECT *, CAST(2021 AS INTEGER) AS year FROM chart_rows
WHERE date >= DATE '2021-01-01' AND date < DATE '2022-01-01'
"""

_RANKED_ROWS = """
SELECT date, region, artist, title, streams,
       row_number() OVER (ORDER BY streams DESC NULLS LAST, date, chart, rank, region) AS position
FROM chart_rows WHERE year(date) = {year}
"""

ZIP_YEARS_SQL = f"""
SELECT coalesce(a.position, b.position) AS position,
       a.date AS date_a, a.region AS region_a, a.artist AS artist_a, a.title AS title_a, a.streams AS streams_a,
       b.date AS date_b, b.region AS region_b, b.artist AS artist_b, b.title AS title_b, b.streams AS streams_b
FROM ({_RANKED_ROWS.format(year=2020)}) a FULL JOIN ({_RANKED_ROWS.format(year=2021)}) b ON a.position = b.position
"""

SONG_RUNS_SQL = """
WITH one AS (SELECT DISTINCT ON (region, chart, date, rank) * FROM chart_rows),
issues AS (SELECT region, chart, date, row_number() OVER (PARTITION BY region, chart ORDER BY date) AS issue FROM (SELECT DISTINCT region, chart, date FROM one)),
shown AS (
  SELECT region, chart, url, date, min(rank) AS rank, arg_min(title, rank) AS title, arg_min(artist, rank) AS artist, sum(streams) AS streams FROM one GROUP BY ALL),
marked AS (
  SELECT s.*, issue - row_number() OVER (PARTITION BY region, chart, url ORDER BY date) AS run FROM shown s JOIN issues USING (region, chart, date)),
runs AS (
  SELECT region, chart, url, run, arg_max(title, date) AS title, arg_max(artist, date) AS artist, min(date) AS a, max(date) AS b,
         count(*) AS n, min(rank) AS best, sum(streams) AS streams FROM marked GROUP BY ALL)
SELECT region, chart, url, arg_max(title, b) AS title, arg_max(artist, b) AS artist, min(a) AS first_date, max(b) AS last_date, CAST(sum(n) AS BIGINT) AS issues,
       min(best) AS best_rank, count(*) AS runs, max(n) AS longest_run, CAST(sum(streams) AS BIGINT) AS total_streams
FROM runs GROUP BY region, chart, url
"""
