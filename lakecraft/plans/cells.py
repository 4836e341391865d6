"""Wide-column table jobs over a log of cell puts: scan, get, retention, rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakecraft.operators.keyed import declared_only, latest, newest_versions, to_cells
from lakecraft.operators.numbering import number_rows
from lakecraft.sources import read_table
from lakecraft.workspace import new_folder

log = logging.getLogger(__name__)

# Column families declared on the user table.
FAMILIES = ("name", "age", "contact")
# Versions kept per family.
RETENTION = {"name": 4, "age": 1, "contact": 1}
CELL = ["row_key", "family", "qualifier"]
# Logical columns of a user row: output name -> (family, qualifier).
ROW_COLUMNS = {
    "name": ("name", ""),
    "age": ("age", ""),
    "email": ("contact", "email"),
    "phone": ("contact", "phone"),
    "bio": ("contact", "bio"),
}


def puts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "cell_puts")


def accepted(spark: SparkSession, root: str, quarantine: bool = False) -> DataFrame:
    """Puts to declared families; with ``quarantine`` the rest are written aside and counted."""
    ok, rejected = declared_only(puts(spark, root), FAMILIES)
    if quarantine:
        folder = new_folder(spark, "cells_quarantine")
        rejected.write.mode("errorifexists").parquet(folder)
        n = spark.read.parquet(folder).count()
        log.info("quarantined %d puts to undeclared families at %s", n, folder)
    return ok


def newest_cells(ok: DataFrame) -> DataFrame:
    """The newest put of every cell: greatest ts, then greatest seq."""
    return latest(ok, CELL, ["ts", "seq"], ["ts", "seq", "value"])


def scan_latest(spark: SparkSession, root: str) -> DataFrame:
    """Newest value of every cell, numbered by row key, family and qualifier (binary order)."""
    cells = newest_cells(accepted(spark, root, quarantine=True))
    ranked = number_rows(cells, [F.asc("row_key"), F.asc("family"), F.asc("qualifier")])
    return ranked.select(*CELL, "ts", "value", "position")


def bulk_load(spark: SparkSession, root: str, regions: int = 16) -> DataFrame:
    """All puts loaded at once into at most ``regions`` ranges of row keys: region, start_key, end_key, row_keys and puts.

    A row key lies in one region, and a region of several row keys has at most twice the puts of an even split.
    Each region is a folder of its own, its puts stored by row key, family and qualifier, newest first.
    """
    order = [*map(F.asc, CELL), F.desc("ts"), F.desc("seq")]
    puts = number_rows(accepted(spark, root, quarantine=True).where("row_key IS NOT NULL"), order).checkpoint()
    # Neighbouring small row keys become parts of at most a 32nd of an even split; there are a few thousand at most.
    total = puts.count()
    grain = max(total / regions / 64, 1)
    keys = puts.groupBy("row_key").agg(F.min("position").alias("at"), F.count(F.lit(1)).alias("n"))
    large = F.when(F.col("n") > grain, F.col("row_key"))
    parts = keys.groupBy(F.floor((F.col("at") - 1) / grain), large).agg(F.min("at").alias("at"), F.min("row_key").alias("start"), F.sum("n").alias("n"))
    starts = _region_starts([(r["start"], r["n"]) for r in parts.orderBy("at").collect()], regions)

    region = F.size(F.filter(F.array(*map(F.lit, starts)).cast("array<string>"), lambda s: s <= F.col("row_key")))
    folder = new_folder(spark, "cells_regions")
    placed = puts.withColumn("region", region).drop("position").repartitionByRange("region", *order)
    placed.sortWithinPartitions("region", *order).write.partitionBy("region").parquet(folder)
    stored = spark.read.schema(placed.schema).parquet(folder).groupBy("region", "row_key").agg(F.count(F.lit(1)).alias("n"))
    return stored.groupBy("region").agg(
        F.min("row_key").alias("start_key"), F.max("row_key").alias("end_key"), F.count(F.lit(1)).alias("row_keys"), F.sum("n").alias("puts")
    )


def _region_starts(parts: list[tuple[str, int]], regions: int) -> list[str]:
    """The first keys of at most ``regions`` runs of parts, filled up to the least bound that is enough.

    Any two neighbouring runs exceed the bound together, so twice an even split is always enough.
    """
    even = sum(n for _, n in parts) / regions
    for step in range(17):
        starts, filled = [], 0
        for start, n in parts:
            if not starts or filled + n > even * (1 + step / 16):
                starts.append(start)
                filled = 0
            filled += n
        if len(starts) <= regions:
            break
    return starts


def get_versions(
    spark: SparkSession,
    root: str,
    row_key: str = "1000",
    family: str = "name",
    qualifier: str = "",
    n: int = 3,
    retention: dict[str, int] = RETENTION,
) -> DataFrame:
    """Up to ``n`` newest versions of one cell, capped by the family's retention."""
    if family not in FAMILIES:
        raise ValueError(f"undeclared family {family}")
    k = min(n, retention.get(family, 1))
    cell = puts(spark, root).where(
        (F.col("row_key") == row_key) & (F.col("family") == family) & (F.col("qualifier") == qualifier)
    )
    top = cell.orderBy(F.desc("ts"), F.desc("seq")).limit(k)
    w = Window.orderBy(F.desc("ts"), F.desc("seq"))
    return top.withColumn("version", F.row_number().over(w)).select(
        "version", *CELL, "ts", "seq", "value"
    )


def retain_versions(spark: SparkSession, root: str) -> DataFrame:
    """Keep each family's number of newest versions per cell, as a new table version."""
    kept = newest_versions(accepted(spark, root), RETENTION).select(*CELL, "ts", "seq", "value", "version")
    version = new_folder(spark, "cells_retained")
    kept.withColumn("version", F.col("version").cast("int")).write.mode("errorifexists").parquet(version)
    return spark.read.parquet(version)


def cells_to_rows(cells: DataFrame) -> DataFrame:
    """One logical row per row key with a column per known (family, qualifier)."""
    picks = [
        F.max(F.when((F.col("family") == fam) & (F.col("qualifier") == q), F.col("value"))).alias(col)
        for col, (fam, q) in ROW_COLUMNS.items()
    ]
    return cells.groupBy("row_key").agg(*picks)


def to_rows(spark: SparkSession, root: str) -> DataFrame:
    """The newest cells assembled into logical user rows."""
    return cells_to_rows(newest_cells(accepted(spark, root)))


def row_history(spark: SparkSession, root: str, row_key: str = "1000") -> DataFrame:
    """Every put to one row key, by family, qualifier, then newest first."""
    rows = accepted(spark, root).where(F.col("row_key") == row_key)
    ranked = number_rows(rows, [F.asc("family"), F.asc("qualifier"), F.desc("ts"), F.desc("seq")])
    return ranked.select(*CELL, "ts", "seq", "value", "position")


def put_from_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Profile writes as name and age cells, appended to a cell table."""
    log = read_table(spark, root, "profile_writes")
    cells = to_cells(log, "id", {"name": "name", "age": "age"}, "ts", "seq")
    table = new_folder(spark, "cells_from_profiles")
    cells.write.mode("append").parquet(table)
    return spark.read.parquet(table)


def undeclared_families(spark: SparkSession, root: str) -> DataFrame:
    """Puts to undeclared families: count, row keys touched, and first and last write time per family.

    The review list for the quarantine: a misspelt family (``Name``) or a
    family never declared (``addr``) shows up here instead of in scans.
    """
    _, rejected = declared_only(puts(spark, root), FAMILIES)
    return rejected.groupBy("family").agg(
        F.count(F.lit(1)).alias("puts"),
        F.count_distinct("row_key").alias("row_keys"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

_NEWEST = """
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS rn
  FROM cell_puts WHERE family IN ('name', 'age', 'contact'))
WHERE rn = 1
"""

SCAN_LATEST_SQL = f"""
SELECT row_key, family, qualifier, ts, value,
       CAST(row_number() OVER (ORDER BY row_key, family, qualifier) AS BIGINT) AS position
FROM ({_NEWEST})
"""

STREAM_LATEST_SQL = f"SELECT row_key, family, qualifier, ts, value FROM ({_NEWEST})"

GET_VERSIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY ts DESC, seq DESC) AS INTEGER) AS version,
       row_key, family, qualifier, ts, seq, value
FROM (SELECT * FROM cell_puts WHERE row_key = '1000' AND family = 'name' AND qualifier = ''
      ORDER BY ts DESC, seq DESC LIMIT 3)
"""

RETAIN_VERSIONS_SQL = """
SELECT row_key, family, qualifier, ts, seq, value, CAST(version AS INTEGER) AS version FROM (
  SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY ts DESC, seq DESC) AS version
  FROM cell_puts WHERE family IN ('name', 'age', 'contact'))
WHERE version <= CASE family WHEN 'name' THEN 4 ELSE 1 END
"""

TO_ROWS_SQL = f"""
SELECT row_key,
       max(CASE WHEN family = 'name' AND qualifier = '' THEN value END) AS name,
       max(CASE WHEN family = 'age' AND qualifier = '' THEN value END) AS age,
       max(CASE WHEN family = 'contact' AND qualifier = 'email' THEN value END) AS email,
       max(CASE WHEN family = 'contact' AND qualifier = 'phone' THEN value END) AS phone,
       max(CASE WHEN family = 'contact' AND qualifier = 'bio' THEN value END) AS bio
FROM ({_NEWEST}) GROUP BY row_key
"""

ROW_HISTORY_SQL = """
SELECT row_key, family, qualifier, ts, seq, value,
       CAST(row_number() OVER (ORDER BY family, qualifier, ts DESC, seq DESC) AS BIGINT) AS position
FROM cell_puts WHERE row_key = '1000' AND family IN ('name', 'age', 'contact')
"""

PUT_FROM_PROFILES_SQL = """
SELECT CAST(id AS VARCHAR) AS row_key, 'name' AS family, '' AS qualifier,
       CAST(floor(epoch_us(ts) / 1000) AS BIGINT) AS ts, seq, name AS value
FROM profile_writes WHERE name IS NOT NULL
UNION ALL
SELECT CAST(id AS VARCHAR), 'age', '', CAST(floor(epoch_us(ts) / 1000) AS BIGINT), seq, CAST(age AS VARCHAR)
FROM profile_writes WHERE age IS NOT NULL
"""

UNDECLARED_FAMILIES_SQL = """
SELECT family, CAST(count(*) AS BIGINT) AS puts, CAST(count(DISTINCT row_key) AS BIGINT) AS row_keys,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM cell_puts WHERE family IS NULL OR family NOT IN ('name', 'age', 'contact') GROUP BY family
"""
