"""Profile table jobs: last-write-wins snapshot and key lookups over the write log."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.text import trim_unicode
from lakecraft.operators.history import version_history
from lakecraft.operators.keyed import latest
from lakecraft.plans.cells import PUT_FROM_PROFILES_SQL, TO_ROWS_SQL, newest_cells, put_from_profiles, to_rows
from lakecraft.sources import read_table
from lakecraft.workspace import new_folder

VALUES = ["name", "age", "ts", "seq"]
ORDER = ["ts", "seq"]
# Keys of the lookup: the hot profile 7 and ten large ids.
DEFAULT_KEYS = (7, *range(1_000_000_000_000, 1_000_000_000_010))


def writes(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_writes")


def snapshot(log: DataFrame) -> DataFrame:
    """The current row of every id: the write with the greatest (ts, seq)."""
    return latest(log, ["id"], ORDER, VALUES).select("id", *VALUES)


def upsert_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Apply the write log and store the snapshot as a new table version."""
    version = new_folder(spark, "profiles_snapshot")
    snapshot(writes(spark, root)).write.mode("errorifexists").parquet(version)
    return spark.read.parquet(version)


def lookup_keys(spark: SparkSession, root: str, keys: Sequence[int] = DEFAULT_KEYS) -> DataFrame:
    """Current rows of the listed ids; the key filter reaches the scan before reconciling."""
    log = writes(spark, root).where(F.col("id").isin(*sorted(set(keys))))
    return snapshot(log)


def lookup_filter(
    spark: SparkSession, root: str, keys: Sequence[int] = DEFAULT_KEYS, age: int = 35
) -> DataFrame:
    """Current rows of the listed ids whose current age equals ``age``."""
    return lookup_keys(spark, root, keys).where(F.col("age") == age)


def migration_check(spark: SparkSession, root: str) -> DataFrame:
    """Users who read differently in the wide-column copy of the profile table: both names and ages, and whether the copy has them.

    A NULL gives no cell, so an older value stays visible in the copy. The copied cells are compared as read
    back from their table.
    """
    value = {f: F.max(F.when(F.col("family") == f, F.col("value"))).alias(f"copied_{f}") for f in ("name", "age")}
    copied = newest_cells(put_from_profiles(spark, root)).groupBy("row_key").agg(*value.values(), F.lit(True).alias("found"))
    current = snapshot(writes(spark, root))
    both = current.join(copied, F.col("id").cast("string").eqNullSafe(F.col("row_key")), "left").withColumn("in_copy", F.col("found").isNotNull())
    same = F.col("in_copy") & F.col("name").eqNullSafe(F.col("copied_name")) & F.col("age").cast("string").eqNullSafe(F.col("copied_age"))
    return both.where(~same).select("id", "name", "copied_name", "age", "copied_age", "in_copy")


# Default instant of the time-travel read: the middle of the log's year.
AS_OF = dt.datetime(2022, 7, 1)


def snapshot_as_of(spark: SparkSession, root: str, at: dt.datetime = AS_OF) -> DataFrame:
    """The profile table as it stood at ``at``: per id, the newest write with ts at or before it.

    The time bound is pushed to the scan, so later writes are never read.
    """
    bound = F.lit(at.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    return snapshot(writes(spark, root).where(F.col("ts") <= bound))


def history(spark: SparkSession, root: str) -> DataFrame:
    """Every version of every profile with the time span in which it held, stored as a table."""
    table = new_folder(spark, "profiles_history")
    version_history(writes(spark, root), "id", ["name", "age"], "ts", "seq").write.parquet(table)
    return spark.read.parquet(table)


def users_unified(spark: SparkSession, root: str) -> DataFrame:
    """The current users of the keyed store and of the wide-column store, stacked in one typed table."""
    contact = ("email", "phone", "bio")
    keyed = upsert_snapshot(spark, root).select(
        F.lit("profiles").alias("store"), F.col("id").cast("string").alias("user_key"), "name", "age", *[F.lit(None).cast("string").alias(c) for c in contact]
    )
    age = trim_unicode(F.col("age"))
    number = F.when(age.rlike(r"\A-?[0-9]+\z"), age.try_cast("int"))
    wide = to_rows(spark, root).select(F.lit("cells").alias("store"), F.col("row_key").alias("user_key"), "name", number.alias("age"), *contact)
    table = new_folder(spark, "users_unified")
    keyed.unionAll(wide).write.parquet(table)
    return spark.read.parquet(table)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

SNAPSHOT_SQL = """
SELECT id, name, age, ts, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS rn FROM profile_writes)
WHERE rn = 1
"""

_KEY_LIST = ", ".join(str(k) for k in DEFAULT_KEYS)

LOOKUP_KEYS_SQL = f"SELECT * FROM ({SNAPSHOT_SQL}) WHERE id IN ({_KEY_LIST})"

LOOKUP_FILTER_SQL = f"SELECT * FROM ({SNAPSHOT_SQL}) WHERE id IN ({_KEY_LIST}) AND age = 35"

SNAPSHOT_AS_OF_SQL = """
SELECT id, name, age, ts, seq FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY ts DESC, seq DESC) AS rn
  FROM profile_writes WHERE ts <= TIMESTAMP '2022-07-01 00:00:00')
WHERE rn = 1
"""

HISTORY_SQL = """
WITH counting AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY id, ts ORDER BY seq DESC) AS rn FROM profile_writes) WHERE rn = 1),
marked AS (
  SELECT id, name, age, ts, lag(seq) OVER w IS NULL OR lag(name) OVER w IS DISTINCT FROM name OR lag(age) OVER w IS DISTINCT FROM age AS starts
  FROM counting WINDOW w AS (PARTITION BY id ORDER BY ts))
SELECT id, row_number() OVER w AS version, name, age, ts AS valid_from, lead(ts) OVER w AS valid_to
FROM marked WHERE starts WINDOW w AS (PARTITION BY id ORDER BY ts)
"""

USERS_UNIFIED_SQL = f"""
SELECT 'profiles' AS store, CAST(id AS VARCHAR) AS user_key, name, age, NULL::VARCHAR AS email, NULL::VARCHAR AS phone, NULL::VARCHAR AS bio
FROM ({SNAPSHOT_SQL})
UNION ALL
SELECT 'cells', row_key, name,
       CASE WHEN regexp_full_match(trim(age, E' \\t\\n\\r'), '-?[0-9]+') THEN TRY_CAST(trim(age, E' \\t\\n\\r') AS INTEGER) END, email, phone, bio
FROM ({TO_ROWS_SQL})
"""

MIGRATION_CHECK_SQL = f"""
WITH cells AS (
  SELECT row_key, family, arg_max(value, (ts, seq)) AS value FROM ({PUT_FROM_PROFILES_SQL}) GROUP BY ALL),
copied AS (
  SELECT row_key, max(value) FILTER (family = 'name') AS copied_name, max(value) FILTER (family = 'age') AS copied_age FROM cells GROUP BY 1)
SELECT id, name, copied_name, age, copied_age, row_key IS NOT NULL AS in_copy
FROM ({SNAPSHOT_SQL}) s LEFT JOIN copied c ON CAST(s.id AS VARCHAR) = c.row_key
WHERE row_key IS NULL OR name IS DISTINCT FROM copied_name OR CAST(age AS VARCHAR) IS DISTINCT FROM copied_age
"""
