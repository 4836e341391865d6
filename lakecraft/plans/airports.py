"""Airport register jobs: overviews, partitioned copies, popular pairs, samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakecraft.operators.nearest import degrees, nearest_target
from lakecraft.operators.numbering import number_rows
from lakecraft.operators.sampling import pick_per_pattern, with_position
from lakecraft.operators import tables
from lakecraft.sources import read_table
from lakecraft.sources.delimited import AIRPORT_COLUMNS, schema_of
from lakecraft.sources.formats import write_text_table
from lakecraft.workspace import new_folder, new_table_name

COLUMNS = [n for n, _ in AIRPORT_COLUMNS]
SCHEMA = schema_of(AIRPORT_COLUMNS)
# Columns copied into a random pick, in output order.
PICK_COLUMNS = ["ident", "name", "type", "continent", "iso_region", "gps_code", "iata_code", "local_code"]
# Type patterns of the random pick, matched with SQL LIKE.
KIND_PATTERNS = ("%small%", "%medium%", "%seaplane%")


def airports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "airport_codes")


def type_overview(spark: SparkSession, root: str) -> DataFrame:
    """Rows per airport type, largest first, with the number of distinct types."""
    counts = (
        airports(spark, root)
        .where(F.col("type").isNotNull())
        .groupBy("type")
        .agg(F.count(F.lit(1)).alias("airports"))
    )
    ranked = number_rows(counts, [F.desc("airports"), F.asc("type")])
    # The number of types is one number, read once and attached as a literal.
    distinct = ranked.count()
    return ranked.select(
        "type", "airports", F.col("position").cast("int").alias("position"),
        F.lit(distinct).cast("long").alias("distinct_types"),
    )


def partition_schema(partition_by) -> StructType:
    return schema_of(
        [c for c in AIRPORT_COLUMNS if c[0] not in partition_by]
        + [c for p in partition_by for c in AIRPORT_COLUMNS if c[0] == p]
    )


def write_by(spark: SparkSession, root: str, partition_by: tuple[str, ...], path: str | None = None) -> str:
    """Append the airport table to a folder partitioned by ``partition_by``."""
    path = path or new_folder(spark, "airports_by_" + "_".join(partition_by))
    tables.write_partitioned(airports(spark, root), path, partition_by, COLUMNS)
    return path


def partition_by_type(spark: SparkSession, root: str) -> DataFrame:
    """The airport table written with one ``type=<value>`` directory level, read back."""
    path = write_by(spark, root, ("type",))
    return tables.read_partitioned(spark, path, partition_schema(("type",)))


def partition_by_type_country(spark: SparkSession, root: str) -> DataFrame:
    """The airport table written under ``type=<t>/iso_country=<c>``, read back."""
    keys = ("type", "iso_country")
    path = write_by(spark, root, keys)
    return tables.read_partitioned(spark, path, partition_schema(keys))


def partition_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per (type, iso_country) of a text copy: rows the table returns vs lines in its files."""
    keys = ["type", "iso_country"]
    path = new_folder(spark, "airports_text_by_type_country")
    data = tables.bind_by_name(airports(spark, root), tables.partitioned_layout(COLUMNS, keys))
    write_text_table(data, path, partition_by=keys)
    table = new_table_name("airports_text")
    tables.create_external_table(spark, table, "value STRING, type STRING, iso_country STRING", path, fmt="text", partition_by=keys)
    tables.recover_partitions(spark, table)
    return audit_partitions(spark, table, path)


def audit_partitions(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Per (type, iso_country): rows that the catalog table returns vs newline-terminated lines in the files at ``path``.

    A folder that the table does not know, or a last line without its newline, gives ``match`` = false.
    """
    keys = ["type", "iso_country"]
    counted = tables.count_partitions(spark.table(table), keys, "rows_counted")
    scanned = spark.read.schema("value STRING, type STRING, iso_country STRING").option("lineSep", "\n").text(path)
    files = scanned.groupBy(*keys, F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.octet_length("value") + 1).alias("bytes")
    )
    whole = F.col("lines") - (F.col("bytes") > F.col("size")).cast("int")
    on_disk = files.groupBy(*keys).agg(F.sum(whole).alias("lines_on_disk"))
    joined = counted.alias("c").join(
        on_disk.alias("d"),
        F.col("c.type").eqNullSafe(F.col("d.type")) & F.col("c.iso_country").eqNullSafe(F.col("d.iso_country")),
        "full",
    )
    return joined.select(
        F.coalesce("c.type", "d.type").alias("type"),
        F.coalesce("c.iso_country", "d.iso_country").alias("iso_country"),
        F.col("rows_counted"),
        F.col("lines_on_disk"),
        F.coalesce(F.col("rows_counted") == F.col("lines_on_disk"), F.lit(False)).alias("match"),
    )


def _type_sizes(spark: SparkSession, root: str) -> DataFrame:
    return (
        airports(spark, root)
        .groupBy("type", "iso_country")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def pair_row_number(spark: SparkSession, root: str) -> DataFrame:
    """The literal pair query: the last row of ``ROW_NUMBER() OVER (PARTITION BY type ORDER BY iso_country)``.

    The highest row number of a type is its row count and falls on its
    greatest country, so the answer is computed from per-(type, country)
    counts: a map-side combined aggregate instead of a window that puts each
    type, however hot, in one task.
    """
    per_type = _type_sizes(spark, root).groupBy("type").agg(
        F.sum("n").alias("counter"), F.max("iso_country").alias("iso_country")
    )
    top = per_type.orderBy(F.desc("counter"), F.asc_nulls_first("type")).limit(1)
    return top.select("type", "iso_country", F.col("counter").cast("int").alias("counter"))


def pair_running_count(spark: SparkSession, root: str) -> DataFrame:
    """The literal running-count query: ``COUNT(*) OVER (PARTITION BY type ORDER BY iso_country)``.

    Under the default RANGE frame rows with equal country share a value, so
    the running count is taken over per-(type, country) counts, whose window
    holds one row per country rather than one per airport.
    """
    from pyspark.sql import Window

    w = Window.partitionBy("type").orderBy(F.asc_nulls_first("iso_country")).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running = _type_sizes(spark, root).withColumn("counter", F.sum("n").over(w))
    top = running.orderBy(F.desc("counter"), F.asc_nulls_first("type"), F.desc_nulls_last("iso_country")).limit(1)
    return top.select("type", "iso_country", F.col("counter").cast("long").alias("counter"))


def group_count_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Frequency of every (type, iso_country) combination, largest first."""
    counts = _type_sizes(spark, root).withColumnRenamed("n", "airports")
    ranked = number_rows(
        counts, [F.desc("airports"), F.asc_nulls_first("type"), F.asc_nulls_first("iso_country")]
    )
    return ranked.select("type", "iso_country", "airports", F.col("position").cast("int").alias("position"))


def popular_pair(spark: SparkSession, root: str) -> DataFrame:
    """The most common (type, iso_country) combination; ties to the smallest values."""
    counts = _type_sizes(spark, root).withColumnRenamed("n", "airports")
    return counts.orderBy(
        F.desc("airports"), F.asc_nulls_first("type"), F.asc_nulls_first("iso_country")
    ).limit(1).select("type", "iso_country", "airports")


def total_count_window(spark: SparkSession, root: str) -> DataFrame:
    """Every airport with the table's row count on each row, numbered by id.

    ``COUNT(*) OVER ()`` would move all rows into one task; the count is read
    once (from the numbered rows, so both describe the same snapshot) and
    attached as a literal.
    """
    ranked = number_rows(airports(spark, root).select("id", "type", "name"), [F.asc_nulls_first("id")])
    total = ranked.count()
    return ranked.select("id", "type", "name", F.lit(total).cast("long").alias("total_score"), "position")


def _kind_picks(spark: SparkSession, root: str, seed: int) -> DataFrame:
    return pick_per_pattern(with_position(airports(spark, root)), "type", KIND_PATTERNS, PICK_COLUMNS, seed)


def random_by_kind(spark: SparkSession, root: str, seed: int = 20240601) -> DataFrame:
    """One random airport per type pattern, kept fixed for the session."""
    return tables.materialize(_kind_picks(spark, root, seed))


def materialize_session(spark: SparkSession, root: str, seed: int = 20240601) -> DataFrame:
    """Store the random picks under a session name and read them from it."""
    name = new_table_name("airport_picks")
    tables.materialize(_kind_picks(spark, root, seed), name)
    return spark.table(name)


def sample_rows(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """Any ``n`` rows, without randomness (a row-count table sample)."""
    return airports(spark, root).select("id", "ident", "type", "name", "iso_country").limit(n)


def filter_like(spark: SparkSession, root: str, pattern: str = "%Lake%") -> DataFrame:
    """Airports whose name matches a case-sensitive LIKE pattern."""
    return airports(spark, root).where(F.col("name").like(pattern)).select("id", "name", "type")


def _type_table(spark: SparkSession, root: str) -> tuple[str, str]:
    """A catalog table partitioned by type, loaded with all airports."""
    path = write_by(spark, root, ("type",))
    name = new_table_name("airports_by_type")
    schema = partition_schema(("type",))
    tables.create_external_table(
        spark, name, tables.schema_ddl(schema), path, partition_by=("type",)
    )
    tables.recover_partitions(spark, name)
    return name, path


def read_type(spark: SparkSession, path: str, type_value: str) -> DataFrame:
    """Rows of one type from a type-partitioned folder; other directories are never opened."""
    df = tables.read_partitioned(spark, path, partition_schema(("type",)))
    return df.where(F.col("type") == type_value).select("id", "ident", "name", "iso_country", "type")


def partition_pruned_scan(spark: SparkSession, root: str, type_value: str = "heliport") -> DataFrame:
    """Rows of one type, read from its partition directory only."""
    return read_type(spark, write_by(spark, root, ("type",)), type_value)


def partition_drop(spark: SparkSession, root: str) -> DataFrame:
    """Drop partition type=closed, then the absent type=spaceport, and read the rest."""
    name, _ = _type_table(spark, root)
    tables.drop_partition(spark, name, {"type": "closed"})
    tables.drop_partition(spark, name, {"type": "spaceport"})
    return spark.table(name).select("id", "ident", "name", "iso_country", "type")


def table_lifecycle(spark: SparkSession, root: str, namespace: str = "lakecraft_lab") -> DataFrame:
    """Load airports into a namespace by drop and recreate, twice, and read the result.

    Along the way the drop semantics are checked on the same data: dropping
    a managed table removes its files, while dropping an external table
    keeps them and a new external table over the folder reads them back.
    """
    location = new_folder(spark, f"{namespace}.db")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION '{location}'")
    df = airports(spark, root).select(*COLUMNS)
    name = f"{namespace}.{new_table_name('airport_codes')}"
    for _ in range(2):
        tables.reload_table(spark, df, name)

    scratch = f"{namespace}.{new_table_name('airport_codes_scratch')}"
    tables.reload_table(spark, df, scratch)
    managed_files = tables.table_location(spark, scratch)
    spark.sql(f"DROP TABLE {scratch}")
    if tables.path_exists(spark, managed_files):
        raise AssertionError(f"dropping managed table {scratch} left its files at {managed_files}")

    folder = new_folder(spark, "airport_codes_external")
    external = f"{namespace}.{new_table_name('airport_codes_external')}"
    tables.reload_table(spark, df, external, path=folder)
    spark.sql(f"DROP TABLE {external}")
    if not tables.path_exists(spark, folder):
        raise AssertionError(f"dropping external table {external} removed its files at {folder}")
    tables.create_external_table(spark, external, tables.schema_ddl(SCHEMA), folder)
    return spark.table(name)


def partition_recover(spark: SparkSession, root: str) -> DataFrame:
    """Closed airports written as files into type=closed outside the table, then recovered."""
    df = airports(spark, root)
    path = new_folder(spark, "airports_recover")
    schema = partition_schema(("type",))
    tables.write_partitioned(df.where(~(F.col("type") == "closed") | F.col("type").isNull()), path, ["type"], COLUMNS)
    name = new_table_name("airports_by_type")
    tables.create_external_table(spark, name, tables.schema_ddl(schema), path, partition_by=("type",))
    tables.recover_partitions(spark, name)
    closed = df.where(F.col("type") == "closed").drop("type")
    closed.write.mode("append").parquet(f"{path}/type=closed")
    if spark.table(name).where(F.col("type") == "closed").limit(1).count():
        raise AssertionError("rows written outside the table are visible before recovery")
    tables.recover_partitions(spark, name)
    tables.recover_partitions(spark, name)
    return spark.table(name).select("id", "ident", "name", "iso_country", "type")


#: Literal corrections (id, type, name); None keeps the old value.
CORRECTIONS = (
    (1, "closed", None),
    (2, None, 'North, "Old" Field'),
    (3, "heliport", "Новый Аэродром"),
    (-1, "small_airport", "New Strip"),
)


def apply_corrections(spark: SparkSession, root: str, corrections=CORRECTIONS) -> DataFrame:
    """The stored airport table after literal corrections of type and name; ids it lacks become new rows.

    The corrections are appended to a small typed table first. The corrected rows go to a new folder, to
    which the table then points, so the rows being read are never overwritten.
    """
    small, large = new_table_name("corrections"), new_table_name("airports")
    spark.sql(f"CREATE TABLE {small} (id BIGINT, type STRING, name STRING) USING parquet LOCATION '{new_folder(spark, 'corrections')}'")
    tables.insert_values(spark, small, corrections)
    tables.reload_table(spark, airports(spark, root), large, path=new_folder(spark, "airports_stored"))
    fixes = spark.table(small).select("id", F.col("type").alias("_type"), F.col("name").alias("_name"))
    stored = spark.table(large)
    changed = stored.join(F.broadcast(fixes), "id", "left")  # one row per literal
    known = [F.coalesce(f"_{c}", c).alias(c) if c in ("type", "name") else F.col(c) for c in COLUMNS]
    missing = fixes.join(stored.select("id"), "id", "left_anti")
    added = [F.col(f"_{c}").alias(c) if c in ("type", "name") else F.col(c) if c == "id" else F.lit(None).cast("string").alias(c) for c in COLUMNS]
    tables.reload_table(spark, changed.select(known).union(missing.select(added)), large + "_new", path=new_folder(spark, "airports_corrected"))
    spark.sql(f"DROP TABLE {large}")
    spark.sql(f"ALTER TABLE {large}_new RENAME TO {large}")
    return spark.table(large)


def nearest_scheduled(spark: SparkSession, root: str) -> DataFrame:
    """For every airport the nearest other one with scheduled service, and the distance in kilometres."""
    places = read_table(spark, root, "airport_codes").dropDuplicates(["id"]).select(
        "id", degrees(F.col("latitude_deg"), 90).alias("lat"), degrees(F.col("longitude_deg"), 180).alias("lon"), "scheduled_service"
    )
    return nearest_target(places, "id", "lat", "lon", F.coalesce(F.col("scheduled_service") == "yes", F.lit(False)))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

TYPE_OVERVIEW_SQL = """
WITH c AS (SELECT type, count(*) AS airports FROM airport_codes WHERE type IS NOT NULL GROUP BY type)
SELECT type, airports,
       CAST(row_number() OVER (ORDER BY airports DESC, type ASC) AS INTEGER) AS position,
       CAST((SELECT count(*) FROM c) AS BIGINT) AS distinct_types
FROM c
"""

PAIR_ROW_NUMBER_SQL = """
WITH n AS (
  SELECT type, iso_country,
         row_number() OVER (PARTITION BY type ORDER BY iso_country ASC NULLS FIRST) AS counter
  FROM airport_codes)
SELECT type, iso_country, CAST(counter AS INTEGER) AS counter
FROM n ORDER BY counter DESC, type ASC NULLS FIRST, iso_country DESC NULLS LAST LIMIT 1
"""

PAIR_RUNNING_COUNT_SQL = """
WITH r AS (
  SELECT type, iso_country,
         count(*) OVER (PARTITION BY type ORDER BY iso_country ASC NULLS FIRST) AS counter
  FROM airport_codes)
SELECT type, iso_country, CAST(counter AS BIGINT) AS counter
FROM r ORDER BY counter DESC, type ASC NULLS FIRST, iso_country DESC NULLS LAST LIMIT 1
"""

POPULAR_PAIR_SQL = """
SELECT type, iso_country, CAST(count(*) AS BIGINT) AS airports
FROM airport_codes GROUP BY type, iso_country
ORDER BY airports DESC, type ASC NULLS FIRST, iso_country ASC NULLS FIRST LIMIT 1
"""

GROUP_COUNT_PAIRS_SQL = """
WITH c AS (SELECT type, iso_country, CAST(count(*) AS BIGINT) AS airports
           FROM airport_codes GROUP BY type, iso_country)
SELECT type, iso_country, airports,
       CAST(row_number() OVER (ORDER BY airports DESC, type ASC NULLS FIRST, iso_country ASC NULLS FIRST) AS INTEGER) AS position
FROM c
"""

TOTAL_COUNT_WINDOW_SQL = """
SELECT id, type, name, CAST(count(*) OVER () AS BIGINT) AS total_score,
       CAST(row_number() OVER (ORDER BY id ASC NULLS FIRST) AS BIGINT) AS position
FROM airport_codes
"""

_BY_TYPE_COLUMNS = (
    "id, ident, name, latitude_deg, longitude_deg, elevation_ft, continent, iso_country, iso_region, "
    "municipality, scheduled_service, gps_code, iata_code, local_code, home_link, wikipedia_link, keywords"
)

PARTITION_BY_TYPE_SQL = f"SELECT {_BY_TYPE_COLUMNS}, type FROM airport_codes"

PARTITION_BY_TYPE_COUNTRY_SQL = f"""
SELECT {_BY_TYPE_COLUMNS.replace(' iso_country,', '')}, type, iso_country FROM airport_codes
"""

PARTITION_AUDIT_SQL = """
SELECT type, iso_country, CAST(count(*) AS BIGINT) AS rows_counted,
       CAST(count(*) AS BIGINT) AS lines_on_disk, true AS match
FROM airport_codes GROUP BY type, iso_country
"""

FILTER_LIKE_SQL = "SELECT id, name, type FROM airport_codes WHERE name LIKE '%Lake%'"

PARTITION_PRUNED_SCAN_SQL = (
    "SELECT id, ident, name, iso_country, type FROM airport_codes WHERE type = 'heliport'"
)

PARTITION_DROP_SQL = (
    "SELECT id, ident, name, iso_country, type FROM airport_codes WHERE type IS DISTINCT FROM 'closed'"
)

PARTITION_RECOVER_SQL = "SELECT id, ident, name, iso_country, type FROM airport_codes"

TABLE_LIFECYCLE_SQL = """
SELECT id, ident, type, name, latitude_deg, longitude_deg, elevation_ft, continent, iso_country,
       iso_region, municipality, scheduled_service, gps_code, iata_code, local_code, home_link,
       wikipedia_link, keywords
FROM airport_codes
"""

APPLY_CORRECTIONS_SQL = """
WITH c(id, type, name) AS (
  VALUES (1, 'closed', NULL), (2, NULL, 'North, "Old" Field'), (3, 'heliport', 'Новый Аэродром'), (-1, 'small_airport', 'New Strip'))
SELECT a.* REPLACE (coalesce(c.type, a.type) AS type, coalesce(c.name, a.name) AS name)
FROM airport_codes a LEFT JOIN c ON a.id = c.id
UNION ALL BY NAME
SELECT CAST(id AS BIGINT) AS id, type, name FROM c WHERE id NOT IN (SELECT id FROM airport_codes WHERE id IS NOT NULL)
"""

NEAREST_SCHEDULED_SQL = """
WITH places AS (
  SELECT DISTINCT ON (id) id, scheduled_service = 'yes' AS target, TRY_CAST(latitude_deg AS DOUBLE) AS lat, TRY_CAST(longitude_deg AS DOUBLE) AS lon
  FROM airport_codes),
known AS (SELECT * FROM places WHERE lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180),
pairs AS (
  SELECT a.id, b.id AS nearest_id, 2 * 6371 * asin(least(1, sqrt(pow(sin(radians(b.lat - a.lat) / 2), 2)
         + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)))) AS distance_km
  FROM known a JOIN known b ON b.target AND a.id <> b.id),
nearest AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY distance_km, nearest_id) AS rn FROM pairs)
SELECT p.id, n.nearest_id, n.distance_km FROM places p LEFT JOIN nearest n ON n.id = p.id AND n.rn = 1
"""
