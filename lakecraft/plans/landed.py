"""Jobs over landed files given as a table of lines: ``job(spark, root)`` reads ``file_lines``.

The table has one row per physical line, with the file's path, landing time and replication. For files
that still lie in a folder, ``lakecraft.plans.landing`` has the same jobs.
"""

from __future__ import annotations

import datetime as dt
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.text import trim_unicode
from lakecraft.operators import tables
from lakecraft.operators.transform import transform
from lakecraft.plans import landing
from lakecraft.sources import read_table
from lakecraft.sources.delimited import NULL_TOKEN, PAIR_COLUMNS, PICKUP_COLUMNS, ddl, parse_delimited, split_fields, typed_field
from lakecraft.streaming.ingest import read_ingested, start_ingest
from lakecraft.workspace import new_folder

LOGGED_AT = dt.datetime(2024, 3, 1, 12, 30, 45)


def _lines(spark: SparkSession, root: str, prefix: str = "/") -> DataFrame:
    return read_table(spark, root, "file_lines").where(F.col("path").startswith(prefix))


def _load(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The typed rows of one kind of landed files, as an external Parquet table named after kind and root.

    A rerun drops and recreates the table over the same folder, so one copy remains; dropping the table leaves
    its files.
    """
    prefix = f"/landing/{kind}/"
    columns, sep, header = landing.KINDS[prefix]
    name = f"landed_{kind}_{zlib.crc32(root.encode()):08x}"
    folder = tables.table_location(spark, name) if spark.catalog.tableExists(name) else new_folder(spark, name)
    tables.overwrite(parse_delimited(_lines(spark, root, prefix), columns, sep, header), folder)
    tables.create_external_table(spark, name, ddl(columns), folder)
    return spark.table(name)


def airports_load(spark: SparkSession, root: str) -> DataFrame:
    """Landed airport files as a typed 18-column table."""
    return _load(spark, root, "airports")


def pickups_load(spark: SparkSession, root: str) -> DataFrame:
    """Landed pickup files as a typed four-column table."""
    return _load(spark, root, "pickups")


def file_validation(spark: SparkSession, root: str) -> DataFrame:
    """Per landed delimited file: lines skipped, short, long, with bad values, and clean.

    The report and the rejected lines lie beside the tables loaded from the files.
    """
    out, lines = new_folder(spark, "landed"), _lines(spark, root)
    report = landing.validate_lines(lines, f"{out}/report", f"{out}/rejects")
    for prefix, (columns, sep, header) in landing.KINDS.items():
        rows = parse_delimited(lines.where(F.col("path").startswith(prefix)), columns, sep, header)
        rows.write.parquet(f"{out}/{prefix.split('/')[2]}")
    return report


def pickups_clean_load(spark: SparkSession, root: str) -> DataFrame:
    """Landed pickups ready for analysis: path, line_no and the four typed columns of every usable line.

    Files that are copies of earlier ones are left out. Both time notations are read, white space around fields
    is dropped and bases are in upper case. A line without four fields, a base, a real time or a readable zone is
    set aside with its path and number. A rerun replaces the table.
    """
    name = f"clean_pickups_{zlib.crc32(root.encode()):08x}"
    folder = tables.table_location(spark, name).rsplit("/", 1)[0] if spark.catalog.tableExists(name) else new_folder(spark, name)
    copies = duplicate_files(spark, root).select("path")
    lines = _lines(spark, root, "/landing/pickups/").where("line_no > 1").join(copies, "path", "left_anti")
    fields = F.transform(split_fields(F.col("line"), ","), trim_unicode)
    base, time, affiliated, zone = (F.get("f", i) for i in range(4))
    american = F.regexp_replace(time, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}:[0-9]{2})\z", "$3-$1-$2 $4:00")
    exact = american.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
    parsed = lines.withColumn("f", fields).select(
        "path", "line_no", "line", F.size("f").alias("n"), zone.alias("zone"),
        F.upper(base).alias("dispatching_base_num"),
        F.when(exact, american.try_cast("timestamp_ntz")).alias("pickup_date"),
        F.when(~affiliated.isin("", NULL_TOKEN), F.upper(affiliated)).alias("affiliated_base_num"),
        typed_field(zone, "int").alias("locationid"),
    )
    known = F.col("locationid").isNotNull() | F.col("zone").isin("", "N/A", NULL_TOKEN)
    usable = F.coalesce((F.col("n") == 4) & (F.col("dispatching_base_num") != "") & F.col("pickup_date").isNotNull() & known, F.lit(False))
    columns = [("path", "string"), ("line_no", "bigint"), *PICKUP_COLUMNS]
    clean = parsed.where(usable).select(*[F.col(c).cast(t) for c, t in columns])
    tables.overwrite(clean, f"{folder}/rows")
    tables.overwrite(parsed.where(~usable).select("path", "line_no", "line"), f"{folder}/set_aside")
    tables.create_external_table(spark, name, ddl(columns), f"{folder}/rows")
    return spark.table(name)


def file_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Bytes per file, raw and replicated; every line ends in a newline."""
    files = _lines(spark, root).groupBy("path").agg(
        F.sum(F.octet_length("line") + 1).alias("bytes"), F.max("replication").alias("replication")
    )
    return landing.replicated(files)


def dataset_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Files, bytes and replicated bytes per directory."""
    return landing.directory_totals(file_sizes(spark, root))


def file_content_log(spark: SparkSession, root: str, logged_at: dt.datetime = LOGGED_AT) -> DataFrame:
    """Per file the given time and the first word of its content."""
    return landing.log_words(landing.words_of(_lines(spark, root)), logged_at)


def file_manifest(spark: SparkSession, root: str, logged_at: dt.datetime = LOGGED_AT) -> DataFrame:
    """Sizes beside first words, with a formatted log line; the log is also written as text."""
    words = landing.words_of(_lines(spark, root))
    return landing.write_manifest(file_sizes(spark, root), words, logged_at, new_folder(spark, "file_manifest_log"))


def script_transform_sum(spark: SparkSession, root: str) -> DataFrame:
    """Both columns of the landed pairs piped through a command that prints their sum."""
    pairs = parse_delimited(_lines(spark, root, "/landing/pairs/"), PAIR_COLUMNS, "|", False)
    return transform(pairs, ["col_1", "col_2"], landing.SUM_COMMAND, "my_sum STRING")


def append_rows(spark: SparkSession, root: str) -> DataFrame:
    """Landed pair files appended to one dataset, file by file in order of landing."""
    lines, dataset = _lines(spark, root, "/landing/pairs/"), new_folder(spark, "pairs_dataset")
    for path in landing.files_in_landing_order(lines, "/"):
        landing.append_lines(lines.where(F.col("path") == path), dataset)
    return landing.read_pairs(spark, dataset)


def pickups_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Pickup files land in a watched folder in landing order; the stream stops after half of them and starts again."""
    base = new_folder(spark, "stream_ingest")
    watched, table, checkpoint = f"{base}/watched", f"{base}/table", f"{base}/checkpoint"
    lines = _lines(spark, root, "/landing/pickups/")
    paths = landing.files_in_landing_order(lines, "/")
    half = (len(paths) + 1) // 2
    for part in (range(half), range(half, len(paths))):
        if part:
            landing.land_files(lines, [(i, paths[i]) for i in part], watched)
            start_ingest(spark, watched, table, checkpoint, PICKUP_COLUMNS, files_per_batch=1000).awaitTermination()
    return read_ingested(spark, table, PICKUP_COLUMNS) if paths else spark.createDataFrame([], ddl(PICKUP_COLUMNS))


def duplicate_files(spark: SparkSession, root: str) -> DataFrame:
    """Files whose bytes already landed under another path: path, original_path and bytes.

    A file's digest is the sum of two hashes of each line with its number, so parts of a file that lie in
    different tasks can be summed apart and no file is gathered. Files with equal digests are then compared
    line by line with the original, the one that landed first.
    """
    lines = _lines(spark, root)
    numbered = [F.xxhash64("line_no", "line"), F.xxhash64("line", F.lit(1), "line_no")]
    files = lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.octet_length("line") + 1).alias("bytes"), F.min("landed_at").alias("landed_at"),
        *[F.sum(h.cast("decimal(38,0)")).alias(f"digest_{i}") for i, h in enumerate(numbered)],
    )
    digest = ["n", "bytes", "digest_0", "digest_1"]
    originals = files.groupBy(*digest).agg(F.min(F.struct("landed_at", F.char_length("path"), "path"))["path"].alias("original_path"))
    copies = files.join(originals, digest).where(F.col("path") != F.col("original_path")).select("path", "original_path", "bytes", "n").checkpoint()

    own = lines.select("path", "line_no", "line").join(copies, "path")
    wanted = copies.select(F.col("original_path").alias("path")).distinct()
    first = lines.join(wanted, "path").select(F.col("path").alias("original_path"), "line_no", "line")
    equal = own.join(first, ["original_path", "line_no", "line"]).groupBy("path", "original_path", "bytes", "n").agg(F.count(F.lit(1)).alias("_equal"))
    return equal.where(F.col("_equal") == F.col("n")).select("path", "original_path", "bytes")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

_NUMBERED = """
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY line_no) AS BIGINT) AS n,
       regexp_replace(line, '\\r$', '') AS line
FROM file_lines
"""


def _field(i: int) -> str:
    return f"CASE WHEN f[{i}] = '\\N' THEN NULL ELSE f[{i}] END"


def _int_field(i: int, t: str) -> str:
    return f"CASE WHEN regexp_full_match(f[{i}], '[+-]?[0-9]+') THEN TRY_CAST(f[{i}] AS {t}) END"


_TS = "[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]{1,9})?"

_AIRPORT_NAMES = [
    "ident", "type", "name", "latitude_deg", "longitude_deg", "elevation_ft", "continent", "iso_country",
    "iso_region", "municipality", "scheduled_service", "gps_code", "iata_code", "local_code", "home_link",
    "wikipedia_link", "keywords",
]

AIRPORTS_LOAD_SQL = f"""
WITH s AS (SELECT string_split(line, ',') AS f FROM ({_NUMBERED})
           WHERE path LIKE '/landing/airports/%' AND n > 1)
SELECT {_int_field(1, 'BIGINT')} AS id,
       {', '.join(f'{_field(i + 2)} AS {c}' for i, c in enumerate(_AIRPORT_NAMES))}
FROM s
"""

_PICKUP_ROWS = f"""
SELECT {_field(1)} AS dispatching_base_num,
       CASE WHEN regexp_full_match(f[2], '{_TS}') THEN TRY_CAST(f[2] AS TIMESTAMP) END AS pickup_date,
       {_field(3)} AS affiliated_base_num,
       {_int_field(4, 'INTEGER')} AS locationid
FROM (SELECT string_split(line, ',') AS f FROM ({_NUMBERED})
      WHERE path LIKE '/landing/pickups/%' AND n > 1)
"""

PICKUPS_LOAD_SQL = _PICKUP_ROWS

PICKUPS_STREAM_INGEST_SQL = _PICKUP_ROWS

_PAIRS = f"""
SELECT {_int_field(1, 'INTEGER')} AS col_1, {_int_field(2, 'INTEGER')} AS col_2
FROM (SELECT string_split(line, '|') AS f FROM ({_NUMBERED}) WHERE path LIKE '/landing/pairs/%')
"""

APPEND_ROWS_SQL = _PAIRS

SCRIPT_TRANSFORM_SUM_SQL = f"""
SELECT CAST(coalesce(CAST(col_1 AS BIGINT), 0) + coalesce(CAST(col_2 AS BIGINT), 0) AS VARCHAR) AS my_sum
FROM ({_PAIRS})
"""


def _bad_int(i: int, t: str) -> str:
    return (
        f"(f[{i}] <> '' AND f[{i}] <> '\\N' AND "
        f"(NOT regexp_full_match(f[{i}], '[+-]?[0-9]+') OR TRY_CAST(f[{i}] AS {t}) IS NULL))"
    )


_BAD_TS = f"(f[2] <> '' AND f[2] <> '\\N' AND (NOT regexp_full_match(f[2], '{_TS}') OR TRY_CAST(f[2] AS TIMESTAMP) IS NULL))"

LANDED_FILE_VALIDATION_SQL = f"""
WITH k AS (
  SELECT path, n, line,
         CASE WHEN path LIKE '/landing/airports/%' THEN 'a'
              WHEN path LIKE '/landing/pickups/%' THEN 'p'
              WHEN path LIKE '/landing/pairs/%' THEN 'x' END AS kind
  FROM ({_NUMBERED})),
s AS (
  SELECT path, n, kind,
         CASE WHEN kind = 'x' THEN string_split(line, '|') ELSE string_split(line, ',') END AS f,
         CASE kind WHEN 'a' THEN 18 WHEN 'p' THEN 4 ELSE 2 END AS declared
  FROM k WHERE kind IS NOT NULL),
v AS (
  SELECT path, CASE
    WHEN kind IN ('a', 'p') AND n = 1 THEN 'skipped'
    WHEN len(f) < declared THEN 'short'
    WHEN len(f) > declared THEN 'long'
    WHEN kind = 'a' AND {_bad_int(1, 'BIGINT')} THEN 'bad'
    WHEN kind = 'p' AND ({_BAD_TS} OR {_bad_int(4, 'INTEGER')}) THEN 'bad'
    WHEN kind = 'x' AND ({_bad_int(1, 'INTEGER')} OR {_bad_int(2, 'INTEGER')}) THEN 'bad'
    ELSE 'clean' END AS verdict
  FROM s)
SELECT path, CAST(count(*) AS BIGINT) AS lines,
       CAST(sum(CASE WHEN verdict = 'skipped' THEN 1 ELSE 0 END) AS BIGINT) AS skipped,
       CAST(sum(CASE WHEN verdict = 'short' THEN 1 ELSE 0 END) AS BIGINT) AS short_rows,
       CAST(sum(CASE WHEN verdict = 'long' THEN 1 ELSE 0 END) AS BIGINT) AS long_rows,
       CAST(sum(CASE WHEN verdict = 'bad' THEN 1 ELSE 0 END) AS BIGINT) AS bad_values,
       CAST(sum(CASE WHEN verdict = 'clean' THEN 1 ELSE 0 END) AS BIGINT) AS clean_rows
FROM v GROUP BY path
"""

_SIZES = """
SELECT path, CAST(sum(strlen(line) + 1) AS BIGINT) AS bytes, max(replication) AS replication,
       CAST(sum(strlen(line) + 1) * max(replication) AS BIGINT) AS replicated_bytes
FROM file_lines GROUP BY path
"""

FILE_SIZES_SQL = _SIZES

DATASET_SIZES_SQL = f"""
SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS directory, CAST(count(*) AS BIGINT) AS files,
       CAST(sum(bytes) AS BIGINT) AS bytes, CAST(sum(replicated_bytes) AS BIGINT) AS replicated_bytes
FROM ({_SIZES}) GROUP BY 1
"""

_FIRST_WORDS = """
SELECT p.path, w.word AS first_word
FROM (SELECT DISTINCT path FROM file_lines) p
LEFT JOIN (
  SELECT path, word FROM (
    SELECT path, word, row_number() OVER (PARTITION BY path ORDER BY line_no) AS rn
    FROM (SELECT path, line_no, regexp_extract(line, '[^ \\t\\n\\x{0B}\\f\\r]+') AS word FROM file_lines)
    WHERE word <> '')
  WHERE rn = 1) w USING (path)
"""

FILE_CONTENT_LOG_SQL = f"""
SELECT path, TIMESTAMP '2024-03-01 12:30:45' AS logged_at, first_word FROM ({_FIRST_WORDS})
"""

FILE_MANIFEST_SQL = f"""
SELECT s.path, TIMESTAMP '2024-03-01 12:30:45' AS logged_at, s.bytes, s.replication, s.replicated_bytes,
       w.first_word,
       '2024-03-01 12:30:45 ' || CAST(s.replicated_bytes AS VARCHAR) || '      ' || coalesce(w.first_word, '') AS log_line
FROM ({_SIZES}) s JOIN ({_FIRST_WORDS}) w USING (path)
"""

DUPLICATE_FILES_SQL = """
WITH files AS (
  SELECT path, min(landed_at) AS landed_at, string_agg(line || chr(10), '' ORDER BY line_no) AS content FROM file_lines GROUP BY 1),
ranked AS (
  SELECT path, strlen(content) AS bytes, first_value(path) OVER (PARTITION BY content ORDER BY landed_at, length(path), path) AS original_path FROM files)
SELECT path, original_path, bytes FROM ranked WHERE path <> original_path
"""

_BLANK = "[\\s\\p{Z}\\x{0B}\\x{1C}-\\x{1F}\\x{85}]+"

PICKUPS_CLEAN_LOAD_SQL = f"""
WITH f AS (
  SELECT path, line_no, list_transform(string_split(line, ','), lambda x: regexp_replace(x, '^{_BLANK}|{_BLANK}$', '', 'g')) AS f
  FROM file_lines
  WHERE path LIKE '/landing/pickups/%' AND line_no > 1 AND path NOT IN (SELECT path FROM ({DUPLICATE_FILES_SQL}))),
t AS (
  SELECT *, CASE
      WHEN regexp_full_match(f[2], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') THEN TRY_CAST(f[2] AS TIMESTAMP)
      WHEN regexp_full_match(f[2], '[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}') THEN try_strptime(f[2], '%m/%d/%Y %H:%M')
    END AS pickup_date, {_int_field(4, 'INTEGER')} AS locationid
  FROM f)
SELECT path, line_no, upper(f[1]) AS dispatching_base_num, pickup_date,
       CASE WHEN f[3] NOT IN ('', '\\N') THEN upper(f[3]) END AS affiliated_base_num, locationid
FROM t WHERE len(f) = 4 AND f[1] <> '' AND pickup_date IS NOT NULL AND (locationid IS NOT NULL OR f[4] IN ('', 'N/A', '\\N'))
"""
