"""Text line jobs: letter stripping, tokens, random batches, landing and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.functions.text import LETTER_PATTERN, TRIM_PATTERN, ascii_tokens, strip_letters, trim_unicode, words
from lakecraft.operators.batching import control_totals, random_batches
from lakecraft.operators.transform import register_sql_function
from lakecraft.sources import read_table
from lakecraft.sources.lines import read_lines, strip_cr
from lakecraft.workspace import new_folder, new_table_name

BATCH_SEED = 5
LINES_PER_SHARD = 1_000_000


def input_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "input_lines")


def strip_letters_job(spark: SparkSession, root: str) -> DataFrame:
    """Every line with its letters removed and surrounding whitespace trimmed."""
    return input_lines(spark, root).select("src", "line_no", strip_letters(F.col("line")).alias("line"))


def session_function(spark: SparkSession, root: str, name: str = "strip_letters") -> DataFrame:
    """The letter stripper registered as a session SQL function and called by name."""
    def lit(pattern: str) -> str:
        return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"

    body = f"regexp_replace(regexp_replace(s, {lit(LETTER_PATTERN)}, ''), {lit(TRIM_PATTERN)}, '')"
    register_sql_function(spark, name, "s STRING", "STRING", body)
    view = new_table_name("input_lines")
    input_lines(spark, root).createOrReplaceTempView(view)
    return spark.sql(f"SELECT src, line_no, {name}(line) AS line FROM {view}")


def split_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens (runs of non-ASCII-whitespace) of every line, numbered from 1."""
    df = input_lines(spark, root)
    return df.select(
        "src", "line_no", F.posexplode(ascii_tokens(F.col("line"))).alias("pos", "token")
    ).select("src", "line_no", (F.col("pos") + 1).cast("int").alias("token_no"), "token")


def _batches(spark: SparkSession, root: str, seed: int):
    df = input_lines(spark, root)
    return random_batches(df, "src", [F.asc("line_no")], trim_unicode(F.col("line")), seed)


def random_batches_job(spark: SparkSession, root: str, seed: int = BATCH_SEED) -> DataFrame:
    """Trimmed lines of each file packed into consecutive batches of random size 1-5."""
    batches, _ = _batches(spark, root, seed)
    return batches


def batch_control_totals(spark: SparkSession, root: str, seed: int = BATCH_SEED) -> DataFrame:
    """Per file: lines read, lines placed in batches, and batches made."""
    batches, counts = _batches(spark, root, seed)
    return control_totals(batches, counts, "src")


def _shards(df: DataFrame) -> int:
    n = df.count()
    return max(1, -(-n // LINES_PER_SHARD))


def strip_sort_batch(spark: SparkSession, root: str, seed: int = BATCH_SEED, shards: int | None = None) -> DataFrame:
    """Map: strip letters. Shuffle: hash the cleaned line to a shard. Reduce: sort, then batch.

    Equal lines share a shard; within a shard the lines are in UTF-8 byte
    order (Spark's binary string order). Control totals per shard are
    written beside the batches.
    """
    df = input_lines(spark, root)
    s = shards or _shards(df)
    cleaned = df.select(strip_letters(F.col("line")).alias("clean"))
    sharded = cleaned.withColumn("shard", F.pmod(F.xxhash64("clean"), F.lit(s)).cast("int"))
    batches, counts = random_batches(sharded, "shard", [F.asc("clean")], F.col("clean"), seed)
    out = new_folder(spark, "strip_sort_batch")
    batches.write.mode("errorifexists").parquet(f"{out}/batches")
    totals = control_totals(spark.read.parquet(f"{out}/batches"), counts, "shard")
    totals.write.mode("errorifexists").parquet(f"{out}/control_totals")
    return spark.read.parquet(f"{out}/batches").select("shard", "batch_no", "n_items", "batch")


def land_lines(lines: DataFrame, folder: str) -> None:
    """Write each ``src`` as a plain text file of its lines in ``line_no`` order.

    A file is written by one task, in order; files are spread over tasks.
    The folder is replaced.
    """
    (
        lines.select("src", "line_no", "line")
        .repartition("src")
        .sortWithinPartitions("src", "line_no")
        .select("line", "src")
        .write.mode("overwrite")
        .option("lineSep", "\n")
        .partitionBy("src")
        .text(folder)
    )


def preview(spark: SparkSession, folder: str, n: int) -> DataFrame:
    """The first ``n`` lines of every landed file, carriage returns at line ends dropped."""
    lines = read_lines(spark, folder, relative=False, partitions="src STRING")
    return lines.where(F.col("line_no") <= n).select(
        "src", "line_no", strip_cr(F.col("line")).alias("line")
    )


def scan_raw_lines(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Land the text files into a folder (replacing it) and preview n lines of each."""
    folder = new_folder(spark, "raw_lines")
    land_lines(input_lines(spark, root), folder)
    return preview(spark, folder, n)


# Shares into which the files of one word are dealt while they are counted.
_WORD_SHARES = 64


def word_index(spark: SparkSession, root: str) -> DataFrame:
    """Per word and file: occurrences, the first line with it, and the number of files that hold the word.

    A word that every file holds has as many rows as there are files. So its files are counted in shares by a
    hash of the file, and the number goes back to each share: no task gets all rows of a word.
    """
    found = input_lines(spark, root).select("src", "line_no", F.explode(words(F.col("line"))).alias("word"))
    index = found.groupBy("word", "src").agg(F.count(F.lit(1)).alias("occurrences"), F.min("line_no").alias("first_line"))
    index = index.withColumn("_share", F.pmod(F.xxhash64("src"), F.lit(_WORD_SHARES)))
    shares = index.groupBy("word", "_share").agg(F.count(F.lit(1)).alias("_n"))
    files = shares.join(shares.groupBy("word").agg(F.sum("_n").alias("files")), "word").drop("_n")
    table = new_folder(spark, "word_index")
    whole = index.join(files, ["word", "_share"]).select("word", "src", "occurrences", "first_line", "files")
    # Sorted by word, so that a search reads only the row groups that may hold it.
    whole.sort("word", "src").write.parquet(table)
    return spark.read.parquet(table)


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

# Python's whitespace set (Unicode White_Space plus U+001C..U+001F) as an RE2 class.
_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

STRIP_LETTERS_SQL = f"""
SELECT src, line_no,
       regexp_replace(regexp_replace(line, '\\p{{L}}+', '', 'g'), '^{_WS}+|{_WS}+$', '', 'g') AS line
FROM input_lines
"""

SPLIT_TOKENS_SQL = r"""
SELECT src, line_no, CAST(token_no AS INTEGER) AS token_no, token FROM (
  SELECT src, line_no, unnest(toks) AS token, unnest(generate_series(1, len(toks))) AS token_no
  FROM (SELECT src, line_no, regexp_extract_all(line, '[^ \t\n\x{0B}\f\r]+') AS toks FROM input_lines)
  WHERE len(toks) > 0)
"""

SCAN_RAW_LINES_SQL = r"""
SELECT src, line_no, regexp_replace(line, '\r$', '') AS line FROM (
  SELECT src, CAST(row_number() OVER (PARTITION BY src ORDER BY line_no) AS BIGINT) AS line_no, line
  FROM input_lines)
WHERE line_no <= 10
"""

WORD_INDEX_SQL = r"""
WITH found AS (
  SELECT src, line_no, unnest(regexp_extract_all(replace(lower(line), 'ς', 'σ'), '[\p{L}\p{M}\p{N}]+')) AS word FROM input_lines),
counted AS (SELECT word, src, count(*) AS occurrences, min(line_no) AS first_line FROM found GROUP BY 1, 2)
SELECT *, count(*) OVER (PARTITION BY word) AS files FROM counted
"""
