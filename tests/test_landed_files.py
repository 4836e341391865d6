"""Landed files, overwrite targets, draws and text storage in awkward cases."""

import gzip
import os
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from lakecraft.operators import tables
from lakecraft.operators.sampling import POSITION, sample_n, with_position
from lakecraft.plans import cells, landed, landing
from lakecraft.plans.airports import audit_partitions


def test_names_with_blanks_and_quotes(spark, scratch):
    folder = f"{scratch}/it's here"
    os.makedirs(folder)
    with open(f"{folder}/a b+c%.txt", "w") as f:
        f.write("one two\n")
    copies = spark.createDataFrame([("/other", 2)], "path string, replication int")
    assert [tuple(r) for r in landing.first_words(spark, folder).collect()] == [("/a b+c%.txt", "one")]
    assert [tuple(r) for r in landing.file_sizes(spark, folder, copies).collect()] == [("/a b+c%.txt", 8, None, None)]


@pytest.mark.parametrize("name", ["plain", "my table", "50%"])
@pytest.mark.parametrize("scheme", ["", "file:", "file://"])
def test_overwrite_refuses_its_own_input(spark, scratch, name, scheme):
    folder = f"{scratch}/{name}"
    spark.range(5).write.parquet(folder)
    for target in (folder, scratch):
        with pytest.raises(tables.OverwriteOwnInputError):
            tables.overwrite(spark.read.parquet(folder), scheme + target)
    assert spark.read.parquet(folder).count() == 5


def test_draws_do_not_depend_on_files(spark, scratch):
    rows = spark.range(3000).selectExpr("id % 1000 AS a", "cast(id % 7 AS string) AS b")
    rows.coalesce(1).write.parquet(f"{scratch}/one")
    rows.orderBy("b").repartition(5).write.parquet(f"{scratch}/five")
    one, five = (sorted(sample_n(with_position(spark.read.parquet(f"{scratch}/{n}")), 200, 4).collect()) for n in ("one", "five"))
    assert one == five and len(one) == 200
    twice = with_position(rows.union(rows))
    assert twice.count() == 6000 and twice.select(*POSITION).distinct().count() == 6000


def test_partition_audit_sees_what_the_table_misses(spark, scratch):
    def put(kind, country, text):
        os.makedirs(f"{scratch}/type={kind}/iso_country={country}")
        with open(f"{scratch}/type={kind}/iso_country={country}/a.txt", "w") as f:
            f.write(text)

    put("a", "X", "one\ntwo\n")
    put("a", "Y", "one\ntwo")
    tables.create_external_table(
        spark, "audited", "value STRING, type STRING, iso_country STRING", scratch, fmt="text", partition_by=["type", "iso_country"]
    )
    tables.recover_partitions(spark, "audited")
    put("b", "X", "one\n")
    got = {(r.type, r.iso_country): (r.rows_counted, r.lines_on_disk, r.match) for r in audit_partitions(spark, "audited", scratch).collect()}
    spark.sql("DROP TABLE audited")
    assert got == {("a", "X"): (2, 2, True), ("a", "Y"): (2, 1, False), ("b", "X"): (None, 1, False)}


def _land(spark, root, files):
    """A table of lines for ``files``: path -> lines, landed in that order."""
    rows = [(path, n, line, f"2024-01-01 00:00:{i:02}") for i, (path, lines) in enumerate(files.items()) for n, line in enumerate(lines, 1)]
    table = spark.createDataFrame(rows, "path string, line_no long, line string, landed_at string")
    table.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")).withColumn("replication", F.lit(1)).write.parquet(f"{root}/file_lines.parquet")


def test_reloads_leave_one_copy_and_a_dropped_table_leaves_its_files(spark, scratch):
    _land(spark, scratch, {"/landing/pickups/a.csv": ["head", "B1,2015-01-01 00:00:00,,7", "B2,,,"]})
    before = {t.name for t in spark.catalog.listTables()}
    for load in (landed.pickups_load, landed.pickups_clean_load):
        counts = [load(spark, scratch).count() for _ in range(2)]
        (name,) = {t.name for t in spark.catalog.listTables()} - before
        folder = tables.table_location(spark, name)
        spark.sql(f"DROP TABLE {name}")
        assert counts == [spark.read.parquet(folder).count()] * 2


def test_clean_pickups(spark, scratch):
    good = ["b1,2015-01-01 00:00:00,b2,7", " B1\u00a0,02/03/2015 04:05, \\N ,N/A\r", "B1,2015-01-01 00:00:00,,"]
    bad = ["", "B1,2015-01-01 00:00:00,B2", ",2015-01-01 00:00:00,,1", "B1,2015-02-30 00:00:00,,1", "B1,2015-01-01 00:00:00,,x", "B1,2015-01-01 00:00:00,,99999999999"]
    lines = ["head", *good, *bad]
    _land(spark, scratch, {"/landing/pickups/a.csv": lines, "/landing/pickups/copy.csv": lines})
    rows = landed.pickups_clean_load(spark, scratch).orderBy("line_no").collect()
    assert [(r.path, r.line_no, r.dispatching_base_num, str(r.pickup_date), r.affiliated_base_num, r.locationid) for r in rows] == [
        ("/landing/pickups/a.csv", 2, "B1", "2015-01-01 00:00:00", "B2", 7),
        ("/landing/pickups/a.csv", 3, "B1", "2015-02-03 04:05:00", None, None),
        ("/landing/pickups/a.csv", 4, "B1", "2015-01-01 00:00:00", None, None),
    ]


@pytest.mark.parametrize("hot", [0, 3000])
def test_cells_loaded_in_regions(spark, scratch, hot):
    puts = spark.range(5000).selectExpr("cast(id * 7919 % 1700 AS string) AS row_key", "if(id % 50 = 0, 'Name', 'name') AS family", "'' AS qualifier", "id AS ts", "id AS seq", "'v' AS value")
    puts = puts.union(puts.where(f"ts < {hot}").withColumn("row_key", F.lit("5")))
    puts.write.parquet(f"{scratch}/cell_puts.parquet")
    counts = {r.row_key: r["count"] for r in puts.where("family = 'name'").groupBy("row_key").count().collect()}
    regions = cells.bulk_load(spark, scratch).orderBy("region").collect()
    assert [r.region for r in regions] == list(range(1, len(regions) + 1)) and 8 <= len(regions) <= 16
    assert all(a.end_key < b.start_key for a, b in zip(regions, regions[1:]))
    for r in regions:
        held = {k: n for k, n in counts.items() if r.start_key <= k <= r.end_key}
        assert (r.row_keys, r.puts) == (len(held), sum(held.values()))
        assert r.row_keys == 1 or r.puts <= 2 * sum(counts.values()) / 16
    assert sum(r.puts for r in regions) == sum(counts.values())


def test_no_cells_no_regions(spark, scratch):
    empty = "row_key string, family string, qualifier string, ts long, seq long, value string"
    spark.createDataFrame([], empty).write.parquet(f"{scratch}/cell_puts.parquet")
    assert cells.bulk_load(spark, scratch).count() == 0


def test_files_land_in_one_pass_with_their_lines_in_order(spark, scratch):
    rows = [(f"/in/{i}.csv", n, f"{i}:{n}") for i in range(6) for n in range(1, 30)]
    lines = spark.createDataFrame(rows[::-1], "path string, line_no long, line string")
    landing.land_files(lines, [(i, f"/in/{i}.csv") for i in range(1, 5)], f"{scratch}/watched")
    files = {str(f.parent.name): f.read_text().split() for f in Path(scratch).glob("watched/*/*.txt")}
    assert files == {f"file={i}": [f"{i}:{n}" for n in range(1, 30)] for i in range(1, 5)}
