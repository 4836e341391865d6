"""Tables kept in shape: daily totals, version histories and merged files."""

import datetime as dt
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from lakecraft.operators import compaction
from lakecraft.operators.history import version_history
from lakecraft.operators.refresh import BatchChangedError
from lakecraft.operators.tables import create_external_table, recover_partitions, schema_ddl
from lakecraft.plans.pickup_days import apply_landed
from lakecraft.workspace import new_table_name

DAY = dt.datetime(2015, 3, 1)


def files_of(spark, folder):
    """Path and time of change of every data file."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return {r["path"]: r["modificationTime"] for r in found.select("path", "modificationTime").collect()}


def landed(spark, rows):
    values = [(base, DAY + dt.timedelta(days=day, hours=3), DAY + dt.timedelta(days=land)) for base, day, land in rows]
    return spark.createDataFrame(values, "dispatching_base_num string, pickup_date timestamp_ntz, landed_at timestamp_ntz")


def test_only_touched_days_are_rewritten_and_a_batch_counts_once(spark, scratch):
    first = landed(spark, [("B1", 0, 1), ("B1", 0, 1), ("b1 ", 0, 2), ("B2", 1, 1), ("B2", 2, 2)])
    late = landed(spark, [("B1", 0, 9), ("B3", 5, 6)])
    assert apply_landed(scratch, "one", first)
    before = files_of(spark, f"{scratch}/days")
    assert apply_landed(scratch, "two", late)
    after = files_of(spark, f"{scratch}/days")
    untouched = {p for p in before if "03-02" in p or "03-03" in p}
    assert len(untouched) == 2 and all(after[p] == before[p] for p in untouched)

    def table():
        rows = spark.read.parquet(f"{scratch}/days").select(F.col("pickup_day").cast("string"), "dispatching_base_num", "pickups", F.dayofmonth("last_landed_at"))
        return sorted(map(tuple, rows.collect()))

    want = [("2015-03-01", "B1", 3, 10), ("2015-03-01", "b1 ", 1, 3), ("2015-03-02", "B2", 1, 2), ("2015-03-03", "B2", 1, 3), ("2015-03-06", "B3", 1, 7)]
    assert table() == want
    assert not apply_landed(scratch, "one", first.repartition(3)) and files_of(spark, f"{scratch}/days") == after
    with pytest.raises(BatchChangedError):
        apply_landed(scratch, "two", first)
    assert table() == want


def test_a_batch_that_failed_before_its_entry_is_not_counted_twice(spark, scratch, monkeypatch):
    rows = landed(spark, [("B1", 0, 1), ("B1", 1, 1)])
    apply_landed(scratch, "one", rows)
    create = type(spark).createDataFrame

    def fail_on_entry(self, data, schema=None, *rest, **named):
        if "digest" in str(schema) and data:
            raise OSError("lost before the ledger was written")
        return create(self, data, schema, *rest, **named)

    monkeypatch.setattr(type(spark), "createDataFrame", fail_on_entry)
    more = spark.read.parquet(f"{scratch}/days").limit(0)
    with pytest.raises(OSError):
        apply_landed(scratch, "two", rows)
    monkeypatch.undo()
    assert more.count() == 0 and apply_landed(scratch, "two", rows)
    assert [r["pickups"] for r in spark.read.parquet(f"{scratch}/days").collect()] == [2, 2]


@pytest.mark.parametrize("many", [1_000_000, 5])
def test_history_equals_walking_the_log(spark, many):
    draw = random.Random(6)
    log = [(draw.choice((7, 7, 7, 1, 2, 3)), seq, draw.choice((None, "a", "b")), draw.choice((None, 1)), DAY + dt.timedelta(hours=6 * draw.randrange(60))) for seq in range(400)]
    rows = spark.createDataFrame(log, "id long, seq long, name string, age int, ts timestamp_ntz").repartition(7)
    want = []
    for key in {r[0] for r in log}:
        newest = {}
        for _, seq, name, age, ts in sorted(r for r in log if r[0] == key):
            newest[ts] = (name, age)
        versions = []
        for ts in sorted(newest):
            if not versions or versions[-1][1] != newest[ts]:
                versions.append((ts, newest[ts]))
        ends = [ts for ts, _ in versions[1:]] + [None]
        want += [(key, n, *held, ts, end) for n, ((ts, held), end) in enumerate(zip(versions, ends), 1)]
    got = version_history(rows, "id", ["name", "age"], "ts", "seq", many=many)
    assert Counter(map(tuple, got.collect())) == Counter(want)


def scattered(spark, folder):
    rows = spark.createDataFrame([(i, None if i % 5 else "x", d) for d in ("a b", "c:d'e") for i in range(40)], "n long, t string, day string")
    for part in range(4):
        rows.where(F.col("n") % 4 == part).coalesce(1).write.mode("append").partitionBy("day").parquet(folder)
    table = create_external_table(spark, new_table_name("scattered"), schema_ddl(rows.schema), folder, partition_by=["day"])
    recover_partitions(spark, table)
    return table, Counter(map(tuple, rows.collect()))


def test_files_are_merged_and_rows_stay(spark, scratch):
    table, rows = scattered(spark, scratch)
    old = files_of(spark, scratch)
    report = {r["day"]: r for r in compaction.compact_partitions(spark, table, "day").collect()}
    assert {(d, r["rows"], r["files_before"], r["files_after"]) for d, r in report.items()} == {("a b", 40, 4, 1), ("c:d'e", 40, 4, 1)}
    assert Counter(map(tuple, spark.table(table).collect())) == rows and files_of(spark, scratch) == old
    again = compaction.compact_partitions(spark, table, "day").collect()
    assert all(r["files_before"] == r["files_after"] == 1 and r["bytes_before"] == r["bytes_after"] for r in again)
    assert Counter(map(tuple, spark.table(table).collect())) == rows


def test_large_partitions_keep_several_files(spark, scratch):
    table, rows = scattered(spark, scratch)
    size = compaction.partition_files(spark, table, "day").agg(F.min("bytes")).first()[0]
    report = compaction.compact_partitions(spark, table, "day", target_bytes=size // 2 + 1).collect()
    assert all(1 <= r["files_after"] <= 2 for r in report)
    assert Counter(map(tuple, spark.table(table).collect())) == rows


def test_a_failed_check_leaves_the_old_files_in_use(spark, scratch, monkeypatch):
    table, rows = scattered(spark, scratch)
    sound = compaction._digests
    monkeypatch.setattr(compaction, "_digests", lambda df, partition: sound(df.withColumn("n", F.col("n") + F.monotonically_increasing_id()), partition))
    with pytest.raises(compaction.RowsChangedError):
        compaction.compact_partitions(spark, table, "day")
    in_use = {r[0] for r in spark.table(table).select("_metadata.file_path").distinct().collect()}
    assert len(in_use) == 8 and Counter(map(tuple, spark.table(table).collect())) == rows


def test_partitions_are_written_without_sorting_all_rows(spark, scratch):
    setting = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(setting)
    with compaction.unsorted_writes(spark):
        assert int(spark.conf.get(setting)) > 1
        spark.range(100).selectExpr("id", "id % 3 AS day").repartition("day").write.partitionBy("day").parquet(f"{scratch}/unsorted")
    assert spark.conf.get(setting) == before
    assert spark.read.parquet(f"{scratch}/unsorted").groupBy("day").count().count() == 3
