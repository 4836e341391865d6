"""Streams stopped and restarted from their checkpoints lose and double nothing."""

import datetime as dt
import os
import shutil

from lakecraft.plans import profiles, streams
from lakecraft.sources.delimited import PICKUP_COLUMNS
from lakecraft.streaming.dedup import start_dedup
from lakecraft.streaming.ingest import read_ingested, start_ingest
from lakecraft.streaming.state import current_state, start_counts, start_latest
from lakecraft.streaming.versions import read_versions, start_versions

WRITE_SCHEMA = "seq BIGINT, id BIGINT, name STRING, age INT, ts TIMESTAMP_NTZ"


def _drop(spark, folder, name, rows):
    df = spark.createDataFrame(rows, WRITE_SCHEMA).coalesce(1)
    df.write.mode("overwrite").parquet(f"{folder}/staging/{name}")
    part = [f for f in os.listdir(f"{folder}/staging/{name}") if f.endswith(".parquet")][0]
    os.makedirs(f"{folder}/in", exist_ok=True)
    shutil.copyfile(f"{folder}/staging/{name}/{part}", f"{folder}/in/{name}.parquet")


def test_keyed_state_resumes_after_restart(spark, scratch):
    t = dt.datetime(2022, 1, 1)
    first = [(1, 1, "a", 1, t), (2, 2, "b", 2, t), (3, 1, "a2", 3, t + dt.timedelta(days=2))]
    # The second batch holds a late write for id 1 with an older time: it must lose.
    second = [(4, 1, "late", 4, t + dt.timedelta(days=1)), (5, 3, "c", 5, t)]
    _drop(spark, scratch, "f1", first)
    values = ["name", "age", "ts", "seq"]
    stream = lambda: spark.readStream.schema(WRITE_SCHEMA).parquet(f"{scratch}/in")
    start_latest(stream(), ["id"], ["ts", "seq"], values, f"{scratch}/sink", f"{scratch}/cp").awaitTermination()
    _drop(spark, scratch, "f2", second)
    start_latest(stream(), ["id"], ["ts", "seq"], values, f"{scratch}/sink", f"{scratch}/cp").awaitTermination()
    got = sorted(current_state(spark, f"{scratch}/sink", ["id"], values).collect())
    want = sorted(profiles.snapshot(spark.createDataFrame(first + second, WRITE_SCHEMA)).collect())
    assert got == want
    assert {r.id: r.name for r in got}[1] == "a2"


def test_newest_writes_are_merged_with_the_stored_ones_of_changed_keys(spark, scratch):
    schema = "id BIGINT, name STRING, ts BIGINT"
    for i, rows in enumerate(([(1, "a", 5), (None, "b", 5), (2, "c", 5)], [(1, "late", 4), (None, "d", 6)])):
        query = start_latest(_land(spark, scratch, i, rows, schema), ["id"], ["ts"], ["name"], f"{scratch}/sink", f"{scratch}/cp")
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []  # nothing is kept in the executors' memory
    assert {(r.id, r.name) for r in spark.read.parquet(f"{scratch}/sink/batch_id=1").collect()} == {(1, "a"), (None, "d")}
    assert {tuple(r) for r in current_state(spark, f"{scratch}/sink", ["id"], ["name"]).collect()} == {(1, "a"), (None, "d"), (2, "c")}


def test_counts_resume_after_restart(spark, scratch):
    t = dt.datetime(2022, 1, 1)
    _drop(spark, scratch, "f1", [(i, i % 2, "x", 1, t) for i in range(5)])
    stream = lambda: spark.readStream.schema(WRITE_SCHEMA).parquet(f"{scratch}/in")
    start_counts(stream(), ["id"], f"{scratch}/sink", f"{scratch}/cp").awaitTermination()
    _drop(spark, scratch, "f2", [(i, i % 3, "x", 1, t) for i in range(5, 11)])
    start_counts(stream(), ["id"], f"{scratch}/sink", f"{scratch}/cp").awaitTermination()
    start_counts(stream(), ["id"], f"{scratch}/sink", f"{scratch}/cp").awaitTermination()
    got = {r.id: r.n for r in current_state(spark, f"{scratch}/sink", ["id"], ["n"]).collect()}
    want = {}
    for i in range(5):
        want[i % 2] = want.get(i % 2, 0) + 1
    for i in range(5, 11):
        want[i % 3] = want.get(i % 3, 0) + 1
    assert got == want


def test_file_ingest_skips_headers_and_survives_restart(spark, scratch):
    os.makedirs(f"{scratch}/watched", exist_ok=True)

    def land(name, lines):
        with open(f"{scratch}/{name}.tmp", "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
        os.replace(f"{scratch}/{name}.tmp", f"{scratch}/watched/{name}")

    header = "Dispatching_base_num,Pickup_date,Affiliated_base_num,locationID"
    land("a.csv", [header, "B1,2015-01-01 00:00:01,B1,5", "B2,2015-01-01 00:00:02,,\\N"])
    args = (spark, f"{scratch}/watched", f"{scratch}/table", f"{scratch}/cp", PICKUP_COLUMNS)
    start_ingest(*args, files_per_batch=1).awaitTermination()
    land("b.csv", [header, "B3,bad date,B3,7"])
    land("a-copy.csv", [header, "B1,2015-01-01 00:00:01,B1,5", "B2,2015-01-01 00:00:02,,\\N"])
    start_ingest(*args, files_per_batch=1).awaitTermination()
    start_ingest(*args, files_per_batch=1).awaitTermination()
    got = sorted(tuple(r) for r in read_ingested(spark, f"{scratch}/table", PICKUP_COLUMNS).collect())
    t1, t2 = dt.datetime(2015, 1, 1, 0, 0, 1), dt.datetime(2015, 1, 1, 0, 0, 2)
    assert got == sorted([("B1", t1, "B1", 5), ("B2", t2, "", None)] * 2 + [("B3", None, "B3", 7)])


def _land(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/in/batch={name}")
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(f"{folder}/in")


def test_copies_pass_once_and_the_memory_is_bounded(spark, scratch):
    schema, t = "base STRING, at TIMESTAMP_NTZ, landed TIMESTAMP_NTZ", dt.datetime(2015, 3, 1)
    day = dt.timedelta(days=1)
    parts = [
        [("B1", t, t + day / 2), ("B1", t, t + day / 4), (None, t, t + day)],
        [("B1", t, t + 2 * day), (None, t, t + 3 * day), ("B2", t + 20 * day, t + 20 * day)],
        [("B1", t, t + 21 * day), ("B1", t, t + 21 * day), ("B2", t + 20 * day, t + 22 * day)],
        [("B3", t + 23 * day, t + 23 * day)],
    ]
    for i, rows in enumerate(parts):
        stream = _land(spark, scratch, i, rows, schema)
        queries = start_dedup(stream, ["base", "at"], "at", "landed", 7, f"{scratch}/once", f"{scratch}/late", f"{scratch}/cp")
        for query in queries:
            query.awaitTermination()
    timely = current_state(spark, f"{scratch}/once", ["base", "at"], ["landed"])
    want = [("B1", t, t + day / 4), (None, t, t + day), ("B2", t + 20 * day, t + 20 * day), ("B3", t + 23 * day, t + 23 * day)]
    assert sorted(map(tuple, timely.collect()), key=str) == sorted(want, key=str)
    assert [tuple(r) for r in spark.read.schema(schema).parquet(f"{scratch}/late").collect()] == [("B1", t, t + 21 * day)] * 2
    # The first days have been forgotten; what is left can still arrive in time.
    assert queries[0].lastProgress["stateOperators"][0]["numRowsTotal"] == 2


def test_cells_keep_their_newest_versions_across_restarts(spark, scratch):
    schema = "row_key STRING, family STRING, qualifier STRING, ts BIGINT, seq BIGINT, value STRING"
    puts = [("k", "name", "", ts, seq, f"v{seq}") for seq, ts in enumerate([5, 9, 1, 7, 7, 3, 8])] + [("k", "age", "", 4, 20, "1"), ("k", "age", "", 2, 21, "2")]
    for i in range(3):
        start_versions(_land(spark, scratch, i, puts[i::3], schema), {"name": 3, "age": 1}, f"{scratch}/sink", f"{scratch}/cp").awaitTermination()
    got = sorted((r["family"], r["version"], r["ts"], r["seq"], r["value"]) for r in read_versions(spark, f"{scratch}/sink").collect())
    assert got == [("age", 1, 4, 20, "1"), ("name", 1, 9, 1, "v1"), ("name", 2, 8, 6, "v6"), ("name", 3, 7, 4, "v4")]


def test_versions_are_merged_with_the_stored_ones_of_changed_cells(spark, scratch):
    schema = "row_key STRING, family STRING, qualifier STRING, ts BIGINT, seq BIGINT, value STRING"
    for i, puts in enumerate(([("a", "name", "", 5, 1, "x"), ("b", "name", "", 5, 2, "y")], [("a", "name", "", 4, 3, "z")])):
        query = start_versions(_land(spark, scratch, i, puts, schema), {"name": 2}, f"{scratch}/sink", f"{scratch}/cp")
        query.awaitTermination()
        assert query.lastProgress["stateOperators"] == []  # nothing is kept in the executors' memory
    assert [tuple(r) for r in spark.read.parquet(f"{scratch}/sink/batch_id=1").collect()] == [("a", "name", "", [5, 4], [1, 3], ["x", "z"])]


def test_small_files_of_a_table_share_a_micro_batch(spark, scratch, monkeypatch):
    rows = spark.range(0, 40, numPartitions=5)
    rows.write.parquet(f"{scratch}/t.parquet")
    for size, batches in (streams.BATCH_BYTES, 1), (1, 5):
        monkeypatch.setattr(streams, "BATCH_BYTES", size)
        out = f"{scratch}/{batches}"
        start_counts(streams.table_stream(spark, scratch, "t", rows.schema), ["id"], f"{out}/sink", f"{out}/cp").awaitTermination()
        assert len([d for d in os.listdir(f"{out}/sink") if d.startswith("batch_id=")]) == batches
        assert sorted(map(tuple, current_state(spark, f"{out}/sink", ["id"], ["n"]).collect())) == [(i, 1) for i in range(40)]
