"""Last-write-wins profiles and versioned cells, on a small hand-made write log."""

import datetime as dt

from lakecraft.operators.keyed import latest, newest_versions, to_cells
from lakecraft.plans import cells, profiles, streams
from tests.conftest import write_tables

# Five golden user writes, in write order; id 2 is written twice.
USER_WRITES = [
    (1, 1, "Misha", 30),
    (2, 2, "Masha", 25),
    (3, 3, "Pasha", 35),
    (4, 2, "Glasha", 15),
    (5, 4, "Parasha", 15),
]


def _log(spark):
    base = dt.datetime(2022, 1, 1)
    rows = [(seq, uid, name, age, base + dt.timedelta(seconds=seq)) for seq, uid, name, age in USER_WRITES]
    return spark.createDataFrame(rows, "seq BIGINT, id BIGINT, name STRING, age INT, ts TIMESTAMP_NTZ")


def test_snapshot_keeps_last_write_per_key(spark):
    snap = profiles.snapshot(_log(spark))
    assert sorted((r.id, r.name, r.age) for r in snap.collect()) == [
        (1, "Misha", 30), (2, "Glasha", 15), (3, "Pasha", 35), (4, "Parasha", 15)
    ]


def test_lookups_filter_the_current_row_only(spark, scratch):
    root = write_tables(spark, scratch, profile_writes=_log(spark))
    assert sorted(r.id for r in profiles.lookup_keys(spark, root, [1, 3]).collect()) == [1, 3]
    assert [r.id for r in profiles.lookup_filter(spark, root, [1, 3], age=35).collect()] == [3]
    # Write 2 (Masha, 25) was overwritten, so age 25 finds nothing.
    assert profiles.lookup_filter(spark, root, [1, 2, 3, 4], age=25).count() == 0
    assert profiles.lookup_keys(spark, root, [9]).count() == 0


def test_late_older_write_loses_and_log_order_does_not_matter(spark):
    rows = [
        (1, 7, "new", 1, dt.datetime(2022, 5, 1)),
        (2, 7, "old-but-late", 2, dt.datetime(2022, 1, 1)),
        (3, 8, None, None, dt.datetime(2022, 1, 1)),
        (4, 8, "same-ts-higher-seq", 3, dt.datetime(2022, 1, 1)),
    ]
    log = spark.createDataFrame(rows, "seq BIGINT, id BIGINT, name STRING, age INT, ts TIMESTAMP_NTZ")
    once = sorted(profiles.snapshot(log).collect())
    twice = sorted(profiles.snapshot(log.union(log).repartition(5)).collect())
    assert once == twice
    assert {r.id: r.name for r in once} == {7: "new", 8: "same-ts-higher-seq"}


def test_null_in_winner_erases_older_value(spark):
    rows = [(1, 5, "x", 40, dt.datetime(2022, 1, 1)), (2, 5, None, None, dt.datetime(2022, 2, 1))]
    log = spark.createDataFrame(rows, "seq BIGINT, id BIGINT, name STRING, age INT, ts TIMESTAMP_NTZ")
    (row,) = profiles.snapshot(log).collect()
    assert row.name is None and row.age is None and row.seq == 2


def _cell_log(spark):
    cells_df = to_cells(_log(spark), "id", {"name": "name", "age": "age"}, "ts", "seq")
    return cells_df


def test_cells_from_writes_scan_as_eight_cells_in_four_rows(spark, scratch):
    root = write_tables(spark, scratch, cell_puts=_cell_log(spark))
    scan = cells.scan_latest(spark, root).orderBy("position").collect()
    assert len(scan) == 8
    assert [(r.row_key, r.family) for r in scan[:2]] == [("1", "age"), ("1", "name")]
    assert {r.row_key for r in scan} == {"1", "2", "3", "4"}
    rows = {r.row_key: (r.name, r.age) for r in cells.to_rows(spark, root).collect()}
    assert rows == {"1": ("Misha", "30"), "2": ("Glasha", "15"), "3": ("Pasha", "35"), "4": ("Parasha", "15")}


def test_get_versions_is_capped_by_retention(spark, scratch):
    root = write_tables(spark, scratch, cell_puts=_cell_log(spark))
    # With one version retained only the newest survives.
    got = cells.get_versions(spark, root, row_key="2", family="name", n=2, retention={"name": 1}).collect()
    assert [r.value for r in got] == ["Glasha"]
    got = cells.get_versions(spark, root, row_key="2", family="name", n=2, retention={"name": 4}).collect()
    assert [(r.version, r.value) for r in got] == [(1, "Glasha"), (2, "Masha")]
    kept = newest_versions(spark.read.parquet(f"{root}/cell_puts.parquet"), {"name": 4, "age": 1})
    names = kept.where("row_key = '2' AND family = 'name'").orderBy("version").collect()
    assert [(r.version, r.value) for r in names] == [(1, "Glasha"), (2, "Masha")]


def test_cell_values_are_text_and_null_fields_give_no_cell(spark):
    rows = [(1, 10, "", None, dt.datetime(2023, 3, 1, 0, 0, 0, 999))]
    log = spark.createDataFrame(rows, "seq BIGINT, id BIGINT, name STRING, age INT, ts TIMESTAMP_NTZ")
    (cell,) = to_cells(log, "id", {"name": "name", "age": "age"}, "ts", "seq").collect()
    assert (cell.row_key, cell.family, cell.qualifier, cell.value) == ("10", "name", "", "")
    assert cell.ts == 1677628800000


def test_undeclared_families_are_quarantined(spark, scratch):
    rows = [("1", "name", "", 5, 1, "a"), ("1", "Name", "", 6, 2, "b"), ("1", "addr", "", 7, 3, "c")]
    df = spark.createDataFrame(rows, "row_key STRING, family STRING, qualifier STRING, ts BIGINT, seq BIGINT, value STRING")
    root = write_tables(spark, scratch, cell_puts=df)
    assert [(r.family, r.value) for r in cells.scan_latest(spark, root).collect()] == [("name", "a")]


def test_streamed_state_equals_batch_snapshot(spark, scratch):
    log = _log(spark)
    root = write_tables(spark, scratch, profile_writes=log)
    streamed = sorted(streams.profiles_stream_upsert(spark, root).collect())
    batch = sorted(profiles.snapshot(log).collect())
    assert streamed == batch


def test_latest_is_generic(spark):
    df = spark.createDataFrame([("a", 1, 1, "x"), ("a", 1, 2, "y"), ("b", 0, 0, "z")], "k STRING, t INT, s INT, v STRING")
    assert sorted(latest(df, ["k"], ["t", "s"], ["v"]).collect()) == [("a", "y"), ("b", "z")]
