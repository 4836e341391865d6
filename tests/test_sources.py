"""Landed-line reading, delimited parsing and storage round trips."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakecraft.operators.tables import OverwriteOwnInputError, guard_overwrite, overwrite
from lakecraft.sources.delimited import AIRPORT_COLUMNS, PAIR_COLUMNS, PICKUP_COLUMNS, classify_lines, parse_delimited


def _write(path, data: bytes):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as fh:
        fh.write(data)


def test_quotes_are_data_and_fields_shift(spark):
    cols = [("a", "int"), ("b", "string"), ("c", "int")]
    lines = spark.createDataFrame([("p", 1, '1,"x,y",7'), ("p", 2, "")], "path STRING, line_no BIGINT, line STRING")
    got = parse_delimited(lines, cols, ",", header=False).collect()
    assert [tuple(r) for r in got] == [(1, '"x', None), (None, None, None)]


def test_typed_fields_are_strict(spark):
    rows = [
        "B1,2015-01-02 03:04:05,,12",
        "B2,2015-01-02 03:04:05.123456,\\N,+7",
        "B3,01/02/2015 03:04,x,N/A",
        "B4,2015-02-30 00:00:00,y,99999999999",
        "B5 ,2015-01-02 03:04:05,z, 4",
        "",
        "B6,2015-01-02 03:04:05,a,5,extra",
    ]
    lines = spark.createDataFrame([("p", i + 2, r) for i, r in enumerate(rows)], "path STRING, line_no BIGINT, line STRING")
    got = [tuple(r) for r in parse_delimited(lines, PICKUP_COLUMNS, ",", header=False).collect()]
    t = dt.datetime(2015, 1, 2, 3, 4, 5)
    assert got == [
        ("B1", t, "", 12),
        ("B2", t.replace(microsecond=123456), None, 7),
        ("B3", None, "x", None),
        ("B4", None, "y", None),
        ("B5 ", t, "z", None),
        ("", None, None, None),
        ("B6", t, "a", 5),
    ]


def test_line_verdicts(spark):
    rows = [(1, "col_1|col_2"), (2, "1|2"), (3, "1"), (4, "1|2|3"), (5, "x|2"), (6, "\\N|"), (7, "")]
    lines = spark.createDataFrame([("p", n, s) for n, s in rows], "path STRING, line_no BIGINT, line STRING")
    got = {r.line_no: r.verdict for r in classify_lines(lines, PAIR_COLUMNS, "|", header=True).collect()}
    assert got == {1: "skipped", 2: "clean", 3: "short", 4: "long", 5: "bad", 6: "clean", 7: "short"}
    airport = spark.createDataFrame([("p", 2, "x" + "," * 17)], "path STRING, line_no BIGINT, line STRING")
    assert classify_lines(airport, AIRPORT_COLUMNS, ",", header=True).first().verdict == "bad"


SCHEMA = "s STRING, n INT, t TIMESTAMP_NTZ"
# Made-up values chosen to stress the text layouts: empty, padded, NULL, microseconds.
ROWS = [
    ("", 1, dt.datetime(2020, 1, 1, 0, 0, 0, 1)),
    ("  padded  ", None, None),
    (None, -5, dt.datetime(1999, 12, 31, 23, 59, 59, 999999)),
    ("ünïcödé ☃", 0, dt.datetime(2020, 6, 1)),
]


def test_overwrite_refuses_its_own_input(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t")
    src = spark.read.parquet(f"{scratch}/t")
    with pytest.raises(OverwriteOwnInputError):
        guard_overwrite(src.where(F.col("id") > 0), f"file:{scratch}/t/")
    with pytest.raises(OverwriteOwnInputError):
        overwrite(src, scratch, fmt="orc")
    assert spark.read.parquet(f"{scratch}/t").count() == 3


def test_insert_values_appends_typed_rows(spark, scratch):
    from lakecraft.operators.tables import insert_values

    name = "format_results_test"
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(
        f"CREATE TABLE {name} (name VARCHAR(20), count_rows DOUBLE, size DOUBLE) USING parquet "
        f"LOCATION '{scratch}/results'"
    )
    insert_values(spark, name, [("csv", 5.512, 526.1), ("parquet", 0.191, 50.6)])
    insert_values(spark, name, [("orc", 0.238, 36.5)])
    assert sorted(tuple(r) for r in spark.table(name).collect()) == [
        ("csv", 5.512, 526.1), ("orc", 0.238, 36.5), ("parquet", 0.191, 50.6)
    ]
    with pytest.raises(Exception):
        insert_values(spark, name, [("x" * 21, 0.0, 0.0)])
    spark.sql(f"DROP TABLE {name}")


def test_storage_experiment_digests_its_input_once(spark, scratch, monkeypatch):
    from lakecraft.plans import pickups

    seen, digest = [], pickups.fingerprint
    monkeypatch.setattr(pickups, "fingerprint", lambda df: seen.append(df) or digest(df))
    rows = spark.createDataFrame([("B1", None, None, 5), ("B2", None, "B1", None)], pickups.REFERENCE_SCHEMA)
    report = pickups.format_experiment(spark, rows, ("parquet_none", "orc_none"), f"{scratch}/formats").collect()
    assert [r["count_rows"] for r in report] == [2, 2] and len(seen) == 3
