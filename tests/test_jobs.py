"""Jobs on small hand-built tables: pair queries, random picks, landing reports, plan shapes."""

import datetime as dt
import os
from collections import Counter

from lakecraft.operators.sampling import POSITION, pick_per_pattern, with_position
from lakecraft.plans import airports, charts, landing, lines, pickups
from lakecraft.sources.delimited import AIRPORT_COLUMNS
from tests.conftest import write_tables


def _airports(spark, pairs):
    names = [n for n, _ in AIRPORT_COLUMNS]
    rows = []
    for i, (t, c) in enumerate(pairs):
        row = {n: None for n in names}
        row.update(id=i, ident=f"X{i}", type=t, name=f"Airport {i}", iso_country=c, continent="NA")
        rows.append(tuple(row[n] for n in names))
    schema = ", ".join(f"{n} {t.upper()}" for n, t in AIRPORT_COLUMNS)
    return spark.createDataFrame(rows, schema)


def test_literal_pair_queries_answer_the_largest_type(spark, scratch):
    # A hot type with a minority country: the literal window queries report 534, the real answer 531.
    pairs = [("small", "US")] * 531 + [("small", "CA")] * 3 + [("heli", "US")] * 466
    root = write_tables(spark, scratch, airport_codes=_airports(spark, pairs))
    assert tuple(airports.pair_row_number(spark, root).first()) == ("small", "US", 534)
    assert tuple(airports.pair_running_count(spark, root).first()) == ("small", "US", 534)
    assert tuple(airports.popular_pair(spark, root).first()) == ("small", "US", 531)
    top = airports.group_count_pairs(spark, root).orderBy("position").collect()
    assert [tuple(r) for r in top] == [("small", "US", 531, 1), ("heli", "US", 466, 2), ("small", "CA", 3, 3)]


def test_null_countries_sort_first_and_ties_go_to_smallest_type(spark, scratch):
    pairs = [("b", None), ("b", "ZZ"), ("a", None), ("a", None)]
    root = write_tables(spark, scratch, airport_codes=_airports(spark, pairs))
    assert tuple(airports.pair_row_number(spark, root).first()) == ("a", None, 2)
    assert tuple(airports.popular_pair(spark, root).first()) == ("a", None, 2)


def test_random_picks_are_real_and_stable(spark, scratch):
    pairs = [("small_airport", "US")] * 5 + [("medium_airport", "CA")] * 2 + [("heliport", "US")]
    df = _airports(spark, pairs)
    keys = ["id"]
    picks = pick_per_pattern(df, "type", airports.KIND_PATTERNS, airports.PICK_COLUMNS, 3, keys)
    again = pick_per_pattern(df.repartition(4), "type", airports.KIND_PATTERNS, airports.PICK_COLUMNS, 3, keys)
    got = {r.pattern: r for r in picks.collect()}
    assert set(got) == {"%small%", "%medium%"}
    assert got["%small%"].type == "small_airport" and got["%medium%"].type == "medium_airport"
    assert sorted(picks.collect()) == sorted(again.collect())
    seen = {pick_per_pattern(df, "type", ["%small%"], ["ident"], s, keys).first().ident for s in range(40)}
    assert len(seen) >= 4


def test_sample_and_route_laws(spark, scratch):
    rows = [(f"B{i % 7}", dt.datetime(2015, 1, 1, 0, 0, i % 60), None, i % 5, dt.datetime(2015, 1, 2), "f") for i in range(300)]
    rows += rows[:20]
    df = spark.createDataFrame(rows, ", ".join(f"{n} {t.upper()}" for n, t in pickups.TABLE_COLUMNS))
    root = write_tables(spark, scratch, pickups=df)
    s1 = pickups.sample_random(spark, root, n=50, seed=1).collect()
    assert len(s1) == 50 and not (Counter(s1) - Counter(df.collect()))
    assert pickups.sample_random(spark, root, n=1000, seed=1).count() == 320
    scan = with_position(spark.read.parquet(f"{root}/pickups.parquet"))
    routed = pickups.routed(scan.repartition(3), [1, 2, 3], seed=5).drop(*POSITION).collect()
    assert Counter(r[:-1] for r in routed) == Counter(tuple(r) for r in df.collect())
    assert {r.route for r in routed} == {"task_2", "task_3", None}
    assert {r.route for r in pickups.routed(scan, [3, 3, 9], seed=5).collect()} == {None}
    again = pickups.routed(scan.coalesce(1), [1, 2, 3], seed=5).drop(*POSITION).collect()
    assert sorted(routed, key=str) == sorted(again, key=str)
    # Exact copies are separate rows: both copies of a row are drawn independently.
    picks = Counter(tuple(r) for r in pickups.sample_random(spark, root, n=160, seed=2).collect())
    assert any(v == 1 for k, v in picks.items() if Counter(map(tuple, rows))[k] == 2)


def test_year_slice_pushes_the_date_range_to_the_scan(spark, data_root):
    plan = charts.year_slice(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(date,2021-01-01)" in plan and "LessThan(date,2022-01-01)" in plan


def test_pruned_scan_reads_one_partition(spark, data_root, scratch):
    path = airports.write_by(spark, f"{data_root}/sf0.001", ("type",), path=f"{scratch}/by_type")
    # A file that is not Parquet, planted where only an unpruned scan would look.
    with open(f"{scratch}/by_type/type=closed/part-corrupt.parquet", "wb") as fh:
        fh.write(b"not parquet")
    df = airports.read_type(spark, f"{scratch}/by_type", "heliport")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(type" in plan
    rows = df.collect()
    assert rows and {r.type for r in rows} == {"heliport"}


def test_text_jobs_stay_in_the_jvm(spark, data_root):
    root = f"{data_root}/sf0.001"
    for df in (lines.strip_letters_job(spark, root), lines.random_batches_job(spark, root), lines.session_function(spark, root)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_hot_key_leaders_are_combined_before_the_shuffle(spark, data_root):
    plan = charts.year_leaders_by_trend(spark, f"{data_root}/sf0.001")._jdf.queryExecution().executedPlan().toString()
    assert "partial_min_by" in plan


def _files(root, files):
    for path, text in files.items():
        full = root + path
        os.makedirs(os.path.dirname(full), exist_ok=True)
        with open(full, "wb") as fh:
            fh.write(text.encode("utf-8"))


def test_manifest_of_three_tiny_files(spark, scratch):
    _files(scratch, {"/d/a": "Hello,\n", "/d/b": "hdfs\n", "/d/c": "!\n"})
    repl = spark.createDataFrame([("/d/a", 2), ("/d/b", 2), ("/d/c", 2)], "path STRING, replication INT")
    at = dt.datetime(2024, 1, 2, 3, 4, 5)
    got = {r.path: r for r in landing.manifest(spark, scratch, repl, at, f"{scratch}-log").collect()}
    assert {p: (r.bytes, r.replicated_bytes, r.first_word) for p, r in got.items()} == {
        "/d/a": (7, 14, "Hello,"), "/d/b": (5, 10, "hdfs"), "/d/c": (2, 4, "!")
    }
    assert got["/d/a"].log_line == "2024-01-02 03:04:05 14      Hello,"
    text = sorted(spark.read.text(f"{scratch}-log").collect())
    assert len(text) == 3
    sizes = landing.dataset_sizes(spark, scratch, repl).collect()
    assert [tuple(r) for r in sizes] == [("/d", 3, 14, 28)]


def test_first_word_keeps_the_byte_order_mark_and_skips_blank_lines(spark, scratch):
    _files(scratch, {"/x/bom": "﻿word rest\n", "/x/blank": "\n  \t\nsecond line\n", "/x/none": " \n"})
    got = {r.path: r.first_word for r in landing.first_words(spark, scratch).collect()}
    assert got == {"/x/bom": "﻿word", "/x/blank": "second", "/x/none": None}


def test_zip_and_add_through_a_command(spark, scratch):
    _files(scratch, {"/pairs/p.csv": "".join(f"{i}|{i + 10}\n" for i in range(10)) + "\\N|5\n-7|2\n"})
    got = [r.my_sum for r in landing.script_sum(spark, f"{scratch}/pairs").collect()]
    assert sorted(got) == sorted([str(2 * i + 10) for i in range(10)] + ["5", "-5"])


def test_distinct_estimates_within_five_percent(spark, scratch):
    rows = [(f"B{i % 5003}", dt.datetime(2015, 1, 1), None, i % 997, dt.datetime(2015, 1, 2), "f") for i in range(40000)]
    df = spark.createDataFrame(rows, ", ".join(f"{n} {t.upper()}" for n, t in pickups.TABLE_COLUMNS))
    root = write_tables(spark, scratch, pickups=df.repartition(4))
    (bases, zones), = [tuple(r) for r in pickups.distinct_bases_approx(spark, root).collect()]
    assert abs(bases - 5003) <= 0.05 * 5003 and abs(zones - 997) <= 0.05 * 997


def test_region_copy_is_repeatable_and_never_overwrites_its_source(spark, data_root, scratch):
    import pytest

    from lakecraft.operators.tables import OverwriteOwnInputError

    root = f"{data_root}/sf0.001"
    target = f"{scratch}/orc_copy"
    first = sorted(charts.region_orc_load(spark, root, target=target).collect(), key=str)
    second = sorted(charts.region_orc_load(spark, root, target=target).collect(), key=str)
    assert first == second and len(first) > 0
    assert all(f.endswith(".orc") for f in spark.read.orc(target).inputFiles())
    with pytest.raises(OverwriteOwnInputError):
        charts.region_orc_load(spark, root, target=root)
    assert spark.read.parquet(f"{root}/chart_rows.parquet").count() > 0
