"""Row numbering, spread joins and keyed random draws."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from lakecraft.functions.random import uniform, uniform_int
from lakecraft.operators.joins import spread_join
from lakecraft.operators.numbering import number_rows


def _groups(spark, n=3000):
    rng = random.Random(4)
    rows = [(rng.choice(["hot"] * 8 + ["a", "b", None]), rng.randint(0, 50), i) for i in range(n)]
    return spark.createDataFrame(rows, "g STRING, v INT, id INT").repartition(6)


def test_global_numbering_is_gap_free_and_ordered(spark):
    df = _groups(spark)
    got = number_rows(df, [F.desc("v"), F.asc("id")]).collect()
    ordered = sorted(got, key=lambda r: r.position)
    assert [r.position for r in ordered] == list(range(1, len(got) + 1))
    assert [(r.v, r.id) for r in ordered] == sorted(((r.v, r.id) for r in got), key=lambda x: (-x[0], x[1]))


def test_grouped_numbering_equals_row_number(spark):
    df = _groups(spark)
    mine = number_rows(df, [F.asc("v"), F.asc("id")], ["g"], name="rn")
    w = Window.partitionBy("g").orderBy("v", "id")
    theirs = df.withColumn("rn", F.row_number().over(w))
    assert sorted(mine.collect(), key=str) == sorted(theirs.select(*mine.columns).collect(), key=str)


def test_spread_join_equals_plain_join(spark):
    rng = random.Random(1)
    left = spark.createDataFrame([(rng.choice("aaaab"), i) for i in range(400)], "k STRING, l INT")
    right = spark.createDataFrame([(rng.choice("aaac"), i) for i in range(300)], "k STRING, r INT")
    mine = spread_join(left, right, ["k"], pairs_per_task=500)
    plain = left.join(right, "k")
    assert mine.count() == plain.count()
    assert sorted(mine.collect()) == sorted(plain.select("k", "l", "r").collect())


def test_draws_depend_on_seed_and_keys_only(spark):
    df = spark.range(2000).withColumn("s", F.col("id").cast("string"))
    a = df.coalesce(1).select("id", uniform(1, "s").alias("u"), uniform_int(1, 1, 5, "s").alias("k"))
    b = df.repartition(9).select("id", uniform(1, "s").alias("u"), uniform_int(1, 1, 5, "s").alias("k"))
    assert sorted(a.collect()) == sorted(b.collect())
    rows = a.collect()
    assert all(0.0 <= r.u < 1.0 for r in rows) and {r.k for r in rows} == {1, 2, 3, 4, 5}
    mean = sum(r.u for r in rows) / len(rows)
    assert 0.45 < mean < 0.55


def test_zip_by_position_pairs_rows_and_pads_the_shorter_side(spark):
    from lakecraft.operators.positional import series, zip_by_position

    left = series(spark, 0, 9, "a")
    right = series(spark, 10, 21, "b").repartition(3)
    got = sorted(tuple(r) for r in zip_by_position(left, right, ["a"], ["b"]).collect())
    assert got[:10] == [(i + 1, i, i + 10) for i in range(10)]
    assert got[10:] == [(11, None, 20), (12, None, 21)]


def test_fingerprint_is_order_free_and_sees_changed_values(spark):
    from lakecraft.operators.checks import fingerprint

    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "x INT, y STRING")
    assert fingerprint(df) == fingerprint(df.repartition(3).orderBy("y"))
    assert fingerprint(df) != fingerprint(df.dropDuplicates())
    assert fingerprint(df) != fingerprint(spark.createDataFrame([(1, "a"), (1, "b"), (2, None)], df.schema))
