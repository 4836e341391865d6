"""Letter stripping, tokens and random batches."""

from pyspark.sql import functions as F

from lakecraft.functions.text import ascii_tokens, first_ascii_word, strip_letters, trim_unicode
from lakecraft.operators.batching import control_totals, random_batches
from lakecraft.plans import lines
from tests.conftest import write_tables


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s STRING")


def test_strip_letters_examples(spark):
    values = ["ab 12, cd 3.", "Год 2022!", "word", "\t_7\t", None, "ΑΒΓ 5 漢字 ☃", "　x1 ", "\x1cQ9\x1f"]
    got = [r[0] for r in _one_col(spark, values).select(strip_letters(F.col("s"))).collect()]
    assert got == ["12,  3.", "2022!", "", "_7", None, "5  ☃", "1", "9"]


def test_strip_letters_is_idempotent_and_case_blind(spark):
    df = _one_col(spark, ["Mixed CASE 12 ab", "mixed case 12 AB", " ёЁ 7 "])
    once = df.select(strip_letters(F.col("s")).alias("s"))
    twice = once.select(strip_letters(F.col("s")).alias("s"))
    assert once.collect() == twice.collect()
    got = [r.s for r in once.collect()]
    assert got[0] == got[1] == "12"


def test_trim_matches_python_strip(spark):
    samples = ["\t a b \r", " x ", "\x1ey\x1f", "​z​", ""]
    got = [r[0] for r in _one_col(spark, samples).select(trim_unicode(F.col("s"))).collect()]
    assert got == [s.strip() for s in samples]


def test_tokens_split_only_on_ascii_whitespace(spark):
    df = _one_col(spark, ["  a\tb c  d\x0be ", "　", "", "x,y"])
    got = [r[0] for r in df.select(ascii_tokens(F.col("s"))).collect()]
    assert got == [["a", "b c", "d", "e"], ["　"], [], ["x,y"]]
    words = [r[0] for r in df.select(first_ascii_word(F.col("s"))).collect()]
    assert words == ["a", "　", None, "x,y"]


def test_split_tokens_job_numbers_from_one(spark, scratch):
    rows = [("f", 1, "one two  three"), ("f", 2, "   "), ("g", 1, "﻿bom x")]
    root = write_tables(spark, scratch, input_lines=spark.createDataFrame(rows, "src STRING, line_no BIGINT, line STRING"))
    got = sorted(lines.split_tokens(spark, root).collect())
    assert got == [("f", 1, 1, "one"), ("f", 1, 2, "two"), ("f", 1, 3, "three"), ("g", 1, 1, "﻿bom"), ("g", 1, 2, "x")]


def _items(spark, groups):
    rows = [(g, i + 1, line) for g, ls in groups.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "src STRING, line_no BIGINT, line STRING")


def test_batches_conserve_lines_and_order(spark):
    groups = {
        "a": [f" line {i} " for i in range(1, 38)],
        "b": ["", " ", "only"],
        "hot": [f"h{i}" for i in range(500)],
    }
    batches, counts = random_batches(_items(spark, groups), "src", [F.asc("line_no")], trim_unicode(F.col("line")), seed=3)
    got = batches.collect()
    assert all(1 <= r.n_items <= 5 for r in got)
    for g, ls in groups.items():
        mine = sorted((r for r in got if r.src == g), key=lambda r: r.batch_no)
        assert [r.batch_no for r in mine] == list(range(1, len(mine) + 1))
        assert sum(r.n_items for r in mine) == len(ls)
        assert ", ".join(r.batch for r in mine) == ", ".join(s.strip() for s in ls)
    totals = {r.src: (r.lines_in, r.lines_batched) for r in control_totals(batches, counts, "src").collect()}
    assert totals == {g: (len(ls), len(ls)) for g, ls in groups.items()}


def test_batches_do_not_depend_on_partitioning(spark):
    items = _items(spark, {"a": [str(i) for i in range(200)], "b": ["x"] * 17})
    one, _ = random_batches(items.coalesce(1), "src", ["line_no"], F.col("line"), seed=9)
    many, _ = random_batches(items.repartition(7), "src", ["line_no"], F.col("line"), seed=9)
    assert sorted(one.collect()) == sorted(many.collect())
    other, _ = random_batches(items, "src", ["line_no"], F.col("line"), seed=10)
    assert sorted(other.collect()) != sorted(one.collect())


def test_empty_input_gives_no_batches(spark):
    empty = spark.createDataFrame([], "src STRING, line_no BIGINT, line STRING")
    batches, counts = random_batches(empty, "src", ["line_no"], F.col("line"), seed=1)
    assert batches.count() == 0 and counts.count() == 0


def test_strip_sort_batch_laws(spark, scratch):
    rows = [("f", i + 1, v) for i, v in enumerate(["b2", "a1", "c3", "a1", "zz", "", "Ω9"] * 3)]
    root = write_tables(spark, scratch, input_lines=spark.createDataFrame(rows, "src STRING, line_no BIGINT, line STRING"))
    out = lines.strip_sort_batch(spark, root, shards=3).collect()
    assert sum(r.n_items for r in out) == len(rows)
    items = []
    for shard in {r.shard for r in out}:
        mine = sorted((r for r in out if r.shard == shard), key=lambda r: r.batch_no)
        seq = [x for r in mine for x in (r.batch.split(", ") if r.n_items > 1 else [r.batch])]
        assert seq == sorted(seq, key=lambda s: s.encode("utf-8"))
        items += seq
    assert sorted(items) == sorted(["2", "1", "3", "1", "", "", "9"] * 3)


def test_batch_plan_offsets_across_chunks_and_super_chunks(spark):
    from lakecraft.operators.batching import batch_plan

    counts = spark.createDataFrame([("a", 1000), ("b", 7), ("c", 1)], "src STRING, n BIGINT")
    plan = sorted(batch_plan(counts, "src", seed=4, chunk=3).collect())
    for g, n in [("a", 1000), ("b", 7), ("c", 1)]:
        mine = [r for r in plan if r.src == g]
        assert [r.batch_no for r in mine] == list(range(1, len(mine) + 1))
        starts = [r.start for r in mine]
        assert starts[0] == 1 and all(s2 == s1 + r.n_items for s1, s2, r in zip(starts, starts[1:], mine))
        assert sum(r.n_items for r in mine) == n and all(1 <= r.n_items <= 5 for r in mine)
    # Batch sizes depend only on the seed, the group and the batch number, not on chunking.
    assert sorted(batch_plan(counts, "src", seed=4, chunk=4096).collect()) == plan


def test_batches_are_never_broadcast(spark):
    lines = spark.range(40_000).selectExpr("concat('file-', id % 40) AS src", "id AS line_no", "'x' AS line")
    limits = {"spark.sql.autoBroadcastJoinThreshold": "100k", "spark.sql.maxBroadcastTableSize": "4m"}
    for name, size in limits.items():
        spark.conf.set(name, size)
    try:
        batches, counts = random_batches(lines, "src", ["line_no"], F.col("line"), seed=3)
        totals = control_totals(batches, counts, "src").collect()
    finally:
        for name in limits:
            spark.conf.unset(name)
    assert len(totals) == 40 and all(r["lines_in"] == r["lines_batched"] == 1000 for r in totals)
