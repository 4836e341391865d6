"""Hard negatives against sorting every anchor's rows."""

import math
import random

import pytest
from pyspark.sql import functions as F

from lakecraft.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, terms string"


def by_hand(rows, k):
    known = {(i, label, tuple(math.floor(256 * x) for x in v)) for i, v, label, _ in rows if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for anchor, own, terms in known:
        if anchor % 10:
            continue
        ranked = sorted((-sum(a * b for a, b in zip(terms, other)), i, label) for i, label, other in known if i != anchor)
        for score, positive, _ in [r for r in ranked if r[2] == own][:k]:
            near = [r for r in ranked if r[2] != own and -80 * score <= -100 * r[0] <= -100 * score][:k]
            out += [(anchor, positive, n, i, -score, -other) for n, (other, i, _) in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("blocks", [(2048, 8192), (3, 17)])
def test_equals_sorting_all_rows(spark, blocks):
    draw = random.Random(3)
    rows = [(i, [draw.choice((0.5, 0.25, -0.125, 1.0)) for _ in range(4)], draw.randrange(3), "x") for i in range(150)]
    rows += [(200 + i, [0.5, 0.5, 0.5, 0.5], i % 2, "x") for i in range(40)]  # many ties
    rows += rows[:30] + [(300, [1.0, 1.0], 1, "short"), (310, [], 1, "x"), (320, [-1.0] * 4, 7, "alone")]
    rows += [(None, [1.0] * 4, 1, "x"), (330, None, 1, "x"), (340, [1.0] * 4, None, "x"), (350, [1.0, None, 1.0, 1.0], 1, "x"), (360, [1.0, float("nan"), 1.0, 1.0], 1, "x")]
    table = spark.createDataFrame(rows, SCHEMA)
    found = mine_hard_negatives(table, F.col("vec_id") % 10 == 0, k=3, anchor_block=blocks[0], row_block=blocks[1])
    assert sorted(map(tuple, found.collect())) == by_hand(rows, 3)


def test_tables_without_anchors_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0], 1, "x"), (2, [1.0], 2, "x")], SCHEMA)
    for rows in (table, table.limit(0)):
        assert mine_hard_negatives(rows, F.col("vec_id") % 10 == 0).collect() == []
