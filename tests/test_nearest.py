"""Nearest targets against comparing all pairs."""

import math
import random

import pytest
from pyspark.sql import functions as F

from lakecraft.operators.nearest import nearest_target
from lakecraft.plans import airports
from tests.conftest import duck


def far(a, b):
    across = math.sin(math.radians(b[0] - a[0]) / 2) ** 2
    along = math.sin(math.radians(b[1] - a[1]) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(across + math.cos(math.radians(a[0])) * math.cos(math.radians(b[0])) * along)))


def check(spark, rows):
    places = spark.createDataFrame(rows, "id long, lat double, lon double, target boolean")
    got = {r["id"]: r for r in nearest_target(places, "id", "lat", "lon", F.col("target")).collect()}
    assert len(got) == len(rows)
    for i, lat, lon, _ in rows:
        others = [(far((lat, lon), r[1:3]), r[0]) for r in rows if r[3] and r[0] != i and r[1] is not None and r[2] is not None] if None not in (lat, lon) else []
        if not others:
            assert got[i]["nearest_id"] is None and got[i]["distance_km"] is None
            continue
        least = min(others)[0]
        assert got[i]["distance_km"] == pytest.approx(least, abs=1e-6)
        assert got[i]["nearest_id"] == min(other for km, other in others if km <= least + 1e-6)


def test_poles_the_date_line_and_empty_halves(spark):
    draw = random.Random(2)
    rows = [(i, round(draw.uniform(-90, 90), 3), round(draw.uniform(-180, 180), 3), i % 9 == 0) for i in range(200)]
    # A dense town, both sides of the 180th meridian, and the poles under several longitudes.
    rows += [(300 + i, 10 + draw.random() / 100, 20 + draw.random() / 100, i % 3 == 0) for i in range(60)]
    rows += [(400, 5.0, 180.0, True), (401, 5.0, -180.0, False), (402, 5.0, -179.9, False), (403, 5.1, 179.9, False)]
    rows += [(410, 90.0, 0.0, True), (411, 90.0, 120.0, False), (412, 89.9, -60.0, False), (413, -90.0, 7.0, False), (414, -90.0, -7.0, True), (415, -90.0, 1.0, True)]
    rows += [(420, None, 1.0, True), (421, 1.0, None, False), (430, 10.0, 20.0, True), (431, 10.0, 20.0, True), (432, 10.0, 20.0, False)]
    check(spark, rows)


def test_far_or_missing_targets(spark):
    crowd = [(i, 40 + i / 50, 3.0, False) for i in range(30)]
    check(spark, [*crowd, (99, -40.0, -177.0, True)])
    check(spark, crowd)
    assert nearest_target(spark.createDataFrame([], "id long, lat double, lon double"), "id", "lat", "lon", F.lit(True)).collect() == []


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    got = {r["id"]: (r["nearest_id"], r["distance_km"]) for r in airports.nearest_scheduled(spark, root).collect()}
    want = {i: (n, km) for i, n, km in duck(root).execute(airports.NEAREST_SCHEDULED_SQL).fetchall()}
    assert got.keys() == want.keys()
    for i, (nearest, km) in want.items():
        assert got[i][0] == nearest and got[i][1] == pytest.approx(km, abs=1e-6)
