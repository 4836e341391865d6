"""Summaries and layouts of pickups: estimates within their bounds, and files that filters can skip."""

import datetime as dt
import random
from itertools import combinations

import pyarrow.parquet as pq
import pytest

from lakecraft.plans import pickup_days
from tests.conftest import assert_matches_sql, duck, write_tables


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_retained_bases_are_within_their_bounds(spark, data_root, folder):
    root = f"{data_root}/{folder}"
    active = {}
    for month, base in duck(root).execute("SELECT DISTINCT date_trunc('month', pickup_date)::DATE, dispatching_base_num FROM pickups").fetchall():
        active.setdefault(month, set()).add(base)
    got = {(r["month_a"], r["month_b"]): r[2:] for r in pickup_days.bases_retained(spark, root).collect()}
    assert set(got) == set(combinations(sorted(active), 2))
    for (a, b), (n_a, n_b, both) in got.items():
        assert abs(n_a - len(active[a])) <= 0.05 * len(active[a]) and abs(n_b - len(active[b])) <= 0.05 * len(active[b])
        assert abs(both - len(active[a] & active[b])) <= 0.05 * len(active[a] | active[b])


def test_large_sets_with_a_small_overlap(spark, scratch):
    days = [("B%d" % (i + 90_000 * (month - 1)), dt.datetime(2015, month, 1 + i % 28)) for month in (1, 2) for i in range(100_000)]
    table = spark.createDataFrame(days, "dispatching_base_num string, pickup_date timestamp_ntz")
    row = pickup_days.bases_retained(spark, write_tables(spark, scratch, pickups=table)).first()
    assert abs(row["bases_a"] - 100_000) < 5_000 and abs(row["bases_both"] - 10_000) < 0.05 * 190_000


def test_either_filter_skips_most_files(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    pickup_days.store_clustered(spark, root, f"{scratch}/table", rows_per_file=400)
    groups = []
    for file in spark.read.parquet(f"{scratch}/table").inputFiles():
        footer = pq.ParquetFile(file.removeprefix("file://")).metadata
        names = footer.schema.names
        for i in range(footer.num_row_groups):
            group = footer.row_group(i)
            groups.append({n: group.column(names.index(n)).statistics for n in ("locationid", "pickup_day")})
    assert len(groups) > 40
    for column, value in (("locationid", 10), ("pickup_day", dt.date(2015, 3, 1))):
        read = sum(g[column].has_min_max and g[column].min <= value <= g[column].max for g in groups)
        assert 0 < read < len(groups) / 3


def test_one_row_tables_and_empty_ones(spark, data_root, scratch):
    schema = spark.read.parquet(f"{data_root}/odd/pickups.parquet").schema
    root = write_tables(spark, scratch, pickups=spark.createDataFrame([], schema))
    assert pickup_days.zone_demand(spark, root).collect() == []
    assert pickup_days.bases_retained(spark, root).collect() == []
    assert_matches_sql(pickup_days.clustered_scan(spark, root), pickup_days.CLUSTERED_SCAN_SQL, root)
    draw = random.Random(1)
    rows = [("B1", dt.datetime(2015, 3, draw.choice((1, 9)), 5), None, draw.choice((10, None)), dt.datetime(2015, 3, 10), "f")] * 3
    root = write_tables(spark, f"{scratch}/three", pickups=spark.createDataFrame(rows, schema))
    assert_matches_sql(pickup_days.clustered_scan(spark, root), pickup_days.CLUSTERED_SCAN_SQL, root)
