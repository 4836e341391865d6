import os
import sys
from collections import Counter
from pathlib import Path

import pytest

REPO = Path(__file__).resolve().parents[1]
if str(REPO) not in sys.path:
    sys.path.insert(0, str(REPO))


@pytest.fixture(scope="session")
def spark():
    from pyspark.sql import SparkSession

    session = (
        SparkSession.builder.master("local[8]")
        .appName("lakecraft-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture
def scratch(tmp_path):
    return str(tmp_path)


def duck(sf_dir: str):
    import duckdb

    con = duckdb.connect()
    for f in sorted(Path(sf_dir).glob("*.parquet")):
        con.execute(f"CREATE VIEW {f.stem} AS SELECT * FROM read_parquet('{f}')")
    return con


def multiset(rows):
    return Counter(tuple(r) for r in rows)


def assert_matches_sql(df, sql, sf_dir):
    cur = duck(sf_dir).execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = multiset(cur.fetchall())
    assert df.columns == want_cols
    got = multiset(tuple(r) for r in df.collect())
    assert got == want, (
        f"{sum(got.values())} rows vs {sum(want.values())}; "
        f"missing {list((want - got).items())[:3]}; extra {list((got - want).items())[:3]}"
    )


def write_tables(spark, folder: str, **tables):
    """Write small DataFrames as <folder>/<name>.parquet, the layout jobs read."""
    for name, df in tables.items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
