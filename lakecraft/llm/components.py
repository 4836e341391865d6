"""Connected components of a link table, by joins and aggregates only."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.workspace import work_root


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewer links that join the same ids as ``a`` - ``b``: each id but the smallest of its group, and that smallest one."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    one, two = ends.reshape(2, -1)
    low = np.arange(len(ids))
    while True:
        least = np.minimum(low[one], low[two])
        new = low.copy()
        np.minimum.at(new, low[one], least)
        np.minimum.at(new, low[two], least)
        new = new[new]
        if (new == low).all():
            far = low != np.arange(len(ids))
            return ids[far], ids[low[far]]
        low = new


def components(links: DataFrame, max_rounds: int = 40) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b), component being the smallest id reachable.

    Large-star and small-star steps in turn: each id's neighbours move to its smallest neighbour, until the
    links form stars. The minimum of an id is taken map-side, so an id with very many links is no hot spot.
    Null ids and self-links are ignored.
    """
    work_root(links.sparkSession)
    pairs = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    down = pairs.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = None
    for _ in range(max_rounds):
        # Large star: the larger neighbours of an id, which ``down`` lists under them, move to its smallest neighbour.
        low = down.groupBy("a").agg(F.min("b").alias("low"))
        large = down.join(low.withColumnRenamed("a", "b"), "b", "left").select("a", F.coalesce("low", "b").alias("b"))
        # Small star: the smaller neighbours of an id, and the id itself, move to the smallest of them.
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        joined = large.join(low, "a")
        down = (
            joined.where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(low.select("a", F.col("low").alias("b")))
            .distinct()
            .checkpoint()
        )
        now = down.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            roots = down.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            return down.select(F.col("a").alias("id"), F.col("b").alias("component")).union(roots)
        seen = now
    raise RuntimeError(f"the links have not settled after {max_rounds} rounds")


def with_component(rows: DataFrame, links: DataFrame, key: str, name: str = "component_id") -> DataFrame:
    """``rows`` with the component of each key; a key without links is its own."""
    found = components(links).select(F.col("id").alias(key), F.col("component").alias(name))
    return rows.join(found, key, "left").withColumn(name, F.coalesce(name, key))
