"""Exact top-k search: every query scored against every row by integer inner product."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def best_rows(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids; all that tie with the k-th are looked at."""
    if len(scores) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
    else:
        kept = np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))][:k]


def _matrix(column: pd.Series) -> np.ndarray:
    width = max(map(len, column), default=0)
    out = np.zeros((len(column), width), "i8")
    for i, row in enumerate(column):
        out[i, : len(row)] = row
    return out


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, query_block: int = 4096, row_block: int = 8192) -> DataFrame:
    """Per query: query_id, rank (from 1), vec_id, score; the k best rows under another id, all if fewer.

    ``vectors`` has vec_id and embedding; a component x counts as floor(scale * x). Rows whose vector is null
    or holds a null or non-finite component take no part; shorter vectors act as if padded with zeros. A row
    that repeats another in both columns counts once. Queries and rows are cut into blocks of about the given
    numbers, and each pair of blocks is one group: within it every term of a query adds its weighted postings
    to an array with a score for each row.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    rows = valid.select("vec_id", terms.alias("terms"), is_query.alias("_query")).distinct()
    n, queries = rows.agg(F.count("*"), F.count_if("_query")).first()
    across, down = max(1, -(-queries // query_block)), max(1, -(-n // row_block))

    def dealt(one: str, parts: int, other: str, times: int) -> list[Column]:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(one)
        return ["vec_id", "terms", own, F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(other)]

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        ids, postings = held["vec_id"].to_numpy(), []
        for weights in np.ascontiguousarray(_matrix(held["terms"]).T):
            at = np.flatnonzero(weights)
            # A term that most rows hold is kept as a whole column, which adds faster.
            postings.append((slice(None), weights) if 2 * len(at) > len(weights) else (at, weights[at]))
        found = []
        for query, weights in zip(asked["vec_id"], _matrix(asked["terms"])):
            scores = np.zeros(len(ids), "i8")
            for term in np.flatnonzero(weights[: len(postings)]):
                at, posted = postings[term]
                scores[at] += weights[term] * posted
            others = np.flatnonzero(ids != query)
            best = others[best_rows(scores[others], ids[others], k)]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="i8")

    asked = rows.where("_query").select(*dealt("q", across, "r", down))
    held = rows.select(*dealt("r", down, "q", across))
    found = asked.groupBy("q", "r").cogroup(held.groupBy("q", "r")).applyInPandas(search, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
