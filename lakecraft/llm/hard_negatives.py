"""Hard negatives for contrastive training: rows of other labels that score just below an anchor's positives."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lakecraft.workspace import work_root

_PAIR = pa.schema([("anchor_id", pa.int64()), ("score", pa.int64()), ("negative", pa.bool_()), ("vec_id", pa.int64())])
_FOUND = pa.schema([(c, pa.int32() if c == "rank" else pa.int64()) for c in ("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")])


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The lists as rows of a matrix, shorter ones padded with zeros."""
    lists = column.combine_chunks()
    lengths = np.diff(np.asarray(lists.offsets))
    out = np.zeros((len(lists), max(lengths, default=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.asarray(lists.flatten())
    return out


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties by smaller id."""
    kept = np.flatnonzero(scores >= np.partition(scores, -k)[-k]) if len(scores) > k else np.arange(len(scores))
    return kept[np.lexsort((ids[kept], -scores[kept]))][:k]


def _pairs(asked: pa.Table, held: pa.Table, k: int, least: int) -> pa.Table:
    """The pairs of one block of anchors and one of rows that can be among an anchor's results.

    Without a column ``positives`` these are the k best positives; with it the k best negatives in the window of
    each positive score. Products of doubles are exact here: integers far below 2 ** 53.
    """
    ids, labels = (held[c].to_numpy() for c in ("vec_id", "label"))
    one, two = _matrix(asked["terms"]), _matrix(held["terms"])
    width = min(one.shape[1], two.shape[1])
    windows = asked["positives"].to_pylist() if "positives" in asked.column_names else None
    found = []
    for start in range(0, len(one), 256):
        scores = (one[start : start + 256, :width] @ two[:, :width].T).astype("i8")
        for row, (anchor, label) in enumerate(zip(asked["vec_id"][start : start + 256].to_pylist(), asked["label"][start : start + 256].to_pylist())):
            if windows is None:
                at = np.flatnonzero((labels == label) & (ids != anchor))
                best = at[_first(scores[row, at], ids[at], k)]
            else:
                at = np.flatnonzero(labels != label)
                score = 100 * scores[row, at]
                inside = [np.flatnonzero((score >= least * p) & (score <= 100 * p)) for p in windows[start + row]]
                best = at[np.unique(np.concatenate([i[_first(score[i], ids[at[i]], k)] for i in inside]))]
            found.append((np.full(len(best), anchor), scores[row, best], np.full(len(best), windows is not None), ids[best]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [[]] * len(_PAIR)
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, _PAIR)], schema=_PAIR)


def _open_windows(batches: Iterable[pa.RecordBatch], k: int, least: int) -> Iterator[pa.RecordBatch]:
    """Reads pairs by (anchor, descending score, id) and holds nothing but the windows that are open.

    A positive opens a window, which then takes the next negatives until it has k or they score too low.
    """
    anchor, windows, last = None, [], None
    for batch in batches:
        rows = []
        for pair in zip(*(c.to_pylist() for c in batch.columns)):
            if pair == last:
                continue
            last = pair
            if pair[0] != anchor:
                anchor, windows = pair[0], []
            _, score, negative, vec_id = pair
            if not negative:
                windows.append([vec_id, score, 0])
                continue
            windows = [w for w in windows if w[2] < k and 100 * score >= least * w[1]]
            for window in windows:
                window[2] += 1
                rows.append((anchor, window[0], window[2], vec_id, window[1], score))
        columns = list(zip(*rows)) or [[]] * len(_FOUND)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, _FOUND)], schema=_FOUND)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, k: int = 5, least: int = 80, scale: int = 256, anchor_block: int = 2048, row_block: int = 8192
) -> DataFrame:
    """Per anchor and positive the first ``k`` hard negatives: anchor_id, positive_id, rank, negative_id and both scores.

    ``vectors`` has vec_id, label and embedding; a component x counts as floor(scale * x), a score is the inner
    product with the anchor, and of equal scores the smaller vec_id comes first. Positives are the ``k`` best other
    rows of the anchor's label. Negatives have another label and between ``least`` percent and all of the
    positive's score. Anchors or positives with fewer candidates have fewer rows, those with none have none.

    Rows without a vec_id, a label or a vector, and vectors with a null or non-finite component, take no part;
    shorter vectors act as if padded with zeros. Rows that are equal in all three columns count once.

    Anchors and rows are cut into blocks, and each pair of blocks is scored by one task. It passes on only pairs
    that can be in the result: first positives, then negatives near them. These are shuffled once, sorted by
    (anchor, descending score, id), and read as a stream.
    """
    work_root(vectors.sparkSession)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & ~bad)
    terms = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = valid.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), terms.alias("terms"), is_anchor.alias("_anchor")).distinct()
    n, anchors = valid.agg(F.count("*"), F.count_if(is_anchor)).first()
    across, down = max(1, -(-anchors // anchor_block)), max(1, -(-n // row_block))

    def dealt(df: DataFrame, one: str, parts: int, other: str, times: int) -> DataFrame:
        own = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int").alias(one)
        # Aliased, as both sides of the grid come from one table.
        names = [F.col(c).alias(c) for c in df.columns if c != "_anchor"]
        return df.select(*names, own, F.explode(F.sequence(F.lit(0), F.lit(times - 1))).alias(other))

    held = dealt(rows, "r", down, "q", across).groupBy("q", "r")

    def scored(asked: DataFrame) -> DataFrame:
        grid = dealt(asked, "q", across, "r", down).groupBy("q", "r").cogroup(held)
        return grid.applyInArrow(lambda one, two: _pairs(one, two, k, least), from_arrow_schema(_PAIR))

    asked = rows.where("_anchor")
    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "vec_id")
    positives = scored(asked).distinct().withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= k).drop("_rank").checkpoint()
    near = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("score").alias("positives"))
    pairs = positives.union(scored(asked.join(near, "vec_id")))
    # Positives come before negatives of the same score, which their windows include.
    ordered = pairs.repartition("anchor_id").sortWithinPartitions("anchor_id", F.desc("score"), "negative", "vec_id")
    return ordered.mapInArrow(lambda batches: _open_windows(batches, k, least), from_arrow_schema(_FOUND))
