"""Spreading groups of documents that must stay together over shards of nearly equal size."""

from __future__ import annotations

import heapq
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.workspace import work_root


def difference(parts: Iterable[tuple[list[int], object]], shards: int) -> tuple[list[int], dict[object, list[int]]]:
    """Karmarkar-Karp differencing of partial partitions, each (its ``shards`` sums, its name).

    The two partial partitions with the largest spread are combined again and again, the largest sum of one
    with the smallest of the other. Returns the last sums and, for each name, the shard of each of its sums.
    """
    heap: list[tuple[int, int, list[int]]] = []
    names, joins = [], []
    for sums, name in parts:
        order = sorted(range(shards), key=sums.__getitem__)
        ranked = [sums[i] for i in order]
        names.append((name, order))
        heap.append((ranked[0] - ranked[-1], len(names) - 1, ranked))
    if not heap:
        return [0] * shards, {}
    heapq.heapify(heap)
    leaves = len(names)
    while len(heap) > 1:
        _, a, large = heapq.heappop(heap)
        _, b, small = heap[0]
        sums = [x + y for x, y in zip(large, reversed(small))]
        order = sorted(range(shards), key=sums.__getitem__)
        ranked = [sums[i] for i in order]
        joins.append((a, b, order))
        heapq.heapreplace(heap, (ranked[0] - ranked[-1], leaves + len(joins) - 1, ranked))
    place = {heap[0][1]: list(range(shards))}
    for node in range(leaves + len(joins) - 1, leaves - 1, -1):
        a, b, order = joins[node - leaves]
        at = place.pop(node)
        slot = [0] * shards
        for rank, i in enumerate(order):
            slot[i] = at[rank]
        place[a], place[b] = slot, slot[::-1]
    found = {}
    for leaf, at in place.items():
        name, order = names[leaf]
        shard = [0] * shards
        for rank, i in enumerate(order):
            shard[i] = at[rank]
        found[name] = shard
    return heap[0][2], found


def shard_by_bytes(docs: DataFrame, shards: int = 16, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, size (UTF-8 bytes plus 1), text_crc32, shard (from 0) and slot (gapless from 0 in each shard).

    Rows with equal texts share a shard, a null text counts as empty, and the shards' sizes are nearly equal,
    as far as the largest group allows. Each task differences the groups of one partition into one partial
    partition; the driver differences those, one for each partition, whatever the number of documents.
    Repeated rows and null keys are placed like any others.
    """
    spark = docs.sparkSession
    work_root(spark)
    value = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = docs.select(
        F.col(key), (F.length(value) + 1).cast("long").alias("size"), F.crc32(value).alias("text_crc32"), F.md5(value).alias("digest")
    )

    def spread(batches: Iterable[pa.RecordBatch]):
        if not (held := list(batches)):
            return
        groups = pa.Table.from_batches(held)
        sizes = groups["size"].to_pylist()
        _, found = difference((([n] + [0] * (shards - 1), i) for i, n in enumerate(sizes)), shards)
        bins = pa.array([found[i][0] for i in range(len(sizes))], pa.int32())
        yield from groups.append_column("bin", bins).to_batches(max_chunksize=10_000)

    groups = rows.groupBy("digest").agg(F.sum("size").alias("size")).withColumn("part", F.spark_partition_id())
    placed = groups.mapInArrow(spread, "digest string, size long, part int, bin int").checkpoint()
    sums: dict[int, list[int]] = {}
    for r in placed.groupBy("part", "bin").agg(F.sum("size").alias("size")).collect():  # bounded by partitions times shards
        sums.setdefault(r["part"], [0] * shards)[r["bin"]] = r["size"]
    _, found = difference(((s, part) for part, s in sorted(sums.items())), shards)
    final = [(part, i, shard) for part, at in found.items() for i, shard in enumerate(at)]
    table = F.broadcast(spark.createDataFrame(final, "part int, bin int, shard int"))
    sharded = rows.join(placed.join(table, ["part", "bin"]).select("digest", "shard"), "digest").drop("digest")
    return number_slots(sharded, "shard", key)


def number_slots(rows: DataFrame, group: str, key: str) -> DataFrame:
    """Add slot, gapless from 0 within each group, with no task that holds a whole group."""
    bins = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rest = [c for c in rows.columns if c != group]
    stored = rows.withColumn("_bin", F.pmod(F.xxhash64(*rest), F.lit(bins)).cast("int")).checkpoint()
    counts = stored.groupBy(group, "_bin").count()
    before = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(group, "_bin", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    within = F.row_number().over(Window.partitionBy(group, "_bin").orderBy(*rest))
    numbered = stored.withColumn("_n", within).join(F.broadcast(starts), [group, "_bin"])  # bins times groups rows
    return numbered.withColumn("slot", F.col("_start") + F.col("_n") - 1).drop("_bin", "_start", "_n")
