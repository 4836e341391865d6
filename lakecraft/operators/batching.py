"""Random-size batches of consecutive items, computed without a sequential pass.

A streaming reducer would read items one by one and cut a batch whenever it
reaches a freshly drawn size. The same batches are computed here in
parallel: item positions come from ``number_rows``; batch b of a group has
size ``uniform_int(seed, lo, hi, group, b)``, a pure function of its number,
so batch ends are prefix sums of known sizes. The prefix sums are taken
per chunk of ``chunk`` batches (a bounded window) and the chunk totals are
prefix-summed per group, a table ``chunk`` times smaller than the data. Each
batch is then exploded into its item positions, joined to the items on
(group, position) and gathered in order; a batch holds at most ``hi``
items, so no group of the final aggregate is large.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.functions.random import uniform_int
from lakecraft.operators.numbering import number_rows_with_counts

CHUNK = 4096


def batch_plan(
    counts: DataFrame, group: str, seed: int, lo: int = 1, hi: int = 5, chunk: int = CHUNK
) -> DataFrame:
    """(group, batch_no, start, n_items) covering positions 1..n of every group.

    ``counts`` holds one row per group with its item count ``n``.
    """
    if not 1 <= lo <= hi:
        raise ValueError("batch sizes need 1 <= lo <= hi")
    chunks = counts.where(F.col("n") > 0).select(
        group, "n", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / F.lit(chunk)).cast("long") - 1)).alias("_c")
    )
    batches = chunks.select(
        group,
        "n",
        "_c",
        # No group has more batches than items.
        F.explode(F.sequence(F.col("_c") * chunk + 1, F.least((F.col("_c") + 1) * chunk, "n"))).alias("batch_no"),
    ).withColumn("_size", uniform_int(seed, lo, hi, F.col(group), F.col("batch_no")))
    in_chunk = Window.partitionBy(group, "_c").orderBy("batch_no").rowsBetween(Window.unboundedPreceding, 0)
    batches = batches.withColumn("_end_in_chunk", F.sum("_size").over(in_chunk))
    offsets = _chunk_offsets(batches.groupBy(group, "_c").agg(F.sum("_size").alias("_total")), group, chunk)
    # Spark takes the batches for as few as the groups they are made from, and would broadcast them without the hint.
    placed = batches.hint("merge").join(
        offsets, (F.col(group).eqNullSafe(F.col("_g"))) & (F.col("_c") == F.col("_oc"))
    ).withColumn("_end", F.col("_offset") + F.col("_end_in_chunk"))
    placed = placed.withColumn("start", F.col("_end") - F.col("_size") + 1).where(F.col("start") <= F.col("n"))
    return placed.select(
        group,
        F.col("batch_no").cast("long").alias("batch_no"),
        "start",
        F.least(F.col("_size"), F.col("n") - F.col("start") + 1).cast("int").alias("n_items"),
    )


def _chunk_offsets(totals: DataFrame, group: str, fan: int) -> DataFrame:
    """Items before each chunk of its group: a two-level prefix sum.

    Chunks are summed within super-chunks of ``fan`` chunks (a window of at
    most ``fan`` rows) and super-chunk totals are prefix-summed per group (a
    table ``fan`` times smaller), so no window holds a whole large group.
    """
    totals = totals.withColumn("_s", F.floor(F.col("_c") / F.lit(fan)))
    within = Window.partitionBy(group, "_s").orderBy("_c").rowsBetween(Window.unboundedPreceding, -1)
    local = totals.withColumn("_in", F.coalesce(F.sum("_total").over(within), F.lit(0)))
    supers = totals.groupBy(group, "_s").agg(F.sum("_total").alias("_stotal"))
    before = Window.partitionBy(group).orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    supers = supers.select(
        F.col(group).alias("_sg"), F.col("_s").alias("_ss"),
        F.coalesce(F.sum("_stotal").over(before), F.lit(0)).alias("_sbefore"),
    )
    joined = local.join(supers, F.col(group).eqNullSafe(F.col("_sg")) & (F.col("_s") == F.col("_ss")))
    return joined.select(
        F.col(group).alias("_g"), F.col("_c").alias("_oc"), (F.col("_sbefore") + F.col("_in")).alias("_offset")
    )


def random_batches(
    items: DataFrame,
    group: str,
    order: Sequence[Column | str],
    item: Column,
    seed: int,
    lo: int = 1,
    hi: int = 5,
    sep: str = ", ",
) -> tuple[DataFrame, DataFrame]:
    """Pack consecutive items of each group into batches of random size lo..hi.

    Returns (batches, counts): batches has ``group, batch_no, n_items,
    batch`` (items joined by ``sep``); counts has one row per group with its
    item count ``n``.
    """
    positioned, counts = number_rows_with_counts(
        items.select(F.col(group), *[F.col(c) for c in items.columns if c != group], item.alias("_item")),
        order, [group], name="_pos",
    )
    positioned = positioned.select(F.col(group), F.col("_pos"), F.col("_item"))
    plan = batch_plan(counts, group, seed, lo, hi)
    slots = plan.select(
        F.col(group).alias("_g"),
        "batch_no",
        "n_items",
        F.explode(F.sequence(F.col("start"), F.col("start") + F.col("n_items") - 1)).alias("_p"),
    )
    filled = slots.hint("merge").join(
        positioned, F.col("_g").eqNullSafe(F.col(group)) & (F.col("_p") == F.col("_pos"))
    )
    gathered = filled.groupBy("_g", "batch_no", "n_items").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_p"), F.col("_item")))).alias("_parts")
    )
    batches = gathered.select(
        F.col("_g").alias(group),
        "batch_no",
        "n_items",
        F.array_join(F.transform("_parts", lambda x: x["_item"]), sep).alias("batch"),
    )
    return batches, counts


def control_totals(batches: DataFrame, counts: DataFrame, group: str) -> DataFrame:
    """Per group: items read, items placed in batches, and number of batches."""
    per = batches.groupBy(F.col(group).alias("_g")).agg(
        F.sum("n_items").cast("long").alias("lines_batched"), F.count(F.lit(1)).alias("batches")
    )
    joined = counts.join(per, F.col(group).eqNullSafe(F.col("_g")), "left")
    return joined.select(
        group,
        F.col("n").alias("lines_in"),
        F.coalesce("lines_batched", F.lit(0)).alias("lines_batched"),
        F.coalesce("batches", F.lit(0)).alias("batches"),
    )
