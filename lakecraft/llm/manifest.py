"""A Merkle manifest of a table: one digest for each row, group and the whole, and a short proof for every row."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakecraft.operators.numbering import number_rows_with_counts

def _hex(digests: Column) -> Column:
    return F.lower(F.hex(digests))


def _parent(children: Column) -> Column:
    """The digest (binary) of digests laid end to end, each read as hexadecimal text."""
    return F.unhex(F.sha2(_hex(children).cast("binary"), 256))


def row_digest(fields: Sequence[Column | str]) -> Column:
    """The SHA-256 of a row as hexadecimal text: per field ``-`` if null, else the value's length in bytes, ``:`` and the value."""
    values = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def _proved(nodes: DataFrame, largest: int, fanout: int, levels: int, finish: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """``nodes`` (_group, _at from 0, _n nodes in the group, _node) with _top, the group's root, and _path, a step for each level.

    ``finish`` may change and add to these two once every group has at most a stretch of nodes.

    A stretch of fanout ** levels nodes is one window partition, however large its group is. On each level the
    nodes stand on the first row of the rows below them, so siblings lie a fixed number of rows away. The tops of
    the stretches are the nodes of the next call.
    """
    size = fanout**levels
    along = Window.partitionBy("_group", "_stretch").orderBy("_at")
    tree = nodes.withColumn("_stretch", F.floor(F.col("_at") / size)).withColumn("_digest", F.col("_node"))
    steps = []
    for level in range(levels):
        if fanout**level >= largest:
            break
        apart = fanout**level
        slot = F.floor(F.col("_at") / apart) % fanout
        before = [F.when(slot >= i, F.lag("_digest", i * apart).over(along)) for i in range(fanout - 1, 0, -1)]
        after = [
            F.when((slot + i < fanout) & (F.col("_at") + i * apart < F.col("_n")), F.lead("_digest", i * apart).over(along))
            for i in range(1, fanout)
        ]
        left, right = (F.concat(*[F.coalesce(s, F.expr("X''")) for s in side]) for side in (before, after))
        # Only where the group still has several nodes is there a parent to hash.
        here = (F.col("_n") > apart) & (F.col("_at") % apart == 0)
        steps.append(f"_step{level}")
        tree = tree.withColumn(steps[-1], F.when(here, F.struct(left.alias("left"), right.alias("right"))))
        parent = F.when(slot == 0, _parent(F.concat(F.col("_digest"), F.col(f"{steps[-1]}.right"))))
        tree = tree.withColumn("_digest", F.when(F.col("_n") > apart, F.when(here, parent)).otherwise(F.col("_digest")))

    # Every row takes the steps and the top from the first row of the node that it lies under.
    so_far = along.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    own = tree.select(
        *nodes.columns, "_stretch", F.last(F.when(F.col("_at") % size == 0, F.col("_digest")), True).over(so_far).alias("_top"),
        F.array_compact(F.array(*[F.last(s, True).over(so_far) for s in steps])).alias("_path") if steps else _no_steps(),
    )
    if largest <= size:
        return (finish or (lambda tree: tree))(own.drop("_stretch"))
    tops = tree.where(F.col("_at") % size == 0).select(
        "_group", F.col("_stretch").alias("_at"), F.ceil(F.col("_n") / size).alias("_n"), F.col("_digest").alias("_node")
    )
    above = _proved(tops, -(-largest // size), fanout, levels, finish).withColumnsRenamed({"_at": "_stretch", "_path": "_further"})
    joined = own.drop("_top").join(above.drop("_n", "_node"), ["_group", "_stretch"])
    return joined.withColumn("_path", F.concat("_path", "_further")).drop("_further", "_stretch")


def _no_steps() -> Column:
    return F.array().cast("array<struct<left: binary, right: binary>>").alias("_path")


def merkle_manifest(
    rows: DataFrame, fields: Sequence[str], group: str, key: str, keep: Mapping[str, Column] | None = None, fanout: int = 2, levels: int = 10
) -> DataFrame:
    """Per row: key, the columns ``keep``, leaf, subroot, root (hexadecimal) and path, its proof from the leaf to the root.

    Leaves are ``row_digest(fields)``. Within a group they follow each other by key, nulls first, and rows with
    one key by digest. Every ``fanout`` consecutive nodes, fewer at the end, have the digest of their digests as
    parent, until one is left: the group's subroot. The subroots, by group in byte order, null first, lead to
    ``root`` in the same way. A step of ``path`` holds the siblings left and right of the node. Repeated rows are
    leaves of their own; a table without rows has no manifest.
    """
    kept = keep or {}
    leaves = rows.select(
        # Text that sorts a null group first and all others as they are.
        F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("_group"),
        F.col(key).alias("_key"), F.unhex(row_digest(fields)).alias("_node"), F.struct(F.lit(0), *[c.alias(n) for n, c in kept.items()]).alias("_kept"),
    )
    placed, counts = number_rows_with_counts(leaves, [F.col("_key").asc_nulls_first(), "_node"], ["_group"], "_place")
    counts = counts.withColumnRenamed("n", "_n").checkpoint()
    groups, largest = counts.agg(F.count("*"), F.coalesce(F.max("_n"), F.lit(0))).first()

    # A group may hold most rows, so its count goes to its stretches, and its way to the root to the few nodes at its top.
    size = fanout**levels
    each = counts.withColumn("_stretch", F.explode(F.sequence(F.lit(0), F.floor((F.col("_n") - 1) / size))))
    nodes = placed.withColumn("_at", F.col("_place") - 1).withColumn("_stretch", F.floor(F.col("_at") / size)).join(each, ["_group", "_stretch"])

    def to_root(tree: DataFrame) -> DataFrame:
        first = number_rows_with_counts(tree.where("_at = 0").select("_group", F.col("_top").alias("_node")), ["_group"], (), "_place")[0]
        tops = first.select(F.lit("").alias("_group"), (F.col("_place") - 1).alias("_at"), F.lit(groups).alias("_n"), "_node", F.col("_group").alias("_of"))
        found = _proved(tops, groups, fanout, levels).select(F.col("_of").alias("_group"), F.col("_top").alias("_root"), F.col("_path").alias("_further"))
        return tree.join(found, "_group").withColumn("_path", F.concat("_path", "_further")).drop("_further")

    proved = _proved(nodes.drop("_place", "_stretch"), largest, fanout, levels, to_root)
    return proved.select(
        F.col("_key").alias(key), *[F.col("_kept")[n].alias(n) for n in kept], _hex(F.col("_node")).alias("leaf"), _hex(F.col("_top")).alias("subroot"),
        _hex(F.col("_root")).alias("root"), F.col("_path").alias("path"),
    )


def folded_root(leaf: Column | str, path: Column | str = "path") -> Column:
    """The root that a leaf (hexadecimal) leads to with the siblings of ``path``; the manifest's root if nothing changed."""
    start = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(
        path, start, lambda node, step: F.sha2(F.concat(_hex(step["left"]), node, _hex(step["right"])).cast("binary"), 256)
    )


def proof_digest(path: Column | str = "path") -> Column:
    """The digest of all siblings in ``path``, level by level, left to right."""
    siblings = F.array_join(F.transform(path, lambda step: _hex(F.concat(step["left"], step["right"]))), "")
    return F.sha2(siblings.cast("binary"), 256)
