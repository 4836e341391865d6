"""Merkle manifests against a tree built by hand."""

import hashlib

import pytest
from pyspark.sql import functions as F

from lakecraft.llm.manifest import folded_root, merkle_manifest, proof_digest, row_digest

FIELDS = ["id", "text", "kind"]


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes, fanout):
    """The root, and for each leaf its siblings on the way there."""
    below, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = [range(i, min(i + fanout, len(nodes))) for i in range(0, len(nodes), fanout)]
        for run in runs:
            for at in run:
                for leaf in below[at]:
                    proofs[leaf] += [nodes[other] for other in run if other != at]
        below = [[leaf for at in run for leaf in below[at]] for run in runs]
        nodes = [digest(*(nodes[at] for at in run)) for run in runs]
    return nodes[0], proofs


def by_hand(rows, fanout):
    def leaf(row):
        return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))

    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[2], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [tree([leaf(r) for r in groups[g]], fanout) for g in order]
    root, above = tree([t[0] for t in trees], fanout)
    return sorted(
        ((row[0], leaf(row), sub, root, digest(*proof, *further)) for g, (sub, proofs), further in zip(order, trees, above) for row, proof in zip(groups[g], proofs)),
        key=str,
    )


@pytest.mark.parametrize("fanout,levels", [(2, 10), (2, 2), (3, 1)])
def test_tree_equals_one_built_by_hand(spark, fanout, levels):
    rows = [(i, "é" * (i % 5), "hot") for i in range(45)] + [(i, None, k) for i, k in enumerate([None, "", "b", "é", "b", "b"])]
    rows += [(3, "again", "hot"), (3, "again", "hot"), (None, "no key", "hot"), (None, None, None)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "id long, text string, kind string, _group int").repartition(5)
    found = merkle_manifest(table, FIELDS, "kind", "id", {"leaf2": row_digest([F.col("id"), F.lit("x"), F.col("kind")])}, fanout, levels).cache()
    got = found.select("id", "leaf", "subroot", "root", proof_digest()).collect()
    assert sorted(map(tuple, got), key=str) == by_hand(rows, fanout)
    assert found.where(folded_root("leaf") != F.col("root")).count() == 0
    assert found.where(folded_root("leaf2") == F.col("root")).count() == 0


def test_one_row_and_none(spark):
    one = spark.createDataFrame([(1, "a", "k")], "id long, text string, kind string")
    row = merkle_manifest(one, FIELDS, "kind", "id").select("*", proof_digest().alias("proof")).first()
    assert row.leaf == row.subroot == row.root == digest("1:1", "1:a", "1:k") and row.path == [] and row.proof == digest()
    assert merkle_manifest(one.limit(0), FIELDS, "kind", "id").collect() == []
