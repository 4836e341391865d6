"""Near-duplicate vectors: small-world graphs per shard propose links, cosines confirm them."""

from __future__ import annotations

import pickle

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakecraft.llm.components import stars, with_component
from lakecraft.workspace import work_root

_BATCH = 256
_AUDITS = 256


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors, built and searched many vectors at a time.

    Each layer holds about one in ``links`` of the nodes of the layer below. A search goes down from the top
    layer's nodes and keeps, on each layer, the ``beam`` best nodes seen.
    """

    def __init__(self, vectors: np.ndarray, links: int = 16, beam: int = 32, seed: int = 1):
        self.vectors, self.links, self.beam = vectors, links, beam
        n = len(vectors)
        order = np.random.default_rng(seed).permutation(n)
        sizes = [n]
        while sizes[-1] > 4 * links:
            sizes.append(max(1, sizes[-1] // links))
        self.top = order[: sizes[-1]]
        self.layers = [np.full((n, 2 * links), -1, "i4")]
        self._join(self.top, self.top[None].repeat(len(self.top), 0))
        for done, size in zip(sizes[::-1], sizes[-2::-1]):
            if done != len(self.top):
                self.layers.append(self.layers[-1].copy())  # a layer starts with the nodes and links of the one above
            while done < size:
                batch = order[done : done + min(done, 8 * _BATCH, size - done)]
                near = np.concatenate([self.search(self.vectors[part], beam)[0] for part in _parts(batch)])
                beside = np.concatenate([self._best(part, batch) for part in _parts(batch)])
                self._join(batch, np.concatenate([near, beside], 1))
                done += len(batch)

    def _best(self, part: np.ndarray, batch: np.ndarray) -> np.ndarray:
        """For nodes inserted together, which no search finds yet, the closest of their batch."""
        scores = self.vectors[part] @ self.vectors[batch].T
        return batch[np.argsort(-scores, 1)[:, : self.links]]

    def _join(self, nodes: np.ndarray, near: np.ndarray) -> None:
        graph = self.layers[-1]
        for at in range(0, len(nodes), _BATCH):
            graph[nodes[at : at + _BATCH], : self.links] = self._spread(nodes[at : at + _BATCH], near[at : at + _BATCH])
        # Links back: each neighbour chooses anew among its links and the new nodes that chose it.
        target, source = graph[nodes, : self.links].ravel(), nodes.repeat(self.links)
        target, source = target[target >= 0], source[target >= 0]
        score = np.einsum("ij,ij->i", self.vectors[target], self.vectors[source])
        by = np.lexsort((-score, target))
        target, source = target[by], source[by]
        first = np.flatnonzero(np.diff(target, prepend=-1))
        rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        kept = rank < 2 * self.links
        offered = np.full((len(first), 2 * self.links), -1, "i4")
        offered[np.repeat(np.arange(len(first)), np.diff(np.append(first, len(target))))[kept], rank[kept]] = source[kept]
        for at in range(0, len(first), _BATCH):
            owner = target[first[at : at + _BATCH]]
            graph[owner] = self._spread(owner, np.concatenate([graph[owner], offered[at : at + _BATCH]], 1), 2 * self.links)

    def _spread(self, nodes: np.ndarray, near: np.ndarray, most: int | None = None) -> np.ndarray:
        """The closest candidates that lie closer to the node than to any candidate chosen before them."""
        most = most or self.links
        score = np.einsum("ij,ikj->ik", self.vectors[nodes], self.vectors[near])
        near, score = _tidy(near, np.where((near < 0) | (near == nodes[:, None]), -9, score), min(near.shape[1], 2 * self.links))
        vectors = self.vectors[near]
        between = vectors @ vectors.transpose(0, 2, 1)
        chosen = np.zeros(near.shape, bool)
        for i in range(near.shape[1]):
            blocked = (chosen & (between[:, i] > score[:, i, None])).any(1)
            chosen[:, i] = (score[:, i] > -9) & ~blocked & (chosen.sum(1) < most)
        out = np.full((len(nodes), most), -1, "i4")
        row, column = np.nonzero(chosen)
        out[row, chosen.cumsum(1)[row, column] - 1] = near[row, column]
        return out

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, cosines) of the best ``beam`` nodes found for each query, -1 where there are fewer."""
        ids = self.top[None].repeat(len(queries), 0).astype("i4")
        scores = queries @ self.vectors[self.top].T
        for depth, graph in enumerate(self.layers):
            width = beam if depth == len(self.layers) - 1 else min(beam, 8)
            ids, scores = _tidy(ids, scores, width)
            open_ = scores > -9
            active = np.arange(len(queries))
            while len(active):
                rank = np.where(open_[active], scores[active], -9)
                step = np.argsort(-rank, 1)[:, :4]
                taken = np.take_along_axis(rank, step, 1) > -9
                open_[active[:, None], step] = False
                near = graph[np.where(taken, np.take_along_axis(ids[active], step, 1), 0)]
                near = np.where(taken[:, :, None], near, -1).reshape(len(active), -1)
                found = np.einsum("ij,ikj->ik", queries[active], self.vectors[near])
                found[near < 0] = -9
                both = np.concatenate([ids[active], near], 1)
                flags = np.concatenate([open_[active], near >= 0], 1)
                ids_, scores_, flags_ = _tidy(both, np.concatenate([scores[active], found], 1), width, flags)
                if ids_.shape[1] > ids.shape[1]:
                    grow = ((0, 0), (0, ids_.shape[1] - ids.shape[1]))
                    ids, scores, open_ = np.pad(ids, grow, constant_values=-1), np.pad(scores, grow, constant_values=-9), np.pad(open_, grow)
                ids[active], scores[active], open_[active] = ids_, scores_, flags_
                active = active[flags_.any(1)]
        return ids, scores


def _parts(nodes: np.ndarray) -> list[np.ndarray]:
    return np.array_split(nodes, -(-len(nodes) // _BATCH))


def _tidy(ids: np.ndarray, scores: np.ndarray, width: int, flags: np.ndarray | None = None):
    """The ``width`` best of each row, each id once; of equal ids the first, which may already be explored."""
    by = np.argsort(ids, 1, kind="stable")
    ordered = np.take_along_axis(ids, by, 1)
    again = np.zeros(ids.shape, bool)
    np.put_along_axis(again, by[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
    scores = np.where(again, -9, scores)
    best = np.argsort(-scores, 1, kind="stable")[:, :width]
    out = [np.take_along_axis(x, best, 1) for x in (ids, scores, *(() if flags is None else (flags,)))]
    out[0] = np.where(out[1] > -9, out[0], -1)
    if flags is not None:
        out[2] &= out[1] > -9
    return out


def audited_beam(graph: SmallWorld, cosine: float, recall: float = 0.95, seed: int = 2) -> int:
    """The beam at which the graph finds that share of its vectors from queries just ``cosine`` away; doubled until it does."""
    draw, n = np.random.default_rng(seed), len(graph.vectors)
    wanted = draw.choice(n, min(n, _AUDITS), replace=False)
    known = graph.vectors[wanted]
    noise = draw.standard_normal(known.shape).astype("f4")
    noise -= np.einsum("ij,ij->i", noise, known)[:, None] * known
    noise /= np.maximum(np.linalg.norm(noise, axis=1, keepdims=True), 1e-9)
    queries = cosine * known + np.sqrt(1 - cosine**2) * noise
    best = (queries @ graph.vectors.T).max(1)
    beam = graph.beam
    while beam < n and (graph.search(queries, beam)[1].max(1) >= best - 1e-5).mean() < recall:
        beam *= 2
    return min(beam, n)


def near_nodes(graph: SmallWorld, exact: np.ndarray, queries: np.ndarray, beam: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """(query, node) for the nodes found with at least that cosine; ``exact`` are the graph's vectors in double precision.

    A beam full of such nodes may have left out others, so those queries are compared with every node.
    """
    short = queries.astype("f4")
    nodes, scores = graph.search(short, beam)
    close = scores >= cosine - 1e-4
    full = close.sum(1) >= beam
    row, column = np.nonzero(close & ~full[:, None])
    rows, others, found = [row], [nodes[row, column]], [scores[row, column]]
    for i in np.flatnonzero(full):
        score = graph.vectors @ short[i]
        other = np.flatnonzero(score >= cosine - 1e-4)
        rows.append(np.full(len(other), i))
        others.append(other)
        found.append(score[other])
    row, other, score = map(np.concatenate, (rows, others, found))
    sure = score >= cosine + 1e-4
    unsure = np.flatnonzero(~sure)
    for part in np.array_split(unsure, -(-len(unsure) // 65_536) or 1):
        sure[part] = np.einsum("ij,ij->i", queries[row[part]], exact[other[part]]) >= cosine
    return row[sure], other[sure]


def _unit(column: pd.Series) -> np.ndarray:
    width = max(map(len, column))
    out = np.zeros((len(column), width))
    for i, row in enumerate(column):
        out[i, : len(row)] = row
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, cosine: float = 0.9, shard_size: int = 65_536, block: int = 4_096) -> DataFrame:
    """Per row of (vec_id, embedding): vec_id, n_links (other vectors with at least that cosine), component_id and kept.

    Equal vectors are compared once. Every vector is looked up in the graph of every shard, with a beam that
    an audit of the shard has passed, or with all its vectors if close ones fill the beam; what is found is
    checked and linked, and links form components. All
    pairs inside each component are then checked in blocks for n_links. Vectors that are null, zero or hold a
    null or non-finite component link with nothing; shorter ones act as if padded with zeros.
    """
    # Every vector is looked up once for each shard, so fewer and larger shards cost less; long vectors need smaller ones.
    work_root(vectors.sparkSession)
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    some = F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "embedding")
    distinct = (
        rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & some)
        .groupBy("embedding")
        .agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
        .checkpoint()
    )
    shards = max(1, -(-distinct.count() // shard_size))
    own = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        exact = _unit(frame["embedding"])
        graph = SmallWorld(exact.astype("f4"))
        held = pickle.dumps((graph, exact, audited_beam(graph, cosine), frame["id"].to_numpy()), 5)
        return pd.DataFrame({"shard": frame["shard"].iloc[:1], "graph": [held]})

    graphs = distinct.withColumn("shard", own).groupBy("shard").applyInPandas(build, "shard int, graph binary").checkpoint()

    def look_up(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        parts = [np.empty((2, 0), "i8")]
        if len(asked) and len(held):
            graph, held_exact, beam, ids = pickle.loads(held["graph"].iloc[0])
            names = asked["id"].to_numpy()
            exact = _unit(asked["embedding"])
            for at in range(0, len(exact), _BATCH):
                row, other = near_nodes(graph, held_exact, exact[at : at + _BATCH], beam, cosine)
                parts.append(np.stack(stars(names[at + row], ids[other])))
        return pd.DataFrame(dict(zip("ab", stars(*np.concatenate(parts, 1)))))

    # A graph is sent to few chunks of many queries, so that graphs don't outweigh the queries.
    chunks = max(4, -(-shards // 4))
    chunk = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(chunks)).cast("int").alias("chunk")
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    every_chunk = F.explode(F.sequence(F.lit(0), F.lit(chunks - 1))).alias("chunk")
    asked = distinct.select("id", "embedding", chunk, every_shard).groupBy("shard", "chunk")
    links = asked.cogroup(graphs.select("shard", "graph", every_chunk).groupBy("shard", "chunk")).applyInPandas(look_up, "a long, b long")
    members = with_component(distinct, links, "id").checkpoint()

    # Exact counts inside each component, a large one cut into a grid of blocks, small ones side by side.
    sizes = members.groupBy("component_id").agg(F.ceil(F.count("*") / block).cast("int").alias("parts"), F.count("*").alias("size"))
    cells = max(1, -(-distinct.count() // block))
    linked = members.join(sizes.where("size > 1"), "component_id").withColumn("cell", F.pmod(F.xxhash64("component_id"), F.lit(cells)))

    def side(mine: str, other: str) -> DataFrame:
        part = F.pmod(F.xxhash64("id", F.lit(2)), F.col("parts")).cast("int").alias(mine)
        return linked.select("cell", "component_id", "id", "n", "embedding", part, F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias(other))

    def count(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if not len(left) or not len(right):
            return pd.DataFrame({"id": [], "near": []}, dtype="i8")
        one, two, weight = _unit(left["embedding"]), _unit(right["embedding"]), right["n"].to_numpy()
        group, other = left["component_id"].to_numpy(), right["component_id"].to_numpy()
        near = [
            ((one[i : i + _BATCH] @ two.T >= cosine) & (group[i : i + _BATCH, None] == other)) @ weight for i in range(0, len(one), _BATCH)
        ]
        return pd.DataFrame({"id": left["id"].to_numpy(), "near": np.concatenate(near)})

    grid = ["cell", "i", "j"]
    right = side("j", "i")
    counted = side("i", "j").groupBy(*grid).cogroup(right.toDF(*right.columns).groupBy(*grid)).applyInPandas(count, "id long, near long")
    totals = members.join(counted.groupBy("id").agg(F.sum("near").alias("near")), "id", "left")
    found = totals.select("embedding", (F.coalesce("near", "n") - 1).alias("n_links"), "component_id")
    joined = rows.join(found, "embedding", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )
