"""Near-duplicate and search jobs against brute force on small made-up rows, odd ones included."""

import itertools
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lakecraft.llm import fingerprints, passages
from lakecraft.llm.components import components
from lakecraft.llm.exact_search import top_k
from lakecraft.llm.sharding import difference, shard_by_bytes
from lakecraft.llm.texts import forget
from lakecraft.llm.vector_graphs import near_vectors


def _groups(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return [find(i) for i in range(n)]


def test_components(spark):
    draw = random.Random(4)
    links = [(draw.randrange(300), draw.randrange(300)) for _ in range(170)] + [(i, i + 1) for i in range(300, 360)] + [(5, 5)]
    want = {i: c for i, c in enumerate(_groups(361, links)) if any(i in pair for pair in links if pair[0] != pair[1])}
    got = components(spark.createDataFrame([*links, (None, 3)], "a long, b long")).collect()
    assert {r["id"]: r["component"] for r in got} == want and len(got) == len(want)


def test_every_near_pair_meets_at_an_anchor():
    rng = np.random.default_rng(1)
    one = rng.integers(0, 1 << 63, 500).astype("u8")
    for distance, blocks in ((4, 3), (4, 1), (3, 3), (5, 2)):
        other = one.copy()
        for i in range(len(other)):
            for bit in rng.choice(64, distance, replace=False):
                other[i] ^= np.uint64(1 << int(bit))
        met = np.zeros(len(one), bool)
        for (_, rows, keys, home), (_, near, near_keys, _) in zip(
            fingerprints.anchors(one, blocks, distance), fingerprints.anchors(other, blocks, distance)
        ):
            at_home = set(zip(rows[home].tolist(), keys[home].tolist()))
            assert len(at_home) == len(one)
            met[[row for row, key in zip(near.tolist(), near_keys.tolist()) if (row, key) in at_home]] = True
        assert met.all()


@pytest.mark.parametrize("most", [2048, 3])
def test_near_fingerprints(spark, most):
    rng = np.random.default_rng(6)
    values = rng.integers(0, 1 << 63, 40).astype("u8").repeat(4)
    for i in range(len(values)):
        for bit in rng.choice(64, rng.integers(0, 5), replace=False):
            values[i] ^= np.uint64(1 << int(bit))
    close = np.bitwise_count(values[:, None] ^ values) <= 4
    rows = spark.createDataFrame([(v, i) for i, v in enumerate(values.view("i8").tolist())], "fingerprint long, id long")
    links = [(r["a"], r["b"]) for r in fingerprints.near_fingerprints(rows, most=most).collect()]
    assert _groups(len(values), links) == _groups(len(values), zip(*(x.tolist() for x in np.nonzero(close))))


def test_group_alike_odd_rows(spark, odd_docs):
    found = fingerprints.group_alike(odd_docs).collect()
    assert len(found) == odd_docs.count()
    blank = {r["component_id"] for r in found if r["fingerprint"] == 0}
    assert blank == {0}
    assert fingerprints.group_alike(odd_docs.limit(0)).count() == 0


def _made_up_words(draw, n):
    return ["".join(draw.choices("abcdefghij", k=4)) for _ in range(n)]


def test_compact_windows_equal_the_definition():
    rng = np.random.default_rng(2)
    hashes = rng.integers(1, 60, 300).astype("u8") * np.uint64(0x9E3779B97F4A7C15) | np.uint64(1)
    hashes[[120, 121, 250]] = 0
    left, at, right = passages.compact_windows(hashes, 1, 10)
    cover = {}
    for l, c, r in zip(left, at, right):
        for i in range(l, c + 1):
            for j in range(max(c, i + 9), r + 1):
                assert (i, j) not in cover
                cover[i, j] = hashes[c]
    runs = [(i, j) for i in range(300) for j in range(i + 9, 300) if (hashes[i : j + 1] != 0).all()]
    assert set(cover) == set(runs)


def test_hashing_ever_new_words_takes_bounded_memory():
    forget()
    tracemalloc.start()
    for part in range(10):
        passages.shingle_hashes([" ".join(f"{part}x{i}" for i in range(50_000))])
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    forget()
    assert most < 40 << 20


def test_repeated_passages(spark, odd_docs):
    draw = random.Random(8)
    shared, other = _made_up_words(draw, 70), _made_up_words(draw, 60)
    edited = list(shared)
    edited[35] = "zzzz"
    rows = []
    for i in range(60):
        words = _made_up_words(draw, 150)
        if i % 3 == 0:
            words[40:40] = shared
        if i in (7, 8):
            words[100:100] = other
        if i == 10:
            words[5:5] = edited
        if i == 11:
            words[20:20] = shared[:30]
        rows.append((i, " ".join(words), "x", 5))
    docs = spark.createDataFrame(rows, "doc_id long, text string, source_id string, start_word int")
    found = passages.repeated_passages(docs)
    got = {r["doc_id"]: r for r in found.collect()}
    assert set(got) == {i for i in range(3, 60, 3)} | {8, 10}
    assert got[8]["source_id"] == 7 and {r["source_id"] for i, r in got.items() if i != 8} == {0}
    assert abs(got[3]["start_word"] - 40) <= 1 and abs(got[3]["end_word"] - 110) <= 1 and got[3]["similarity"] > 0.95
    assert 0.8 <= got[10]["similarity"] < 1

    left = {r["doc_id"]: r["text"] for r in passages.remove_passages(docs, found).collect()}
    assert [i for i, text in left.items() if " ".join(shared[5:60]) in text] == [0]
    assert all(left[i] == text for i, text, _, _ in rows if i not in got)

    odd = passages.repeated_passages(odd_docs.union(odd_docs.withColumn("doc_id", F.col("doc_id") + 100)))
    assert {r["doc_id"] for r in odd.collect()} == {108}
    assert passages.repeated_passages(odd_docs.limit(0)).count() == 0


def test_passages_behind_an_earlier_weaker_version(spark):
    draw, rows = random.Random(9), []
    for i in range(40):
        passage = _made_up_words(draw, 60)
        weaker = list(passage)
        weaker[20] = weaker[40] = "zzzz"
        for j, words in enumerate((weaker, passage, passage)):
            rows.append((3 * i + j, " ".join(_made_up_words(draw, 30) + words + _made_up_words(draw, 30))))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["source_id"]) for r in found} == {(3 * i + 2, 3 * i + 1) for i in range(40)}


def test_recall_of_edited_passages_behind_a_weaker_version(spark):
    def shingles(words):
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    draw, rows, alike = random.Random(12), [], {}
    for i in range(150):
        passage = _made_up_words(draw, draw.randrange(60, 200))
        weaker, edited = list(passage), list(passage)
        weaker[::12] = _made_up_words(draw, len(weaker[::12]))
        for at in draw.sample(range(len(passage)), draw.randrange(len(passage) // 45 + 1)):
            edited[at] = "zzzz"
        one, two = shingles(passage), shingles(edited)
        if len(one & two) >= 0.8 * len(one | two):
            alike[3 * i + 2] = len(one & two) / len(one | two)
        for j, words in enumerate((weaker, passage, edited)):
            rows.append((3 * i + j, " ".join(_made_up_words(draw, 30) + words + _made_up_words(draw, 30))))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    got = {r["doc_id"] for r in found.collect() if r["source_id"] == r["doc_id"] - 1}
    for low, high in ((0.8, 0.9), (0.9, 1), (1, 2)):
        wanted = {i for i, x in alike.items() if low <= x < high}
        assert len(wanted) > 20 and len(wanted & got) >= 0.9 * len(wanted), (low, len(wanted), len(wanted & got))


def test_copies_edited_in_different_places_are_not_listed_by_pairs(spark):
    words, rows = _made_up_words(random.Random(5), 300), []
    for i in range(25):
        edited = list(words)
        edited[10 + 11 * i] = "zzzz"
        rows.append((i, " ".join(edited)))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"] for r in found} == set(range(1, 25)) and len(found) <= 2 * 24


def test_sets_of_windows_equal_all_combinations():
    draw = random.Random(4)
    fields = "key", "at", "l", "r", "seek", "hold"
    windows = []
    for i in range(300):
        at = draw.randrange(400)
        windows.append((i << 4 | i % 5, at, max(0, at - draw.randrange(40)), at + draw.randrange(40), draw.random() < 0.5, draw.random() < 0.5))
    kinds = pa.struct([(n, pa.bool_() if n in ("seek", "hold") else pa.int64()) for n in fields])
    column = pa.array([[dict(zip(fields, w)) for w in windows]], pa.list_(kinds))
    batch = pa.RecordBatch.from_arrays([pa.array([7], pa.int64()), column], ["doc", "w"])
    got = [r for b in passages._window_sets([batch], 20, 3) for r in b.to_pylist()]

    wanted = []
    for three in itertools.combinations(sorted(windows, key=lambda w: w[0] & 15), 3):
        low, high = max(w[2] for w in three), min(w[3] for w in three)
        if len({w[0] & 15 for w in three}) == 3 and high - low >= 19 and all(low <= w[1] <= high for w in three):
            places = [w[1] for w in three]
            wanted.append((places[0], min(places), max(places), low, high, any(w[4] for w in three), any(w[5] for w in three)))
    assert wanted and sorted(wanted) == sorted((r["at"], r["first"], r["last"], r["l"], r["r"], r["seek"], r["hold"]) for r in got)
    assert len({r["set"] for r in got}) == len(got) and {r["hash"].bit_count() for r in got} == {3}


def test_alike_parts_of_runs_that_are_not_alike():
    rng = np.random.default_rng(3)
    source = rng.integers(1, 1 << 31, 900).astype("u4")
    # Five shingles in thirty differ, but for one stretch of 66.
    copy = source[:606].copy()
    for at in [*range(25, 270, 30), *range(366, 600, 30)]:
        copy[at : at + 5] = rng.integers(1, 1 << 31, 5)
    found = passages.alike_runs(copy, source, 46, 0.8)
    assert any(start <= 300 and end >= 360 and alike >= 0.8 for start, end, alike in found)
    # Two stretches that adjoin here lie apart in the source.
    found = passages.alike_runs(np.concatenate([source[700:760], source[100:170]]), source, 46, 0.8)
    assert sorted(found) == [(0, 60, 1.0), (60, 130, 1.0)]


def test_differencing_keeps_sizes_close():
    draw = random.Random(3)
    sizes = [draw.randrange(1, 1000) for _ in range(200)]
    sums, found = difference((([n, 0, 0, 0], i) for i, n in enumerate(sizes)), 4)
    totals = [0] * 4
    for i, at in found.items():
        totals[at[0]] += sizes[i]
    assert sorted(totals) == sorted(sums) and max(sums) - min(sums) <= 2
    assert difference([], 4) == ([0] * 4, {})


def test_shards(spark, odd_docs):
    rows = shard_by_bytes(odd_docs, shards=3).collect()
    assert len(rows) == odd_docs.count()
    for shard in range(3):
        assert sorted(r["slot"] for r in rows if r["shard"] == shard) == list(range(sum(r["shard"] == shard for r in rows)))
    texts = {}
    for r in rows:
        assert texts.setdefault((r["text_crc32"], r["size"]), r["shard"]) == r["shard"]
    assert shard_by_bytes(odd_docs.limit(0)).count() == 0


def _vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.standard_normal((300, 16))
    near = base[rng.integers(0, 40, 200)] + 0.15 * rng.standard_normal((200, 16))
    rows = [(i, v) for i, v in enumerate(np.concatenate([base, near, base[:5]]).tolist())]
    rows += [(900, None), (901, []), (902, [0.0] * 16), (903, [float("nan")] + [1.0] * 15), (904, [None] + [1.0] * 15), (905, [float("inf")] * 16)]
    return rows, spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, n int")


def test_near_vectors(spark):
    rows, frame = _vectors(spark)
    good = np.array([v for _, v in rows[:505]])
    unit = good / np.linalg.norm(good, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    want = _groups(505, zip(*(x.tolist() for x in np.nonzero(close)))) + list(range(900, 906))
    for size, block in ((32_768, 4_096), (200, 7)):
        got = sorted(near_vectors(frame, shard_size=size, block=block).collect())
        assert [r["component_id"] for r in got] == want
        assert [r["n_links"] for r in got] == (close.sum(1) - 1).tolist() + [0] * 6
    assert near_vectors(frame.limit(0)).count() == 0


def test_clusters_larger_than_the_beam_are_joined(spark):
    rng = np.random.default_rng(7)
    centres = np.zeros((2, 64))
    centres[0, 0], centres[1, :2] = 1, (0.96, 0.28)
    rows = centres.repeat(100, 0) + 0.006 * rng.standard_normal((200, 64))
    frame = spark.createDataFrame(list(enumerate(rows.tolist())), "vec_id long, embedding array<double>")
    got = near_vectors(frame).collect()
    assert {(r["component_id"], r["n_links"]) for r in got} == {(0, 199)}


def test_top_k(spark):
    rows, frame = _vectors(spark)
    terms = np.floor(np.array([v for _, v in rows[:505]]) * 256).astype(int)
    want = []
    for query in range(0, 505, 50):
        scores = terms @ terms[query]
        order = sorted((-scores[i], i) for i in range(505) if i != query)[:5]
        want += [(query, rank, i, -score) for rank, (score, i) in enumerate(order, 1)]
    for blocks in ({}, {"query_block": 4, "row_block": 60}):
        assert sorted(map(tuple, top_k(frame, F.col("vec_id") % 50 == 0, **blocks).collect())) == want
    assert len(top_k(frame.where("vec_id < 3"), F.col("vec_id") == 0).collect()) == 2
    assert top_k(frame.limit(0), F.col("vec_id") == 0).count() == 0
