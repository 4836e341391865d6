"""The chain's marginals against enumeration of all tag sequences, and learning on small made-up texts."""

import itertools
import random

import numpy as np

from lakecraft.llm.toxicity import ChainModel, fit_toxicity, marginals, score_toxicity


def test_marginals_equal_enumeration():
    rng = np.random.default_rng(1)
    model = ChainModel({}, rng.normal(size=5), rng.normal(size=(2, 2)))
    lengths = [1, 5, 3]
    classes = rng.integers(0, 5, sum(lengths)).astype("u1")
    first = np.zeros(len(classes), bool)
    first[np.cumsum([0, *lengths[:-1]])] = True
    move = np.exp(model.transition)
    want, at = [], 0
    for n in lengths:
        total = np.zeros((n, 2))
        for tags in itertools.product((0, 1), repeat=n):
            weight = move.mean(0)[tags[0]]
            for a, b in zip(tags, tags[1:]):
                weight *= move[a, b]
            weight *= np.exp(sum(model.emission[classes[at + i]] for i, tag in enumerate(tags) if tag))
            for i, tag in enumerate(tags):
                total[i, tag] += weight
        want += (total[:, 1] / total.sum(1)).tolist()
        at += n
    assert np.allclose(marginals(classes, first, model), want)
    repeated = np.tile(classes, 100), np.tile(first, 100)
    assert np.allclose(marginals(*repeated, model), np.tile(want, 100))


def test_learns_offending_words(spark, odd_docs):
    draw = random.Random(2)
    words = [a + b + c for a in "bdfgk" for b in "aeiou" for c in "lmnr"]
    rows = []
    for i in range(400):
        text = draw.choices(words, k=60)
        if i % 4 == 0:
            for bad in draw.sample(["xblah", "xfie", "xbah"], 2):
                text.insert(draw.randrange(60), bad)
        rows.append((i, " ".join(text), int(i % 4 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = fit_toxicity(docs, docs.where("doc_id < 300"))
    scored = score_toxicity(docs.where("doc_id >= 300"), model).collect()
    assert sum(r["predicted"] == (r["doc_id"] % 4 == 0) for r in scored) >= 98
    texts = {i: t for i, t, _ in rows}
    found = {texts[r["doc_id"]][s["start"] : s["end"]] for r in scored for s in r["spans"]}
    assert found == {"xblah", "xfie", "xbah"}

    odd = score_toxicity(odd_docs, model).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r["score"] < 0.5 and not r["predicted"] for r in odd)
    for nothing in (docs.limit(0), docs.where("toxic = 0")):
        assert score_toxicity(docs.limit(5), fit_toxicity(docs, nothing)).agg({"predicted": "sum"}).first()[0] == 0


def test_learns_from_the_end_of_long_texts(spark):
    # Made-up texts; "xblah" is toxic in this test.
    rows = [(i, "word " * 4_200 + ("xblah " * 5 if i % 2 else "word"), i % 2) for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(docs, fit_toxicity(docs, docs)).collect()
    assert all(r["predicted"] == r["doc_id"] % 2 for r in scored)
