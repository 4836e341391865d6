"""The corpus pipeline on small made-up documents: what must go goes, all else stays."""

import os
import random

import pytest

import corpus_pipeline
from lakecraft.llm.texts import map_texts


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR names no folder")
def test_stages(spark, scratch):
    draw = random.Random(9)

    def words(n):
        return ["".join(draw.choices("abcdefghij", k=4)) for _ in range(n)]

    shared = words(60)
    texts = {i: words(120) for i in range(200)}
    for i in range(0, 200, 4):
        texts[i][10:10], texts[i][60:60] = ["xblah"], ["xfie"]  # toxic in this test
    texts[51] = list(texts[50 - 1])
    texts[61][30:30] = shared
    texts[62][70:70] = shared
    texts[63] += ["password", "=", "'Zr8kQ2mL0pT5xx'"]  # made up for this test
    rows = [(i, " ".join(t), "en", "s", 0) for i, t in texts.items()] + [(900, None, None, None, None), (901, "", "en", "s", 0), (None, "no key", "en", "s", 6)]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(200)], "doc_id long, toxic int").write.parquet(f"{scratch}/labels.parquet")

    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        docs.write.parquet(f"{scratch}/{name}")
        docs = spark.read.parquet(f"{scratch}/{name}")
        kept.append(docs)
    clean = {i for i in range(200) if i % 4} | {900, 901, None}
    assert {r["doc_id"] for r in kept[0].collect()} == clean and kept[0].columns == [c.split()[0] for c in schema.split(", ")]
    # Nothing can be said about a null text, so it stays and pushes no other out.
    assert {r["doc_id"] for r in kept[1].collect()} == clean - {51}
    cut = {r["doc_id"]: r for r in kept[2].collect()}
    assert set(cut) == clean - {51}
    assert " ".join(shared) in cut[61]["text"] and " ".join(shared[:50]) not in cut[62]["text"]
    assert cut[62]["n_chars"] == len(cut[62]["text"]) and cut[1]["text"] == " ".join(texts[1])
    redacted = {r["doc_id"]: r["text"] for r in kept[3].collect()}
    assert "Zr8k" not in redacted[63] and redacted[1] == " ".join(texts[1]) and redacted[900] is None
    assert {r["doc_id"] for r in kept[4].collect()} == clean - {51}


def test_rows_that_share_a_key_are_judged_apart(spark, scratch):
    draw = random.Random(4)
    one, two, three = (" ".join("".join(draw.choices("abcdefghij", k=4)) for _ in range(90)) for _ in range(3))
    docs = spark.createDataFrame([(1, one), (2, one), (2, two), (3, three), (3, three)], "doc_id long, text string")
    kept = corpus_pipeline.drop_near_copies(spark, docs, scratch).collect()
    assert sorted(map(tuple, kept)) == sorted([(1, one), (2, two), (3, three)])
    cut = corpus_pipeline.cut_repeats(spark, docs, scratch).collect()
    assert sorted(map(tuple, cut)) == sorted([(1, one), (2, ""), (2, two), (3, three), (3, "")])


def test_batches_keep_every_row(spark, odd_docs):
    lengths = map_texts(odd_docs, lambda: lambda texts: [[len(t) for t in texts]], "n long", size=5)
    assert sorted(r["n"] for r in lengths.collect()) == sorted(len(r["text"] or "") for r in odd_docs.collect())
