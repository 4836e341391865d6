"""From raw documents to packed training sequences, one stage after another.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; all but the last return the columns of
``documents``. The stages keep rows with a null key or a null text, which nothing can be said about.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.llm.fingerprints import group_alike
from lakecraft.llm.jobs import labels_to_learn, tokenizer_file
from lakecraft.llm.packing import pack_documents
from lakecraft.llm.passages import remove_passages, repeated_passages
from lakecraft.llm.secrets import redact_texts
from lakecraft.llm.toxicity import fit_toxicity, without_toxic
from lakecraft.operators.numbering import number_rows
from lakecraft.workspace import new_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the documents that the model learned from the labels predicts to be toxic."""
    labels = labels_to_learn(spark, sf_dir)
    return without_toxic(docs, fit_toxicity(docs, labels))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with fingerprints a few bits apart: the one with the smallest key."""
    rows = _numbered(docs)
    return rows.join(group_alike(rows.where("text IS NOT NULL"), key="_row").where("_row <> component_id").select("_row"), "_row", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without the passages that an earlier document has; every document stays, with what is left of its text."""
    # The texts are read several times, and compressed files take less disk than a checkpoint.
    folder = new_folder(spark, "numbered")
    row = F.when(F.col("doc_id").isNotNull(), F.monotonically_increasing_id())
    docs.sort("doc_id").withColumn("_row", row).write.option("compression", "zstd").parquet(folder)
    rows = spark.read.parquet(folder)
    return _measured(remove_passages(rows, repeated_passages(rows, key="_row"), key="_row").select(docs.columns), F.col("text"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """With a mark in the place of every secret."""
    return _measured(docs, redact_texts(F.col("text")))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents that fill sequences of 2048 ids."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash near-dedup", drop_near_copies),
    ("substring dedup", cut_repeats),
    ("secret scans", redact_secrets),
    ("packing", pack),
]


def _numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a number of its own for each row in ``_row``, by doc_id, as keys may repeat; null where the key is."""
    return number_rows(docs, ["doc_id"], name="_row").withColumn("_row", F.when(F.col("doc_id").isNotNull(), F.col("_row")))


def _measured(docs: DataFrame, text: Column) -> DataFrame:
    """``docs`` with that text and, where there is such a column, its number of characters."""
    changed = docs.withColumn("text", text)
    return changed.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else changed


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents`` in ``sf_dir``, each written as Parquet and read by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        folder = new_folder(spark, "corpus")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
