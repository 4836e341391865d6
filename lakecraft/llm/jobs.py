"""Complete jobs over the tables ``documents``, ``labels``, ``embeddings`` and ``pages`` in a folder: ``job(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecraft.llm.byte_pairs import encode_texts
from lakecraft.llm.exact_search import top_k
from lakecraft.llm.fingerprints import group_alike
from lakecraft.llm.packing import pack_documents
from lakecraft.llm.pages import extract_pages
from lakecraft.llm.passages import repeated_passages as find_passages
from lakecraft.llm.secrets import SHAPES, joined, scan_secrets
from lakecraft.llm.sharding import shard_by_bytes
from lakecraft.llm.token_counts import count_tokens
from lakecraft.llm.toxicity import fit_toxicity, held_out, score_toxicity
from lakecraft.llm.vector_graphs import near_vectors as find_near_vectors


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """The path of a vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_counts(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 1024 tokens."""
    return count_tokens(_table(spark, root, "documents"), path or tokenizer_file("byte_bpe_50k.json"))


def labels_to_learn(spark: SparkSession, root: str) -> DataFrame:
    """(doc_id, toxic) of the labelled documents that are not held out."""
    return _table(spark, root, "labels").where(~held_out(F.col("doc_id"))).select("doc_id", "toxic")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of the labelled ones."""
    docs = _table(spark, root, "documents")
    model = fit_toxicity(docs, labels_to_learn(spark, root))
    scored = score_toxicity(docs, model)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted", "spans")


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 16 shards of nearly equal bytes, equal texts together."""
    return shard_by_bytes(_table(spark, root, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """The secrets of every document: counts by shape, a digest of the shapes' spans, and all spans."""
    found = scan_secrets(_table(spark, root, "documents"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in SHAPES]
    return found.select(
        "doc_id", *counts, F.sha2(joined(of(*SHAPES)).cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans")
    )


def byte_pair_round_trip(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Digests of every document's ids and of the bytes they decode to."""
    encoded = encode_texts(_table(spark, root, "documents"), path or tokenizer_file("byte_bpe_50k.tiktoken"), decode=True)
    return encoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def packed_sequences(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """All documents packed into sequences of 2048 tokens, alike documents side by side."""
    packed = pack_documents(_table(spark, root, "documents"), path or tokenizer_file("word_bpe_49k.json"))
    return packed.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every fiftieth vector the five rows with the highest integer inner product."""
    return top_k(_table(spark, root, "embeddings"), F.col("vec_id") % 50 == 0)


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Passages of 50 words or more that an earlier document already has, with that document."""
    return find_passages(_table(spark, root, "documents"))


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of documents within four bits of each other."""
    groups = group_alike(_table(spark, root, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every vector's number of others with a cosine of at least 0.9, and the group that such links form."""
    return find_near_vectors(_table(spark, root, "embeddings"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, root, "pages").select(F.struct("page_id", "url").alias("page"), "html")
    return extract_pages(pages, key="page").select("page.page_id", "page.url", "text", F.char_length("text").cast("long").alias("n_chars"))
