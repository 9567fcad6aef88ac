"""Ready-made jobs: one function of (spark, root) per operator, over the Parquet tables under `root`."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dronewatch.llm import (byte_bpe, centroids, host_trust, jaccard_join, main_text, mixing, near_vectors, private_data,
                            quality, secrets, survival, token_store, word_pieces)
from dronewatch.sources.workdir import new_run_folder


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Which documents are good enough to train on, with the measurements and failure bits behind it."""
    rows = quality.ledger(table(spark, root, "documents"), keep=["doc_id"])
    return rows.select("doc_id", "m.n_words", "m.word_chars", "m.n_symbols", "m.n_dup_lines", "m.n_repeat_words",
                       (~quality.passes("base")).alias("base_failed"), quality.passes().alias("kept"),
                       "failed", "m.n_lines", "m.n_capitals")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a 5 : 2 : 1 mix of the sources takes."""
    plan = mixing.schedule(table(spark, root, "documents"))
    return plan.select(F.col("key").alias("doc_id"), "size", "source_size", "target",
                       (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def token_archive(spark: SparkSession, root: str) -> DataFrame:
    """Write the corpus as a compressed token store and read every document's ids back from it."""
    path = new_run_folder(spark, "token-store")
    token_store.write(table(spark, root, "documents"), path, tokenizer_file("word_bpe_49k.json"), end_id=2)
    return token_store.read(spark, path, digest_only=True).withColumnRenamed("key", "doc_id")


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again, and give digests of both."""
    return byte_bpe.round_trip(table(spark, root, "documents"), tokenizer_file("byte_bpe_multi_50k.tiktoken"))


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Where the documents hold passwords, keys and other random strings."""
    return secrets.scan(table(spark, root, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def private_data_scan(spark: SparkSession, root: str) -> DataFrame:
    """Where the documents hold addresses, numbers and accounts of persons."""
    model = private_data.train(private_data.labelled_lines(spark))
    return private_data.scan(table(spark, root, "documents"), model)


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The article of every web page, without what surrounds it."""
    pages = table(spark, root, "pages").select("page_id", "url", "html")
    return main_text.extract(pages).withColumn("n_chars", F.length("text").cast("long"))


def judged_urls(spark: SparkSession, root: str) -> DataFrame:
    """Which pages may be used, by the rules for their URL or else by the standing of their host."""
    rules = {"org/": "allow", "example.org/es/": "block", "example.org/en/1": "block", "com/fr/": "allow",
             "com/de/": "block"}
    return host_trust.judge(table(spark, root, "pages"), rules)


def near_copies(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose three-word shingles overlap by nine tenths or more."""
    found = jaccard_join.groups(table(spark, root, "documents"), width=3, percent=90)
    return found.select(F.col("key").alias("doc_id"), "n_shingles", F.col("group").alias("component_id"))


def near_vectors_kept(spark: SparkSession, root: str) -> DataFrame:
    """Which embeddings are near copies of each other, and the one of each group to keep."""
    found = near_vectors.near_copies(table(spark, root, "embeddings"))
    return found.select("vec_id", "n_links", F.col("group").alias("component_id"),
                        F.coalesce(F.col("vec_id") == F.col("group"), F.lit(False)).alias("kept"))


def word_piece_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document with SentencePiece, decode it again, and give digests of both."""
    return word_pieces.round_trip(table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def vector_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The embeddings in 40 clusters, with how tight each cluster is."""
    return centroids.cluster(table(spark, root, "embeddings"), k=40, rounds=5, size=64, seed=2)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes per language, alone and after others, in every order."""
    return survival.audit(table(spark, root, "documents"), table(spark, root, "labels"))
