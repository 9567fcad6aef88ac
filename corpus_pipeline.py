"""From raw documents to training tokens: each stage reads what the one before it wrote.

1. quality: documents that break a quality rule go;
2. near copies: one document of every group of near copies stays;
3. secrets: passwords, keys and random strings in the texts are replaced;
4. mix: sources are sent by weight, in mixed order;
5. tokens: every document gets its token ids.

Stages take (spark, docs, root) and return a DataFrame. All but the last keep
the columns of `docs`. An empty table passes through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dronewatch.llm import byte_bpe, jaccard_join, mixing, quality, secrets
from dronewatch.llm.queries import table, tokenizer_file
from dronewatch.sources.workdir import new_run_folder


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return quality.passing(docs, policy="2027-01-any-script")


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return jaccard_join.without_near_copies(docs, width=5, percent=80)


def without_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    cleaned = secrets.remove(docs, tokenizer_file("byte_bpe_50k.tiktoken"))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return mixing.mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken")).drop("text")


STAGES = [
    ("quality", good_documents),
    ("near copies", one_of_each_group),
    ("secrets", without_secrets),
    ("mix", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table `documents` under `root`."""
    docs = table(spark, root, "documents")
    for name, stage in STAGES:
        path = new_run_folder(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
