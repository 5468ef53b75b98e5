"""From raw documents to token ids: filters, near copies, benchmark items and secrets out, then encoding.

Every stage takes (spark, docs, path) and works on all that the stage before
kept. Its result is written as Parquet before the next stage reads it, so a
lost executor costs no more than the stage at hand.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import bpe, decontamination, quality, secrets, simhash
from marketlens.llm.common import read_table
from marketlens.llm.queries import tokenizer_definition
from marketlens.sources.snapshots import shared_dir


def drop_low_quality(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that are too short or repeat themselves go."""
    return quality.keep_good(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """One document of each group of near copies stays, the one with the smallest id."""
    return simhash.keep_first(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontamination.remove_leaks(docs, read_table(spark, path, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Secrets are replaced in the texts; every document stays."""
    return secrets.redact_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Each document with its token ids."""
    return bpe.encode_documents(docs, tokenizer_definition())


STAGES = [
    ("quality rules", drop_low_quality),
    ("near copies", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the folder's documents; each result lies in a new folder of the cluster's shared storage.

    Null texts are too short for the first stage; an empty table passes through as such.
    """
    folder = shared_dir(spark, f"corpus-{uuid.uuid4().hex}")
    docs = read_table(spark, path, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, path).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
