"""The text operators applied to the tables of a corpus folder, with production settings.

Each function takes a session and the folder that holds ``documents.parquet``
and, where needed, ``benchmark.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from marketlens.llm import (
    alignment, bpe, conversations, decontamination, language_model, licenses, line_dedup, pii, quality, repeats, secrets,
    sharding, simhash,
)
from marketlens.llm.common import read_table

SHARDS = 24
TOKENIZER = "byte_bpe_50k.json"
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_definition(folder: str | None = None) -> str:
    """The byte-level tokenizer's definition, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        return file.read()


def piece_model(folder: str | None = None) -> bytes:
    """The SentencePiece model, from ``folder`` or the one TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL), "rb") as file:
        return file.read()


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Benchmark items found in documents, to keep test questions out of training."""
    return decontamination.benchmark_leaks(read_table(spark, path, "documents"), read_table(spark, path, "benchmark"))


def tokenized_documents(spark: SparkSession, path: str) -> DataFrame:
    """Token counts of all documents, with digests of their ids and of the decoded texts."""
    return bpe.round_trip_report(read_table(spark, path, "documents"), tokenizer_definition())


def license_passages(spark: SparkSession, path: str) -> DataFrame:
    """Licence statements and texts inside documents."""
    return licenses.license_passages(read_table(spark, path, "documents"))


def personal_data(spark: SparkSession, path: str) -> DataFrame:
    """E-mail and network addresses, card, phone and account numbers in every document."""
    return pii.personal_data_report(read_table(spark, path, "documents"))


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether it is worth keeping."""
    return quality.quality_report(read_table(spark, path, "documents"))


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """The shard and slot of every document, and where it would go with one more shard."""
    return sharding.shard_documents(read_table(spark, path, "documents"), SHARDS)


def near_duplicates(spark: SparkSession, path: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near copies."""
    return simhash.near_duplicate_report(read_table(spark, path, "documents"))


def secrets_found(spark: SparkSession, path: str) -> DataFrame:
    """Credentials, access keys and long hexadecimal keys in every document."""
    return secrets.secrets_report(read_table(spark, path, "documents"))


def repeated_text(spark: SparkSession, path: str) -> DataFrame:
    """How much of every document is long text that occurs elsewhere too, and what stays without it."""
    return repeats.repeats_report(read_table(spark, path, "documents"))


def document_likelihood(spark: SparkSession, path: str) -> DataFrame:
    """How likely every document's text is under word counts and under the trained language model."""
    return language_model.score_documents(read_table(spark, path, "documents"))


def aligned_tokens(spark: SparkSession, path: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document."""
    return alignment.alignment_report(read_table(spark, path, "documents"), tokenizer_definition(), piece_model())


def repeated_lines(spark: SparkSession, path: str) -> DataFrame:
    """How many lines of every document an earlier one holds already, and what stays without them."""
    return line_dedup.line_report(read_table(spark, path, "documents"))


def shared_beginnings(spark: SparkSession, path: str) -> DataFrame:
    """Every beginning that conversations share, with the tokens saved by keeping it once."""
    return conversations.prefix_report(conversations.with_shared_openings(
        conversations.conversation_paths(read_table(spark, path, "conversations"))))
