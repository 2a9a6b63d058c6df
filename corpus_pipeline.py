"""Preparing a training corpus: the stages that documents pass through, in order.

Each stage takes ``(spark, documents, source_dir)`` and returns the documents that it keeps, with the columns
of the documents table; the last adds the piece ids. Between stages the documents are written as Parquet in
the session's shared folder, so that a stage starts from finished files and a lost executor costs only tasks
of the stage at work.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm import corpus_queries, decontamination, pieces, pii, quality_rules, simhash
from freightline.llm.columns import unused_prefix
from freightline.session import checkpoint_dir


def drop_low_quality(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    ledger = unused_prefix(documents) + "ledger"
    judged = quality_rules.quality_ledger(documents, into=ledger)
    return judged.where(quality_rules.passes(F.col(f"{ledger}.failed"), "v1")).select(*documents.columns)


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id."""
    return simhash.one_per_group(documents, simhash.near_duplicate_groups(documents))


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    items = spark.read.parquet(f"{source_dir}/benchmark.parquet")
    return decontamination.without_leaks(documents, decontamination.leaked_passages(documents, items))


def redact_personal_data(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """The same documents with personal data replaced by its kind; ``n_chars`` follows the new text."""
    redacted = documents.withColumn("text", pii.redactor(spark, pii.train_tagger(documents))("text"))
    return redacted.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))


def encode_pieces(spark: SparkSession, documents: DataFrame, source_dir: str) -> DataFrame:
    """The same documents with their piece ids."""
    return documents.withColumn("piece_ids", pieces.encoder(spark, corpus_queries.piece_model())("text"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", drop_low_quality),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", redact_personal_data),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages, applied to the documents table. Each run writes to a new folder."""
    documents = spark.read.parquet(f"{source_dir}/documents.parquet")
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, source_dir).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
