"""The corpus operators applied to the tables of a source folder.

Each function takes ``(spark, source_dir)``, reads whole tables and returns one row per document or page.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from freightline.llm import decontamination, licenses, pieces, pii, quality_rules, sharding, simhash, suffix_tree, warc
from freightline.llm.columns import computed_once
from freightline.session import checkpoint_dir

#: Shards that the training documents are dealt into.
SHARDS = 40

#: The vocabulary's file name in the folder that TOKENIZER_DIR names.
PIECES = "piece_bpe_32k.model"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def piece_model() -> pieces.PieceModel:
    """The vocabulary of the training corpus."""
    return pieces.PieceModel(os.path.join(os.environ["TOKENIZER_DIR"], PIECES))


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the current quality policy for every document."""
    judged = quality_rules.quality_ledger(_table(spark, source_dir, "documents"))
    failed = F.col("ledger.failed")
    return judged.select(
        "doc_id",
        *[f"ledger.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        (~quality_rules.passes(failed, "base")).alias("base_failed"),
        quality_rules.passes(failed, "v1").alias("kept"),
        failed.alias("failed_rules"),
    )


def quality_rule_ablations(spark: SparkSession, source_dir: str) -> DataFrame:
    """For each rule of the current policy: documents that fail it and those that it alone rejects."""
    return quality_rules.ablations(quality_rules.quality_ledger(_table(spark, source_dir, "documents")), "v1")


def document_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(_table(spark, source_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of every document that lie in a benchmark passage, and a digest of the items they come from."""
    found = decontamination.leaked_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """A shuffled manifest: the shard and position of every document, its size in bytes and its checksum.

    A document counts 16 bytes besides its text. Shards hold equal numbers of documents.
    """
    text = F.coalesce("text", F.lit("")).cast("binary")
    manifest = _table(spark, source_dir, "documents").select(
        "doc_id", (F.length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return sharding.shuffle_into_shards(manifest, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Archive every page as WARC records, read the archives back and describe each capture.

    Each run writes to a new folder beside the session's checkpoints.
    """
    folder = f"{checkpoint_dir(spark)}/warc-{uuid.uuid4().hex}"
    warc.write_warc(_table(spark, source_dir, "pages"), folder)
    records = warc.read_warc(spark, folder)
    # the pages themselves are checked by their digests and need not travel any further
    slim = records.withColumn("payload", F.when(F.col("type") == "metadata", F.col("payload")))
    notes = F.col("metadata")
    return warc.captures(slim).select(
        warc.warc_field(notes, "page-id").cast("long").alias("page_id"),
        warc.warc_field(notes, "payload-length").cast("long").alias("payload_bytes"),
        F.col("response.payload_digest").alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        warc.warc_field(notes, "refers-to-page").cast("long").alias("refers_to"),
    )


def document_pieces(spark: SparkSession, source_dir: str) -> DataFrame:
    """The piece ids of every document, and whether decoding them gives the text back."""
    encoded = computed_once(pieces.checked_encoder(spark, piece_model())("text")).alias("found")
    documents = _table(spark, source_dir, "documents").select("doc_id", encoded)
    return documents.select("doc_id", "found.piece_ids", F.size("found.piece_ids").alias("n_pieces"), "found.restored")


def document_piece_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The number of pieces that every document costs, beside its length."""
    counted = pieces.piece_counter(spark, piece_model())
    documents = _table(spark, source_dir, "documents")
    return documents.select("doc_id", "lang", "source", F.coalesce(F.length("text"), F.lit(0)).alias("n_chars"), counted("text").alias("n_pieces"))


def document_licences(spark: SparkSession, source_dir: str) -> DataFrame:
    """The licence of every document, stated in its text or by its folder.

    Documents lie in one folder per source, with one folder per language in it.
    """
    documents = _table(spark, source_dir, "documents")
    files = documents.select("doc_id", F.concat_ws("/", "source", "lang", F.col("doc_id").cast("string")).alias("path"), "text")
    return licenses.scan_licences(files).select("doc_id", "path", "licence.*")


def document_personal_data(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts and a digest of what patterns find, and all spans with what the tagger adds."""
    documents = _table(spark, source_dir, "documents")
    found = documents.select("doc_id", pii.span_finder(spark, pii.train_tagger(documents))("text").alias("spans"))
    usual = F.filter("spans", lambda s: ~s["learned"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    counts = [F.size(F.filter(usual, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in pii.KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(usual), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely every document is under a model of six sevenths of them, and under their word frequencies alone."""
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 2
    return suffix_tree.score_texts(_table(spark, source_dir, "documents"), held_out)
