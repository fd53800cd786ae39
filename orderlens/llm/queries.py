"""Each operator applied to the ``documents`` of a folder, with its production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import (
    context_tree,
    exact_dedup,
    host_rules,
    licenses,
    near_dedup,
    packing,
    repeats,
    sentencepieces,
    sharding,
    target_sampling,
    token_counts,
)
from orderlens.llm.text import ascii_lower, corpus
from orderlens.session import work_path
from orderlens.sources.parquet import read_table

SHARDS = 40
SEQUENCE_TOKENS = 2048
SAMPLED_SHARE = 0.5
#: Labelled documents that the target model is fitted to, at most.
TARGET_DOCUMENTS = 50_000


def vocabulary(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file, from ``folder`` or the one that ``TOKENIZER_DIR`` names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which document of each group of equal texts stays, with the digest of every text."""
    docs = read_table(spark, folder, "documents")
    digests = corpus(docs).select("doc_id", F.sha2(ascii_lower(F.col("text")), 256).alias("text_sha256"))
    return exact_dedup.exact_duplicates(docs).join(digests, "doc_id")


def shard_assignment(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document and the one it has once a further shard is appended."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return placed.withColumn("law", F.lit("key"))


def host_quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document and whether it passes them together with its host."""
    return host_rules.host_quality(read_table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document's pieces in training sequences of 2048 tokens."""
    docs = read_table(spark, folder, "documents")
    return packing.pack_documents(docs, vocabulary("byte_bpe_50k.tiktoken"), SEQUENCE_TOKENS)


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded in pieces and decoded again, as digests of both."""
    model = vocabulary("piece_bpe_32k.model")
    encoded = sentencepieces.encode_texts(read_table(spark, folder, "documents"), model)
    return sentencepieces.decode_ids(encoded, model).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document and which one of it stays."""
    return near_dedup.near_duplicates(read_table(spark, folder, "documents"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The licences that every document names or quotes."""
    return licenses.scan_licenses(read_table(spark, folder, "documents"))


def target_like_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Half of the documents, sampled for their likeness to those labelled good and not toxic."""
    docs = read_table(spark, folder, "documents")
    good = read_table(spark, folder, "labels").where("quality = 1 and toxic = 0").select("doc_id")
    # The target model is fitted to a random sample of bounded size, so its ids can be sent to every task.
    sample = F.broadcast(good.distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_DOCUMENTS))
    return target_sampling.sample_like_target(docs, docs.join(sample, "doc_id", "left_semi"), SAMPLED_SHARE)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is to models of nine tenths of the corpus."""
    docs = read_table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 10 == 0
    return context_tree.score_texts(docs, ~held_out).withColumn("held_out", held_out)


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and the digest of what stays."""
    return repeats.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )


def token_counts_over_limit(spark: SparkSession, folder: str) -> DataFrame:
    """The tokens of every document and whether they exceed a training sequence.

    Counts are kept in the folder that the session names in ``orderlens.tokenCounts.dir``. Without
    that setting, a new folder is taken and every distinct text is encoded.
    """
    store = spark.conf.get("orderlens.tokenCounts.dir", None) or work_path(spark, "token_counts")
    docs = read_table(spark, folder, "documents")
    counted = token_counts.count_tokens(docs, vocabulary("word_bpe_49k.json"), store, token_counts.fold_ascii)
    return counted.withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)
