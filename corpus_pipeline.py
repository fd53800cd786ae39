"""From raw documents to packed training sequences.

Each stage takes what the one before kept and decides on it anew. Its result is written to
the session's shared checkpoint folder and read again, so a lost executor never sets the
pipeline back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.llm import exact_dedup, host_rules, near_dedup, packing, queries, repeats
from orderlens.session import materialize
from orderlens.sources.parquet import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that fail the quality rules, alone or with their host."""
    return host_rules.drop_low_quality(docs)


def exact_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact_dedup.drop_exact_duplicates(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that occur earlier out of the texts."""
    return repeats.without_repeats(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Give every document's tokens their place in training sequences."""
    return packing.pack_documents(docs, queries.vocabulary("byte_bpe_50k.tiktoken"), queries.SEQUENCE_TOKENS)


STAGES = [
    ("quality rules", quality_rules),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The places of all documents that come through, with every stage applied in turn."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"pipeline_{name.replace(' ', '_')}")
    return docs
