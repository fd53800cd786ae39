"""Exact duplicates by progressive refinement.

Documents are grouped by byte length, then by a hash of a short prefix; only documents
that still share a group have their whole text hashed. The narrow keys are all that the
first two steps shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import ascii_lower, corpus
from orderlens.session import materialize

PREFIX_CHARS = 128


def _shared(keys: DataFrame, *by: str) -> DataFrame:
    """The rows of ``keys`` whose values of ``by`` occur in two or more documents."""
    repeated = keys.groupBy(*by).count().where("count > 1").select(*by)
    return keys.join(repeated, list(by), "left_semi")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when identical after lower-casing A-Z; null counts as empty. Of equal
    texts the document with the largest id stays. Rows repeated under one id are one
    document (the first text in byte order counts if they differ), and rows without an id
    are left out. An empty table gives an empty result.
    """
    texts = corpus(docs).where("doc_id is not null")
    keys = materialize(
        texts.select(
            "doc_id",
            F.octet_length("text").alias("length"),
            F.xxhash64(ascii_lower(F.substring("text", 1, PREFIX_CHARS))).alias("prefix"),
        ).distinct(),
        "exact_keys",
    )
    survivors = _shared(_shared(keys, "length"), "length", "prefix").select("doc_id").distinct()
    hashed = materialize(
        texts.join(survivors, "doc_id", "left_semi")
        .select("doc_id", F.sha2(ascii_lower(F.col("text")), 256).alias("full"))
        .groupBy("doc_id")
        .agg(F.min("full").alias("full")),
        "exact_hashes",
    )
    groups = (
        hashed.groupBy("full")
        .agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .where("group_size > 1")
    )
    copies = hashed.join(groups, "full").select("doc_id", "keep_id", "group_size")
    return (
        keys.select("doc_id")
        .distinct()
        .join(copies, "doc_id", "left")
        .select(
            "doc_id",
            F.coalesce("keep_id", "doc_id").alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
            (F.coalesce("keep_id", "doc_id") == F.col("doc_id")).alias("kept"),
        )
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``exact_duplicates`` keeps."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_kept_id"))
    return docs.join(kept, docs["doc_id"] == kept["_kept_id"], "left_semi").dropDuplicates(["doc_id"])
