"""Stable assignment of documents to shards by jump consistent hashing.

A document's shard depends on its id and the number of shards alone. When a shard is
appended, one document in ``shards + 1`` moves, always into the new shard, and no ring or
lookup table is kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.ranks import number_rows
from orderlens.llm.text import corpus
from orderlens.session import materialize


def jump_shard(key: Column, shards: int) -> Column:
    """``struct(shard, grown)``: the shards of ``key`` among ``shards`` and ``shards + 1``.

    The key jumps through increasing bucket numbers; the last one below the number of
    shards is its shard. Each jump draws its length from a hash of key and bucket.
    """

    def jump(at: Column, _: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, at["next"]), 33) + 1) / F.lit(float(1 << 31))
        landing = F.least(F.floor((at["next"] + 1) / draw), F.lit(shards + 1).cast("long"))
        return F.when(at["next"] > shards, at).otherwise(
            F.struct(
                F.when(at["next"] < shards, at["next"]).otherwise(at["shard"]).alias("shard"),
                at["next"].alias("grown"),
                landing.alias("next"),
            )
        )

    zero = F.lit(0).cast("long")
    start = F.struct(zero.alias("shard"), zero.alias("grown"), zero.alias("next"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(shards)), start, jump)


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``size``, ``text_crc32``, ``shard``, ``slot``, ``grown_shard``.

    ``size`` is the text's UTF-8 bytes plus 16, ``slot`` numbers the rows of a shard from 0,
    and ``grown_shard`` is the shard that the document has once one more is appended. Null
    texts are empty; repeated rows each take a slot of the same shard, and so do rows
    without an id. An empty table gives an empty result.
    """
    placed = materialize(
        corpus(docs)
        .select(
            "doc_id",
            (F.octet_length("text") + 16).cast("long").alias("size"),
            F.crc32("text").alias("text_crc32"),
            jump_shard(F.col("doc_id"), shards).alias("_to"),
        )
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.col("_to.shard").cast("int").alias("shard"),
            F.col("_to.grown").cast("int").alias("grown_shard"),
        ),
        "sharding",
    )
    return number_rows(placed, "shard", ["doc_id", "text_crc32"], "slot")


def write_shards(docs: DataFrame, shards: int, path: str) -> None:
    """Write ``docs`` to ``path`` with a folder ``shard=N`` for each shard, several files each."""
    docs.withColumn("shard", jump_shard(F.col("doc_id").cast("long"), shards)["shard"].cast("int")).write.partitionBy(
        "shard"
    ).parquet(path)
