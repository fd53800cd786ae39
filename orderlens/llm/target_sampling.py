"""Choosing documents that resemble a target collection, by importance resampling.

Two generative models, each a distribution over hashed words and word pairs, describe the
target texts and the raw corpus. A document's importance is the ratio of its probabilities
under the two. Adding Gumbel noise to the logarithm of that ratio and keeping the largest
values samples without replacement in proportion to importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.shingles import chunks, mix, word_hashes
from orderlens.llm.text import corpus
from orderlens.session import materialize

#: Hash buckets of words and word pairs together.
BUCKETS = 1 << 14
#: Added to each bucket's count in both models.
SMOOTHING = 1.0


def _features(texts: pa.StringArray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """``(first, buckets, bounds)``: the buckets of each text's words, then of its word pairs."""
    for first, data, bounds in chunks(texts):
        words, begins = word_hashes(data, bounds)
        pairs = mix(words[:-1] + words[1:] * np.uint64(3)) if len(words) else words
        both = np.zeros(2 * len(words), np.int64)
        both[::2] = words % np.uint64(BUCKETS)
        both[1 : 2 * len(pairs) : 2] = pairs % np.uint64(BUCKETS)
        valid = np.ones(len(both), bool)
        # The pair that would reach from a text into the next one isn't any.
        valid[2 * begins[1:][begins[1:] > 0] - 1] = False
        yield first, both[valid], np.concatenate([[0], np.cumsum(valid)])[2 * begins]


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts of ``docs``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, buckets, _ in _features(batch["text"]):
                total += np.bincount(buckets, minlength=BUCKETS)
        yield pa.record_batch([np.arange(BUCKETS), total], ["bucket", "n"])

    counts = corpus(docs).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(BUCKETS, np.int64)
    for row in counts.collect():
        total[row["bucket"]] = row["n"]
    return total


def importance(docs: DataFrame, target: DataFrame) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_features`` and ``log_ratio``, the log of its importance.

    Null and empty texts have no features and a ratio of one, as has everything if
    ``target`` is empty.
    """
    raw, wanted = bucket_counts(docs) + SMOOTHING, bucket_counts(target) + SMOOTHING
    ratio = np.log(wanted / wanted.sum()) - np.log(raw / raw.sum())
    shared = docs.sparkSession.sparkContext.broadcast(ratio * bool(wanted.sum() > SMOOTHING * BUCKETS))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ratios = [np.empty(0, np.int64)], [np.empty(0)]
            for _, buckets, bounds in _features(batch["text"]):
                sums = np.concatenate([[0.0], np.cumsum(shared.value[buckets])])[bounds]
                sizes.append(np.diff(bounds))
                ratios.append(np.diff(sums))
            columns = [batch["doc_id"], np.concatenate(sizes), np.concatenate(ratios)]
            yield pa.record_batch(columns, ["doc_id", "n_features", "log_ratio"])

    return corpus(docs).mapInArrow(weigh, "doc_id long, n_features long, log_ratio double")


def sample_like_target(docs: DataFrame, target: DataFrame, share: float, seed: int = 0) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``quality``, ``log_ratio``, ``gumbel_key`` and ``sampled``.

    The ``share`` of documents with the largest keys is sampled. A key is ``log_ratio`` plus
    Gumbel noise, a hash of ``doc_id`` and ``seed``, so repeated rows and reruns get the same.
    ``quality`` is the ratio's average over the text's features, which tells how alike texts
    of different lengths are. Ties are all sampled.
    """
    weighed = importance(docs, target).withColumn("quality", F.col("log_ratio") / F.greatest("n_features", F.lit(1)))
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + F.lit(0.5)) / F.lit(float(1 << 52))
    keyed = materialize(
        weighed.withColumn("gumbel_key", F.col("log_ratio") - F.log(-F.log(uniform))),
        "gumbel_keys",
    )
    return keyed.withColumn("sampled", F.col("gumbel_key") >= F.lit(largest(keyed, "gumbel_key", share)))


def largest(rows: DataFrame, column: str, share: float) -> float:
    """The smallest of the largest ``share`` of values, found by halving the range that holds it."""
    total, low, high = rows.agg(F.count("*"), F.min(column), F.max(column)).first()
    wanted = int(total * share)
    if not wanted:
        return float("inf")
    parts = 1000
    above = 0
    while low < high:
        width = (high - low) / parts
        if not width or low + width == low:
            break
        part = F.least(F.floor((F.col(column) - F.lit(low)) / F.lit(width)), F.lit(parts - 1).cast("long"))
        inside = rows.where((F.col(column) >= F.lit(low)) & (F.col(column) <= F.lit(high)))
        found = inside.groupBy(part.alias("part")).agg(
            F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high")
        )
        for row in sorted(found.collect(), key=lambda r: -r["part"]):
            if above + row["n"] >= wanted:
                low, high = row["low"], row["high"]
                break
            above += row["n"]
        if above + row["n"] == wanted:
            return low
    return low
