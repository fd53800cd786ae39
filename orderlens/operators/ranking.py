"""Skew-safe top-k and rank within groups.

A plain window partitioned by the group key sends a whole group to one task.
When one group holds a third of all rows that task becomes the job. Both
operators here split every group into bounded pieces first.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"):
    """Join on ``keys`` treating NULL as equal to NULL, keeping one copy of each key."""
    renamed = right.select(
        *[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns]
    )
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys])
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    k: int,
    position_col: str = "position",
    buckets: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, numbered 1..k in ``position_col``.

    ``order`` must be a total order (break ties with unique columns). Phase one
    keeps ``k`` rows per (group, hash bucket of the row); phase two ranks the at
    most ``k * buckets`` survivors of each group. Both phases are exact. Rows
    are expected to be distinct (callers pass aggregated rows): identical rows
    hash to the same bucket.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(buckets))
    salted = df.withColumn("_bucket", salt)
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = (
        salted.withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_local", "_bucket")
    )
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return survivors.withColumn(position_col, F.row_number().over(final)).where(
        F.col(position_col) <= k
    )


def rank_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    rank_col: str = "rank",
    buckets: int = 32,
    accuracy: int = 1000,
) -> DataFrame:
    """Competition rank by ``value_col`` descending within each group.

    ``rank = 1 + number of rows of the group with a strictly larger value``, so
    ties share a rank. Rows are first counted per (group, value), so heavy ties
    collapse into one row. Those distinct values are cut into ``buckets`` ranges
    per group by approximate quantiles; a value's rank is the row count of the
    higher ranges plus the counts of larger values inside its range. No task
    ever holds more than about ``1 / buckets`` of a group's distinct values.
    The bounds only balance the ranges, so ``accuracy`` (sketch size per
    group) can stay small; ranks are exact whatever the bounds are.
    """
    keys = [*group_cols, value_col]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    value = F.col(value_col).cast("double")
    probs = [i / buckets for i in range(1, buckets)]
    bounds = counts.groupBy(*group_cols).agg(
        F.percentile_approx(value, probs, accuracy).alias("_bounds")
    )
    bucketed = join_null_safe(counts, bounds, list(group_cols), "left").withColumn(
        "_bucket", F.size(F.filter(F.col("_bounds"), lambda b: b < value))
    ).drop("_bounds")
    sizes = bucketed.groupBy(*group_cols, "_bucket").agg(F.sum("_n").alias("_size"))
    higher = Window.partitionBy(*group_cols).orderBy(F.col("_bucket").desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = sizes.withColumn(
        "_above", F.coalesce(F.sum("_size").over(higher), F.lit(0))
    ).drop("_size")
    larger = Window.partitionBy(*group_cols, "_bucket").orderBy(F.col(value_col).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    local = bucketed.withColumn("_local", F.coalesce(F.sum("_n").over(larger), F.lit(0)))
    ranks = join_null_safe(local, offsets, [*group_cols, "_bucket"]).select(
        *keys, (F.col("_above") + F.col("_local") + 1).cast("int").alias(rank_col)
    )
    return join_null_safe(df, ranks, keys)
