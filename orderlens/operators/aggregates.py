"""Reusable grouped aggregations behind the reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions import round_money


def grouped_revenue(df: DataFrame, keys: Sequence[str], value: str = "payment_value") -> DataFrame:
    """Exact sum of ``value`` per group, rounded half up to two places once; NULL is a group."""
    return df.groupBy(*keys).agg(round_money(F.sum(value)).alias("revenue"))


def grouped_count_sum(df: DataFrame, key: str, value: str, count_name: str, sum_name: str) -> DataFrame:
    """Row count and unrounded sum of ``value`` per ``key``."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(count_name), F.sum(value).alias(sum_name))


def grouped_count_non_null(df: DataFrame, key: str, column: str, name: str) -> DataFrame:
    """Non-NULL values of ``column`` per ``key``, repeats included."""
    return df.groupBy(key).agg(F.count(column).alias(name))


def global_stats(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """One row: row count, mean, largest and smallest of ``column`` (count 0 and NULLs when empty)."""
    count_name, avg_name, max_name, min_name = names
    return df.agg(
        F.count(F.lit(1)).alias(count_name),
        F.avg(column).alias(avg_name),
        F.max(column).alias(max_name),
        F.min(column).alias(min_name),
    )


def row_count(df: DataFrame, name: str = "row_count") -> DataFrame:
    """One row holding the number of rows."""
    return df.agg(F.count(F.lit(1)).alias(name))


def top_rows(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows under ``order`` (planned as a bounded top-k, not a full sort)."""
    return df.orderBy(*order).limit(n)
