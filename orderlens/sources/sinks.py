"""Report writers: headed CSV folders and partitioned Parquet, replacing old contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlens.sources.csv import read_csv


def write_csv_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as headed CSV; text keeps its white space.

    Part files are written in parallel; ``single_file`` funnels them into one
    file and should be kept for small reports.
    """
    out = df.coalesce(1) if single_file else df
    (
        out.write.mode("overwrite")
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by :func:`write_csv_report` with the report's types."""
    return read_csv(spark, path, schema)


def write_partitioned_parquet(df: DataFrame, path: str, partition_cols: Sequence[str]) -> None:
    """Overwrite ``path`` with Parquet, one folder per value of ``partition_cols``.

    A rebalance by the partition columns lets adaptive execution send each
    value to few tasks, split a value holding a third of the rows over many
    tasks and merge small values, so the folder gets few, evenly sized files.
    """
    (
        df.hint("rebalance", *partition_cols)
        .write.mode("overwrite")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def read_partitioned_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a partitioned Parquet folder with a declared schema (partition columns as typed)."""
    return spark.read.schema(schema).parquet(path)
