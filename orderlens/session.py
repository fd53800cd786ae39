"""Where jobs keep intermediate and output folders.

Jobs that cut lineage, keep streaming state or write scratch outputs place
them under the cluster's shared checkpoint folder, read from the session
(``spark.checkpoint.dir``). A machine-local folder would not survive the loss
of an executor, so the library never invents one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder configured on the session."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
            root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str) -> str:
    """A fresh folder name for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/orderlens/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the checkpoint root and read it back.

    The returned DataFrame has no lineage to its inputs, is computed exactly
    once and survives the loss of any executor.
    """
    spark = df.sparkSession
    path = work_path(spark, job)
    df.write.parquet(path)
    return spark.read.parquet(path)


def materialize_by(df: DataFrame, job: str, key: str) -> DataFrame:
    """Like ``materialize``, with the rows dealt to files by ``key``.

    Joins and groupings by ``key`` then read the table as it lies, without shuffling it.
    There are as many files as shuffle partitions. The session's catalog lists the table.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = f"{job}_{uuid.uuid4().hex}"
    (
        df.repartition(parts, key)
        .write.bucketBy(parts, key)
        .option("path", work_path(spark, job))
        .saveAsTable(name)
    )
    return spark.table(name)
