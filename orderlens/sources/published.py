"""Publish tables that belong together, all at once.

Each publication writes its tables to a folder of its own and names that folder in a list of
publications last. Readers follow the newest name on the list, so they see the old tables until all
new ones are complete, and a publication that is stopped half-way is never seen. Folders of
earlier publications stay, for readers that are still at work, until the owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

PUBLICATIONS = "number long, folder string"


class PublishedTables:
    """The tables published under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def latest(self) -> tuple[int, str | None]:
        """Number and folder of the newest publication; 0 and none before the first."""
        try:
            listed = self.spark.read.schema(PUBLICATIONS).parquet(f"{self.root}/publications")
            newest = listed.agg(F.max(F.struct("number", "folder")).alias("newest")).first().newest
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            newest = None
        return (newest.number, newest.folder) if newest else (0, None)

    def read(self, name: str) -> DataFrame:
        """The table as last published."""
        folder = self.latest()[1]
        if not folder:
            raise LookupError(f"nothing is published under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{folder}/{name}")

    def publication(self) -> Publication:
        """Start a new publication, which readers see once it is finished."""
        return Publication(self)


class Publication:
    """Tables on their way to being published."""

    def __init__(self, tables: PublishedTables):
        self._tables = tables
        self._folder = uuid.uuid4().hex

    def write(self, name: str, rows: DataFrame, partition_by: str, gather: bool = True) -> DataFrame:
        """Write a table in one folder per value of ``partition_by`` and give it back as written.

        A value with many rows is written by many tasks, into files of a common size. For a column of few
        values, turn ``gather`` off: each task then writes its own rows, and none are moved for it.
        """
        path = f"{self._tables.root}/{self._folder}/{name}"
        (rows.hint("rebalance", partition_by) if gather else rows).write.partitionBy(partition_by).parquet(path)
        types = rows.schema
        return self._tables.spark.read.schema(types).parquet(path).select(*types.names)

    def finish(self) -> None:
        """Let readers see the tables."""
        number = self._tables.latest()[0] + 1
        named = self._tables.spark.createDataFrame([(number, self._folder)], PUBLICATIONS)
        named.coalesce(1).write.mode("append").parquet(f"{self._tables.root}/publications")
