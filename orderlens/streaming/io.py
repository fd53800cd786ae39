"""Stream sources and sinks with exactly-once results.

Sources are Spark file streams over Parquet files; each file is taken once
and the offsets live in the query's checkpoint. Sinks:

* append-only outputs use Spark's Parquet file sink, whose commit log makes
  every micro-batch visible exactly once;
* running aggregates are emitted in complete mode through ``foreachBatch``
  into a table partitioned by micro-batch id. A replayed batch overwrites only
  its own partition, and readers take the newest partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import LongType, StructType


def table_stream_path(folder: str, table: str) -> str:
    """Glob matching the table's Parquet file or folder, for use as a stream source."""
    # A one-character class turns the name into a glob; a file stream source
    # then accepts a single file as well as a folder of files.
    return f"{folder.rstrip('/')}/{table}.parque[t]"


def read_stream(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop (restartable from ``checkpoint``)."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def snapshot_writer(path: str, number: str = "batch_id") -> Callable[[DataFrame, int], None]:
    """foreachBatch function storing each complete result under its batch id, in column ``number``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(number, F.lit(batch_id).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(number)
            .parquet(path)
        )

    return write


def read_parquet_or_empty(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Rows of a Parquet folder, or no rows when nothing was ever written there."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        return spark.createDataFrame([], schema)


def read_latest_snapshot(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The newest complete result written by :func:`snapshot_writer`."""
    stored = read_parquet_or_empty(spark, path, schema.add("batch_id", LongType()))
    latest = stored.select(F.max("batch_id")).scalar()
    return stored.where(F.col("batch_id") == latest).drop("batch_id")


def run_complete_aggregate(
    spark: SparkSession, aggregate: DataFrame, out: str, checkpoint: str
) -> DataFrame:
    """Run a streaming aggregate in complete mode; returns its latest result."""
    schema = StructType(aggregate.schema.fields[:])
    writer = aggregate.writeStream.outputMode("complete").foreachBatch(snapshot_writer(out))
    run_available(writer, checkpoint)
    return read_latest_snapshot(spark, out, schema)


def run_append(spark: SparkSession, stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Run an append-only stream into the exactly-once Parquet file sink; returns its rows."""
    writer = stream.writeStream.outputMode("append").format("parquet").option("path", out)
    run_available(writer, checkpoint)
    return spark.read.schema(stream.schema).parquet(out)
