"""Declared-schema CSV readers.

Files carry a header line, which is skipped; columns bind by position to the
declared schema, never by header name, and no schema is inferred. Reading is
permissive: a field that does not parse becomes NULL and its row is kept.
An unquoted empty field reads as NULL while a quoted empty field (``""``)
reads as empty text, so NULL and empty strings survive a round trip.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlens.schemas import SOURCE_SCHEMAS
from orderlens.sources.parquet import OrderTables

# Stand-in for a quoted empty field while parsing (a private-use character).
_EMPTY_MARK = "\ue000"

_CSV_NAME = re.compile(r"\.csv(\.(gz|gzip|bz2|deflate|lz4|snappy|zst|zstd))?$", re.IGNORECASE)


def check_csv_path(path: str) -> None:
    """Accept folders, globs and ``*.csv`` files (optionally compressed), in any case."""
    last = path.rstrip("/").rsplit("/", 1)[-1]
    if "." not in last or any(ch in last for ch in "*?[{"):
        return
    if not _CSV_NAME.search(last):
        raise ValueError(f"not a CSV source: {path}")


def read_csv(
    spark: SparkSession, path: str, schema: StructType, multi_line: bool = True
) -> DataFrame:
    """Read headed CSV with ``schema`` bound by position; bad fields become NULL.

    ``multi_line`` allows quoted line breaks inside fields; turn it off for
    large files known to have none, so that Spark can split each file.
    """
    check_csv_path(path)
    raw = (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .option("multiLine", multi_line)
        .option("emptyValue", _EMPTY_MARK)
        .csv(path)
    )
    return raw.select(
        *[
            F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, StringType)
            else F.col(f.name)
            for f in schema.fields
        ]
    )


def read_csv_tables(
    spark: SparkSession,
    folder: str,
    file_names: dict[str, str] | None = None,
    multi_line: bool = True,
) -> OrderTables:
    """The five source tables from ``<folder>/<table>.csv`` (or the given file names)."""
    names = {t: f"{t}.csv" for t in SOURCE_SCHEMAS}
    names.update(file_names or {})
    base = folder.rstrip("/")
    frames = {
        t: read_csv(spark, f"{base}/{names[t]}", s, multi_line)
        for t, s in SOURCE_SCHEMAS.items()
    }
    return OrderTables(**frames)


def source_row_counts(tables: OrderTables) -> DataFrame:
    """One row per source table: table_name and the number of data rows read."""
    out = None
    for name in SOURCE_SCHEMAS:
        counted = getattr(tables, name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        out = counted if out is None else out.unionByName(counted)
    return out


def csv_value_report(
    spark: SparkSession, path: str, schema: StructType, table_name: str, multi_line: bool = True
) -> DataFrame:
    """Per column of a CSV source: rows, missing values and values that do not parse.

    The file is read as text (columns bound by position, header skipped); a
    field is missing when empty and unparsable when present but not castable to
    the declared type. One scan computes every count.
    """
    check_csv_path(path)
    as_text = StructType([StructField(f.name, StringType()) for f in schema.fields])
    text = (
        spark.read.schema(as_text)
        .option("header", True)
        .option("enforceSchema", True)
        .option("multiLine", multi_line)
        .csv(path)
    )
    counts = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(schema.fields):
        value = F.col(f.name)
        counts.append(F.count_if(value.isNull()).alias(f"_missing_{i}"))
        bad = (
            F.lit(False)
            if isinstance(f.dataType, StringType)
            else value.isNotNull() & value.try_cast(f.dataType).isNull()
        )
        counts.append(F.count_if(bad).alias(f"_bad_{i}"))
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(f.name).alias("column_name"),
                F.col("_rows").alias("row_count"),
                F.col(f"_missing_{i}").alias("missing_values"),
                F.col(f"_bad_{i}").alias("unparsable_values"),
            )
            for i, f in enumerate(schema.fields)
        ]
    )
    return text.agg(*counts).select(F.explode(rows).alias("r")).select("r.*")
