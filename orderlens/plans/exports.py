"""Sink round trips: a report as CSV and the sales base as partitioned Parquet.

Outputs go to a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators import joins, reports
from orderlens.session import work_path
from orderlens.sources.parquet import read_order_tables
from orderlens.sources.sinks import (
    read_csv_report,
    read_partitioned_parquet,
    write_csv_report,
    write_partitioned_parquet,
)


def csv_report_sink(spark: SparkSession, folder: str) -> DataFrame:
    """Write revenue by state as headed CSV twice to one folder and read it back."""
    report = reports.revenue_by_state(read_order_tables(spark, folder))
    target = work_path(spark, "csv_report_sink")
    write_csv_report(report, target)
    write_csv_report(report, target)
    return read_csv_report(spark, target, report.schema)


def report_parquet_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write the sales base as Parquet partitioned by state; rows per state read back."""
    base = joins.sales_base(read_order_tables(spark, folder))
    target = work_path(spark, "report_parquet_export")
    write_partitioned_parquet(base, target, ["customer_state"])
    back = read_partitioned_parquet(spark, target, base.schema)
    return back.groupBy("customer_state").agg(F.count(F.lit(1)).alias("row_count"))


CSV_REPORT_SINK_SQL = reports.REVENUE_BY_STATE_SQL

REPORT_PARQUET_EXPORT_SQL = (
    "SELECT customer_state, count(*)::BIGINT AS row_count FROM ("
    + joins.SALES_BASE_SQL
    + ") b GROUP BY customer_state"
)
