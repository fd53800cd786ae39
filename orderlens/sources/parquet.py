"""Load the order tables from a folder of Parquet files (``<folder>/<table>.parquet``)."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class OrderTables:
    """The five source tables of the sales model."""

    customers: DataFrame
    order_headers: DataFrame
    order_items: DataFrame
    products: DataFrame
    order_payments: DataFrame


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def read_order_tables(spark: SparkSession, folder: str) -> OrderTables:
    return OrderTables(
        customers=read_table(spark, folder, "customers"),
        order_headers=read_table(spark, folder, "order_headers"),
        order_items=read_table(spark, folder, "order_items"),
        products=read_table(spark, folder, "products"),
        order_payments=read_table(spark, folder, "order_payments"),
    )
