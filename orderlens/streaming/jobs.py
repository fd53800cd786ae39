"""Streaming versions of the order reports.

Each job reads its input as a file stream, keeps its state in the checkpoint
folder, and can be stopped and restarted at any point: offsets, state and
sink commits are recovered together, so no row is lost or counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from orderlens.functions import round_money
from orderlens.operators.cleaning import fill_null_amounts
from orderlens.operators.landing import validate_landing
from orderlens.operators.paid import order_links
from orderlens.operators.reports import delayed_orders
from orderlens.session import materialize
from orderlens.sources.parquet import OrderTables
from orderlens.streaming.io import (
    read_parquet_or_empty,
    run_append,
    run_available,
    run_complete_aggregate,
)

PAYMENT_KEY = ["order_id", "payment_sequential"]


def payment_type_counts(spark: SparkSession, payments: DataFrame, out: str, ckpt: str) -> DataFrame:
    """Running payment rows and exact total per payment type (NULL amounts as 0)."""
    agg = (
        fill_null_amounts(payments)
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("payment_count"),
            F.sum("payment_value").cast("decimal(30,5)").alias("payment_total"),
        )
    )
    return run_complete_aggregate(spark, agg, out, ckpt)


def paid_revenue_by_state(
    spark: SparkSession, payments: DataFrame, tables: OrderTables, out: str, ckpt: str
) -> DataFrame:
    """Running money paid per state; each payment key counts once however often it arrives.

    The stream is deduplicated on the payment key (state kept in the
    checkpoint), then joined to the (order, state) links, which are
    materialised once so a micro-batch only scans them.
    """
    links = materialize(
        order_links(tables, {"customer_state": F.col("customer_state")}), "stream_state_links"
    )
    agg = (
        fill_null_amounts(payments)
        .dropDuplicates(PAYMENT_KEY)
        .select("order_id", "payment_value")
        .join(links, "order_id")
        .groupBy("customer_state")
        .agg(round_money(F.sum("payment_value")).alias("revenue"))
    )
    return run_complete_aggregate(spark, agg, out, ckpt)


def category_item_sales(
    spark: SparkSession, items: DataFrame, products: DataFrame, out: str, ckpt: str
) -> DataFrame:
    """Running item lines and price totals per category; a line counts once."""
    agg = (
        items.dropDuplicates(["order_id", "order_item_id"])
        .select("product_id", "price")
        .join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("item_lines"),
            round_money(F.coalesce(F.sum("price"), F.lit(0))).alias("item_sales"),
        )
    )
    return run_complete_aggregate(spark, agg, out, ckpt)


def hourly_order_volume(spark: SparkSession, orders: DataFrame, out: str, ckpt: str) -> DataFrame:
    """Distinct orders per purchase hour, with no row discarded as late."""
    hours = (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select(
            "order_id",
            F.window("order_purchase_timestamp", "1 hour").start.alias("window_start"),
        )
        .dropDuplicates(["order_id", "window_start"])
    )
    agg = hours.groupBy("window_start").agg(F.count(F.lit(1)).alias("orders"))
    return run_complete_aggregate(spark, agg, out, ckpt)


def delayed_order_alerts(spark: SparkSession, orders: DataFrame, out: str, ckpt: str) -> DataFrame:
    """One alert per arriving late delivered order row (append-only, exactly once)."""
    return run_append(spark, delayed_orders(orders), out, ckpt)


def order_dedup(spark: SparkSession, orders: DataFrame, out: str, ckpt: str) -> DataFrame:
    """Each order id passes once; ids seen before a restart stay in the checkpoint state."""
    return run_append(spark, orders.dropDuplicates(["order_id"]), out, ckpt)


def daily_revenue_watermarked(
    spark: SparkSession,
    payments: DataFrame,
    orders: DataFrame,
    out: str,
    ckpt: str,
    lateness: str = "3 days",
) -> DataFrame:
    """Money paid per purchase day, emitted once a day can no longer receive late payments.

    Payments take their event time from the order's earliest purchase time; a day is
    closed when the watermark (latest purchase time seen minus ``lateness``)
    passes its end, and later payments for it are dropped. Repeated payment
    keys inside the watermark count once.
    """
    # Purchase times have no zone. Windows are cut in UTC, so the times are taken as UTC
    # here and turned back into dates below, whatever the session's zone.
    zone = spark.conf.get("spark.sql.session.timeZone")
    bought = F.min("order_purchase_timestamp").cast("timestamp")
    purchase = materialize(
        orders.groupBy("order_id").agg(F.from_utc_timestamp(bought, zone).alias("purchased_at")),
        "stream_purchase_times",
    )
    timed = (
        fill_null_amounts(payments)
        .select("order_id", "payment_sequential", "payment_value")
        .join(purchase, "order_id")
        .where(F.col("purchased_at").isNotNull())
        .withWatermark("purchased_at", lateness)
        .dropDuplicatesWithinWatermark(PAYMENT_KEY)
    )
    days = (
        timed.groupBy(F.window("purchased_at", "1 day").alias("day"))
        .agg(round_money(F.sum("payment_value")).alias("revenue"))
        .select(F.to_date(F.to_utc_timestamp("day.start", zone)).alias("purchase_day"), "revenue")
    )
    return run_append(spark, days, out, ckpt)


def landing_ingest(spark: SparkSession, landing: DataFrame, out: str, ckpt: str) -> DataFrame:
    """Validate landed lines; valid payments and quarantined lines go to two tables.

    Each micro-batch writes its own partition of both tables, so a replay after
    a restart overwrites what it wrote before. Returns the typed payments.
    """
    judged = validate_landing(landing)
    payments_path, quarantine_path = f"{out}/payments", f"{out}/quarantine"
    payment_cols = [
        "source_file",
        "line_no",
        "order_id",
        "payment_sequential",
        "payment_type",
        "payment_installments",
        "payment_value",
    ]

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).persist()
        for path, rows in (
            (payments_path, batch.where("is_valid").select(*payment_cols, "batch_id")),
            (quarantine_path, batch.where(~F.col("is_valid"))),
        ):
            (
                rows.write.mode("overwrite")
                .option("partitionOverwriteMode", "dynamic")
                .partitionBy("batch_id")
                .parquet(path)
            )
        batch.unpersist()

    run_available(judged.writeStream.foreachBatch(write), ckpt)
    schema = judged.select(*payment_cols).schema
    return read_parquet_or_empty(spark, payments_path, schema.add("batch_id", LongType())).drop(
        "batch_id"
    )
