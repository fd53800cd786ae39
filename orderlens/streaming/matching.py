"""Streams that keep rows of one order waiting for others: payments and orders, estimates and deliveries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.operators.cleaning import fill_null_amounts
from orderlens.streaming.io import read_parquet_or_empty, run_append, run_available, snapshot_writer

WAITING = StructType().add("order_id", "string").add("due_date", "date").add("batch_id", "long")
CLOCK = StructType().add("today", "date").add("batch_id", "long")


def payment_order_match(spark: SparkSession, payments: DataFrame, orders: DataFrame, out: str, ckpt: str) -> DataFrame:
    """Each payment with its order, whichever comes first, as soon as both are there.

    Both inputs are streams. A payment counts once however often it arrives, and gives a row for every
    different customer and purchase time that its order's rows name. The state holds all payments and
    orders seen, as an order header may come any time later; it grows with their number.
    """
    paid = (
        fill_null_amounts(payments)
        .select("order_id", "payment_sequential", "payment_type", "payment_value")
        .dropDuplicates(["order_id", "payment_sequential"])
    )
    bought = ["order_id", "customer_id", "order_purchase_timestamp"]
    matched = paid.join(orders.select(*bought).dropDuplicates(bought), "order_id")
    return run_append(spark, matched, out, ckpt)


def overdue_order_alerts(spark: SparkSession, orders: DataFrame, out: str, ckpt: str) -> DataFrame:
    """Orders that are past their estimated date and neither delivered nor canceled, as of the latest purchase.

    Orders that still wait for their delivery are carried from one batch to the next under ``waiting``, so an
    alert opens once a purchase of any order is later than the latest estimate; a delivery, a cancellation or
    a later estimate closes it. Each change is written once, under ``changes``.
    The clock is the latest purchase date, so the result depends on the rows alone, not on when they are read.
    """
    settled = F.col("order_delivered_customer_date").isNotNull() | F.col("order_status").isin("delivered", "canceled")
    latest = orders.groupBy("order_id").agg(
        F.max("order_estimated_delivery_date").alias("due_date"),
        F.bool_or(F.coalesce(settled, F.lit(False))).alias("settled"),
        F.max(F.to_date("order_purchase_timestamp")).alias("purchased"),
    )
    run_available(latest.writeStream.outputMode("update").foreachBatch(_alert_writer(out)), f"{ckpt}/alerts")
    _, today, waiting = _as_of(spark, out)
    return _overdue(waiting, today).withColumn("days_overdue", F.datediff(F.lit(today).cast("date"), "due_date"))


def _as_of(spark: SparkSession, out: str, before: int | None = None) -> tuple[int, dt.date | None, DataFrame]:
    """The newest finished batch (older than ``before``), its clock and the orders that waited after it."""
    clock = read_parquet_or_empty(spark, f"{out}/clock", CLOCK)
    finished = clock if before is None else clock.where(F.col("batch_id") < before)
    newest = finished.orderBy(F.desc("batch_id")).first()
    number, today = (newest.batch_id, newest.today) if newest else (-1, None)
    waiting = read_parquet_or_empty(spark, f"{out}/waiting", WAITING)
    return number, today, waiting.where(F.col("batch_id") == number).drop("batch_id")


def _overdue(waiting: DataFrame, today: dt.date | None) -> DataFrame:
    return waiting.where(F.col("due_date") < F.lit(today).cast("date"))


def _alert_writer(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function that follows the orders a batch has news of. A replayed batch overwrites its own rows."""

    def follow(batch: DataFrame, batch_id: int) -> None:
        spark, news = batch.sparkSession, batch.persist()
        _, before, waited = _as_of(spark, out, batch_id)
        today = max(filter(None, [before, news.agg(F.max("purchased")).first()[0]]), default=None)
        told = news.select(F.col("order_id").alias("told"))
        still = waited.join(told, F.col("order_id").eqNullSafe(F.col("told")), "left_anti")
        due = news.where("not settled and due_date is not null").select("order_id", "due_date")
        snapshot_writer(f"{out}/waiting")(still.unionByName(due), batch_id)
        news.unpersist()

        stored = read_parquet_or_empty(spark, f"{out}/waiting", WAITING).where(F.col("batch_id") == batch_id)
        was = _overdue(waited, before).select(F.col("order_id").alias("was_id"), F.col("due_date").alias("was_due"))
        both = _overdue(stored, today).join(was, F.col("order_id").eqNullSafe(F.col("was_id")), "full")
        changes = both.where(~F.col("due_date").eqNullSafe(F.col("was_due"))).select(
            F.coalesce("order_id", "was_id").alias("order_id"),
            F.coalesce("due_date", "was_due").alias("due_date"),
            F.col("due_date").isNotNull().alias("is_open"),
        )
        snapshot_writer(f"{out}/changes", "change")(changes, batch_id)
        # Last, as it marks the batch as finished.
        snapshot_writer(f"{out}/clock")(spark.createDataFrame([(today,)], "today date"), batch_id)

    return follow


PAYMENT_ORDER_MATCH_SQL = """
SELECT DISTINCT p.order_id, p.payment_sequential, p.payment_type, coalesce(p.payment_value, 0) AS payment_value,
       o.customer_id, o.order_purchase_timestamp
FROM order_payments p JOIN order_headers o ON o.order_id = p.order_id
"""

OVERDUE_ORDER_ALERTS_SQL = """
WITH clock AS (SELECT max(CAST(order_purchase_timestamp AS DATE)) AS today FROM order_headers),
     latest AS (SELECT order_id, max(order_estimated_delivery_date) AS due_date,
                       bool_or(order_delivered_customer_date IS NOT NULL
                               OR order_status IN ('delivered', 'canceled')) AS settled
                FROM order_headers GROUP BY order_id)
SELECT order_id, due_date, date_diff('day', due_date, today)::INTEGER AS days_overdue
FROM latest, clock WHERE NOT settled AND due_date < today
"""
