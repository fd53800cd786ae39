"""Named streaming queries: each streams a table file from ``folder`` to completion.

State, offsets and outputs live in a fresh folder under the session's shared
checkpoint folder; the returned DataFrame reads the committed output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import items, landing, paid, quality, reports
from orderlens.schemas import ORDER_HEADERS, ORDER_ITEMS, ORDER_PAYMENTS, PAYMENT_LANDING
from orderlens.session import work_path
from orderlens.sources.parquet import read_order_tables, read_table
from orderlens.streaming import jobs, matching
from orderlens.streaming.io import read_stream, table_stream_path


def _stream(spark: SparkSession, folder: str, table: str, schema) -> DataFrame:
    return read_stream(spark, table_stream_path(folder, table), schema)


def _paths(spark: SparkSession, job: str) -> tuple[str, str]:
    root = work_path(spark, job)
    return f"{root}/output", f"{root}/checkpoint"


def stream_payment_type_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Running payment rows and exact total per payment type over the payment stream."""
    payments = _stream(spark, folder, "order_payments", ORDER_PAYMENTS)
    return jobs.payment_type_counts(spark, payments, *_paths(spark, "stream_payment_type_counts"))


def stream_paid_revenue_by_state(spark: SparkSession, folder: str) -> DataFrame:
    """Running money paid per state; each payment key counts once however often it arrives."""
    payments = _stream(spark, folder, "order_payments", ORDER_PAYMENTS)
    return jobs.paid_revenue_by_state(
        spark,
        payments,
        read_order_tables(spark, folder),
        *_paths(spark, "stream_paid_revenue_by_state"),
    )


def stream_category_item_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Running item lines and price totals per category as item lines stream in."""
    items = _stream(spark, folder, "order_items", ORDER_ITEMS)
    return jobs.category_item_sales(
        spark, items, read_table(spark, folder, "products"), *_paths(spark, "stream_category_item_sales")
    )


def hourly_order_volume_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders per purchase hour from the order header stream."""
    orders = _stream(spark, folder, "order_headers", ORDER_HEADERS)
    return jobs.hourly_order_volume(spark, orders, *_paths(spark, "hourly_order_volume_stream"))


def stream_delayed_order_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per arriving late delivered order row, exactly once across restarts."""
    orders = _stream(spark, folder, "order_headers", ORDER_HEADERS)
    return jobs.delayed_order_alerts(spark, orders, *_paths(spark, "stream_delayed_order_alerts"))


def stream_order_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Each order id of the header stream passed through once."""
    orders = _stream(spark, folder, "order_headers", ORDER_HEADERS)
    return jobs.order_dedup(spark, orders, *_paths(spark, "stream_order_dedup"))


def stream_daily_revenue_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Money paid per purchase day, emitted once the watermark closes the day."""
    payments = _stream(spark, folder, "order_payments", ORDER_PAYMENTS)
    return jobs.daily_revenue_watermarked(
        spark,
        payments,
        read_table(spark, folder, "order_headers"),
        *_paths(spark, "stream_daily_revenue_watermarked"),
    )


def stream_landing_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Landed payment lines validated into a typed table and a quarantine; returns the typed rows."""
    landing = _stream(spark, folder, "payment_landing", PAYMENT_LANDING)
    return jobs.landing_ingest(spark, landing, *_paths(spark, "stream_landing_ingest"))


def stream_payment_order_match(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment with its order while both stream in, whichever comes first."""
    payments = _stream(spark, folder, "order_payments", ORDER_PAYMENTS)
    orders = _stream(spark, folder, "order_headers", ORDER_HEADERS)
    return matching.payment_order_match(spark, payments, orders, *_paths(spark, "stream_payment_order_match"))


def stream_overdue_order_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Open alerts for orders past their estimated date, from the order header stream."""
    orders = _stream(spark, folder, "order_headers", ORDER_HEADERS)
    return matching.overdue_order_alerts(spark, orders, *_paths(spark, "stream_overdue_order_alerts"))


# Final results of the streams equal these batch answers.
STREAM_PAYMENT_TYPE_COUNTS_SQL = quality.PAYMENT_METHOD_SUMMARY_SQL
STREAM_PAID_REVENUE_BY_STATE_SQL = paid.PAID_REVENUE_BY_STATE_SQL
STREAM_CATEGORY_ITEM_SALES_SQL = items.CATEGORY_SALES_FROM_PRICES_SQL
STREAM_DELAYED_ORDER_ALERTS_SQL = reports.DELAYED_ORDERS_SQL

HOURLY_ORDER_VOLUME_SQL = """
SELECT date_trunc('hour', order_purchase_timestamp) AS window_start,
       count(DISTINCT order_id)::BIGINT AS orders
FROM order_headers WHERE order_purchase_timestamp IS NOT NULL GROUP BY 1
"""

STREAM_LANDING_INGEST_SQL = (
    "SELECT source_file, line_no, order_id, payment_sequential, payment_type, "
    "payment_installments, payment_value FROM ("
    + landing.PAYMENT_LANDING_VALIDATION_SQL
    + ") v WHERE is_valid"
)
