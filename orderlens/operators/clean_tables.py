"""From exported tables to clean ones: one version of each row, and no dangling references.

Exports repeat rows, hold several snapshots of an order and refer to rows that were never
exported. ``single_versions`` settles the first two; the ``judged_*`` functions then give each row an
``outcome``: ``published``, or the reason why it is set aside.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.sources.parquet import OrderTables

PUBLISHED = "published"


def single_versions(tables: OrderTables) -> OrderTables:
    """Each table without repeated rows, and with the most advanced row of every order.

    Items and payments are dealt by order, as they are joined to orders next; the same deal brings copies together.
    """
    return OrderTables(
        customers=tables.customers.distinct(),
        order_headers=latest_order_rows(tables.order_headers),
        order_items=tables.order_items.repartition("order_id").distinct(),
        products=tables.products.distinct(),
        order_payments=tables.order_payments.repartition("order_id").distinct(),
    )


def latest_order_rows(headers: DataFrame) -> DataFrame:
    """One row per ``order_id``: the latest delivered, handed over, approved, purchased and estimated, in this order.

    A missing date is the earliest. Rows that agree in all dates are told apart by the smallest status,
    then customer.
    """
    progress = [
        "order_delivered_customer_date",
        "order_delivered_carrier_date",
        "order_approved_at",
        "order_purchase_timestamp",
        "order_estimated_delivery_date",
    ]
    latest = Window.partitionBy("order_id").orderBy(
        *(F.col(name).desc_nulls_last() for name in progress), "order_status", "customer_id"
    )
    return headers.withColumn("version", F.row_number().over(latest)).where("version = 1").drop("version")


def judged_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """``orders`` with their ``outcome``; one whose customer is unknown is set aside."""
    known = _known(orders, customers, "customer_id")
    return _judge(known, {"unknown_customer": "customer_id"})


def judged_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """``items`` with their ``outcome``, given the orders that are published; missing freight becomes 0."""
    known = _known(_known(items, orders, "order_id"), products, "product_id")
    judged = _judge(known, {"unknown_order": "order_id", "unknown_product": "product_id"})
    return _fill_published(judged, "freight_value")


def judged_payments(payments: DataFrame, orders: DataFrame) -> DataFrame:
    """``payments`` with their ``outcome``, given the orders that are published; missing amounts become 0."""
    judged = _judge(_known(payments, orders, "order_id"), {"unknown_order": "order_id"})
    return _fill_published(judged, "payment_value")


def _known(rows: DataFrame, referenced: DataFrame, key: str) -> DataFrame:
    """Mark in ``known_<key>`` the rows whose ``key`` occurs in ``referenced``."""
    ids = referenced.select(key).distinct().withColumn(f"known_{key}", F.lit(True))
    return rows.join(ids, key, "left").select(*rows.columns, f"known_{key}")


def _judge(rows: DataFrame, reasons: dict[str, str]) -> DataFrame:
    outcome: Column = F.lit(PUBLISHED)
    for reason, key in reversed(reasons.items()):
        outcome = F.when(F.col(f"known_{key}").isNull(), reason).otherwise(outcome)
    return rows.withColumn("outcome", outcome).drop(*(f"known_{key}" for key in reasons.values()))


def _fill_published(rows: DataFrame, amount: str) -> DataFrame:
    """Set a missing ``amount`` to 0. Rows that are set aside stay as they came."""
    missing = F.col(amount).isNull() & (F.col("outcome") == PUBLISHED)
    zero = F.lit(0).cast(rows.schema[amount].dataType)
    return rows.withColumn(amount, F.when(missing, zero).otherwise(F.col(amount)))


#: The clean tables as common table expressions, for statements that start from them.
CLEAN_TABLES_SQL = """
clean_customers AS (SELECT DISTINCT * FROM customers),
clean_products AS (SELECT DISTINCT * FROM products),
order_versions AS (
    SELECT *, row_number() OVER (
        PARTITION BY order_id
        ORDER BY order_delivered_customer_date DESC NULLS LAST, order_delivered_carrier_date DESC NULLS LAST,
                 order_approved_at DESC NULLS LAST, order_purchase_timestamp DESC NULLS LAST,
                 order_estimated_delivery_date DESC NULLS LAST, order_status, customer_id) AS version
    FROM order_headers),
clean_orders AS (
    SELECT * EXCLUDE version FROM order_versions
    WHERE version = 1 AND customer_id IN (SELECT customer_id FROM clean_customers)),
clean_items AS (
    SELECT DISTINCT * REPLACE (coalesce(freight_value, 0) AS freight_value) FROM order_items
    WHERE order_id IN (SELECT order_id FROM clean_orders)
      AND product_id IN (SELECT product_id FROM clean_products)),
clean_payments AS (
    SELECT DISTINCT * REPLACE (coalesce(payment_value, 0) AS payment_value) FROM order_payments
    WHERE order_id IN (SELECT order_id FROM clean_orders))
"""
