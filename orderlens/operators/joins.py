"""The sales base and its compact, per-order form.

The sales base inner-joins customers, order headers, item lines, products and
payments. Items and payments both join on ``order_id``, so an order with ``n``
item rows of known products and ``m`` payment rows totalling ``P`` yields
``n * m`` rows and ``n * P`` of revenue for every matching customer/order row.

Reports only need those products, so :func:`sales_facts` keeps one row per
(customer row, order row) carrying ``n``, ``m`` and ``P`` instead of the
``n * m`` expansion. Summing ``base_revenue = n * P`` or ``base_rows = n * m``
over any grouping of customer or order attributes gives exactly what summing
the sales base would, while every shuffle moves aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.cleaning import fill_null_amounts
from orderlens.sources.parquet import OrderTables

BASE_COLUMNS = [
    "customer_id",
    "customer_unique_id",
    "customer_city",
    "customer_state",
    "order_id",
    "order_purchase_timestamp",
    "product_id",
    "product_category_name",
    "payment_value",
]


def customer_orders(t: OrderTables) -> DataFrame:
    """Customers inner-joined to order headers on ``customer_id`` (stage one of the base)."""
    customers = t.customers.select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state"
    )
    orders = t.order_headers.select("order_id", "customer_id", "order_purchase_timestamp")
    return customers.join(orders, "customer_id")


def item_products(t: OrderTables) -> DataFrame:
    """Item lines of known products, with the product category.

    One best-selling product may hold a large share of lines; adaptive
    execution splits that skewed join partition, or broadcasts the product
    table when its measured size allows.
    """
    items = t.order_items.select("order_id", "product_id")
    products = t.products.select("product_id", "product_category_name")
    return items.join(products, "product_id")


def sales_base(t: OrderTables) -> DataFrame:
    """The denormalised sales table, one row per (customer, order, item, payment) match.

    NULL payment amounts count as 0. Nothing is deduplicated: repeated rows and
    keys multiply matches, exactly as inner joins do.
    """
    payments = fill_null_amounts(t.order_payments).select("order_id", "payment_value")
    # Both order_id joins share one hash partitioning, so the widened rows are
    # never shuffled a second time.
    return (
        customer_orders(t)
        .join(item_products(t), "order_id")
        .join(payments, "order_id")
        .select(*BASE_COLUMNS)
    )


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: payment rows ``payment_rows`` and filled amount total ``paid_total``."""
    return fill_null_amounts(payments).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum("payment_value").alias("paid_total"),
    )


def order_item_lines(t: OrderTables, by_category: bool = False) -> DataFrame:
    """Per order (and category): item rows of known products, ``item_lines``."""
    keys = ["order_id", "product_category_name"] if by_category else ["order_id"]
    return item_products(t).groupBy(*keys).agg(F.count(F.lit(1)).alias("item_lines"))


def sales_facts(t: OrderTables, by_category: bool = False) -> DataFrame:
    """Compact sales base: one row per customer/order match (and category).

    Columns: customer and order attributes of the base, ``item_lines`` (n),
    ``payment_rows`` (m), ``paid_total`` (P), ``base_revenue`` (n * P) and
    ``base_rows`` (n * m). Orders without known items or without payments
    vanish, as in the base.
    """
    facts = (
        customer_orders(t)
        .join(order_item_lines(t, by_category), "order_id")
        .join(order_payment_totals(t.order_payments), "order_id")
    )
    return facts.withColumn(
        "base_revenue", F.col("item_lines") * F.col("paid_total")
    ).withColumn("base_rows", F.col("item_lines") * F.col("payment_rows"))


def join_row_audit(t: OrderTables) -> DataFrame:
    """Row counts after each join stage of the sales base (stage, row_count).

    Each count multiplies per-key counts instead of materialising the joined
    rows, so the audit costs a few aggregations even when the base is huge.
    """
    cust_keys = t.customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("c"))
    order_keys = t.order_headers.groupBy("customer_id", "order_id").agg(
        F.count(F.lit(1)).alias("o")
    )
    # Rows of customers x orders per order_id.
    per_order = (
        order_keys.join(cust_keys, "customer_id")
        .groupBy("order_id")
        .agg(F.sum(F.col("o") * F.col("c")).alias("co"))
    )
    items = t.order_items.groupBy("order_id").agg(F.count(F.lit(1)).alias("i"))
    known = order_item_lines(t).withColumnRenamed("item_lines", "k")
    pays = t.order_payments.groupBy("order_id").agg(F.count(F.lit(1)).alias("p"))
    staged = (
        per_order.join(items, "order_id", "left")
        .join(known, "order_id", "left")
        .join(pays, "order_id", "left")
        .na.fill(0, ["i", "k", "p"])
    )
    totals = staged.agg(
        F.sum("co").alias("with_orders"),
        F.sum(F.col("co") * F.col("i")).alias("with_items"),
        F.sum(F.col("co") * F.col("k")).alias("with_products"),
        F.sum(F.col("co") * F.col("k") * F.col("p")).alias("with_payments"),
    ).na.fill(0)
    customers = t.customers.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit("customers").alias("stage"), F.col("row_count").cast("bigint")
    )
    stages = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(s).alias("stage"), F.col(s).cast("bigint").alias("row_count"))
                    for s in ("with_orders", "with_items", "with_products", "with_payments")
                ]
            )
        ).alias("s")
    ).select("s.*")
    return customers.unionByName(stages)


SALES_BASE_SQL = """
SELECT c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
       o.order_id, o.order_purchase_timestamp, i.product_id, p.product_category_name,
       coalesce(pay.payment_value, 0)::DECIMAL(20,5) AS payment_value
FROM customers c
JOIN order_headers o ON c.customer_id = o.customer_id
JOIN order_items i ON o.order_id = i.order_id
JOIN products p ON i.product_id = p.product_id
JOIN order_payments pay ON o.order_id = pay.order_id
"""

JOIN_ROW_AUDIT_SQL = """
SELECT 'customers' AS stage, (SELECT count(*) FROM customers)::BIGINT AS row_count
UNION ALL
SELECT 'with_orders', (SELECT count(*) FROM customers c
    JOIN order_headers o ON c.customer_id = o.customer_id)::BIGINT
UNION ALL
SELECT 'with_items', (SELECT count(*) FROM customers c
    JOIN order_headers o ON c.customer_id = o.customer_id
    JOIN order_items i ON o.order_id = i.order_id)::BIGINT
UNION ALL
SELECT 'with_products', (SELECT count(*) FROM customers c
    JOIN order_headers o ON c.customer_id = o.customer_id
    JOIN order_items i ON o.order_id = i.order_id
    JOIN products p ON i.product_id = p.product_id)::BIGINT
UNION ALL
SELECT 'with_payments', (SELECT count(*) FROM customers c
    JOIN order_headers o ON c.customer_id = o.customer_id
    JOIN order_items i ON o.order_id = i.order_id
    JOIN products p ON i.product_id = p.product_id
    JOIN order_payments pay ON o.order_id = pay.order_id)::BIGINT
"""
