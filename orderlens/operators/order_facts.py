"""Tables that reports and dashboards read without further joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.functions import days_between, month_start, round_money
from orderlens.operators.clean_tables import CLEAN_TABLES_SQL, single_versions
from orderlens.sources.parquet import OrderTables

TOTAL = "decimal(30,5)"


def order_facts(tables: OrderTables) -> DataFrame:
    """One row per order of a known customer, with its customer, item, payment and delivery facts.

    Repeated rows and outdated order rows are left out first, and so are items of unknown
    products. Amounts are exact; missing ones count as 0. ``delay_in_days`` is negative for an early delivery
    and missing unless the order is delivered and has both dates.
    """
    clean = single_versions(tables)
    items = (
        clean.order_items.join(clean.products.select("product_id"), "product_id", "left_semi")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_lines"),
            F.sum("price").alias("item_sales"),
            F.sum("freight_value").alias("freight_total"),
        )
    )
    payments = clean.order_payments.groupBy("order_id").agg(
        F.count("*").alias("payments"), F.sum("payment_value").alias("paid_total")
    )
    people = clean.customers.select("customer_id", "customer_unique_id", "customer_city", "customer_state")
    delivered = F.col("order_status") == "delivered"
    delay = days_between(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date"))
    return (
        clean.order_headers.join(people, "customer_id")
        .join(items, "order_id", "left")
        .join(payments, "order_id", "left")
        .select(
            "order_id",
            "order_status",
            "order_purchase_timestamp",
            month_start(F.col("order_purchase_timestamp")).alias("purchase_month"),
            "customer_unique_id",
            "customer_city",
            "customer_state",
            *(F.coalesce(name, F.lit(0)).cast("long").alias(name) for name in ("item_lines", "payments")),
            *(
                F.coalesce(name, F.lit(0)).cast(TOTAL).alias(name)
                for name in ("item_sales", "freight_total", "paid_total")
            ),
            F.when(delivered, delay).alias("delay_in_days"),
        )
    )


def sales_cube(tables: OrderTables) -> DataFrame:
    """Item sales by purchase month, customer state and category, with all subtotals.

    Covers item lines whose order, customer and product are known. A column that a row sums over
    is NULL and flagged in ``all_months``, ``all_states`` or ``all_categories``.

    An order has one month and one state but may have several categories. Marking one of its categories
    as first makes the number of distinct orders a sum at every level, so that only the finest
    cells are expanded into subtotals.
    """
    clean = single_versions(tables)
    per_category = (
        clean.order_items.join(clean.products.select("product_id", "product_category_name"), "product_id")
        .groupBy("order_id", "product_category_name")
        .agg(F.count("*").alias("lines"), F.sum("price").alias("sales"))
    )
    placed = clean.order_headers.join(clean.customers.select("customer_id", "customer_state"), "customer_id").select(
        "order_id", "customer_state", month_start(F.col("order_purchase_timestamp")).alias("month")
    )
    first = F.row_number().over(Window.partitionBy("order_id").orderBy("product_category_name")) == 1
    dimensions = ["month", "customer_state", "product_category_name"]
    cells = (
        per_category.withColumn("first", first.cast("long"))
        .join(placed, "order_id")
        .groupBy(*dimensions)
        .agg(
            F.sum("lines").alias("lines"),
            F.sum("sales").alias("sales"),
            F.count("*").alias("category_orders"),
            F.sum("first").alias("first_orders"),
        )
    )
    flags = [
        F.grouping(name).cast("boolean").alias(flag)
        for name, flag in zip(dimensions, ("all_months", "all_states", "all_categories"), strict=True)
    ]
    return (
        cells.cube(*dimensions)
        .agg(
            *flags,
            F.sum("lines").alias("item_lines"),
            F.sum("category_orders").alias("category_orders"),
            F.sum("first_orders").alias("first_orders"),
            round_money(F.coalesce(F.sum("sales"), F.lit(0))).alias("item_sales"),
        )
        # Without any line there is no grand total either.
        .where("item_lines > 0")
        .select(
            *dimensions,
            "all_months",
            "all_states",
            "all_categories",
            "item_lines",
            F.when(F.col("all_categories"), F.col("first_orders")).otherwise(F.col("category_orders")).alias("orders"),
            "item_sales",
        )
    )


ORDER_FACTS_SQL = f"WITH {CLEAN_TABLES_SQL}" + """
SELECT o.order_id, o.order_status, o.order_purchase_timestamp,
       CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS purchase_month,
       c.customer_unique_id, c.customer_city, c.customer_state,
       coalesce(i.n, 0) AS item_lines, coalesce(p.n, 0) AS payments,
       coalesce(i.sales, 0)::DECIMAL(30,5) AS item_sales, coalesce(i.freight, 0)::DECIMAL(30,5) AS freight_total,
       coalesce(p.paid, 0)::DECIMAL(30,5) AS paid_total,
       CASE WHEN o.order_status = 'delivered'
            THEN date_diff('day', o.order_estimated_delivery_date, o.order_delivered_customer_date) END AS delay_in_days
FROM clean_orders o JOIN clean_customers c ON c.customer_id = o.customer_id
LEFT JOIN (SELECT order_id, count(*) AS n, sum(price) AS sales, sum(freight_value) AS freight
           FROM clean_items GROUP BY order_id) i ON i.order_id = o.order_id
LEFT JOIN (SELECT order_id, count(*) AS n, sum(payment_value) AS paid
           FROM clean_payments GROUP BY order_id) p ON p.order_id = o.order_id
"""

SALES_CUBE_SQL = f"WITH {CLEAN_TABLES_SQL}" + """
, lines AS (
    SELECT CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month, c.customer_state,
           p.product_category_name, i.order_id, i.price
    FROM clean_items i JOIN clean_orders o ON o.order_id = i.order_id
    JOIN clean_customers c ON c.customer_id = o.customer_id JOIN clean_products p ON p.product_id = i.product_id)
SELECT month, customer_state, product_category_name, grouping(month) = 1 AS all_months,
       grouping(customer_state) = 1 AS all_states, grouping(product_category_name) = 1 AS all_categories,
       count(*) AS item_lines, count(DISTINCT order_id) AS orders,
       round(coalesce(sum(price), 0), 2)::DECIMAL(28,2) AS item_sales
FROM lines GROUP BY CUBE (month, customer_state, product_category_name) HAVING count(*) > 0
"""
