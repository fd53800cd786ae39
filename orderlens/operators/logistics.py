"""Where goods travel and who is slow: sellers before the handover, carriers after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import days_between, round_money
from orderlens.operators.clean_tables import CLEAN_TABLES_SQL, single_versions
from orderlens.sources.parquet import OrderTables


def seller_dispatch_delays(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: dispatched orders, those handed over after the shipping limit, and late deliveries.

    An order is dispatched on its earliest handover to the carrier. It is overdue for a seller if
    that is after the day of the seller's latest shipping limit in the order.
    """
    delivered_late = (F.col("order_status") == "delivered") & (
        F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    )
    dispatched = (
        headers.groupBy("order_id")
        .agg(
            F.min("order_delivered_carrier_date").alias("dispatch_date"),
            F.coalesce(F.bool_or(delivered_late), F.lit(False)).alias("late"),
        )
        .where("dispatch_date is not null")
    )
    limits = items.groupBy("order_id", "seller_id").agg(F.to_date(F.max("shipping_limit_date")).alias("limit_date"))
    overdue = F.col("dispatch_date") > F.col("limit_date")
    return (
        limits.join(dispatched, "order_id")
        .groupBy("seller_id")
        .agg(
            F.count("*").alias("dispatched_orders"),
            F.count_if(overdue).alias("overdue_orders"),
            F.count_if("late").alias("late_orders"),
            F.count_if(overdue & F.col("late")).alias("overdue_late_orders"),
        )
        .withColumn("overdue_share", F.col("overdue_orders") / F.col("dispatched_orders"))
    )


def shipping_lanes(tables: OrderTables, sellers: DataFrame) -> DataFrame:
    """Volume, freight, delivery days and lateness per pair of seller state and customer state.

    Covers item lines whose order, customer and product are known. Lines are summed per order and
    seller before they meet any other table, so an order counts once in each of its lanes.
    """
    clean = single_versions(tables)
    lines = (
        clean.order_items.join(clean.products.select("product_id"), "product_id", "left_semi")
        .groupBy("order_id", "seller_id")
        .agg(F.count("*").alias("lines"), F.sum(F.coalesce("freight_value", F.lit(0))).alias("freight"))
        .join(sellers.select("seller_id", "seller_state"), "seller_id", "left")
        .groupBy("order_id", "seller_state")
        .agg(F.sum("lines").alias("lines"), F.sum("freight").alias("freight"))
    )
    purchased, arrived = F.to_date("order_purchase_timestamp"), F.col("order_delivered_customer_date")
    estimated = F.col("order_estimated_delivery_date")
    delivered = (F.col("order_status") == "delivered") & estimated.isNotNull()
    orders = clean.order_headers.join(clean.customers.select("customer_id", "customer_state"), "customer_id").select(
        "order_id",
        "customer_state",
        # Missing as well when either date is.
        F.when(delivered, days_between(arrived, purchased)).alias("days"),
        (arrived > estimated).alias("late"),
    )
    return (
        lines.join(orders, "order_id")
        .groupBy("seller_state", "customer_state")
        .agg(
            F.sum("lines").alias("item_lines"),
            round_money(F.sum("freight")).alias("freight_total"),
            F.count("days").alias("delivered_orders"),
            F.count_if(F.col("days").isNotNull() & F.col("late")).alias("late_orders"),
            F.avg("days").alias("avg_days_to_deliver"),
        )
    )


SELLER_DISPATCH_DELAYS_SQL = """
WITH dispatched AS (SELECT order_id, min(order_delivered_carrier_date) AS dispatch_date FROM order_headers
                    WHERE order_delivered_carrier_date IS NOT NULL GROUP BY order_id),
     late AS (SELECT DISTINCT order_id FROM order_headers
              WHERE order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date),
     sold AS (SELECT i.seller_id, i.order_id, d.dispatch_date > max(i.shipping_limit_date)::DATE AS overdue,
                     i.order_id IN (SELECT order_id FROM late) AS late
              FROM order_items i JOIN dispatched d ON d.order_id = i.order_id
              GROUP BY i.seller_id, i.order_id, d.dispatch_date)
SELECT seller_id, count(*) AS dispatched_orders, count(*) FILTER (overdue) AS overdue_orders,
       count(*) FILTER (late) AS late_orders, count(*) FILTER (overdue AND late) AS overdue_late_orders,
       count(*) FILTER (overdue) / count(*) AS overdue_share
FROM sold GROUP BY seller_id
"""

SHIPPING_LANES_SQL = f"WITH {CLEAN_TABLES_SQL}" + """
, lines AS (
    SELECT s.seller_state, c.customer_state, i.order_id, i.freight_value,
           o.order_status = 'delivered' AND o.order_purchase_timestamp IS NOT NULL
               AND o.order_delivered_customer_date IS NOT NULL
               AND o.order_estimated_delivery_date IS NOT NULL AS delivered,
           o.order_delivered_customer_date > o.order_estimated_delivery_date AS late,
           date_diff('day', o.order_purchase_timestamp::DATE, o.order_delivered_customer_date) AS days
    FROM clean_items i JOIN clean_orders o ON o.order_id = i.order_id
    JOIN clean_customers c ON c.customer_id = o.customer_id LEFT JOIN sellers s ON s.seller_id = i.seller_id),
lanes AS (SELECT seller_state, customer_state, count(*) AS n, sum(freight_value) AS freight
          FROM lines GROUP BY ALL),
arrivals AS (
    SELECT seller_state, customer_state, count(*) AS n, count(*) FILTER (late) AS late, avg(days) AS days
    FROM (SELECT DISTINCT seller_state, customer_state, order_id, late, days FROM lines WHERE delivered) GROUP BY ALL)
SELECT l.seller_state, l.customer_state, l.n AS item_lines, round(l.freight, 2)::DECIMAL(28,2) AS freight_total,
       coalesce(a.n, 0) AS delivered_orders, coalesce(a.late, 0) AS late_orders, a.days AS avg_days_to_deliver
FROM lanes l LEFT JOIN arrivals a ON a.seller_state IS NOT DISTINCT FROM l.seller_state
                                 AND a.customer_state IS NOT DISTINCT FROM l.customer_state
"""
