"""Delivery performance: late orders by state, month, category and seller.

An order counts as delivered when one of its header rows has status exactly
``delivered`` and both the delivered and estimated dates; it is late when any
such row has the delivered date after the estimate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import days_between, month_start
from orderlens.operators.reports import delayed_orders


def delayed_orders_by_state(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per state: distinct late orders, mean and largest delay over joined rows."""
    late = delayed_orders(orders).distinct()
    joined = late.join(customers.distinct(), "customer_id")
    return joined.groupBy("customer_state").agg(
        F.count_distinct("order_id").alias("delayed_orders"),
        F.avg("delay_in_days").alias("avg_delay_days"),
        F.max("delay_in_days").alias("max_delay_days"),
    )


def delivery_performance_by_month(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered rows, late rows, late share, mean days to deliver."""
    delivered = orders.distinct().where(
        (F.col("order_status") == "delivered")
        & F.col("order_purchase_timestamp").isNotNull()
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_estimated_delivery_date").isNotNull()
    )
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return (
        delivered.groupBy(month_start(F.col("order_purchase_timestamp")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("delivered_rows"),
            F.count_if(late).alias("late_rows"),
            F.avg(
                days_between(
                    F.col("order_delivered_customer_date"),
                    F.to_date(F.col("order_purchase_timestamp")),
                )
            ).alias("avg_days_to_deliver"),
        )
        .select(
            "month",
            "delivered_rows",
            "late_rows",
            (F.col("late_rows") / F.col("delivered_rows")).alias("late_share"),
            "avg_days_to_deliver",
        )
        .orderBy("month")
    )


def delivered_order_flags(orders: DataFrame) -> DataFrame:
    """One row per delivered order id with ``late`` true when any qualifying row was late."""
    return (
        orders.where(
            (F.col("order_status") == "delivered")
            & F.col("order_delivered_customer_date").isNotNull()
            & F.col("order_estimated_delivery_date").isNotNull()
        )
        .groupBy("order_id")
        .agg(
            F.max(
                F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
            ).alias("late")
        )
    )


def _late_share(memberships: DataFrame, key: str, orders: DataFrame) -> DataFrame:
    return (
        memberships.join(delivered_order_flags(orders), "order_id")
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if(F.col("late")).alias("late_orders"),
        )
        .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
    )


def category_late_share(orders: DataFrame, items: DataFrame, products: DataFrame) -> DataFrame:
    """Per product category bought: delivered orders, late orders and late share."""
    memberships = (
        items.select("order_id", "product_id")
        .join(products.select("product_id", "product_category_name"), "product_id")
        .select("order_id", "product_category_name")
        .distinct()
    )
    return _late_share(memberships, "product_category_name", orders)


def seller_late_share(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller who shipped items: delivered orders, late orders and late share."""
    memberships = items.select("order_id", "seller_id").distinct()
    return _late_share(memberships, "seller_id", orders)


DELAYED_ORDERS_BY_STATE_SQL = """
WITH d AS (SELECT DISTINCT order_id, customer_id, order_status, order_delivered_customer_date,
                  order_estimated_delivery_date,
                  date_diff('day', order_estimated_delivery_date, order_delivered_customer_date)
                    AS delay_in_days
           FROM order_headers
           WHERE order_status = 'delivered'
             AND order_delivered_customer_date > order_estimated_delivery_date)
SELECT c.customer_state, count(DISTINCT d.order_id)::BIGINT AS delayed_orders,
       avg(d.delay_in_days)::DOUBLE AS avg_delay_days, max(d.delay_in_days)::INTEGER AS max_delay_days
FROM d JOIN (SELECT DISTINCT * FROM customers) c ON d.customer_id = c.customer_id
GROUP BY c.customer_state
"""

DELIVERY_PERFORMANCE_BY_MONTH_SQL = """
SELECT CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month,
       count(*)::BIGINT AS delivered_rows,
       count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date)::BIGINT
         AS late_rows,
       (count(*) FILTER (WHERE order_delivered_customer_date > order_estimated_delivery_date))::DOUBLE
         / count(*) AS late_share,
       avg(date_diff('day', CAST(order_purchase_timestamp AS DATE), order_delivered_customer_date))::DOUBLE
         AS avg_days_to_deliver
FROM (SELECT DISTINCT * FROM order_headers)
WHERE order_status = 'delivered' AND order_purchase_timestamp IS NOT NULL
  AND order_delivered_customer_date IS NOT NULL AND order_estimated_delivery_date IS NOT NULL
GROUP BY 1 ORDER BY 1
"""

_DELIVERED_FLAGS = """
WITH f AS (SELECT order_id,
                  bool_or(order_delivered_customer_date > order_estimated_delivery_date) AS late
           FROM order_headers
           WHERE order_status = 'delivered' AND order_delivered_customer_date IS NOT NULL
             AND order_estimated_delivery_date IS NOT NULL
           GROUP BY order_id)
"""

CATEGORY_LATE_SHARE_SQL = _DELIVERED_FLAGS + """
, m AS (SELECT DISTINCT i.order_id, p.product_category_name
        FROM order_items i JOIN products p ON i.product_id = p.product_id)
SELECT m.product_category_name, count(*)::BIGINT AS delivered_orders,
       count(*) FILTER (WHERE f.late)::BIGINT AS late_orders,
       (count(*) FILTER (WHERE f.late))::DOUBLE / count(*) AS late_share
FROM m JOIN f ON m.order_id = f.order_id GROUP BY m.product_category_name
"""

SELLER_LATE_SHARE_SQL = _DELIVERED_FLAGS + """
, m AS (SELECT DISTINCT order_id, seller_id FROM order_items)
SELECT m.seller_id, count(*)::BIGINT AS delivered_orders,
       count(*) FILTER (WHERE f.late)::BIGINT AS late_orders,
       (count(*) FILTER (WHERE f.late))::DOUBLE / count(*) AS late_share
FROM m JOIN f ON m.order_id = f.order_id GROUP BY m.seller_id
"""


def late_share_by_carrier_week(orders: DataFrame) -> DataFrame:
    """Per week (Monday) an order was first handed to the carrier: delivered, late, late share.

    Delivered orders and lateness are as in :func:`delivered_order_flags`;
    orders without a carrier date form the NULL week.
    """
    weeks = orders.groupBy("order_id").agg(
        F.date_trunc("week", F.min("order_delivered_carrier_date")).cast("date").alias("carrier_week")
    )
    return (
        delivered_order_flags(orders)
        .join(weeks, "order_id")
        .groupBy("carrier_week")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if(F.col("late")).alias("late_orders"),
        )
        .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
    )


LATE_SHARE_BY_CARRIER_WEEK_SQL = _DELIVERED_FLAGS + """
, w AS (SELECT order_id, CAST(date_trunc('week', min(order_delivered_carrier_date)) AS DATE) AS carrier_week
        FROM order_headers GROUP BY order_id)
SELECT w.carrier_week, count(*)::BIGINT AS delivered_orders,
       count(*) FILTER (WHERE f.late)::BIGINT AS late_orders,
       (count(*) FILTER (WHERE f.late))::DOUBLE / count(*) AS late_share
FROM f JOIN w ON f.order_id = w.order_id GROUP BY w.carrier_week
"""


def seller_late_share_by_state(
    orders: DataFrame, items: DataFrame, customers: DataFrame
) -> DataFrame:
    """Late share per seller and customer state, to separate seller and region effects.

    An order belongs to every seller of its item lines and every state of its
    customers; delivered orders and lateness are as in :func:`delivered_order_flags`.
    """
    sellers = items.select("order_id", "seller_id").distinct()
    states = (
        orders.select("order_id", "customer_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .select("order_id", "customer_state")
        .distinct()
    )
    return (
        sellers.join(states, "order_id")
        .join(delivered_order_flags(orders), "order_id")
        .groupBy("seller_id", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("delivered_orders"),
            F.count_if(F.col("late")).alias("late_orders"),
        )
        .withColumn("late_share", F.col("late_orders") / F.col("delivered_orders"))
    )


SELLER_LATE_SHARE_BY_STATE_SQL = _DELIVERED_FLAGS + """
, s AS (SELECT DISTINCT order_id, seller_id FROM order_items),
  st AS (SELECT DISTINCT o.order_id, c.customer_state
         FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id)
SELECT s.seller_id, st.customer_state, count(*)::BIGINT AS delivered_orders,
       count(*) FILTER (WHERE f.late)::BIGINT AS late_orders,
       (count(*) FILTER (WHERE f.late))::DOUBLE / count(*) AS late_share
FROM s JOIN st ON s.order_id = st.order_id JOIN f ON f.order_id = s.order_id
GROUP BY s.seller_id, st.customer_state
"""


def state_delivery_lead_times(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer state: delivered orders and the median and 90th percentile of days
    from purchase to delivery.

    An order with status ``delivered`` and both dates takes its earliest purchase date and
    latest delivery date; an estimate isn't needed. Quantiles come from
    percentile sketches merged map-side, so the largest state needs no single
    task holding all its values; their rank error is about 1/10,000 of the rows.
    """
    delivered = orders.where(
        (F.col("order_status") == "delivered")
        & F.col("order_delivered_customer_date").isNotNull()
        & F.col("order_purchase_timestamp").isNotNull()
    )
    states = customers.select("customer_id", "customer_state").distinct()
    days = F.datediff(F.max("order_delivered_customer_date"), F.min(F.to_date("order_purchase_timestamp")))
    return (
        delivered.join(states, "customer_id")
        .groupBy("customer_state", "order_id")
        .agg(days.alias("days"))
        .groupBy("customer_state")
        .agg(
            F.count("*").alias("delivered_orders"),
            F.percentile_approx("days", [0.5, 0.9], 10_000).alias("_q"),
        )
        .select(
            "customer_state",
            "delivered_orders",
            F.col("_q")[0].cast("int").alias("median_days"),
            F.col("_q")[1].cast("int").alias("p90_days"),
        )
    )
