"""The business reports of the batch job and their close relatives.

Revenue reports sum ``payment_value`` over the sales base. A payment is
therefore credited once per matching item line, which overstates money
received; that is the job's long-standing definition and is kept here. The
``paid_revenue`` module counts each payment once.

All sums run over :func:`orderlens.operators.joins.sales_facts`, the compact
per-order form of the base, which gives identical totals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import days_between, month_label, round_money
from orderlens.operators.aggregates import (
    global_stats,
    grouped_count_sum,
    grouped_revenue,
    top_rows,
)
from orderlens.operators.cleaning import fill_null_amounts
from orderlens.operators.joins import sales_facts
from orderlens.operators.ranking import top_k_per_group
from orderlens.sources.parquet import OrderTables


def _revenue(facts: DataFrame, keys: list) -> DataFrame:
    return grouped_revenue(facts, keys, "base_revenue")


# Reports over the compact facts. Any fact table from ``sales_facts`` works,
# with or without the category split, since per-category rows sum to the
# order's totals.


def top_customers_from_facts(facts: DataFrame) -> DataFrame:
    return _revenue(facts, ["customer_unique_id"]).orderBy(
        F.col("revenue").desc(), F.col("customer_unique_id").asc_nulls_last()
    )


def monthly_revenue_from_facts(facts: DataFrame) -> DataFrame:
    labelled = facts.withColumn(
        "order_purchase_year_month", month_label(F.col("order_purchase_timestamp"))
    )
    return _revenue(labelled, ["order_purchase_year_month"]).orderBy(
        F.col("order_purchase_year_month").asc_nulls_first()
    )


def revenue_by_city_state_from_facts(facts: DataFrame) -> DataFrame:
    return _revenue(facts, ["customer_city", "customer_state"])


def revenue_by_state_from_facts(facts: DataFrame) -> DataFrame:
    return _revenue(facts, ["customer_state"])


def top_categories_from_facts(category_facts: DataFrame) -> DataFrame:
    return _revenue(category_facts, ["product_category_name"]).orderBy(
        F.col("revenue").desc(), F.col("product_category_name").asc_nulls_last()
    )


def order_frequency_from_facts(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy("customer_unique_id")
        .agg(F.sum("base_rows").cast("bigint").alias("order_frequency"))
        .orderBy(F.col("order_frequency").desc(), F.col("customer_unique_id").asc_nulls_last())
    )


def top_customers_by_revenue(t: OrderTables) -> DataFrame:
    """Revenue per person (``customer_unique_id``), highest first, ties by id."""
    return top_customers_from_facts(sales_facts(t))


def top_n_customers(t: OrderTables, n: int = 5) -> DataFrame:
    """The first ``n`` rows of :func:`top_customers_by_revenue`."""
    return top_rows(
        grouped_revenue(sales_facts(t), ["customer_unique_id"], "base_revenue"),
        [F.col("revenue").desc(), F.col("customer_unique_id").asc_nulls_last()],
        n,
    )


def monthly_revenue(t: OrderTables) -> DataFrame:
    """Revenue per purchase-month label such as ``2020-Nov``, sorted as text, NULL first."""
    return monthly_revenue_from_facts(sales_facts(t))


def revenue_by_city_state(t: OrderTables) -> DataFrame:
    """Revenue per (city, state) pair exactly as stored."""
    return revenue_by_city_state_from_facts(sales_facts(t))


def revenue_by_state(t: OrderTables) -> DataFrame:
    """Revenue per state, rounded once after summing."""
    return revenue_by_state_from_facts(sales_facts(t))


def top_product_categories(t: OrderTables) -> DataFrame:
    """Revenue per product category (each line credited its order's whole payment)."""
    return top_categories_from_facts(sales_facts(t, by_category=True))


def customer_order_frequency(t: OrderTables) -> DataFrame:
    """Sales-base rows per person (item-payment pairs, not orders), highest first."""
    return order_frequency_from_facts(sales_facts(t))


def revenue_by_state_category(t: OrderTables, rounded: bool = True) -> DataFrame:
    """Revenue per (state, category) with the job's per-item crediting of payments."""
    agg = F.sum("base_revenue")
    return (
        sales_facts(t, by_category=True)
        .groupBy("customer_state", "product_category_name")
        .agg((round_money(agg) if rounded else agg).alias("revenue"))
    )


def top_categories_per_state(t: OrderTables, k: int = 3) -> DataFrame:
    """The ``k`` categories with most revenue in each state (position 1..k)."""
    sums = revenue_by_state_category(t, rounded=False)
    top = top_k_per_group(
        sums,
        ["customer_state"],
        [F.col("revenue").desc(), F.col("product_category_name").asc_nulls_last()],
        k,
    )
    return top.select(
        "customer_state",
        F.col("position").cast("int"),
        "product_category_name",
        round_money(F.col("revenue")).alias("revenue"),
    )


def translated_category_revenue(t: OrderTables, translation: DataFrame) -> DataFrame:
    """Category revenue under English labels; untranslated codes keep their name."""
    sums = (
        sales_facts(t, by_category=True)
        .groupBy("product_category_name")
        .agg(F.sum("base_revenue").alias("revenue"))
    )
    labels = translation.select("product_category_name", "product_category_name_english")
    return (
        sums.join(labels, "product_category_name", "left")
        .withColumn(
            "category",
            F.coalesce(F.col("product_category_name_english"), F.col("product_category_name")),
        )
        .groupBy("category")
        .agg(round_money(F.sum("revenue")).alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("category").asc_nulls_last())
    )


def most_used_payment_method(payments: DataFrame) -> DataFrame:
    """The payment type with most rows and its rounded total; no row if empty."""
    counted = grouped_count_sum(
        fill_null_amounts(payments), "payment_type", "payment_value", "cnt_payment_method", "_total"
    ).select("payment_type", "cnt_payment_method", round_money(F.col("_total")).alias("payment_value"))
    return top_rows(
        counted, [F.col("cnt_payment_method").desc(), F.col("payment_type").asc_nulls_last()], 1
    )


def delayed_orders(orders: DataFrame) -> DataFrame:
    """Rows with status exactly ``delivered`` that arrived after the estimate, with days late."""
    late = orders.where(
        (F.col("order_status") == "delivered")
        & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    )
    return late.select(
        "order_id",
        "customer_id",
        "order_status",
        "order_delivered_customer_date",
        "order_estimated_delivery_date",
        days_between(
            F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
        ).alias("delay_in_days"),
    )


def delay_summary(delayed: DataFrame) -> DataFrame:
    """Count, mean, largest and smallest delay; ``(0, NULL, NULL, NULL)`` when empty."""
    return global_stats(
        delayed,
        "delay_in_days",
        ("cnt_delayed_orders", "avg_days_delay", "max_days_delay", "min_days_delay"),
    )


_BASE = """
WITH base AS (
  SELECT c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
         o.order_id, o.order_purchase_timestamp, i.product_id, p.product_category_name,
         coalesce(pay.payment_value, 0) AS payment_value
  FROM customers c
  JOIN order_headers o ON c.customer_id = o.customer_id
  JOIN order_items i ON o.order_id = i.order_id
  JOIN products p ON i.product_id = p.product_id
  JOIN order_payments pay ON o.order_id = pay.order_id)
"""

TOP_CUSTOMERS_BY_REVENUE_SQL = _BASE + """
SELECT customer_unique_id, round(sum(payment_value), 2)::DECIMAL(28,2) AS revenue
FROM base GROUP BY customer_unique_id
ORDER BY revenue DESC, customer_unique_id ASC NULLS LAST
"""

TOP_5_CUSTOMERS_SQL = TOP_CUSTOMERS_BY_REVENUE_SQL + "LIMIT 5\n"

MONTHLY_REVENUE_SQL = _BASE + """
SELECT strftime(order_purchase_timestamp, '%Y-%b') AS order_purchase_year_month,
       round(sum(payment_value), 2)::DECIMAL(28,2) AS revenue
FROM base GROUP BY 1 ORDER BY 1 ASC NULLS FIRST
"""

REVENUE_BY_CITY_STATE_SQL = _BASE + """
SELECT customer_city, customer_state, round(sum(payment_value), 2)::DECIMAL(28,2) AS revenue
FROM base GROUP BY customer_city, customer_state
"""

REVENUE_BY_STATE_SQL = _BASE + """
SELECT customer_state, round(sum(payment_value), 2)::DECIMAL(28,2) AS revenue
FROM base GROUP BY customer_state
"""

TOP_PRODUCT_CATEGORIES_SQL = _BASE + """
SELECT product_category_name, round(sum(payment_value), 2)::DECIMAL(28,2) AS revenue
FROM base GROUP BY product_category_name
ORDER BY revenue DESC, product_category_name ASC NULLS LAST
"""

CUSTOMER_ORDER_FREQUENCY_SQL = _BASE + """
SELECT customer_unique_id, count(order_id)::BIGINT AS order_frequency
FROM base GROUP BY customer_unique_id
ORDER BY order_frequency DESC, customer_unique_id ASC NULLS LAST
"""

REVENUE_BY_STATE_CATEGORY_SQL = _BASE + """
SELECT customer_state, product_category_name,
       round(sum(payment_value), 2)::DECIMAL(28,2) AS revenue
FROM base GROUP BY customer_state, product_category_name
"""

TOP_3_CATEGORIES_PER_STATE_SQL = _BASE + """
, sums AS (SELECT customer_state, product_category_name, sum(payment_value) AS s
           FROM base GROUP BY 1, 2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY customer_state
             ORDER BY s DESC, product_category_name ASC NULLS LAST) AS position FROM sums)
SELECT customer_state, position::INTEGER AS position, product_category_name,
       round(s, 2)::DECIMAL(28,2) AS revenue
FROM ranked WHERE position <= 3
"""

TRANSLATED_CATEGORY_REVENUE_SQL = _BASE + """
SELECT coalesce(t.product_category_name_english, b.product_category_name) AS category,
       round(sum(b.payment_value), 2)::DECIMAL(28,2) AS revenue
FROM base b LEFT JOIN category_translation t
  ON b.product_category_name = t.product_category_name
GROUP BY 1 ORDER BY revenue DESC, category ASC NULLS LAST
"""

MOST_USED_PAYMENT_METHOD_SQL = """
SELECT payment_type, count(*)::BIGINT AS cnt_payment_method,
       round(sum(coalesce(payment_value, 0)), 2)::DECIMAL(28,2) AS payment_value
FROM order_payments GROUP BY payment_type
ORDER BY cnt_payment_method DESC, payment_type ASC NULLS LAST
LIMIT 1
"""

DELAYED_ORDERS_SQL = """
SELECT order_id, customer_id, order_status, order_delivered_customer_date,
       order_estimated_delivery_date,
       date_diff('day', order_estimated_delivery_date, order_delivered_customer_date)::INTEGER
         AS delay_in_days
FROM order_headers
WHERE order_status = 'delivered'
  AND order_delivered_customer_date > order_estimated_delivery_date
"""

DELAY_SUMMARY_SQL = """
WITH d AS (""" + DELAYED_ORDERS_SQL + """)
SELECT count(*)::BIGINT AS cnt_delayed_orders, avg(delay_in_days)::DOUBLE AS avg_days_delay,
       max(delay_in_days)::INTEGER AS max_days_delay, min(delay_in_days)::INTEGER AS min_days_delay
FROM d
"""
