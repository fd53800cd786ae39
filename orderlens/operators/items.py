"""Item-line reports: category and seller sales, freight share, basket sizes.

Item lines are the distinct rows of the item table, so a line delivered twice
by the export counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_before, month_start, round_money
from orderlens.operators.ranking import top_k_per_group


def _lines_with_category(items: DataFrame, products: DataFrame) -> DataFrame:
    return items.distinct().join(
        products.select("product_id", "product_category_name"), "product_id"
    )


def category_sales_from_prices(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: item lines and the rounded sum of item prices (NULL prices ignored)."""
    return (
        _lines_with_category(items, products)
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("item_lines"),
            round_money(F.coalesce(F.sum("price"), F.lit(0))).alias("item_sales"),
        )
    )


def freight_share_by_category(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: lines with price and freight, and freight total over price total."""
    lines = items.distinct().where(F.col("price").isNotNull() & F.col("freight_value").isNotNull())
    sums = (
        lines.join(products.select("product_id", "product_category_name"), "product_id")
        .groupBy("product_category_name")
        .agg(
            F.count(F.lit(1)).alias("item_lines"),
            F.sum("freight_value").alias("_freight"),
            F.sum("price").alias("_price"),
        )
    )
    return sums.select(
        "product_category_name",
        "item_lines",
        F.when(
            F.col("_price") != 0, F.col("_freight").cast("double") / F.col("_price").cast("double")
        ).alias("freight_share"),
    )


def freight_share_trend(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per purchase month and customer state: priced lines, and freight total over price total.

    A line counts once for each distinct month and state that its order leads to; missing
    freight counts as zero.
    """
    reached = (
        orders.select("order_id", "customer_id", month_start(F.col("order_purchase_timestamp")).alias("month"))
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .select("order_id", "month", "customer_state")
        .distinct()
    )
    sums = (
        items.distinct()
        .where(F.col("price").isNotNull())
        .join(reached, "order_id")
        .groupBy("month", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("item_lines"),
            F.sum(F.coalesce("freight_value", F.lit(0))).cast("double").alias("_freight"),
            F.sum("price").cast("double").alias("_price"),
        )
    )
    share = F.when(F.col("_price") != 0, F.col("_freight") / F.col("_price"))
    return sums.select("month", "customer_state", "item_lines", share.alias("freight_share"))


def seller_item_revenue(items: DataFrame) -> DataFrame:
    """Per seller: lines, rounded price and freight totals, largest sales first."""
    return (
        items.distinct()
        .groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("item_lines"),
            round_money(F.coalesce(F.sum("price"), F.lit(0))).alias("item_sales"),
            round_money(F.coalesce(F.sum("freight_value"), F.lit(0))).alias("freight_total"),
        )
        .orderBy(F.col("item_sales").desc(), F.col("seller_id").asc())
    )


def top_products_per_category(items: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` products with most item lines in each category (position 1..k)."""
    counts = (
        _lines_with_category(items, products)
        .groupBy("product_category_name", "product_id")
        .agg(F.count(F.lit(1)).alias("item_lines"))
    )
    top = top_k_per_group(
        counts,
        ["product_category_name"],
        [F.col("item_lines").desc(), F.col("product_id").asc()],
        k,
    )
    return top.select(
        "product_category_name", F.col("position").cast("int"), "product_id", "item_lines"
    )


def basket_size_distribution(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How many orders have 0, 1, 2, ... distinct item lines."""
    order_ids = orders.select("order_id").where(F.col("order_id").isNotNull()).distinct()
    lines = (
        items.select("order_id", "order_item_id")
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("lines"))
    )
    return (
        order_ids.join(lines, "order_id", "left")
        .select(F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))
        .groupBy("lines")
        .agg(F.count(F.lit(1)).alias("orders"))
    )


def installment_profile_by_type(payments: DataFrame) -> DataFrame:
    """Per payment type: payments, mean and largest instalments, share above one."""
    return (
        payments.distinct()
        .groupBy("payment_type")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.avg("payment_installments").alias("avg_installments"),
            F.max("payment_installments").alias("max_installments"),
            F.avg(F.when(F.col("payment_installments") > 1, 1.0).otherwise(0.0)).alias(
                "multi_share"
            ),
        )
    )


CATEGORY_SALES_FROM_PRICES_SQL = """
SELECT p.product_category_name, count(*)::BIGINT AS item_lines,
       round(coalesce(sum(i.price), 0), 2)::DECIMAL(28,2) AS item_sales
FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON i.product_id = p.product_id
GROUP BY p.product_category_name
"""

FREIGHT_SHARE_BY_CATEGORY_SQL = """
SELECT p.product_category_name, count(*)::BIGINT AS item_lines,
       CASE WHEN sum(i.price) <> 0 THEN sum(i.freight_value)::DOUBLE / sum(i.price)::DOUBLE END
         AS freight_share
FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON i.product_id = p.product_id
WHERE i.price IS NOT NULL AND i.freight_value IS NOT NULL
GROUP BY p.product_category_name
"""

FREIGHT_SHARE_TREND_SQL = """
SELECT r.month, r.customer_state, count(*)::BIGINT AS item_lines,
       CASE WHEN sum(i.price) <> 0
            THEN sum(coalesce(i.freight_value, 0))::DOUBLE / sum(i.price)::DOUBLE END AS freight_share
FROM (SELECT DISTINCT * FROM order_items) i
JOIN (SELECT DISTINCT o.order_id, date_trunc('month', o.order_purchase_timestamp)::DATE AS month, c.customer_state
      FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id) r ON i.order_id = r.order_id
WHERE i.price IS NOT NULL
GROUP BY r.month, r.customer_state
"""

SELLER_ITEM_REVENUE_SQL = """
SELECT seller_id, count(*)::BIGINT AS item_lines,
       round(coalesce(sum(price), 0), 2)::DECIMAL(28,2) AS item_sales,
       round(coalesce(sum(freight_value), 0), 2)::DECIMAL(28,2) AS freight_total
FROM (SELECT DISTINCT * FROM order_items) GROUP BY seller_id
ORDER BY item_sales DESC, seller_id ASC
"""

TOP_5_PRODUCTS_PER_CATEGORY_SQL = """
WITH c AS (SELECT p.product_category_name, i.product_id, count(*)::BIGINT AS item_lines
           FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON i.product_id = p.product_id
           GROUP BY 1, 2),
     r AS (SELECT *, row_number() OVER (PARTITION BY product_category_name
                  ORDER BY item_lines DESC, product_id ASC) AS position FROM c)
SELECT product_category_name, position::INTEGER AS position, product_id, item_lines
FROM r WHERE position <= 5
"""

BASKET_SIZE_DISTRIBUTION_SQL = """
WITH o AS (SELECT DISTINCT order_id FROM order_headers WHERE order_id IS NOT NULL),
     l AS (SELECT order_id, count(*) AS lines
           FROM (SELECT DISTINCT order_id, order_item_id FROM order_items) GROUP BY order_id)
SELECT coalesce(l.lines, 0)::BIGINT AS lines, count(*)::BIGINT AS orders
FROM o LEFT JOIN l ON o.order_id = l.order_id GROUP BY 1
"""

INSTALLMENT_PROFILE_BY_TYPE_SQL = """
SELECT payment_type, count(*)::BIGINT AS payments,
       avg(payment_installments)::DOUBLE AS avg_installments,
       max(payment_installments)::INTEGER AS max_installments,
       avg(CASE WHEN payment_installments > 1 THEN 1.0 ELSE 0.0 END)::DOUBLE AS multi_share
FROM (SELECT DISTINCT * FROM order_payments) GROUP BY payment_type
"""


def _order_months(orders: DataFrame) -> DataFrame:
    """Distinct (order_id, month) pairs of orders with a purchase time."""
    return (
        orders.where(F.col("order_purchase_timestamp").isNotNull())
        .select("order_id", F.trunc(F.col("order_purchase_timestamp").cast("date"), "month").alias("month"))
        .distinct()
    )


def seller_revenue_by_state(
    items: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Per seller and customer state: distinct item lines and their rounded price total.

    A line reaches the states of the customers of its order rows and counts
    once per distinct state.
    """
    states = (
        orders.select("order_id", "customer_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .select("order_id", "customer_state")
        .distinct()
    )
    return (
        items.distinct()
        .join(states, "order_id")
        .groupBy("seller_id", "customer_state")
        .agg(
            F.count(F.lit(1)).alias("item_lines"),
            round_money(F.coalesce(F.sum("price"), F.lit(0))).alias("item_sales"),
        )
    )


def category_sales_growth(items: DataFrame, products: DataFrame, orders: DataFrame) -> DataFrame:
    """Monthly item sales per category with growth over the previous calendar month.

    growth is NULL when the category has no sales row for the previous month
    or its total there is 0.
    """
    sums = (
        _lines_with_category(items, products)
        .join(_order_months(orders), "order_id")
        .groupBy("product_category_name", "month")
        .agg(F.coalesce(F.sum("price"), F.lit(0)).alias("sales"))
        .withColumn("before", month_before("sales", "product_category_name"))
    )
    prev = F.col("before").cast("double")
    return sums.select(
        "product_category_name",
        "month",
        round_money(F.col("sales")).alias("item_sales"),
        F.when(prev != 0, (F.col("sales").cast("double") - prev) / prev).alias("growth"),
    )


SELLER_REVENUE_BY_STATE_SQL = """
WITH s AS (SELECT DISTINCT o.order_id, c.customer_state
           FROM order_headers o JOIN customers c ON o.customer_id = c.customer_id)
SELECT i.seller_id, s.customer_state, count(*)::BIGINT AS item_lines,
       round(coalesce(sum(i.price), 0), 2)::DECIMAL(28,2) AS item_sales
FROM (SELECT DISTINCT * FROM order_items) i JOIN s ON i.order_id = s.order_id
GROUP BY i.seller_id, s.customer_state
"""

CATEGORY_SALES_GROWTH_SQL = """
WITH m AS (SELECT DISTINCT order_id, CAST(date_trunc('month', order_purchase_timestamp) AS DATE) AS month
           FROM order_headers WHERE order_purchase_timestamp IS NOT NULL),
     s AS (SELECT p.product_category_name, m.month, coalesce(sum(i.price), 0) AS sales
           FROM (SELECT DISTINCT * FROM order_items) i
           JOIN products p ON i.product_id = p.product_id
           JOIN m ON i.order_id = m.order_id
           GROUP BY 1, 2)
SELECT s.product_category_name, s.month, round(s.sales, 2)::DECIMAL(28,2) AS item_sales,
       CASE WHEN p.sales <> 0 THEN (s.sales::DOUBLE - p.sales::DOUBLE) / p.sales::DOUBLE END AS growth
FROM s LEFT JOIN s p
  ON p.product_category_name IS NOT DISTINCT FROM s.product_category_name
 AND p.month = CAST(s.month - INTERVAL 1 MONTH AS DATE)
"""


def category_basket_mix(
    items: DataFrame, products: DataFrame, orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Per customer state: orders with known products, and how many span two or more categories.

    Categories are compared as stored, NULL being one category. An order
    counts once in each distinct state its customers reach.
    """
    categories = (
        items.select("order_id", "product_id")
        .join(products.select("product_id", "product_category_name"), "product_id")
        .select("order_id", "product_category_name")
        .distinct()
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("_categories"))
    )
    states = (
        orders.select("order_id", "customer_id")
        .join(customers.select("customer_id", "customer_state"), "customer_id")
        .select("order_id", "customer_state")
        .distinct()
    )
    return (
        categories.join(states, "order_id")
        .groupBy("customer_state")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.count_if(F.col("_categories") >= 2).alias("multi_category_orders"),
        )
        .withColumn("multi_category_share", F.col("multi_category_orders") / F.col("orders"))
    )


CATEGORY_BASKET_MIX_SQL = """
WITH c AS (SELECT order_id, count(*) AS n
           FROM (SELECT DISTINCT i.order_id, p.product_category_name
                 FROM order_items i JOIN products p ON i.product_id = p.product_id)
           GROUP BY order_id),
s AS (SELECT DISTINCT o.order_id, cu.customer_state
      FROM order_headers o JOIN customers cu ON o.customer_id = cu.customer_id)
SELECT s.customer_state, count(*)::BIGINT AS orders,
       count(*) FILTER (WHERE c.n >= 2)::BIGINT AS multi_category_orders,
       (count(*) FILTER (WHERE c.n >= 2))::DOUBLE / count(*) AS multi_category_share
FROM c JOIN s ON c.order_id = s.order_id GROUP BY s.customer_state
"""


def seller_category_concentration(items: DataFrame, products: DataFrame) -> DataFrame:
    """Per seller: item sales, the category with most sales and its share of them.

    Sales are prices of distinct item lines of known products, NULL prices
    ignored; ties between categories go to the smallest category name, NULL
    last. The share is NULL when the seller's total is 0.
    """
    per_category = (
        _lines_with_category(items, products)
        .groupBy("seller_id", "product_category_name")
        .agg(F.coalesce(F.sum("price"), F.lit(0)).alias("_sales"))
    )
    per_seller = per_category.groupBy("seller_id").agg(
        F.sum("_sales").alias("_total"), F.max("_sales").alias("_top")
    )
    name = F.col("product_category_name")
    top_names = (
        per_category.join(per_seller.select("seller_id", "_top"), "seller_id")
        .where(F.col("_sales") == F.col("_top"))
        .groupBy("seller_id")
        .agg(F.min_by(name, F.struct(name.isNull(), name)).alias("top_category"))
    )
    total = F.col("_total").cast("double")
    return per_seller.join(top_names, "seller_id").select(
        "seller_id",
        round_money(F.col("_total")).alias("item_sales"),
        "top_category",
        F.when(total != 0, F.col("_top").cast("double") / total).alias("top_category_share"),
    )


SELLER_CATEGORY_CONCENTRATION_SQL = """
WITH c AS (SELECT i.seller_id, p.product_category_name AS cat, coalesce(sum(i.price), 0) AS sales
           FROM (SELECT DISTINCT * FROM order_items) i JOIN products p ON i.product_id = p.product_id
           GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY seller_id
                ORDER BY sales DESC, cat ASC NULLS LAST) AS pos,
             sum(sales) OVER (PARTITION BY seller_id) AS total
      FROM c)
SELECT seller_id, round(total, 2)::DECIMAL(28,2) AS item_sales, cat AS top_category,
       CASE WHEN total <> 0 THEN sales::DOUBLE / total::DOUBLE END AS top_category_share
FROM r WHERE pos = 1
"""
