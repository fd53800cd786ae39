"""How products sell together and how their prices move."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

#: Products of one basket that a task pairs at once with as many others.
BASKET_BLOCK = 1_000


def frequently_bought_together(items: DataFrame, min_orders: int = 3, basket_block: int = BASKET_BLOCK) -> DataFrame:
    """Association rules between products that share at least ``min_orders`` orders.

    ``confidence`` is the share of the orders with ``product_id`` that also have ``other_product_id``, and ``lift`` how
    much more often than chance that happens. Products in too few orders are dropped before pairs are formed.
    The products of a very large order are dealt to blocks, and different tasks pair different blocks.
    """
    baskets = items.select("order_id", "product_id").distinct()
    all_orders = baskets.agg(F.count_distinct("order_id")).scalar()
    sold = baskets.groupBy("product_id").agg(F.count("*").alias("orders")).where(F.col("orders") >= min_orders)
    frequent = baskets.join(sold.select("product_id"), "product_id", "left_semi")
    sizes = frequent.groupBy("order_id").agg(F.ceil(F.count("*") / basket_block).alias("blocks")).where(
        # A single product makes no pair.
        F.count("*") > 1
    )
    dealt = frequent.join(sizes, "order_id").withColumn("block", F.pmod(F.xxhash64("product_id"), F.col("blocks")))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    left = dealt.select("order_id", "product_id", F.col("block").alias("left_block"), others.alias("right_block"))
    right = dealt.select(
        "order_id", F.col("product_id").alias("other_product_id"), others.alias("left_block"), F.col("block").alias("right_block")
    )
    pairs = (
        left.join(right, ["order_id", "left_block", "right_block"])
        .where("product_id < other_product_id")
        .groupBy("product_id", "other_product_id")
        .agg(F.count("*").alias("orders_together"))
        .where(F.col("orders_together") >= min_orders)
    )
    both = pairs.unionByName(
        pairs.select(
            F.col("product_id").alias("other_product_id"), F.col("other_product_id").alias("product_id"), "orders_together"
        )
    )
    other = sold.select(F.col("product_id").alias("other_product_id"), F.col("orders").alias("other_orders"))
    confidence = F.col("orders_together") / F.col("orders")
    return (
        both.join(sold, "product_id")
        .join(other, "other_product_id")
        .select(
            "product_id",
            "other_product_id",
            "orders_together",
            confidence.alias("confidence"),
            (F.col("orders_together") * all_orders / (F.col("orders") * F.col("other_orders"))).alias("lift"),
        )
    )


def item_price_changes(headers: DataFrame, items: DataFrame) -> DataFrame:
    """Each item line's price against the same product's at its latest earlier sale.

    Lines without a price or a purchase time are left out. Sales at the same time don't count as earlier, and the
    lowest of several prices at one time is compared. The sales of a product are put in order day by
    day, and a day's first sale takes the last one of the latest day before, so that a best-selling product is
    the work of many tasks.
    """
    times = (
        headers.groupBy("order_id")
        .agg(F.min("order_purchase_timestamp").alias("sale_time"))
        .where("sale_time is not null")
    )
    lines = (
        items.where("price is not null")
        .select("order_id", "order_item_id", "product_id", "price")
        .dropDuplicates(["order_id", "order_item_id"])
        .join(times, "order_id")
    )
    sale = F.struct("sale_time", "price")
    prices = (
        lines.groupBy("product_id", "sale_time")
        .agg(F.min("price").alias("price"))
        .withColumn("day", F.to_date("sale_time"))
    )
    days = (
        prices.groupBy("product_id", "day")
        .agg(F.max(sale).alias("last"))
        .select(
            "product_id", "day", F.lag("last").over(Window.partitionBy("product_id").orderBy("day")).alias("day_before")
        )
    )
    within = F.lag(sale).over(Window.partitionBy("product_id", "day").orderBy("sale_time"))
    earlier = (
        prices.withColumn("within", within)
        .join(days, ["product_id", "day"])
        .select("product_id", "sale_time", F.coalesce("within", "day_before").alias("previous"))
    )
    return lines.join(earlier, ["product_id", "sale_time"]).select(
        "order_id",
        "order_item_id",
        "product_id",
        "sale_time",
        "price",
        F.col("previous.sale_time").alias("previous_time"),
        F.col("previous.price").alias("previous_price"),
        (F.col("price") - F.col("previous.price")).alias("price_change"),
    )


FREQUENTLY_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (SELECT DISTINCT order_id, product_id FROM order_items),
     sold AS (SELECT product_id, count(*) AS n FROM baskets GROUP BY product_id),
     pairs AS (SELECT a.product_id, b.product_id AS other_product_id, count(*) AS orders_together
               FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id <> b.product_id
               GROUP BY 1, 2 HAVING count(*) >= 3)
SELECT p.product_id, p.other_product_id, p.orders_together, p.orders_together / s.n AS confidence,
       (p.orders_together / s.n) / (o.n / (SELECT count(DISTINCT order_id) FROM baskets)) AS lift
FROM pairs p JOIN sold s ON s.product_id = p.product_id JOIN sold o ON o.product_id = p.other_product_id
"""

ITEM_PRICE_CHANGES_SQL = """
WITH times AS (SELECT order_id, min(order_purchase_timestamp) AS sale_time FROM order_headers GROUP BY order_id),
     lines AS (SELECT DISTINCT i.order_id, i.order_item_id, i.product_id, t.sale_time, i.price
               FROM order_items i JOIN times t ON t.order_id = i.order_id
               WHERE i.price IS NOT NULL AND t.sale_time IS NOT NULL),
     prices AS (SELECT product_id, sale_time, min(price) AS price FROM lines GROUP BY product_id, sale_time)
SELECT l.*, p.sale_time AS previous_time, p.price AS previous_price,
       (l.price - p.price)::DECIMAL(21,5) AS price_change
FROM lines l ASOF LEFT JOIN prices p ON p.product_id = l.product_id AND p.sale_time < l.sale_time
"""
