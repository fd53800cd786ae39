"""Payments set against what they pay for: item lines, and the files they were reported in."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from orderlens.operators.cleaning import fill_null_amounts
from orderlens.operators.landing import PAYMENT_LANDING_VALIDATION_SQL, validate_landing
from orderlens.operators.paid import order_paid_totals

#: Amounts have five decimal places; whole numbers of the last one divide exactly.
_UNITS = 100_000
_WHOLE = "decimal(18,0)"


def _share(total: Column, part: Column, whole: Column) -> Column:
    """``total * part / whole`` in whole units, rounded half away from zero."""
    product, size = total * part, F.abs(whole)
    rounded = F.call_function("div", F.abs(product) + F.call_function("div", size, F.lit(2)), size)
    return rounded * (F.signum(product) * F.signum(whole)).cast("long")


def payment_allocation_to_items(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each item line's share of the money paid for its order, by price plus freight.

    Shares are differences of rounded running totals, so those of an order add up to exactly
    what was paid. Lines share equally where an order's lines cost nothing. An order that was paid
    but has no lines is one row without an item.
    """
    order = Window.partitionBy("order_id")
    so_far = order.orderBy("order_item_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cost = F.coalesce("price", F.lit(0)) + F.coalesce("freight_value", F.lit(0))
    lines = (
        items.dropDuplicates(["order_id", "order_item_id"])
        .select("order_id", "order_item_id", "product_id", "seller_id", (cost * _UNITS).cast(_WHOLE).alias("cost"))
        .withColumn("weight", F.when(F.sum("cost").over(order) == 0, F.lit(1)).otherwise(F.col("cost")).cast(_WHOLE))
        .withColumn("all", F.sum("weight").over(order).cast(_WHOLE))
        .withColumn("until", F.sum("weight").over(so_far).cast(_WHOLE))
        .withColumn("before", (F.col("until") - F.col("weight")).cast(_WHOLE))
    )
    totals = order_paid_totals(payments).withColumn("units", (F.col("paid") * _UNITS).cast(_WHOLE))
    units = F.coalesce("units", F.lit(0).cast(_WHOLE))
    share = _share(units, F.col("until"), F.col("all")) - _share(units, F.col("before"), F.col("all"))
    return lines.join(totals, "order_id", "full").select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        F.when(F.col("order_item_id").isNull(), F.col("paid"))
        .otherwise(share.cast("decimal(24,0)") * F.lit(Decimal(1) / _UNITS))
        .cast("decimal(30,5)")
        .alias("paid_share"),
    )


def landed_payment_reconciliation(landing: DataFrame, payments: DataFrame) -> DataFrame:
    """Payments in landed files against booked ones: missing on either side, different or in agreement.

    A payment that landed several times has the amount of its latest line, by file name and line
    number. A booked payment without an amount counts as 0.
    """
    key = ["order_id", "payment_sequential"]
    landed = (
        validate_landing(landing)
        .where("is_valid")
        .groupBy(*key)
        .agg(
            F.count("*").alias("landed_lines"),
            F.max_by("payment_value", F.struct("source_file", "line_no")).alias("landed_value"),
        )
    )
    booked = (
        fill_null_amounts(payments).dropDuplicates(key).select(*key, F.col("payment_value").alias("booked_value"))
    )
    return landed.join(booked, key, "full").select(
        *key,
        F.coalesce("landed_lines", F.lit(0)).alias("landed_lines"),
        "landed_value",
        "booked_value",
        F.when(F.col("booked_value").isNull(), "not_booked")
        .when(F.col("landed_value").isNull(), "not_landed")
        .when(F.col("landed_value") != F.col("booked_value"), "amount_differs")
        .otherwise("agrees")
        .alias("outcome"),
    )


PAYMENT_ALLOCATION_TO_ITEMS_SQL = """
WITH lines AS (SELECT DISTINCT order_id, order_item_id, product_id, seller_id,
                      ((coalesce(price, 0) + coalesce(freight_value, 0)) * 100000)::HUGEINT AS cost FROM order_items),
     weighed AS (SELECT *, CASE WHEN sum(cost) OVER (PARTITION BY order_id) = 0 THEN 1 ELSE cost END AS weight
                 FROM lines),
     running AS (SELECT *, (sum(weight) OVER (PARTITION BY order_id))::HUGEINT AS whole,
                        (sum(weight) OVER (PARTITION BY order_id ORDER BY order_item_id))::HUGEINT AS part
                 FROM weighed),
     paid AS (SELECT order_id, (sum(v) * 100000)::HUGEINT AS total
              FROM (SELECT DISTINCT order_id, payment_sequential, coalesce(payment_value, 0) AS v FROM order_payments)
              GROUP BY order_id),
     shares AS (SELECT r.*, (2 * coalesce(p.total, 0) * part + whole) // (2 * whole) AS share
                FROM running r LEFT JOIN paid p ON p.order_id = r.order_id)
SELECT order_id, order_item_id, product_id, seller_id,
       ((share - coalesce(lag(share) OVER (PARTITION BY order_id ORDER BY order_item_id), 0))::DECIMAL(25,0)
        * 0.00001)::DECIMAL(30,5) AS paid_share
FROM shares
UNION ALL
SELECT order_id, NULL, NULL, NULL, (total::DECIMAL(25,0) * 0.00001)::DECIMAL(30,5)
FROM paid WHERE order_id NOT IN (SELECT order_id FROM order_items)
"""

LANDED_PAYMENT_RECONCILIATION_SQL = f"WITH judged AS ({PAYMENT_LANDING_VALIDATION_SQL})," + """
landed AS (SELECT order_id, payment_sequential, count(*) AS landed_lines,
                  last(payment_value ORDER BY source_file, line_no) AS landed_value
           FROM judged WHERE is_valid GROUP BY order_id, payment_sequential),
booked AS (SELECT DISTINCT order_id, payment_sequential, coalesce(payment_value, 0)::DECIMAL(20,5) AS booked_value
           FROM order_payments)
SELECT order_id, payment_sequential, coalesce(landed_lines, 0) AS landed_lines, landed_value, booked_value,
       CASE WHEN booked_value IS NULL THEN 'not_booked' WHEN landed_value IS NULL THEN 'not_landed'
            WHEN landed_value <> booked_value THEN 'amount_differs' ELSE 'agrees' END AS outcome
FROM landed FULL JOIN booked USING (order_id, payment_sequential)
"""
