"""Approximate and sampled answers for large tables.

Distinct counts use HyperLogLog++ sketches and quantiles use Spark's
approximate percentile sketch; both merge partial sketches map-side, so a
group holding a third of the rows is summarised by many tasks in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.functions import month_start
from orderlens.operators.cleaning import fill_null_amounts

# Relative standard deviation of the distinct-count sketches.
DISTINCT_RSD = 0.01
# Accuracy of the percentile sketch: rank error is about 1 / accuracy of N.
PERCENTILE_ACCURACY = 10_000


def approx_distinct_buyers_by_state(customers: DataFrame) -> DataFrame:
    """Approximate distinct people per customer state."""
    return (
        customers.where(F.col("customer_unique_id").isNotNull())
        .groupBy("customer_state")
        .agg(F.approx_count_distinct("customer_unique_id", DISTINCT_RSD).alias("approx_people"))
    )


def approx_distinct_products_by_month(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Approximate distinct products sold per purchase month."""
    return (
        items.select("order_id", "product_id")
        .join(orders.select("order_id", "order_purchase_timestamp"), "order_id")
        .groupBy(month_start(F.col("order_purchase_timestamp")).alias("month"))
        .agg(F.approx_count_distinct("product_id", DISTINCT_RSD).alias("approx_products"))
    )


def frequent_products(items: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products holding at least ``min_share`` of all item lines, with their line counts.

    Counts are combined map-side per product, so the answer is exact and costs
    one aggregation; the total is a scalar subquery, not a driver round trip.
    """
    total = items.select(F.count(F.lit(1))).scalar()
    return (
        items.groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("approx_lines"))
        .where(F.col("approx_lines") >= F.lit(min_share) * total)
    )


def order_value_quantiles(
    payments: DataFrame, quantiles: tuple[float, ...] = (0.5, 0.9, 0.99)
) -> DataFrame:
    """Approximate quantiles of money paid per order (distinct payments, NULL as 0)."""
    values = (
        fill_null_amounts(payments)
        .dropDuplicates(["order_id", "payment_sequential"])
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("payment_value").cast("double").alias("v"))
    )
    sketch = values.agg(
        F.percentile_approx("v", list(quantiles), PERCENTILE_ACCURACY).alias("q")
    )
    levels = F.array(*[F.lit(float(q)) for q in quantiles])
    pairs = F.arrays_zip(levels.alias("quantile"), F.col("q").alias("order_value"))
    return sketch.select(F.explode(pairs).alias("p")).select(
        F.col("p.quantile").alias("quantile"), F.col("p.order_value").alias("order_value")
    )
