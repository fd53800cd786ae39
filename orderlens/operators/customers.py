"""Customer analytics: orders per person, cohorts, city spellings and samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions import city_key, month_start


def distinct_orders_per_customer(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct orders per person with a repeat-buyer flag, most orders first."""
    return (
        customers.select("customer_id", "customer_unique_id")
        .join(orders.select("customer_id", "order_id"), "customer_id")
        .where(F.col("order_id").isNotNull())
        .select("customer_unique_id", "order_id")
        .distinct()
        .groupBy("customer_unique_id")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .withColumn("repeat_buyer", F.col("order_count") >= 2)
        .orderBy(F.col("order_count").desc(), F.col("customer_unique_id").asc_nulls_last())
    )


def _month_index(month) -> F.Column:
    return F.year(month) * 12 + F.month(month)


def customer_cohort_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Cohorts by first purchase month; active people per later month offset."""
    activity = (
        customers.select("customer_id", "customer_unique_id")
        .join(orders.select("customer_id", "order_purchase_timestamp"), "customer_id")
        .where(
            F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull()
        )
        .select("customer_unique_id", month_start(F.col("order_purchase_timestamp")).alias("month"))
        .distinct()
    )
    cohorts = activity.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return (
        activity.join(cohorts, "customer_unique_id")
        .withColumn(
            "months_since",
            (_month_index(F.col("month")) - _month_index(F.col("cohort_month"))).cast("int"),
        )
        .groupBy("cohort_month", "months_since")
        .agg(F.count(F.lit(1)).alias("active_people"))
        .join(sizes, "cohort_month")
        .select("cohort_month", "months_since", "active_people", "cohort_size")
    )


def customer_city_normalized(customers: DataFrame) -> DataFrame:
    """Per normalised city and state: distinct raw spellings and customer rows."""
    return (
        customers.where(F.col("customer_city").isNotNull())
        .withColumn("city_key", city_key(F.col("customer_city")))
        .groupBy("city_key", "customer_state")
        .agg(
            F.count_distinct("customer_city").alias("spellings"),
            F.count(F.lit(1)).alias("customer_rows"),
        )
    )


def sampled_orders_by_state(
    orders: DataFrame, customers: DataFrame, fraction: float = 0.01, seed: int = 20240101
) -> DataFrame:
    """Bernoulli sample of order rows joined to their customer's state.

    Each joined row is kept independently with probability ``fraction``, so
    every state is sampled at the same rate; the seed makes it repeatable.
    Distinct customer rows are one per customer id, so each order row meets at
    most one of them: sampling the order rows before the join keeps the same
    law and joins a hundredth of the orders.
    """
    sampled = orders.select(
        "order_id", "customer_id", "order_status", "order_purchase_timestamp"
    ).sample(withReplacement=False, fraction=fraction, seed=seed)
    return sampled.join(
        customers.distinct().select("customer_id", "customer_state"), "customer_id"
    ).select("order_id", "customer_id", "customer_state", "order_status", "order_purchase_timestamp")


DISTINCT_ORDERS_PER_CUSTOMER_SQL = """
SELECT c.customer_unique_id, count(DISTINCT o.order_id)::BIGINT AS order_count,
       count(DISTINCT o.order_id) >= 2 AS repeat_buyer
FROM customers c JOIN order_headers o ON c.customer_id = o.customer_id
WHERE o.order_id IS NOT NULL
GROUP BY c.customer_unique_id
ORDER BY order_count DESC, c.customer_unique_id ASC NULLS LAST
"""

CUSTOMER_COHORT_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT c.customer_unique_id,
                  CAST(date_trunc('month', o.order_purchase_timestamp) AS DATE) AS month
           FROM customers c JOIN order_headers o ON c.customer_id = o.customer_id
           WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
     f AS (SELECT customer_unique_id, min(month) AS cohort_month FROM a GROUP BY 1),
     s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT f.cohort_month,
       ((year(a.month) * 12 + month(a.month)) - (year(f.cohort_month) * 12 + month(f.cohort_month)))::INTEGER
         AS months_since,
       count(*)::BIGINT AS active_people, any_value(s.cohort_size)::BIGINT AS cohort_size
FROM a JOIN f ON a.customer_unique_id = f.customer_unique_id
JOIN s ON s.cohort_month = f.cohort_month
GROUP BY 1, 2
"""

CUSTOMER_CITY_NORMALIZED_SQL = """
SELECT strip_accents(lower(trim(regexp_replace(customer_city, '\\s+', ' ', 'g')))) AS city_key,
       customer_state, count(DISTINCT customer_city)::BIGINT AS spellings,
       count(*)::BIGINT AS customer_rows
FROM customers WHERE customer_city IS NOT NULL GROUP BY 1, 2
"""


def repeat_order_gap_days(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Distribution of days between a person's consecutive distinct purchase dates.

    Dates are deduplicated per person first (combined map-side), so the
    per-person window holds at most one row per calendar day, however many
    orders a bulk buyer places.
    """
    dates = (
        customers.select("customer_id", "customer_unique_id")
        .join(orders.select("customer_id", "order_purchase_timestamp"), "customer_id")
        .where(
            F.col("customer_unique_id").isNotNull() & F.col("order_purchase_timestamp").isNotNull()
        )
        .select("customer_unique_id", F.to_date("order_purchase_timestamp").alias("day"))
        .distinct()
    )
    by_person = Window.partitionBy("customer_unique_id").orderBy("day")
    gaps = dates.withColumn("_prev", F.lag("day").over(by_person)).where(
        F.col("_prev").isNotNull()
    )
    return gaps.groupBy(F.datediff("day", "_prev").alias("gap_days")).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.count_distinct("customer_unique_id").alias("people"),
    )


REPEAT_ORDER_GAP_DAYS_SQL = """
WITH d AS (SELECT DISTINCT c.customer_unique_id, CAST(o.order_purchase_timestamp AS DATE) AS day
           FROM customers c JOIN order_headers o ON c.customer_id = o.customer_id
           WHERE c.customer_unique_id IS NOT NULL AND o.order_purchase_timestamp IS NOT NULL),
g AS (SELECT customer_unique_id,
             date_diff('day', lag(day) OVER (PARTITION BY customer_unique_id ORDER BY day), day) AS gap
      FROM d)
SELECT gap::INTEGER AS gap_days, count(*)::BIGINT AS gaps,
       count(DISTINCT customer_unique_id)::BIGINT AS people
FROM g WHERE gap IS NOT NULL GROUP BY gap
"""


def seller_repeat_buyers(items: DataFrame, orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Per seller: people who bought from it, and how many did so in two or more orders.

    A person is reached through the order's header rows and their customer
    rows (customer_unique_id present); orders are counted distinct.
    """
    people = (
        items.select("order_id", "seller_id")
        .join(orders.select("order_id", "customer_id"), "order_id")
        .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
        .where(F.col("customer_unique_id").isNotNull())
        .select("seller_id", "customer_unique_id", "order_id")
        .distinct()
        .groupBy("seller_id", "customer_unique_id")
        .agg(F.count(F.lit(1)).alias("_orders"))
    )
    return (
        people.groupBy("seller_id")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count_if(F.col("_orders") >= 2).alias("repeat_buyers"),
        )
        .withColumn("repeat_share", F.col("repeat_buyers") / F.col("buyers"))
    )


SELLER_REPEAT_BUYERS_SQL = """
WITH p AS (SELECT i.seller_id, c.customer_unique_id, count(DISTINCT i.order_id) AS n
           FROM order_items i JOIN order_headers o ON i.order_id = o.order_id
           JOIN customers c ON o.customer_id = c.customer_id
           WHERE c.customer_unique_id IS NOT NULL
           GROUP BY 1, 2)
SELECT seller_id, count(*)::BIGINT AS buyers, count(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_buyers,
       (count(*) FILTER (WHERE n >= 2))::DOUBLE / count(*) AS repeat_share
FROM p GROUP BY seller_id
"""
