"""Data-quality checks: keys, duplicates, nulls, orphans and contradictions.

Every check is a grouped aggregation that Spark combines map-side, so a key
holding a large share of the rows costs no more than any other key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.operators.aggregates import grouped_count_non_null
from orderlens.operators.cleaning import fill_null_amounts
from orderlens.schemas import SOURCE_SCHEMAS


def _one(col: str = "n"):
    return F.count(F.lit(1)).alias(col)


def key_frequency(df: DataFrame, key: str, min_count: int = 1) -> DataFrame:
    """Rows per non-NULL ``key`` occurring at least ``min_count`` times, key descending.

    With ``min_count=2`` it lists exactly the keys that break uniqueness.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(_one("row_count"))
        .where(F.col("row_count") >= min_count)
        .orderBy(F.col(key).desc())
    )


def rows_per_key(df: DataFrame, key: str) -> DataFrame:
    """Rows per ``key`` (NULL a group), largest first, ties by key ascending."""
    return (
        df.groupBy(key)
        .agg(_one("row_count"))
        .orderBy(F.col("row_count").desc(), F.col(key).asc_nulls_last())
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct non-NULL values of ``column``."""
    return df.where(F.col(column).isNotNull()).select(column).distinct()


def payment_method_summary(payments: DataFrame) -> DataFrame:
    """Rows and exact amount total per payment type, NULL amounts as 0."""
    return (
        fill_null_amounts(payments)
        .groupBy("payment_type")
        .agg(
            _one("payment_count"),
            F.sum("payment_value").cast("decimal(30,5)").alias("payment_total"),
        )
    )


def delivered_dates_by_status(orders: DataFrame) -> DataFrame:
    """Per stored status: rows carrying a customer delivery date (may be 0)."""
    return grouped_count_non_null(
        orders, "order_status", "order_delivered_customer_date", "delivered_date_count"
    )


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: table_name, column_name, row_count, null_count (one scan)."""
    counts = df.agg(
        _one("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{i}") for i, c in enumerate(df.columns)],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(c).alias("column_name"),
                F.col("_rows").alias("row_count"),
                F.col(f"_null_{i}").cast("bigint").alias("null_count"),
            )
            for i, c in enumerate(df.columns)
        ]
    )
    return counts.select(F.explode(rows).alias("r")).select("r.*")


def duplicate_summary(df: DataFrame, table_name: str) -> DataFrame:
    """row_count, distinct_rows and repeated_rows of a table (NULL equals NULL)."""
    return (
        df.groupBy(*df.columns)
        .agg(_one("_n"))
        .agg(F.sum("_n").alias("row_count"), _one("distinct_rows"))
        .select(
            F.lit(table_name).alias("table_name"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
            F.col("distinct_rows").cast("bigint"),
            (F.coalesce(F.col("row_count"), F.lit(0)) - F.col("distinct_rows"))
            .cast("bigint")
            .alias("repeated_rows"),
        )
    )


def conflicting_versions(df: DataFrame, key: str) -> DataFrame:
    """Keys with at least two distinct rows: version_count and row_count."""
    return (
        df.groupBy(*df.columns)
        .agg(_one("_n"))
        .groupBy(key)
        .agg(_one("version_count"), F.sum("_n").cast("bigint").alias("row_count"))
        .where(F.col("version_count") >= 2)
    )


def orphan_count(
    referring: DataFrame, column: str, referenced: DataFrame, ref_column: str, relation: str
) -> DataFrame:
    """rows_checked and orphan_rows (NULL or unmatched reference) for one relation.

    Referring values are counted first, so the join sees one row per distinct
    value however skewed the reference is.
    """
    values = referring.groupBy(F.col(column).alias("_v")).agg(_one("_n"))
    keys = referenced.select(F.col(ref_column).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    matched = values.join(keys.withColumn("_hit", F.lit(True)), "_v", "left")
    return matched.agg(
        F.sum("_n").alias("rows_checked"),
        F.sum(F.when(F.col("_hit").isNull(), F.col("_n")).otherwise(0)).alias("orphan_rows"),
    ).select(
        F.lit(relation).alias("relation"),
        F.coalesce(F.col("rows_checked"), F.lit(0)).cast("bigint").alias("rows_checked"),
        F.coalesce(F.col("orphan_rows"), F.lit(0)).cast("bigint").alias("orphan_rows"),
    )


def orphan_references(customers, orders, items, products, payments) -> DataFrame:
    """Orphan rows of the four references between the source tables."""
    return (
        orphan_count(orders, "customer_id", customers, "customer_id", "orders_to_customers")
        .unionByName(orphan_count(items, "order_id", orders, "order_id", "items_to_orders"))
        .unionByName(
            orphan_count(items, "product_id", products, "product_id", "items_to_products")
        )
        .unionByName(orphan_count(payments, "order_id", orders, "order_id", "payments_to_orders"))
    )


def order_status_counts(orders: DataFrame) -> DataFrame:
    """Per stored status: distinct orders having it and rows, repeats included."""
    return (
        orders.groupBy("order_status", "order_id")
        .agg(_one("_n"))
        .groupBy("order_status")
        .agg(
            F.count("order_id").alias("orders"),
            F.sum("_n").cast("bigint").alias("rows"),
        )
    )


ANOMALY_RULES = (
    "delivered_before_purchase",
    "delivered_without_date",
    "date_without_delivery",
)


def delivery_date_anomalies(orders: DataFrame) -> DataFrame:
    """One row per order row and delivery anomaly it shows (see ``ANOMALY_RULES``)."""
    delivered = F.col("order_delivered_customer_date")
    status = F.col("order_status")
    fired = F.array_compact(
        F.array(
            F.when(delivered < F.to_date(F.col("order_purchase_timestamp")), F.lit(ANOMALY_RULES[0])),
            F.when((status == "delivered") & delivered.isNull(), F.lit(ANOMALY_RULES[1])),
            F.when(delivered.isNotNull() & (status != "delivered"), F.lit(ANOMALY_RULES[2])),
        )
    )
    return orders.select(
        "order_id",
        "order_status",
        "order_purchase_timestamp",
        "order_delivered_customer_date",
        F.explode(fired).alias("anomaly"),
    )


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose distinct payments differ from distinct item price plus freight."""
    zero = F.lit(0).cast("decimal(20,5)")
    items_total = (
        items.distinct()
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.sum(F.coalesce("price", zero) + F.coalesce("freight_value", zero)).alias(
                "items_total"
            )
        )
    )
    paid_total = (
        payments.distinct()
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum(F.coalesce("payment_value", zero)).alias("paid_total"))
    )
    both = items_total.join(paid_total, "order_id", "full_outer").select(
        "order_id",
        F.coalesce("items_total", F.lit(0)).cast("decimal(31,5)").alias("items_total"),
        F.coalesce("paid_total", F.lit(0)).cast("decimal(30,5)").alias("paid_total"),
    )
    return both.where(F.col("items_total") != F.col("paid_total")).withColumn(
        "difference", (F.col("paid_total") - F.col("items_total")).cast("decimal(32,5)")
    )


KEY_FREQUENCY_SQL = """
SELECT order_id, count(*)::BIGINT AS row_count FROM order_headers
WHERE order_id IS NOT NULL GROUP BY order_id HAVING count(*) >= 1
ORDER BY order_id DESC
"""

PAYMENTS_PER_ORDER_SQL = """
SELECT order_id, count(*)::BIGINT AS row_count FROM order_payments
GROUP BY order_id ORDER BY row_count DESC, order_id ASC NULLS LAST
"""

DISTINCT_ITEM_SEQUENCE_VALUES_SQL = """
SELECT DISTINCT order_item_id FROM order_items WHERE order_item_id IS NOT NULL
"""

PAYMENT_METHOD_SUMMARY_SQL = """
SELECT payment_type, count(*)::BIGINT AS payment_count,
       sum(coalesce(payment_value, 0))::DECIMAL(30,5) AS payment_total
FROM order_payments GROUP BY payment_type
"""

DELIVERED_DATES_BY_STATUS_SQL = """
SELECT order_status, count(order_delivered_customer_date)::BIGINT AS delivered_date_count
FROM order_headers GROUP BY order_status
"""

COLUMN_NULL_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{field.name}' AS column_name, "
    f"count(*)::BIGINT AS row_count, "
    f"count(*) FILTER (WHERE {field.name} IS NULL)::BIGINT AS null_count FROM {table}"
    for table, schema in SOURCE_SCHEMAS.items()
    for field in schema.fields
)

DUPLICATE_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table})::BIGINT AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))::BIGINT AS distinct_rows, "
    f"((SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})))"
    f"::BIGINT AS repeated_rows"
    for table in SOURCE_SCHEMAS
)

CONFLICTING_ORDER_VERSIONS_SQL = """
SELECT order_id, count(*)::BIGINT AS version_count, sum(n)::BIGINT AS row_count
FROM (SELECT *, count(*) AS n FROM order_headers GROUP BY ALL) v
GROUP BY order_id HAVING count(*) >= 2
"""

ORDER_HEADERS_DISTINCT_SQL = "SELECT DISTINCT * FROM order_headers"

ORPHAN_REFERENCES_SQL = """
SELECT 'orders_to_customers' AS relation, count(*)::BIGINT AS rows_checked,
       count(*) FILTER (WHERE customer_id IS NULL OR customer_id NOT IN
         (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))::BIGINT AS orphan_rows
FROM order_headers
UNION ALL
SELECT 'items_to_orders', count(*),
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN
         (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL))
FROM order_items
UNION ALL
SELECT 'items_to_products', count(*),
       count(*) FILTER (WHERE product_id IS NULL OR product_id NOT IN
         (SELECT product_id FROM products WHERE product_id IS NOT NULL))
FROM order_items
UNION ALL
SELECT 'payments_to_orders', count(*),
       count(*) FILTER (WHERE order_id IS NULL OR order_id NOT IN
         (SELECT order_id FROM order_headers WHERE order_id IS NOT NULL))
FROM order_payments
"""

ORDER_STATUS_COUNTS_SQL = """
SELECT order_status, count(DISTINCT order_id)::BIGINT AS orders, count(*)::BIGINT AS rows
FROM order_headers GROUP BY order_status
"""

DELIVERY_DATE_ANOMALIES_SQL = """
SELECT order_id, order_status, order_purchase_timestamp, order_delivered_customer_date,
       'delivered_before_purchase' AS anomaly
FROM order_headers WHERE order_delivered_customer_date < CAST(order_purchase_timestamp AS DATE)
UNION ALL
SELECT order_id, order_status, order_purchase_timestamp, order_delivered_customer_date,
       'delivered_without_date'
FROM order_headers WHERE order_status = 'delivered' AND order_delivered_customer_date IS NULL
UNION ALL
SELECT order_id, order_status, order_purchase_timestamp, order_delivered_customer_date,
       'date_without_delivery'
FROM order_headers WHERE order_delivered_customer_date IS NOT NULL AND order_status <> 'delivered'
"""

PAYMENT_RECONCILIATION_SQL = """
WITH i AS (SELECT order_id, sum(coalesce(price, 0) + coalesce(freight_value, 0)) AS t
           FROM (SELECT DISTINCT * FROM order_items) WHERE order_id IS NOT NULL GROUP BY order_id),
     p AS (SELECT order_id, sum(coalesce(payment_value, 0)) AS t
           FROM (SELECT DISTINCT * FROM order_payments) WHERE order_id IS NOT NULL GROUP BY order_id),
     b AS (SELECT coalesce(i.order_id, p.order_id) AS order_id,
                  coalesce(i.t, 0)::DECIMAL(31,5) AS items_total,
                  coalesce(p.t, 0)::DECIMAL(30,5) AS paid_total
           FROM i FULL OUTER JOIN p ON i.order_id = p.order_id)
SELECT order_id, items_total, paid_total, (paid_total - items_total)::DECIMAL(32,5) AS difference
FROM b WHERE items_total <> paid_total
"""
