"""The building blocks of the reports as named queries over the tables.

Each shows one primitive on the table it serves in the batch job: column
projection, derived columns, the late-delivery filter, the join stages of the
sales base, grouped and global aggregates, ordering and top rows, and the
scalar functions (money rounding, month labels, day differences).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.functions import days_between, month_label, round_money
from orderlens.operators import aggregates, joins, quality, reports
from orderlens.operators.cleaning import fill_null_amounts
from orderlens.sources.parquet import read_order_tables, read_table


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Customers without the zip prefix."""
    return read_table(spark, folder, "customers").select(
        "customer_id", "customer_unique_id", "customer_city", "customer_state"
    )


def derive_column(spark: SparkSession, folder: str) -> DataFrame:
    """Order headers with the delivery delay in days appended."""
    orders = read_table(spark, folder, "order_headers")
    return orders.withColumn(
        "delay_in_days",
        days_between(F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")),
    )


def filter_late_delivered(spark: SparkSession, folder: str) -> DataFrame:
    """Order header rows delivered (status exactly ``delivered``) after the estimate."""
    return read_table(spark, folder, "order_headers").where(
        (F.col("order_status") == "delivered")
        & (F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date"))
    )


def join_customer_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Customers inner-joined to order headers on customer_id (all columns)."""
    t = read_order_tables(spark, folder)
    return t.customers.join(t.order_headers, "customer_id")


def join_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Customer orders joined to their item lines on order_id."""
    t = read_order_tables(spark, folder)
    return (
        joins.customer_orders(t)
        .join(t.order_items.select("order_id", "order_item_id", "product_id"), "order_id")
    )


def join_item_products(spark: SparkSession, folder: str) -> DataFrame:
    """Customer orders and items joined to products on product_id (unknown products drop)."""
    t = read_order_tables(spark, folder)
    return joins.customer_orders(t).join(
        t.order_items.select("order_id", "order_item_id", "product_id"), "order_id"
    ).join(t.products.select("product_id", "product_category_name"), "product_id")


def global_payment_installments(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, largest and smallest instalments over all payment rows."""
    return aggregates.global_stats(
        read_table(spark, folder, "order_payments"),
        "payment_installments",
        ("row_count", "avg_installments", "max_installments", "min_installments"),
    )


def payment_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Number of payment rows."""
    return aggregates.row_count(read_table(spark, folder, "order_payments"))


def city_state_revenue_descending(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by city and state, highest first (ties by city, state)."""
    return reports.revenue_by_city_state(read_order_tables(spark, folder)).orderBy(
        F.col("revenue").desc(),
        F.col("customer_city").asc_nulls_last(),
        F.col("customer_state").asc_nulls_last(),
    )


def state_revenue_ascending(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue by state, states ascending with NULL first."""
    return reports.revenue_by_state(read_order_tables(spark, folder)).orderBy(
        F.col("customer_state").asc_nulls_first()
    )


def top_payment_type_by_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The payment type with most rows and its unrounded total."""
    summary = quality.payment_method_summary(read_table(spark, folder, "order_payments"))
    return aggregates.top_rows(
        summary, [F.col("payment_count").desc(), F.col("payment_type").asc_nulls_last()], 1
    )


def eighth_of_payment_rounded(spark: SparkSession, folder: str) -> DataFrame:
    """Each payment key with an eighth of its amount rounded half up to cents."""
    payments = fill_null_amounts(read_table(spark, folder, "order_payments"))
    return payments.select(
        "order_id",
        "payment_sequential",
        round_money(F.col("payment_value") * F.lit(0.125).cast("decimal(4,3)")).alias("amount"),
    )


def purchase_month_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each order row's purchase month label such as ``2020-Nov``."""
    return read_table(spark, folder, "order_headers").select(
        "order_id", month_label(F.col("order_purchase_timestamp")).alias("order_purchase_year_month")
    )


def delivery_day_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Each order row's signed days from estimated to actual delivery."""
    return read_table(spark, folder, "order_headers").select(
        "order_id",
        days_between(
            F.col("order_delivered_customer_date"), F.col("order_estimated_delivery_date")
        ).alias("days"),
    )


PROJECT_COLUMNS_SQL = """
SELECT customer_id, customer_unique_id, customer_city, customer_state FROM customers
"""

DERIVE_COLUMN_SQL = """
SELECT *, date_diff('day', order_estimated_delivery_date, order_delivered_customer_date)::INTEGER
  AS delay_in_days
FROM order_headers
"""

FILTER_LATE_DELIVERED_SQL = """
SELECT * FROM order_headers
WHERE order_status = 'delivered' AND order_delivered_customer_date > order_estimated_delivery_date
"""

JOIN_CUSTOMER_ORDERS_SQL = """
SELECT c.customer_id, c.customer_unique_id, c.customer_zip_code_prefix, c.customer_city,
       c.customer_state, o.order_id, o.order_status, o.order_purchase_timestamp,
       o.order_approved_at, o.order_delivered_carrier_date, o.order_delivered_customer_date,
       o.order_estimated_delivery_date
FROM customers c JOIN order_headers o ON c.customer_id = o.customer_id
"""

JOIN_ORDER_ITEMS_SQL = """
SELECT o.order_id, c.customer_id, c.customer_unique_id, c.customer_city, c.customer_state,
       o.order_purchase_timestamp, i.order_item_id, i.product_id
FROM customers c JOIN order_headers o ON c.customer_id = o.customer_id
JOIN order_items i ON i.order_id = o.order_id
"""

JOIN_ITEM_PRODUCTS_SQL = """
SELECT i.product_id, o.order_id, c.customer_id, c.customer_unique_id, c.customer_city,
       c.customer_state, o.order_purchase_timestamp, i.order_item_id, p.product_category_name
FROM customers c JOIN order_headers o ON c.customer_id = o.customer_id
JOIN order_items i ON i.order_id = o.order_id
JOIN products p ON p.product_id = i.product_id
"""

GLOBAL_PAYMENT_INSTALLMENTS_SQL = """
SELECT count(*)::BIGINT AS row_count, avg(payment_installments)::DOUBLE AS avg_installments,
       max(payment_installments)::INTEGER AS max_installments,
       min(payment_installments)::INTEGER AS min_installments
FROM order_payments
"""

PAYMENT_ROW_COUNT_SQL = "SELECT count(*)::BIGINT AS row_count FROM order_payments"

TOP_PAYMENT_TYPE_BY_ROWS_SQL = """
SELECT payment_type, count(*)::BIGINT AS payment_count,
       sum(coalesce(payment_value, 0))::DECIMAL(30,5) AS payment_total
FROM order_payments GROUP BY payment_type
ORDER BY payment_count DESC, payment_type ASC NULLS LAST LIMIT 1
"""

EIGHTH_OF_PAYMENT_ROUNDED_SQL = """
SELECT order_id, payment_sequential,
       round(coalesce(payment_value, 0) * 0.125, 2)::DECIMAL(28,2) AS amount
FROM order_payments
"""

PURCHASE_MONTH_LABELS_SQL = """
SELECT order_id, strftime(order_purchase_timestamp, '%Y-%b') AS order_purchase_year_month
FROM order_headers
"""

DELIVERY_DAY_DIFFERENCES_SQL = """
SELECT order_id,
       date_diff('day', order_estimated_delivery_date, order_delivered_customer_date)::INTEGER AS days
FROM order_headers
"""

CITY_STATE_REVENUE_DESCENDING_SQL = (
    reports.REVENUE_BY_CITY_STATE_SQL
    + "ORDER BY revenue DESC, customer_city ASC NULLS LAST, customer_state ASC NULLS LAST\n"
)

STATE_REVENUE_ASCENDING_SQL = reports.REVENUE_BY_STATE_SQL + "ORDER BY customer_state ASC NULLS FIRST\n"
