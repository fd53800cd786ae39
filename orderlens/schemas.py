"""Declared schemas of the source tables.

Money is ``decimal(20,5)`` everywhere (item price and freight included), and
purchase / approval / shipping-limit times are wall-clock timestamps without a
zone (``timestamp_ntz``). Delivery columns are calendar dates.
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(20, 5)

CUSTOMERS = StructType([
    StructField("customer_id", StringType()),
    StructField("customer_unique_id", StringType()),
    StructField("customer_zip_code_prefix", StringType()),
    StructField("customer_city", StringType()),
    StructField("customer_state", StringType()),
])

ORDER_HEADERS = StructType([
    StructField("order_id", StringType()),
    StructField("customer_id", StringType()),
    StructField("order_status", StringType()),
    StructField("order_purchase_timestamp", TimestampNTZType()),
    StructField("order_approved_at", TimestampNTZType()),
    StructField("order_delivered_carrier_date", DateType()),
    StructField("order_delivered_customer_date", DateType()),
    StructField("order_estimated_delivery_date", DateType()),
])

ORDER_ITEMS = StructType([
    StructField("order_id", StringType()),
    StructField("order_item_id", IntegerType()),
    StructField("product_id", StringType()),
    StructField("seller_id", StringType()),
    StructField("shipping_limit_date", TimestampNTZType()),
    StructField("price", MONEY),
    StructField("freight_value", MONEY),
])

PRODUCTS = StructType([
    StructField("product_id", StringType()),
    StructField("product_category_name", StringType()),
    StructField("product_name_lenght", MONEY),
    StructField("product_description_lenght", MONEY),
    StructField("product_photos_qty", IntegerType()),
    StructField("product_weight_g", MONEY),
    StructField("product_length_cm", MONEY),
    StructField("product_height_cm", MONEY),
    StructField("product_width_cm", MONEY),
])

ORDER_PAYMENTS = StructType([
    StructField("order_id", StringType()),
    StructField("payment_sequential", IntegerType()),
    StructField("payment_type", StringType()),
    StructField("payment_installments", IntegerType()),
    StructField("payment_value", MONEY),
])

PAYMENT_LANDING = StructType([
    StructField("source_file", StringType()),
    StructField("line_no", LongType()),
    StructField("order_id", StringType()),
    StructField("payment_sequential", StringType()),
    StructField("payment_type", StringType()),
    StructField("payment_installments", StringType()),
    StructField("payment_value", StringType()),
])

CATEGORY_TRANSLATION = StructType([
    StructField("product_category_name", StringType()),
    StructField("product_category_name_english", StringType()),
])

# The five source tables of the batch job, in load order.
SOURCE_SCHEMAS = {
    "customers": CUSTOMERS,
    "order_headers": ORDER_HEADERS,
    "order_items": ORDER_ITEMS,
    "products": PRODUCTS,
    "order_payments": ORDER_PAYMENTS,
}

ALL_SCHEMAS = {
    **SOURCE_SCHEMAS,
    "payment_landing": PAYMENT_LANDING,
    "category_translation": CATEGORY_TRANSLATION,
}
