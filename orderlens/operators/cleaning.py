"""Null handling and key filters applied before joins and reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Defaults used for missing customer text, as in the customer cleaning step.
TEXT_DEFAULTS = {
    "customer_unique_id": "NA",
    "customer_zip_code_prefix": "00000",
    "customer_city": "NA",
    "customer_state": "NA",
}


def fill_null_amounts(df: DataFrame, columns: tuple[str, ...] = ("payment_value",)) -> DataFrame:
    """Replace NULL amounts with 0, keeping the decimal type of each column.

    Use ``("freight_value",)`` for the item table.
    """
    return df.na.fill({c: 0 for c in columns})


def fill_null_text(customers: DataFrame, defaults: dict[str, str] | None = None) -> DataFrame:
    """Replace NULL person id, city and state with ``NA`` and a NULL zip prefix with ``00000``.

    Present values, empty or blank text included, are kept as they are.
    """
    return customers.na.fill(defaults or TEXT_DEFAULTS)


def null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is NULL (for review before filling)."""
    return df.where(F.col(column).isNull())


def non_null_rows(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is present; empty text counts as present."""
    return df.where(F.col(column).isNotNull())


FILL_NULL_AMOUNTS_SQL = """
SELECT order_id, payment_sequential, payment_type, payment_installments,
       coalesce(payment_value, 0)::DECIMAL(20,5) AS payment_value
FROM order_payments
"""

FILL_NULL_TEXT_SQL = """
SELECT customer_id,
       coalesce(customer_unique_id, 'NA') AS customer_unique_id,
       coalesce(customer_zip_code_prefix, '00000') AS customer_zip_code_prefix,
       coalesce(customer_city, 'NA') AS customer_city,
       coalesce(customer_state, 'NA') AS customer_state
FROM customers
"""

NULL_PAYMENT_VALUE_ROWS_SQL = """
SELECT * FROM order_payments WHERE payment_value IS NULL
"""

CUSTOMERS_WITH_PERSON_SQL = """
SELECT * FROM customers WHERE customer_unique_id IS NOT NULL
"""
