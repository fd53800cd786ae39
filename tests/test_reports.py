import pytest

from orderlens.operators import cleaning, joins, reports
from orderlens.plans import queries
from tests.oracle import assert_matches_sql

ORDERED = [
    ("top_customers_by_revenue", reports.TOP_CUSTOMERS_BY_REVENUE_SQL),
    ("top_n_customers", reports.TOP_5_CUSTOMERS_SQL),
    ("monthly_revenue", reports.MONTHLY_REVENUE_SQL),
    ("top_product_categories", reports.TOP_PRODUCT_CATEGORIES_SQL),
    ("customer_order_frequency", reports.CUSTOMER_ORDER_FREQUENCY_SQL),
    ("translated_category_revenue", reports.TRANSLATED_CATEGORY_REVENUE_SQL),
    ("most_used_payment_method", reports.MOST_USED_PAYMENT_METHOD_SQL),
]

UNORDERED = [
    ("sales_base", joins.SALES_BASE_SQL),
    ("join_row_audit", joins.JOIN_ROW_AUDIT_SQL),
    ("revenue_by_city_state", reports.REVENUE_BY_CITY_STATE_SQL),
    ("revenue_by_state", reports.REVENUE_BY_STATE_SQL),
    ("revenue_by_state_category", reports.REVENUE_BY_STATE_CATEGORY_SQL),
    ("top_categories_per_state", reports.TOP_3_CATEGORIES_PER_STATE_SQL),
    ("delayed_orders", reports.DELAYED_ORDERS_SQL),
    ("delay_summary", reports.DELAY_SUMMARY_SQL),
    ("fill_null_amounts", cleaning.FILL_NULL_AMOUNTS_SQL),
    ("fill_null_text", cleaning.FILL_NULL_TEXT_SQL),
    ("null_payment_value_rows", cleaning.NULL_PAYMENT_VALUE_ROWS_SQL),
    ("customers_with_person", cleaning.CUSTOMERS_WITH_PERSON_SQL),
]


@pytest.mark.parametrize("name,sql", ORDERED)
def test_ordered_reports_match_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, odd), sql, odd, ordered=True)


@pytest.mark.parametrize("name,sql", UNORDERED)
def test_reports_match_sql(spark, odd, name, sql):
    assert_matches_sql(getattr(queries, name)(spark, odd), sql, odd)
